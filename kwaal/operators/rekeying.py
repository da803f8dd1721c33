"""New pseudonyms for a store whose hashing secret became known.

The real names are gone, so the old pseudonyms are hashed again with a new
secret. Equal people stay equal, and an author still matches the mentions of
them. A post that arrives later is hashed with all secrets in turn, oldest
first, and so gets the pseudonym that the store holds by then.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwaal.functions.hashing import mention_pseudonyms, name_pseudonym


def rekey_names(messages: DataFrame, secrets: Sequence[str]) -> DataFrame:
    """``author`` and the mentions in ``message``, hashed again with each of ``secrets`` in turn.

    Use it on new posts too, after they were prepared with the first secret.
    Null authors and messages stay null, and other columns stay as they are.
    """
    for secret in secrets:
        messages = messages.withColumns(
            {"author": name_pseudonym(F.col("author"), secret), "message": mention_pseudonyms(F.col("message"), secret)}
        )
    return messages


def rekey_store(messages: DataFrame, root: str, change: str, secret: str) -> DataFrame:
    """Write the stored ``messages`` with new pseudonyms and return them as written.

    ``change`` names this change of secrets. Once its snapshot under the shared
    folder ``root`` is complete, every later run returns that snapshot, so a
    repeated run changes no pseudonym twice, even if ``messages`` is rekeyed by
    then. A run that broke off leaves nothing that counts.
    """
    spark, folder = messages.sparkSession, f"{root.rstrip('/')}/{change}"
    if not _finished(messages, folder):
        rekey_names(messages, [secret]).write.parquet(f"{folder}/{uuid4().hex}")
    return spark.read.schema(messages.schema).parquet(_finished(messages, folder)[0])


def _finished(messages: DataFrame, folder: str) -> list[str]:
    """Complete snapshots of one change, the first one first."""
    spark = messages.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    found = sorted((f.getModificationTime(), f.getPath().getParent().toString()) for f in files or [])
    return [name for _, name in found]
