"""Word vectors as a Parquet table, or in the plain word2vec text format.

A header line ``<words> <dimension>``, then one line per word: the word and
its values separated by single spaces. The header is written in a folder of
its own, so word lines can be written and read by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.schemas import VECTORS


def write_vectors_text(vectors: DataFrame, path: str) -> None:
    """Write ``header/`` (count and dimension) and ``words/`` (one line per word)."""
    stats = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dim"))
    stats.select(F.concat_ws(" ", F.col("n").cast("string"), F.col("dim").cast("string"))).write.mode(
        "errorifexists"
    ).text(f"{path}/header")
    line = F.concat_ws(" ", F.col("word"), F.array_join(F.transform("vector", lambda x: x.cast("string")), " "))
    vectors.select(line.alias("value")).write.mode("errorifexists").text(f"{path}/words")


def read_vectors_text(spark: SparkSession, path: str) -> DataFrame:
    """Read word2vec text files back into (word, vector array<float>).

    In files written elsewhere, which begin with their header, a line of two
    fields is taken for one.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select("value", F.col("_metadata.file_path").alias("file"))
    parts = F.split(F.col("value"), " ", -1)
    words = F.col("file").contains("/words/part-") & (F.size("p") == 2)
    body = lines.select(parts.alias("p"), "file").filter((F.size("p") > 2) | words)
    return body.select(
        F.element_at("p", 1).alias("word"),
        F.transform(F.slice("p", 2, F.size("p") - 1), lambda x: x.cast("float")).alias("vector"),
    ).select([F.col(f.name).cast(f.dataType) for f in VECTORS.fields])


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The vectors table (word, vector array<float>) from Parquet, by the fixed schema."""
    return spark.read.schema(VECTORS).parquet(path)


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Save the vectors table as Parquet, the form topic scoring reads."""
    vectors.select([F.col(f.name).cast(f.dataType) for f in VECTORS.fields]).write.mode(
        "errorifexists"
    ).parquet(path)
