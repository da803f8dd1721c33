"""Changes of the stored pseudonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwaal.operators.rekeying import rekey_store
from kwaal.plans.tables import table
from kwaal.session import work_dir

NEXT_EXAMPLE_SECRET = "fixture-key-2"


def rekey_pseudonyms(spark: SparkSession, d: str) -> DataFrame:
    """New pseudonyms for all authors and mentions in the store, written as a new snapshot."""
    messages = table(spark, d, "stored_messages")
    renamed = rekey_store(messages, work_dir(spark, "rekeyed"), "second-secret", NEXT_EXAMPLE_SECRET)
    return renamed.select("_id", "author", "message")
