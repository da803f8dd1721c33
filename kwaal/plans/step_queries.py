"""A user's own step over the stored messages, one that fails on some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwaal.operators.store import flatten_messages
from kwaal.plans.prepare import stage_outcomes
from kwaal.plans.tables import table
from kwaal.session import work_dir

LARGEST_ID = 2**63 - 1


def read_status_id(message: dict) -> dict | None:
    """Example step: the numeric status id of a message with at least five words."""
    if len(message["message_words"] or ()) < 5:
        return None
    url = message["url"]
    if not url or not url.isascii() or not url.isdigit() or int(url) > LARGEST_ID:
        raise ValueError(f"not a status id: {url!r}")
    return {"status_id": int(url)}


def user_step_errors(spark: SparkSession, d: str) -> DataFrame:
    """What the example step made of every stored message; failed ones are in a folder of their own, with the error."""
    messages = flatten_messages(table(spark, d, "stored_messages"))
    outcomes = stage_outcomes(messages, read_status_id, T.StructType([T.StructField("status_id", T.LongType())]))
    path = work_dir(spark, "user_step")
    outcomes.write.partitionBy("outcome").parquet(path)
    written = spark.read.schema(outcomes.schema).parquet(path)
    return written.select("row._id", "outcome", F.col("result.status_id").alias("status_id"))
