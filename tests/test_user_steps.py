"""User steps that fail on some messages, in a batch and in a stream."""

import datetime as dt

from pyspark.sql import types as T

from kwaal.plans.prepare import stage_outcomes
from kwaal.plans.step_queries import read_status_id

SCHEMA = "url string, message_words array<string>, at timestamp, outcome string"
NUMBER = T.StructType([T.StructField("status_id", T.LongType())])
WORDS = ["a", "b", "c", "d", "e"]
AT = dt.datetime(2017, 1, 1)
# Made-up urls, most of them no status ids.
ROWS = [(u, WORDS, AT, None) for u in ("12", "9223372036854775807", "9223372036854775808", "", None, "1a", "٣", "-1")]
ROWS += [("7", ["a"], AT, "x"), ("8", None, None, "x")]
KEPT = {"12": 12, "9223372036854775807": 2**63 - 1}


def _check(rows):
    assert sorted(((r["row"]["url"] or "", r["row"]["at"]) for r in rows), key=repr) == sorted(((u or "", t) for u, _, t, _ in ROWS), key=repr)
    assert {r["row"]["url"]: r["result"]["status_id"] for r in rows if r["outcome"] == "kept"} == KEPT
    assert {r["row"]["url"] for r in rows if r["outcome"] == "dropped"} == {"7", "8"}
    assert all(("not a status id" in (r["error"] or "")) == (r["outcome"] == "failed") for r in rows)


def test_every_message_has_one_outcome(spark):
    _check(stage_outcomes(spark.createDataFrame(ROWS, SCHEMA), read_status_id, NUMBER).collect())


def test_stream_sets_failures_aside(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
    writer = stage_outcomes(stream, read_status_id, NUMBER).writeStream.partitionBy("outcome").format("parquet")
    writer.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
    _check(spark.read.parquet(f"{scratch}/out").collect())


def test_results_that_do_not_fit_the_schema_fail_alone(spark):
    def step(row):
        row["url"] += "!"
        return {"status_id": "text"} if row["message_words"] is None else {"status_id": 5}

    got = stage_outcomes(spark.createDataFrame(ROWS[-2:], SCHEMA), step, NUMBER).collect()
    assert {r["row"]["url"]: r["outcome"] for r in got} == {"7": "kept", "8": "failed"}
    assert stage_outcomes(spark.createDataFrame([], SCHEMA), step).collect() == []
