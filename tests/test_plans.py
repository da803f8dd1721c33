"""Physical-plan properties: Python only where needed, one shuffle per merge, pushdown."""

from kwaal.operators import ingest, store
from kwaal.plans import queries as q
from kwaal.plans.prepare import prepare_messages

SECRET = "fixture-key"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _archive_messages(spark, sf001):
    return ingest.archive_messages(spark.read.parquet(f"{sf001}/archive_lines.parquet"))[0]


def test_sha256_chain_runs_without_python(spark, sf001):
    plan = _plan(prepare_messages(_archive_messages(spark, sf001), SECRET, algo="sha256"))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_blake2b_chain_uses_arrow_batches_only(spark, sf001):
    plan = _plan(prepare_messages(_archive_messages(spark, sf001), SECRET))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan


def test_store_merge_shuffles_once_on_url(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_messages.parquet")
    batches = spark.read.parquet(f"{sf001}/scored_batches.parquet")
    plan = _plan(store.upsert_messages(stored, store.batches_as_incoming(batches)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(url" in plan


def test_date_reads_push_filters_and_prune_columns(spark, sf001):
    plan = _plan(q.messages_by_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(metadata.date), GreaterThanOrEqual(metadata.date" in plan
    share = _plan(q.daily_topic_share(spark, sf001))
    assert "scored_words" not in share.split("ReadSchema:")[1].split("\n")[0]
