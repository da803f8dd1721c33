"""Imports read and parse landed files once."""

import gzip

from pyspark.sql import functions as F
from kwaal.operators.live_store import LiveStore
from kwaal.plans import imports, prepare
from kwaal.plans.prepare import analysis_results, with_results
from kwaal.sources.archive import accepted_tweets


def test_a_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("f", 0, "{}")], "source_file string, line_no long, line string")
    for rows in accepted_tweets(lines):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 2  # the line, and the user object in it


def test_a_landing_import_holds_what_it_reads(spark, sf001, tmp_path, monkeypatch):
    landing, held = tmp_path / "landing", []
    landing.mkdir()
    with gzip.open(landing / "t.jsonl.gz", "wt") as f:
        f.write("{broken")  # deliberately malformed, made up for the test
    archive_source = imports.archive_source

    def source(rows):
        held.append(rows)
        assert rows.is_cached
        return archive_source(rows)

    monkeypatch.setattr(imports, "archive_source", source)
    store = LiveStore(spark, str(tmp_path / "store"))
    rejected = imports.import_landing(str(landing), store, _analyses(spark, sf001), "key", "once")
    assert [(r["position"], r["raw"], r["reason"]) for r in rejected.collect()] == [(0, "{broken", "invalid_json")]
    assert len(held) == 1 and not held[0].is_cached


def _analyses(spark, sf001):
    return imports.Analyses.load(*(spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("reports", "vectors", "lexicon")))


def test_messages_of_one_large_file_are_spread(spark, sf001, monkeypatch):
    rows = spark.read.parquet(f"{sf001}/export_rows.parquet").coalesce(1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # else so few rows would be put together again
    try:
        messages, prepared = imports.scored_messages(imports.ingest.union_sources(imports.export_source(rows)[0]), _analyses(spark, sf001), "key")
        assert prepared.select(F.spark_partition_id()).distinct().count() > 1
        prepared.unpersist()
    finally:
        spark.conf.set(coalesce, before)


def test_results_beside_their_message_equal_joined_ones(spark, sf001):
    a = _analyses(spark, sf001)
    texts = [("1", "post", ["koorts", "heel", "ziek"]), ("2", "comment", ["niet", "ziek"]), ("3", None, []), ("4", "post", None)]
    known = [r["word"] for r in a.vectors.limit(5).collect()]
    msgs = spark.createDataFrame([*texts, ("5", "comment", known), ("6", None, known[:1])], "url string, type string, message_words array<string>")
    msgs = msgs.withColumn("lang", F.lit("nl_NL.UTF-8"))
    joined = analysis_results(msgs, ["url"], a.topics, a.vectors, a.sentiment_ids, a.lexicon)
    want = {(r["url"], repr(result)) for r in joined.collect() for result in r["reports"]}
    found = with_results(msgs, a.topics, a.sentiment_ids, a.lexicon)
    assert want and {(r["url"], repr(result)) for r in found.collect() for result in r["reports"]} == want
    assert found.columns == [*msgs.columns, "reports"] and found.count() == msgs.count()


def test_messages_get_the_same_results_where_the_lexicon_is_too_large(spark, sf001, monkeypatch):
    a = _analyses(spark, sf001)
    messages = imports.ingest.union_sources(imports.export_source(spark.read.parquet(f"{sf001}/export_rows.parquet"))[0])

    def scored():
        rows, prepared = imports.scored_messages(messages, a, "key")
        found = sorted((r["url"] or "", r["message"], sorted(map(repr, r["reports"]))) for r in rows.collect())
        prepared.unpersist()
        return found

    want = scored()
    monkeypatch.setattr(prepare, "fits_in_place", lambda lexicon: False)
    assert want and scored() == want
