"""The live store against one merge of all rows, however it is written, retried and compacted."""

import gzip
import random
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from kwaal.operators import store
from kwaal.operators.live_store import LiveStore
from kwaal.plans import imports
from kwaal.sources.export_csv import write_csv_export

SECRET = "fixture-key"


def _rows(df):
    return sorted(tuple(r[c] for c in store.STORE_COLUMNS) for r in df.collect())


def test_any_order_of_writes_and_compactions_gives_one_merge(spark, sf001, scratch):
    stored = store.stored_rows(spark.read.parquet(f"{sf001}/stored_messages.parquet"))
    incoming = store.batches_as_incoming(spark.read.parquet(f"{sf001}/scored_batches.parquet"))
    want = _rows(store.merge_store(stored.unionByName(incoming)))
    parts = [incoming.filter(F.pmod(F.xxhash64("url", "_order"), F.lit(4)) == i) for i in range(4)] + [stored]
    random.Random(3).shuffle(parts)
    live = LiveStore(spark, f"{scratch}/store")
    assert live.messages().collect() == [] and live.compact().collect() == []
    for i, part in enumerate(parts):
        live.write(part, "one", i)
        if i == 1:
            live.write(part, "one", i)  # a retried write
        if i in (1, 2):
            live.compact()
    assert _rows(live.messages()) == want
    assert _rows(live.compact()) == want
    assert _rows(LiveStore(spark, f"{scratch}/store").messages()) == want


def test_a_date_query_reads_only_its_days(spark, sf001, scratch):
    live = LiveStore(spark, f"{scratch}/store")
    live.write(store.stored_rows(spark.read.parquet(f"{sf001}/stored_messages.parquet")), "stored")
    snapshot = live.compact()
    span = ("2017-01-15 12:00:00Z", "2017-02-01 00:00:00Z")
    found = store.messages_by_date(snapshot, *span)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = store.messages_by_date(snapshot.drop("day"), *span)
    assert found.count() and sorted(found.collect()) == sorted(want.collect())


def test_landing_folder_gives_the_store_of_its_tables(spark, sf001, scratch):
    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    analyses = imports.Analyses.load(read("reports"), read("vectors"), read("lexicon"))
    export, archive, feed = read("export_rows"), read("archive_lines"), read("status_feed")
    write_csv_export(export, f"{scratch}/landing/export")
    files = defaultdict(list)
    for r in archive.orderBy("source_file", "line_no").collect():
        files[r["source_file"]].append(r["line"])
    for name, lines in files.items():
        path = Path(scratch, "landing", "archive", name.removesuffix(".jsonl.gz") + ".jsonl.gz")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    payloads = [r["payload"] for r in feed.orderBy("landed_at", "payload").collect()]
    Path(scratch, "landing", "feed.json").write_text("".join(f"{p}\n" for p in payloads))
    Path(scratch, "landing", "notes.txt").write_text("not a source")
    live = LiveStore(spark, f"{scratch}/store")
    rejected = imports.import_landing(f"{scratch}/landing", live, analyses, SECRET, "january")
    sources = [imports.export_source(export), imports.archive_source(archive), imports.feed_source(feed)]
    want = imports.run_import(sources, read("stored_messages").limit(0), analyses, SECRET)
    assert _rows(live.messages()) == _rows(want.store)
    assert [r["source_file"].split("/")[-1] for r in rejected.filter("source = 'landing'").collect()] == ["notes.txt"]
    rejected = rejected.filter("source != 'landing'")
    assert rejected.groupBy("source", "reason").count().orderBy("source", "reason").collect() == (
        want.quarantine.groupBy("source", "reason").count().orderBy("source", "reason").collect()
    )


def _row(spark, url, text, tier):
    """A merge row with a made-up text."""
    rows = spark.createDataFrame([(url, text)], "url string, message string")
    for name in ("author", "type", "source", "source_import", "lang"):
        rows = rows.withColumn(name, F.lit(None).cast("string"))
    return store.incoming_rows(rows.withColumn("date", F.lit(None).cast("timestamp")), store.arrival_order(tier))


def test_later_writers_add_messages_and_change_no_text(spark, scratch):
    live = LiveStore(spark, f"{scratch}/store")
    live.write(_row(spark, "1", "archive text", 2), "feed", 5)
    live.compact()
    live.write(_row(spark, "1", "export text", 1), "import", 0)
    live.write(_row(spark, "2", "new", 1), "feed", 0)  # a stream that began again from 0
    want = {"1": "archive text", "2": "new"}
    assert {r["url"]: r["message"] for r in live.messages().collect()} == want
    assert {r["url"]: r["message"] for r in live.compact().collect()} == want
    live.write(_row(spark, "1", "earlier arrival", 1), "feed", 1)  # a stream's own order still decides
    live.write(_row(spark, "3", "more", 1), "import", 0)
    want |= {"1": "earlier arrival", "3": "more"}
    assert {r["url"]: r["message"] for r in live.compact().collect()} == want


def test_importing_twice_under_one_name_keeps_both(spark, sf001, scratch):
    analyses = imports.Analyses.load(*(spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("reports", "vectors", "lexicon")))
    live = LiveStore(spark, f"{scratch}/store")
    for i, url in enumerate(("a", "b")):
        Path(scratch, f"landing{i}").mkdir()
        Path(scratch, f"landing{i}", "x.csv").write_text(f"datum;url;type;auteur;bericht tekst\n2017-01-01 10:00;{url};post;ik;hallo daar\n")
        imports.import_landing(f"{scratch}/landing{i}", live, analyses, SECRET, "daily")
        live.compact()
    assert {r["url"] for r in live.messages().collect()} == {"a", "b"}


def test_nothing_new_writes_no_snapshot(spark, scratch):
    live = LiveStore(spark, f"{scratch}/store")
    live.write(_row(spark, "1", "a", 1), "one")
    live.delete(spark.createDataFrame([("2",)], "url string"))
    live.compact()
    live.compact()
    assert len(list(Path(scratch, "store", "snapshots").iterdir())) == 1


def test_deleted_messages_stay_away(spark, scratch):
    rows = spark.createDataFrame([("1", "a"), ("2", "b"), ("http://x/1", "c"), (None, "d")], "url string, message string")
    for name in ("author", "type", "source", "source_import", "lang"):
        rows = rows.withColumn(name, F.lit(None).cast("string"))
    rows = store.incoming_rows(rows.withColumn("date", F.lit(None).cast("timestamp")), store.arrival_order(1))
    live = LiveStore(spark, f"{scratch}/store")
    live.delete(spark.createDataFrame([(2,), (2,), (9,), (None,)], "url long"))  # before its message
    live.write(rows, "one", 0)
    live.compact()
    live.delete(spark.createDataFrame([("1",)], "url string"))
    assert {r["message"] for r in live.messages().collect()} == {"c", "d"}
    live.write(rows, "one", 1)
    assert {r["message"] for r in live.compact().collect()} == {"c", "d"}
