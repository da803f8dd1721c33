"""Imports of a landing folder that keeps growing, run after run, into one store.

A run imports the files that no earlier run has finished. It sets rejected rows
aside, merges the messages into the store and, last of all, notes the files. A
run that broke off is made again in full: what it had merged already changes
nothing the second time.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwaal.functions.ranking import running_total
from kwaal.operators import ingest
from kwaal.operators.bucket_store import BucketStore, change_counts
from kwaal.plans.imports import QUARANTINE_COLUMNS, Analyses, archive_source, export_source, feed_source, scored_messages
from kwaal.sources.archive import tagged_tweets
from kwaal.sources.landing import landed_files, read_landing

FILES = "source_file string, kind string, rows long, rejected long, part string, run int"
QUARANTINE = "source string, source_file string, position long, raw string, reason string, part string"
SOURCES = {"export": export_source, "archive": archive_source, "feed": feed_source}
# Kinds in the order in which one run takes their rows.
ORDER = {"export": 1, "archive": 2, "feed": 3}
# Reasons that set a row aside and still import it.
IMPORTED = ("bad_date",)


def _table(store: BucketStore, name: str, schema: str) -> DataFrame:
    """A log table below the store's folder; empty before the first run."""
    path = store.spark._jvm.org.apache.hadoop.fs.Path(f"{store.root}/{name}")
    conf = store.spark.sparkContext._jsc.hadoopConfiguration()
    if not path.getFileSystem(conf).exists(path):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(f"{store.root}/{name}")


def import_new_files(landing: str, store: BucketStore, analyses: Analyses, secret: str) -> int:
    """Import the files of a folder that are new; returns how many there were.

    Names tell CSV exports (``.csv``), archives (``.jsonl.gz``) and feed files
    (``.json``) apart; others are noted with no kind and not read. A file is
    known by its name below the folder, so it must not change once it is there.
    """
    spark = store.spark
    done = _table(store, "imports", FILES)
    new = landed_files(spark, landing).join(done.select("source_file"), "source_file", "left_anti")
    files = new.collect()
    if not files:
        return 0
    paths, part = [f["path"] for f in files if f["kind"]], uuid4().hex
    raw = read_landing(spark, paths, landing) if paths else {}
    if "archive" in raw:
        raw["archive"] = tagged_tweets(raw["archive"])
    # Quarantine, messages and counts all come from one reading of the files.
    raw = {kind: rows.persist(StorageLevel.MEMORY_AND_DISK) for kind, rows in raw.items()}
    sources = {kind: SOURCES[kind](rows) for kind, rows in raw.items()}
    listed = spark.createDataFrame([(f["source_file"], f["kind"]) for f in files], "source_file string, kind string")
    rows = rejected = spark.createDataFrame([], "source_file string, n long")
    if sources:
        aside = reduce(DataFrame.unionByName, (q.select(*QUARANTINE_COLUMNS) for _, q in sources.values()))
        aside.withColumn("part", F.lit(part)).write.mode("append").parquet(f"{store.root}/quarantine")
        messages, prepared = scored_messages(ingest.union_sources(*(m for m, _ in sources.values())), analyses, secret)
        store.write(messages, F.col("_order.f"))
        prepared.unpersist()
        name = {"feed": "feed_file"}
        counts = (r.groupBy(F.col(name.get(k, "source_file")).alias("source_file")).agg(F.count("*").alias("n")) for k, r in raw.items())
        rows = reduce(DataFrame.unionByName, counts)
        aside = _table(store, "quarantine", QUARANTINE).where((F.col("part") == part) & ~F.col("reason").isin(*IMPORTED))
        rejected = aside.groupBy("source_file").agg(F.count("*").alias("n"))
    run = (done.agg(F.max("run")).first()[0] or 0) + 1
    noted = listed.join(rows.withColumnRenamed("n", "rows"), "source_file", "left")
    noted = noted.join(rejected.withColumnRenamed("n", "rejected"), "source_file", "left").na.fill(0, ["rows", "rejected"])
    noted.select("*", F.lit(part).alias("part"), F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{store.root}/imports")
    for held in raw.values():
        held.unpersist()
    return len(files)


def rejected_rows(store: BucketStore) -> DataFrame:
    """Rows that finished runs set aside, with file, position and reason."""
    finished = _table(store, "imports", FILES).select("part").distinct()
    return _table(store, "quarantine", QUARANTINE).join(finished, "part", "left_semi").drop("part")


def import_report(store: BucketStore) -> DataFrame:
    """What each imported file brought, and how many messages the store held after it.

    ``rows`` are its data rows or lines, ``rejected`` those that weren't
    imported, ``inserted`` the urls of its prepared messages that were new to
    the store and ``known`` those that it had.
    """
    files = _table(store, "imports", FILES).where("kind IS NOT NULL")
    counts = change_counts(store.changes()).select(F.col("origin").alias("source_file"), "urls", "inserted")
    place = F.element_at(F.create_map(*(F.lit(x) for pair in ORDER.items() for x in pair)), F.col("kind"))
    told = files.join(counts, "source_file", "left").na.fill(0, ["urls", "inserted"]).withColumn("place", place)
    total = running_total(told, ["run", "place", "source_file"], "inserted", "so_far")
    before = store.count() - (told.agg(F.sum("inserted")).first()[0] or 0)
    return total.select(
        "source_file",
        "rows",
        "rejected",
        "inserted",
        (F.col("urls") - F.col("inserted")).alias("known"),
        (F.col("so_far") + before).cast("long").alias("store_messages"),
    )
