"""Import jobs: raw source rows -> prepared, scored messages -> merged store.

Every job has the same shape::

    normalise -> prepare_messages -> analyses -> merge by url with the store

The merge is one aggregation on url over the stored rows, the bodies of
the prepared rows and their analysis results (see ``operators.store``), so
the store that comes out does not depend on how the input is cut into
batches, and running a job twice on the same input changes nothing.
Rejected input rows are set aside with a reason instead of being dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwaal.functions.locale import locale_of
from kwaal.functions.ranking import global_row_number
from kwaal.operators import ingest
from kwaal.operators.live_store import LiveStore
from kwaal.operators.scoring import TopicSnapshot, attach_model, load_topic_snapshot
from kwaal.operators.sentiment import sentiment_reports
from kwaal.operators.store import incoming_rows, merge_store, stored_rows
from kwaal.operators.text import kept_by_cleaner
from kwaal.plans.prepare import analysis_results, prepare_messages, with_results
from kwaal.schemas import FLAT_MESSAGE_COLUMNS, STORE_COLUMNS
from kwaal.sources.archive import sample_every_nth, tagged_tweets
from kwaal.sources.landing import read_landing, skipped_files
from kwaal.sources.status_feed import NL_BOX, filter_bbox, parse_status_feed

WRITE_BATCH = 100

QUARANTINE_COLUMNS = ["source", "source_file", "position", "raw", "reason"]


@dataclass
class Analyses:
    """Analysis definitions and models of one job, read once at its start."""

    topics: TopicSnapshot
    vectors: DataFrame
    sentiment_ids: list[str]
    lexicon: DataFrame | None

    @classmethod
    def load(cls, reports: DataFrame, vectors: DataFrame, lexicon: DataFrame | None) -> "Analyses":
        topics = attach_model(load_topic_snapshot(reports, vectors), vectors)
        ids = [r["report_id"] for r in sentiment_reports(reports).select("report_id").collect()]
        return cls(topics, vectors, sorted(ids), lexicon)


@dataclass
class ImportResult:
    store: DataFrame  # flat store rows, one per url
    quarantine: DataFrame  # rejected input rows with a reason
    prepared: DataFrame  # prepared rows that reached the analyses


def result_merge_rows(results: DataFrame) -> DataFrame:
    """Analysis results as merge rows that never supply a body."""
    cols = []
    for c in STORE_COLUMNS:
        if c in ("url", "reports"):
            cols.append(F.col(c))
        elif c == "message_words":
            cols.append(F.lit(None).cast("array<string>").alias(c))
        elif c == "date":
            cols.append(F.lit(None).cast("timestamp").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    order = F.lit(None).cast("struct<tier:int,t:bigint,f:string,n:bigint>").alias("_order")
    return results.select(*cols, order)


def _analysed(
    normalised: DataFrame, analyses: Analyses, secret: str, mode: str, lang: str
) -> tuple[DataFrame, DataFrame]:
    """Prepared rows (persisted, numbered by ``_row``) and the results of each: ``_row``, ``url``, ``reports``."""
    prepared = (
        prepare_messages(normalised, secret, lang=lang, mode=mode)
        .withColumn("_row", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return prepared, analysis_results(
        prepared, ["_row", "url"], analyses.topics, analyses.vectors, analyses.sentiment_ids, analyses.lexicon
    )


def analysed_rows(
    normalised: DataFrame, analyses: Analyses, secret: str, mode: str = "literal", lang: str = "nl"
) -> tuple[DataFrame, DataFrame]:
    """Prepare and analyse normalised rows (with ``_order``): (merge rows, prepared rows).

    ``prepared`` is persisted: the bodies and every analysis read it, so the
    text work runs once. The caller unpersists it.
    """
    prepared, results = _analysed(normalised, analyses, secret, mode, lang)
    bodies = incoming_rows(prepared.select(*FLAT_MESSAGE_COLUMNS, "message_words", "_order"))
    return bodies.unionByName(result_merge_rows(results)), prepared


def scored_messages(
    normalised: DataFrame, analyses: Analyses, secret: str, mode: str = "literal", lang: str = "nl"
) -> tuple[DataFrame, DataFrame]:
    """As ``analysed_rows``, with all results of a message in its own merge row.

    Where the models can be looked up in place, each message is prepared and
    analysed in one pass, and nothing is persisted.
    """
    # A CSV or gzip file is read by one task, however large it is. Its messages are
    # spread before the work on their texts, so that no file holds up the rest.
    normalised = normalised.repartition("_order")
    prepared = prepare_messages(normalised, secret, lang=lang, mode=mode)
    rows = with_results(prepared, analyses.topics, analyses.sentiment_ids, analyses.lexicon)
    if rows is None:
        prepared, results = _analysed(normalised, analyses, secret, mode, lang)
        results = results.groupBy("_row").agg(F.flatten(F.collect_list("reports")).alias("reports"))
        rows = prepared.select(*FLAT_MESSAGE_COLUMNS, "message_words", "_order", "_row").join(results, "_row", "left")
    return incoming_rows(rows), prepared


def latest_per_write_batch(prepared: DataFrame, batch_size: int = WRITE_BATCH) -> DataFrame:
    """The last message of every write batch of ``batch_size`` rows in arrival order."""
    ranked = global_row_number(prepared.select("url", "message", "_order"), ["_order"], "_rank")
    last = F.struct(F.col("_rank").alias("arrival"), "url", "message")
    return (
        ranked.withColumn("batch_id", F.floor(F.col("_rank") / batch_size))
        .groupBy("batch_id")
        .agg(F.max_by(last, F.col("_rank")).alias("_l"))
        .select("batch_id", "_l.arrival", "_l.url", "_l.message")
    )


# --- sources ----------------------------------------------------------------


def export_source(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Export rows -> (messages, quarantine). Rows without text or with a bad date are set aside;
    bad-date rows still import (with a null date)."""
    msgs = ingest.normalize_csv_export(rows)
    no_text = rows.filter(F.col("bericht_tekst").isNull() | (F.length("bericht_tekst") == 0)).select(
        F.lit("export").alias("source"),
        "source_file",
        F.col("row_no").alias("position"),
        F.col("bericht_tekst").alias("raw"),
        F.lit("no_text").alias("reason"),
    )
    bad_date = msgs.filter(F.col("date").isNull()).select(
        F.lit("export").alias("source"),
        "source_file",
        F.col("row_no").alias("position"),
        F.lit(None).cast("string").alias("raw"),
        F.lit("bad_date").alias("reason"),
    )
    return msgs, no_text.unionByName(bad_date)


def archive_source(lines: DataFrame, sample_n: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw archive lines -> (messages of accepted lines, quarantine of rejected ones).

    With ``sample_n`` only every n-th line of each file is kept, before any parse.
    """
    if sample_n:
        lines = sample_every_nth(lines, sample_n)
    msgs, rejected = ingest.archive_messages(lines)
    quarantine = rejected.select(
        F.lit("archive").alias("source"),
        "source_file",
        F.col("line_no").alias("position"),
        F.col("line").alias("raw"),
        "reason",
    )
    return msgs, quarantine


def feed_source(
    feed: DataFrame,
    box: tuple[float, float, float, float] | None = NL_BOX,
    raw_lang: str | None = "nl",
) -> tuple[DataFrame, DataFrame]:
    """Landed feed rows -> (messages of statuses, quarantine of payloads that are not statuses).

    With ``box`` only statuses in the box pass; with ``raw_lang`` only statuses
    whose raw language code equals it.
    """
    lines = ["line_no"] if "line_no" in feed.columns else []
    parsed = parse_status_feed(feed, ["payload", *lines])
    statuses = parsed.filter(F.col("kind") == "status").drop("payload")
    if box is not None:
        statuses = filter_bbox(statuses, box)
    if raw_lang is not None:
        statuses = statuses.filter(F.col("lang") == F.lit(raw_lang))
    msgs = ingest.normalize_status(statuses)
    rejected = parsed.filter(F.col("kind") != "status").select(
        F.lit("feed").alias("source"),
        F.col("feed_file").alias("source_file"),
        (F.col("line_no") if lines else F.unix_micros("landed_at")).alias("position"),
        F.col("payload").alias("raw"),
        F.when(F.col("kind") == "invalid", F.lit("invalid")).otherwise(F.lit("notice")).alias("reason"),
    )
    return msgs, rejected


def run_import(
    sources: list[tuple[DataFrame, DataFrame]],
    stored_docs: DataFrame,
    analyses: Analyses,
    secret: str,
    mode: str = "literal",
) -> ImportResult:
    """Merge any number of (messages, quarantine) sources into the store in one run."""
    msgs = ingest.union_sources(*[m for m, _ in sources])
    quarantine = reduce(DataFrame.unionByName, (q.select(*QUARANTINE_COLUMNS) for _, q in sources))
    rows, prepared = analysed_rows(msgs, analyses, secret, mode)
    return ImportResult(merge_store(stored_rows(stored_docs).unionByName(rows)), quarantine, prepared)


def _held_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Landed rows of each kind, persisted, so that messages and rejected rows come from one reading.

    Of archives only rejected lines and messages that will be kept are held.
    """
    rows = dict(raw)
    if "archive" in raw:
        kept = ingest.in_language(locale_of(F.col("lang"))) & kept_by_cleaner(F.col("text"))
        rows["archive"] = tagged_tweets(raw["archive"]).filter(F.col("reason").isNotNull() | kept)
    return {kind: df.persist(StorageLevel.MEMORY_AND_DISK) for kind, df in rows.items()}


def import_landing(
    landing: str | list[str], store: LiveStore, analyses: Analyses, secret: str, name: str
) -> DataFrame:
    """Import CSV exports, tweet archives and feed files into a live store in one run.

    ``landing`` is a folder or a list of files; file names tell the kinds apart.
    Each import is a write of its own, whose folder begins with ``name``. It adds
    what is new and changes no text that the store has, so running it again
    changes nothing. Returns the rejected rows and the skipped files, with reasons,
    which are kept in ``rejected`` below the store's folder.
    """
    read = {"export": export_source, "archive": archive_source, "feed": feed_source}
    held = _held_rows(read_landing(store.spark, landing))
    sources = [read[kind](rows) for kind, rows in held.items()]
    skipped = skipped_files(store.spark, landing).select(
        F.lit("landing").alias("source"),
        "source_file",
        F.lit(None).cast("bigint").alias("position"),
        F.lit(None).cast("string").alias("raw"),
        F.lit("unknown_kind").alias("reason"),
    )
    writer = f"{name}-{uuid4().hex}"
    rejected = reduce(DataFrame.unionByName, (q.select(*QUARANTINE_COLUMNS) for _, q in sources), skipped)
    rejected.write.parquet(f"{store.root}/rejected/{writer}")
    if sources:
        rows, prepared = scored_messages(ingest.union_sources(*[m for m, _ in sources]), analyses, secret)
        store.write(rows, writer)
        prepared.unpersist()
    for rows in held.values():
        rows.unpersist()
    return store.spark.read.schema(rejected.schema).parquet(f"{store.root}/rejected/{writer}")
