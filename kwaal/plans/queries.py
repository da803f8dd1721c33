"""Ready-made jobs over a folder of tables, one function of (spark, tables_dir) each.

Tables: archive_lines, export_rows, status_feed, wiki_pages, stored_messages,
scored_batches, store_export_lines, vectors, lexicon, reports,
report_updates. Each job reads whole tables and returns a DataFrame; jobs
that maintain the store also write their snapshot, quarantine and latest
feed under the session's checkpoint folder and return the written store.

The example jobs pseudonymise with ``EXAMPLE_SECRET``; production runs pass
their own secret to the library functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.operators import ingest, reports as rep_ops, scoring, store, topics
from kwaal.operators import text as text_ops
from kwaal.plans import imports
from kwaal.plans.prepare import analysis_results, prepare_messages, topic_results
from kwaal.plans.tables import table
from kwaal.schemas import FLAT_MESSAGE_COLUMNS, STORE_COLUMNS
from kwaal.session import work_dir
from kwaal.sources import archive as arc
from kwaal.sources.status_feed import filter_bbox, parse_status_feed

EXAMPLE_SECRET = "fixture-key"
TOPIC_REPORT = "koortsgolf"


# --- shared inputs ----------------------------------------------------------


def _sources(spark: SparkSession, d: str):
    export_msgs = ingest.normalize_csv_export(table(spark, d, "export_rows"))
    archive_msgs, _ = ingest.archive_messages(table(spark, d, "archive_lines"))
    feed_msgs = ingest.feed_messages(table(spark, d, "status_feed"))
    return export_msgs, archive_msgs, feed_msgs


def union_sources(spark: SparkSession, d: str) -> DataFrame:
    """All three sources in one message schema, duplicates kept."""
    return ingest.union_sources(*_sources(spark, d)).select(*FLAT_MESSAGE_COLUMNS)


def _gated(spark: SparkSession, d: str) -> DataFrame:
    return ingest.filter_language(ingest.union_sources(*_sources(spark, d)), "nl")


def _masked(spark: SparkSession, d: str) -> DataFrame:
    return _gated(spark, d).transform(text_ops.pseudonymize_authors, EXAMPLE_SECRET).transform(
        text_ops.pseudonymize_mentions, EXAMPLE_SECRET
    )


_M_COLS = ["url", "source_import", "author", "message"]


def _report_id_of(spark: SparkSession, d: str, name: str) -> str | None:
    rows = (
        rep_ops.active_reports(table(spark, d, "reports").filter(F.col("name") == name))
        .select("report_id")
        .collect()
    )
    if not rows:
        rows = (
            table(spark, d, "reports")
            .filter(F.col("name") == name)
            .select(rep_ops.report_id(F.col("_id"), F.col("name")).alias("report_id"))
            .collect()
        )
    return rows[0]["report_id"] if rows else None


def _stored_flat(spark: SparkSession, d: str) -> DataFrame:
    return store.flatten_messages(table(spark, d, "stored_messages"))


# --- sources and parsing ----------------------------------------------------


def parse_tweet_archive(spark: SparkSession, d: str) -> DataFrame:
    """Every archive line with typed tweet fields and a validity flag."""
    return arc.parse_tweet_archive(table(spark, d, "archive_lines"))


def split_incomplete_archive(spark: SparkSession, d: str) -> DataFrame:
    """Every archive line: accepted, or the first reason it is rejected; rejects are quarantined."""
    lines = table(spark, d, "archive_lines")
    _, rejected = arc.accepted_tweets(lines)
    rejected.write.parquet(work_dir(spark, "quarantine", "archive"))
    return arc.split_incomplete_archive(lines)


def sample_every_nth(spark: SparkSession, d: str) -> DataFrame:
    """Every tenth line of each archive file, counted before parsing."""
    return arc.sample_every_nth(table(spark, d, "archive_lines"), 10)


def parse_status_feed_job(spark: SparkSession, d: str) -> DataFrame:
    """Feed payloads parsed into statuses, notices and broken payloads."""
    return parse_status_feed(table(spark, d, "status_feed"))


def filter_bbox_job(spark: SparkSession, d: str) -> DataFrame:
    """Feed statuses located in the Netherlands box."""
    return filter_bbox(parse_status_feed(table(spark, d, "status_feed"))).select(
        "feed_file", "landed_at", "id"
    )


def normalize_csv_export(spark: SparkSession, d: str) -> DataFrame:
    """CSV export rows as messages."""
    return ingest.normalize_csv_export(table(spark, d, "export_rows")).drop("_order")


def normalize_archive(spark: SparkSession, d: str) -> DataFrame:
    """Accepted archive tweets as messages."""
    msgs, _ = ingest.archive_messages(table(spark, d, "archive_lines"))
    return msgs.drop("_order")


def normalize_status(spark: SparkSession, d: str) -> DataFrame:
    """Feed statuses as messages."""
    return ingest.feed_messages(table(spark, d, "status_feed")).drop("_order")


def drop_empty_text(spark: SparkSession, d: str) -> DataFrame:
    """Export rows that carry text."""
    return ingest.drop_empty_text(table(spark, d, "export_rows")).select(
        "source_file", "row_no", "bericht_tekst"
    )


def normalize_locale(spark: SparkSession, d: str) -> DataFrame:
    """Raw language codes of the archive and the feed with their locale and row count."""
    tweets, _ = arc.accepted_tweets(table(spark, d, "archive_lines"))
    feed = parse_status_feed(table(spark, d, "status_feed")).filter(F.col("kind") == "status")
    codes = tweets.select(F.col("lang").alias("code")).unionByName(feed.select(F.col("lang").alias("code")))
    return ingest.normalize_locale(codes)


def filter_language(spark: SparkSession, d: str) -> DataFrame:
    """Messages of the three sources whose locale contains 'nl'."""
    return _gated(spark, d).select(*FLAT_MESSAGE_COLUMNS)


# --- pseudonymisation and text ----------------------------------------------


def pseudonymize_authors(spark: SparkSession, d: str) -> DataFrame:
    """Distinct author names with their BLAKE2b pseudonym."""
    return text_ops.author_digests(union_sources(spark, d), EXAMPLE_SECRET, "blake2b")


def pseudonymize_authors_sha256(spark: SparkSession, d: str) -> DataFrame:
    """Distinct author names with their SHA-256 pseudonym."""
    return text_ops.author_digests(union_sources(spark, d), EXAMPLE_SECRET, "sha256")


def pseudonymize_mentions(spark: SparkSession, d: str) -> DataFrame:
    """Gated messages with every mention replaced by its pseudonym."""
    return _gated(spark, d).transform(text_ops.pseudonymize_mentions, EXAMPLE_SECRET).select(
        "url", "source_import", "message"
    )


def fill_null_text(spark: SparkSession, d: str) -> DataFrame:
    """Masked messages with a missing text read as ''."""
    return text_ops.fill_null_text(_masked(spark, d)).select(*_M_COLS)


def drop_retweets_literal(spark: SparkSession, d: str) -> DataFrame:
    """Masked messages without the letters rt anywhere."""
    return _masked(spark, d).transform(text_ops.fill_null_text).transform(
        text_ops.drop_retweets, "literal"
    ).select(*_M_COLS)


def drop_retweets_documented(spark: SparkSession, d: str) -> DataFrame:
    """Masked messages that do not start with the word RT."""
    return _masked(spark, d).transform(text_ops.fill_null_text).transform(
        text_ops.drop_retweets, "documented"
    ).select(*_M_COLS)


def drop_links_literal(spark: SparkSession, d: str) -> DataFrame:
    """Masked messages without http (case-sensitive)."""
    return _masked(spark, d).transform(text_ops.fill_null_text).transform(
        text_ops.drop_links, "literal"
    ).select(*_M_COLS)


def clean_literal(spark: SparkSession, d: str) -> DataFrame:
    """The cleaner as coded over the masked messages."""
    return text_ops.clean(_masked(spark, d), "literal").select(*_M_COLS)


def clean_documented(spark: SparkSession, d: str) -> DataFrame:
    """The cleaner as documented over the masked messages."""
    return text_ops.clean(_masked(spark, d), "documented").select(*_M_COLS)


def strip_links_mentions(spark: SparkSession, d: str) -> DataFrame:
    """Lower-cased cleaned texts with their link- and mention-free working copy."""
    cleaned = text_ops.clean(_masked(spark, d), "literal")
    return cleaned.transform(text_ops.lowercase).transform(text_ops.strip_links_mentions).select(
        "url", "message", "stripped"
    )


def tokenize_literal(spark: SparkSession, d: str) -> DataFrame:
    """Tokens of the cleaned texts, as the preprocessor codes them."""
    cleaned = text_ops.clean(_masked(spark, d), "literal")
    return text_ops.tokenize(cleaned, "literal").select("url", "message", "message_words")


def tokenize_documented(spark: SparkSession, d: str) -> DataFrame:
    """Tokens of the cleaned texts, keeping inner apostrophes."""
    cleaned = text_ops.clean(_masked(spark, d), "literal")
    return text_ops.tokenize(cleaned, "documented").select("url", "message", "message_words")


def prepare_messages_job(spark: SparkSession, d: str) -> DataFrame:
    """The whole stateless import chain over the three sources."""
    src = ingest.union_sources(*_sources(spark, d))
    return prepare_messages(src, EXAMPLE_SECRET).select(
        "url", "date", "type", "source_import", "lang", "author", "message", "message_words"
    )


def require_metadata(spark: SparkSession, d: str) -> DataFrame:
    """Store-export lines whose document carries a metadata object."""
    lines = table(spark, d, "store_export_lines")
    obj = arc.is_json_object(F.col("line"))
    meta = arc.is_json_object(F.get_json_object("line", "$.metadata"))
    return lines.filter(obj & F.coalesce(meta, F.lit(False))).select("source_file", "line_no")


# --- reports and scoring ----------------------------------------------------


def active_reports(spark: SparkSession, d: str) -> DataFrame:
    """Enabled reports with their effective type and id."""
    return rep_ops.active_reports(table(spark, d, "reports"))


def seed_vocabulary_check(spark: SparkSession, d: str) -> DataFrame:
    """Active word-vector reports with the seeds that have no vector."""
    return rep_ops.seed_vocabulary_check(table(spark, d, "reports"), table(spark, d, "vectors"))


def seed_mean_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Mean seed vector of each usable report."""
    return scoring.seed_mean_vectors(table(spark, d, "reports"), table(spark, d, "vectors"))


def _stored_words(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "stored_messages").select(
        "_id",
        F.col("metadata.message_words").alias("message_words"),
        F.col("metadata.type").alias("type"),
        F.col("metadata.lang").alias("lang"),
    )


def vocabulary_filter(spark: SparkSession, d: str) -> DataFrame:
    """Each stored message's tokens that have a vector."""
    return scoring.vocabulary_filter(_stored_words(spark, d), table(spark, d, "vectors"), ["_id"])


def message_mean_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Mean vector of each stored message's known tokens."""
    vectors = table(spark, d, "vectors")
    snap = scoring.load_topic_snapshot(table(spark, d, "reports"), vectors)
    return scoring.message_mean_vectors(_stored_words(spark, d), vectors, ["_id"], snap)


def topic_similarity(spark: SparkSession, d: str) -> DataFrame:
    """Cosine between stored messages with known words and usable reports."""
    vectors = table(spark, d, "vectors")
    snap = scoring.load_topic_snapshot(table(spark, d, "reports"), vectors)
    out = scoring.score_messages(_stored_words(spark, d), snap, vectors, ["_id"], with_cosine=True)
    return out.filter(F.col("n") > 0).select("_id", "report_id", "cosine")


def score_messages(spark: SparkSession, d: str) -> DataFrame:
    """Topic score of every stored message for every usable report."""
    vectors = table(spark, d, "vectors")
    snap = scoring.load_topic_snapshot(table(spark, d, "reports"), vectors)
    return scoring.score_messages(_stored_words(spark, d), snap, vectors, ["_id"]).select(
        "_id", "report_id", "score", "scored_words"
    )


def _analyses(spark: SparkSession, d: str) -> imports.Analyses:
    return imports.Analyses.load(
        table(spark, d, "reports"), table(spark, d, "vectors"), table(spark, d, "lexicon")
    )


def run_analyses(spark: SparkSession, d: str) -> DataFrame:
    """Stored messages with the results of every analysis merged into their results."""
    a = _analyses(spark, d)
    stored = table(spark, d, "stored_messages")
    words = _stored_words(spark, d)
    new = analysis_results(words, ["_id"], a.topics, a.vectors, a.sentiment_ids, a.lexicon)
    rows = stored.select("_id", F.coalesce("reports", F.array().cast("array<struct<id:string,score:double,scored_words:array<string>,polarity:double,subjectivity:double>>")).alias("reports")).unionByName(new)
    return rows.groupBy("_id").agg(
        store.sort_results(F.array_distinct(F.flatten(F.collect_set("reports")))).alias("reports")
    )


def rescore_store(spark: SparkSession, d: str) -> DataFrame:
    """Every stored message rescored with the current reports and vectors; old results stay."""
    return _rescored(spark, d, table(spark, d, "vectors"))


def _rescored(spark: SparkSession, d: str, vectors: DataFrame) -> DataFrame:
    snap = scoring.load_topic_snapshot(table(spark, d, "reports"), vectors)
    stored = table(spark, d, "stored_messages")
    words = _stored_flat(spark, d).select("_id", "url", "message_words", "type")
    new = topic_results(words, snap, vectors, ["_id", "url"])
    merged = store.merge_store(store.stored_rows(stored).unionByName(imports.result_merge_rows(new)))
    out = work_dir(spark, "rescore")
    store.write_store(merged, out)
    return store.flatten_messages(store.read_store(spark, out)).select("url", "_id", "reports")


def author_topic_groups(spark: SparkSession, d: str) -> DataFrame:
    """Authors by the topic that their stored messages lie closest to."""
    return topics.author_topic_groups(_stored_flat(spark, d), table(spark, d, "reports"), table(spark, d, "vectors"))


def suggest_seed_words(spark: SparkSession, d: str) -> DataFrame:
    """For each topic report the twenty words closest to its seeds, to widen the topic."""
    return topics.suggest_seed_words(table(spark, d, "reports"), table(spark, d, "vectors"), _stored_flat(spark, d), 20)


# --- store ------------------------------------------------------------------


def first_write_wins(spark: SparkSession, d: str) -> DataFrame:
    """One body per url of the incoming batches, from its first arrival."""
    b = table(spark, d, "scored_batches")
    flat = store.flatten_messages(b.withColumn("_id", F.lit(None).cast("string")))
    return store.first_write_wins(flat)


def merge_reports(spark: SparkSession, d: str) -> DataFrame:
    """Distinct union of every incoming result per url."""
    b = table(spark, d, "scored_batches")
    return store.merge_reports(b.select(F.col("metadata.url").alias("url"), "reports"))


def upsert_messages(spark: SparkSession, d: str) -> DataFrame:
    """The store after merging all incoming scored batches."""
    merged = store.upsert_messages(
        table(spark, d, "stored_messages"), store.batches_as_incoming(table(spark, d, "scored_batches"))
    )
    return _write_and_read(spark, merged, "upsert")


def latest_message(spark: SparkSession, d: str) -> DataFrame:
    """The last arrival of each incoming write batch."""
    b = table(spark, d, "scored_batches").select(
        "batch_id", "arrival", F.col("metadata.url").alias("url"), "message"
    )
    return store.latest_message(b)


def upsert_reports(spark: SparkSession, d: str) -> DataFrame:
    """Report definitions after applying the incoming updates by name."""
    out = rep_ops.upsert_reports(table(spark, d, "reports"), table(spark, d, "report_updates"))
    path = work_dir(spark, "reports")
    out.write.parquet(path)
    return spark.read.parquet(path)


def initialize_report_store(spark: SparkSession, d: str) -> DataFrame:
    """Report table with the default word-vector report upserted and ids filled in."""
    out = rep_ops.initialize_report_store(table(spark, d, "reports"))
    path = work_dir(spark, "reports")
    out.write.parquet(path)
    return spark.read.parquet(path)


def messages_by_url(spark: SparkSession, d: str) -> DataFrame:
    """Stored messages whose url arrives in the incoming batches."""
    urls = table(spark, d, "scored_batches").select(F.col("metadata.url").alias("url"))
    return store.messages_by_url(_stored_flat(spark, d), urls).select("_id", "url", "message")


def messages_by_score(spark: SparkSession, d: str) -> DataFrame:
    """Stored messages with a topic result in [0.3, 0.6)."""
    rid = _report_id_of(spark, d, TOPIC_REPORT)
    return store.messages_by_score(_stored_flat(spark, d), rid, 0.3, 0.6)


def top_k_by_score(spark: SparkSession, d: str) -> DataFrame:
    """The twenty stored messages scoring highest for the topic report."""
    rid = _report_id_of(spark, d, TOPIC_REPORT)
    return store.top_k_by_score(_stored_flat(spark, d), rid, 20)


def messages_by_date(spark: SparkSession, d: str) -> DataFrame:
    """Stored messages posted in the second half of January 2017."""
    return store.messages_by_date(_stored_flat(spark, d), "2017-01-15 00:00:00Z", "2017-02-01 00:00:00Z")


def report_results_long(spark: SparkSession, d: str) -> DataFrame:
    """Stored results, one row per message and result."""
    return store.report_results_long(_stored_flat(spark, d))


def daily_topic_share(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC day: stored messages and those scoring at least 0.5 for the topic."""
    rid = _report_id_of(spark, d, TOPIC_REPORT)
    return store.daily_topic_share(_stored_flat(spark, d), rid, 0.5)


def daily_topic_words(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC day, the ten words found in most stored messages scoring >= 0.5 for the topic."""
    rid = _report_id_of(spark, d, TOPIC_REPORT)
    return store.daily_topic_words(_stored_flat(spark, d), rid, 0.5, 10)


def author_activity(spark: SparkSession, d: str) -> DataFrame:
    """Per pseudonymised author: stored messages, those scoring >= 0.5 for the topic, share."""
    rid = _report_id_of(spark, d, TOPIC_REPORT)
    return store.author_activity(_stored_flat(spark, d), rid, 0.5)


# --- analyses over the archive ----------------------------------------------


def _archive_topic_scores(spark: SparkSession, d: str, sample_n: int | None = None) -> DataFrame:
    lines = table(spark, d, "archive_lines")
    if sample_n:
        lines = arc.sample_every_nth(lines, sample_n)
    msgs, _ = ingest.archive_messages(lines)
    prepared = prepare_messages(msgs, EXAMPLE_SECRET).select(
        "source_file", "line_no", "url", "type", "message", "message_words"
    )
    reports = table(spark, d, "reports").filter(F.col("name") == TOPIC_REPORT)
    vectors = table(spark, d, "vectors")
    snap = scoring.load_topic_snapshot(reports, vectors)
    scored = scoring.score_messages(prepared, snap, vectors, ["source_file", "line_no", "url", "message"])
    return scored.select("source_file", "line_no", "url", "message", "score")


def top_topic_posts(spark: SparkSession, d: str) -> DataFrame:
    """The twenty Dutch archive posts closest to the topic report."""
    scored = _archive_topic_scores(spark, d)
    per_url = scored.groupBy("url").agg(
        F.max("score").alias("score"),
        F.min_by("message", F.struct((-F.col("score")).alias("s"), "source_file", "line_no")).alias("message"),
    )
    top = per_url.orderBy(F.col("score").desc(), F.col("url").asc()).limit(20)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("score").desc(), F.col("url").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "url", "score", "message")


def sampled_topic_share(spark: SparkSession, d: str) -> DataFrame:
    """Share of cleaned Dutch archive tweets scoring >= 0.5, from a one-in-ten line sample."""
    scored = _archive_topic_scores(spark, d, sample_n=10)
    return scored.agg(
        F.count(F.lit(1)).alias("sampled_messages"),
        (F.count_if(F.col("score") >= 0.5) / F.count(F.lit(1))).alias("share"),
    )


def cross_source_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Urls that arrive more than once before the merge: how often, from where, how many texts."""
    u = union_sources(spark, d)
    return (
        u.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set("source_import")).alias("sources"),
            F.count_distinct("message").alias("texts"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(F.col("rows") >= 2)
    )


def import_quarantine_summary(spark: SparkSession, d: str) -> DataFrame:
    """Input rows set aside by every import, counted by source and reason."""
    _, qa = imports.archive_source(table(spark, d, "archive_lines"))
    _, qe = imports.export_source(table(spark, d, "export_rows"))
    _, qf = imports.feed_source(table(spark, d, "status_feed"), box=None, raw_lang=None)
    from kwaal.sources.extended_json import reject_reason as ej_reason

    lines = table(spark, d, "store_export_lines")
    qs = lines.select(
        F.lit("store_export").alias("source"), ej_reason(F.col("line")).alias("reason")
    ).filter(F.col("reason").isNotNull())
    allq = qa.select("source", "reason").unionByName(qe.select("source", "reason")).unionByName(
        qf.select("source", "reason")
    ).unionByName(qs)
    return allq.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


# --- import jobs into the store ---------------------------------------------


def _write_and_read(spark: SparkSession, flat: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, "store", name)
    store.write_store(flat, path)
    return store.flatten_messages(store.read_store(spark, path)).select(*STORE_COLUMNS)


def _finish_import(spark: SparkSession, res: imports.ImportResult, name: str) -> DataFrame:
    base = work_dir(spark, "import", name)
    store.write_store(res.store, f"{base}/store")
    res.quarantine.write.parquet(f"{base}/quarantine")
    imports.latest_per_write_batch(res.prepared).write.parquet(f"{base}/latest")
    res.prepared.unpersist()
    return store.flatten_messages(store.read_store(spark, f"{base}/store")).select(*STORE_COLUMNS)


def csv_export_to_store(spark: SparkSession, d: str) -> DataFrame:
    """Import the CSV export into the store."""
    res = imports.run_import(
        [imports.export_source(table(spark, d, "export_rows"))],
        table(spark, d, "stored_messages"),
        _analyses(spark, d),
        EXAMPLE_SECRET,
    )
    return _finish_import(spark, res, "csv_export")


def archive_to_store(spark: SparkSession, d: str) -> DataFrame:
    """Import the whole tweet archive into the store."""
    res = imports.run_import(
        [imports.archive_source(table(spark, d, "archive_lines"))],
        table(spark, d, "stored_messages"),
        _analyses(spark, d),
        EXAMPLE_SECRET,
    )
    return _finish_import(spark, res, "archive")


def archive_large_analysis(spark: SparkSession, d: str) -> DataFrame:
    """Import every tenth line of each archive file into the store."""
    res = imports.run_import(
        [imports.archive_source(table(spark, d, "archive_lines"), sample_n=10)],
        table(spark, d, "stored_messages"),
        _analyses(spark, d),
        EXAMPLE_SECRET,
    )
    return _finish_import(spark, res, "archive_sampled")


def feed_to_store(spark: SparkSession, d: str) -> DataFrame:
    """Import the landed feed into the store as one batch (box and raw language filtered)."""
    res = imports.run_import(
        [imports.feed_source(table(spark, d, "status_feed"))],
        table(spark, d, "stored_messages"),
        _analyses(spark, d),
        EXAMPLE_SECRET,
    )
    return _finish_import(spark, res, "feed")


def all_sources_to_store(spark: SparkSession, d: str) -> DataFrame:
    """Import the CSV export, the archive and the landed feed together into the store."""
    res = imports.run_import(
        [
            imports.export_source(table(spark, d, "export_rows")),
            imports.archive_source(table(spark, d, "archive_lines")),
            imports.feed_source(table(spark, d, "status_feed")),
        ],
        table(spark, d, "stored_messages"),
        _analyses(spark, d),
        EXAMPLE_SECRET,
    )
    return _finish_import(spark, res, "all_sources")


# --- extended JSON import and export ----------------------------------------


def read_extended_json(spark: SparkSession, d: str) -> DataFrame:
    """Legacy extended-JSON lines parsed into the message schema; rejects quarantined."""
    from kwaal.sources import extended_json as ej

    ok, rejected = ej.read_extended_json(table(spark, d, "store_export_lines"))
    rejected.write.parquet(work_dir(spark, "quarantine", "store_export"))
    return ok


def store_bulk_import(spark: SparkSession, d: str) -> DataFrame:
    """The store after merging a legacy extended-JSON export into it by url."""
    from kwaal.sources import extended_json as ej

    ok, rejected = ej.read_extended_json(table(spark, d, "store_export_lines"))
    base = work_dir(spark, "import", "bulk")
    rejected.write.parquet(f"{base}/quarantine")
    incoming = store.incoming_rows(
        ok.withColumn("_order", ingest.arrival_order(1, None, F.col("source_file"), F.col("line_no")))
    )
    merged = store.merge_store(store.stored_rows(table(spark, d, "stored_messages")).unionByName(incoming))
    store.write_store(merged, f"{base}/store")
    return store.flatten_messages(store.read_store(spark, f"{base}/store")).select(*STORE_COLUMNS)


def store_bulk_export(spark: SparkSession, d: str) -> DataFrame:
    """The whole store as extended-JSON lines, written as one folder of text files."""
    from kwaal.sources import extended_json as ej

    flat = _stored_flat(spark, d)
    path = work_dir(spark, "export", "store")
    ej.write_extended_json(flat, path)
    return ej.to_extended_json(flat)


# --- corpus and word vectors ------------------------------------------------


def model_dir(spark: SparkSession, d: str) -> str:
    """Fixed model folder for a data folder, so a second run reuses the trained vectors."""
    import hashlib

    from kwaal.session import checkpoint_base

    tag = hashlib.sha256(d.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_base(spark).rstrip('/')}/kwaal/models/{tag}"


# --- file round trips ---------------------------------------------------------


def csv_export_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Export rows written as semicolon CSV files and read back by the export schema."""
    from kwaal.sources.export_csv import read_csv_export, write_csv_export

    root = work_dir(spark, "files", "csv")
    write_csv_export(table(spark, d, "export_rows"), root)
    return read_csv_export(spark, root)


def archive_file_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Archive lines written as gzip JSON-lines files and read back as numbered raw lines."""
    root = work_dir(spark, "files", "archive")
    arc.write_tweet_archive(table(spark, d, "archive_lines"), root)
    return arc.read_tweet_archive(spark, root)


def wiki_dump_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Wiki pages written as a bz2 MediaWiki XML dump and read back as pages."""
    from kwaal.sources.wiki import read_wiki_dump, write_wiki_dump

    root = work_dir(spark, "files", "wiki")
    write_wiki_dump(table(spark, d, "wiki_pages"), root)
    return read_wiki_dump(spark, root).select(
        "id", "ns", "title", F.col("revision.text._VALUE").alias("text")
    )


def vectors_text_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Word vectors saved in word2vec text format and loaded back."""
    from kwaal.sources.vectors_text import read_vectors_text, write_vectors_text

    root = work_dir(spark, "files", "vectors")
    write_vectors_text(table(spark, d, "vectors"), root)
    return read_vectors_text(spark, root)


# --- user steps ---------------------------------------------------------------


def apply_stage_job(spark: SparkSession, d: str) -> DataFrame:
    """A user step run over every stored message (flat form); None drops the message."""
    from kwaal.plans.prepare import apply_stage

    def keep_worded_messages(msg: dict) -> dict | None:
        """Example user step: drop messages without tokens, mark the rest as reviewed."""
        words = msg.get("message_words")
        if words is None or len(words) == 0:
            return None
        out = dict(msg)
        out["source"] = "reviewed"
        return out

    flat = _stored_flat(spark, d).select(
        "url", "_id", "message", "author", "date", "type", "source", "source_import", "lang", "message_words"
    )
    return apply_stage(flat, keep_worded_messages)


# --- DuckDB statements of some results, over the tables as views ------------

# Every tenth line of each archive file.
SAMPLE_EVERY_NTH_SQL = """
SELECT source_file, line_no, line FROM archive_lines WHERE line_no % 10 = 0
"""

# Export rows that carry text.
DROP_EMPTY_TEXT_SQL = """
SELECT source_file, row_no, bericht_tekst FROM export_rows
WHERE bericht_tekst IS NOT NULL AND length(bericht_tekst) > 0
"""

# Stored messages dated in the second half of January 2017 (UTC).
MESSAGES_BY_DATE_SQL = """
SELECT _id, metadata.url AS url, metadata.date AS date FROM stored_messages
WHERE metadata.date >= TIMESTAMPTZ '2017-01-15 00:00:00+00'
  AND metadata.date < TIMESTAMPTZ '2017-02-01 00:00:00+00'
"""

# Last arrival of each incoming write batch.
LATEST_MESSAGE_SQL = """
SELECT batch_id, max(arrival) AS arrival, arg_max(metadata.url, arrival) AS url,
       arg_max(message, arrival) AS message
FROM scored_batches GROUP BY batch_id
"""

# Stored messages whose url arrives in the incoming batches.
MESSAGES_BY_URL_SQL = """
SELECT _id, metadata.url AS url, message FROM stored_messages
WHERE metadata.url IN (SELECT metadata.url FROM scored_batches)
"""

# Stored results flattened, one row per message and result.
REPORT_RESULTS_LONG_SQL = """
SELECT _id, metadata.url AS url, metadata.date AS date, r.id AS report_id, r.score AS score,
       CAST(len(r.scored_words) AS INTEGER) AS n_scored_words, r.polarity AS polarity,
       r.subjectivity AS subjectivity
FROM (SELECT _id, metadata, unnest(reports) AS r FROM stored_messages)
"""

# Per UTC day: stored messages and those scoring >= 0.5 for the topic report.
DAILY_TOPIC_SHARE_SQL = """
WITH rid AS (SELECT coalesce(_id, substr(sha256(name), 1, 24)) AS id FROM reports WHERE name = 'koortsgolf'),
m AS (
  SELECT CAST(timezone('UTC', metadata.date) AS DATE) AS day,
         coalesce(len(list_filter(reports, lambda r: r.id = rid.id AND r.score >= 0.5)) > 0, false) AS hit
  FROM stored_messages, rid WHERE metadata.date IS NOT NULL
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM m GROUP BY day
"""

# The twenty stored messages scoring highest for the topic report.
TOP_K_BY_SCORE_SQL = """
WITH rid AS (SELECT coalesce(_id, substr(sha256(name), 1, 24)) AS id FROM reports WHERE name = 'koortsgolf'),
b AS (
  SELECT metadata.url AS url,
         list_max(list_transform(list_filter(reports, lambda r: r.id = rid.id AND r.score IS NOT NULL), lambda r: r.score)) AS score
  FROM stored_messages, rid
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, url ASC) AS INTEGER) AS rank, url, score
FROM b WHERE score IS NOT NULL ORDER BY score DESC, url ASC LIMIT 20
"""

# One body per incoming url from its first arrival.
FIRST_WRITE_WINS_SQL = """
SELECT metadata.url AS url, min(arrival) AS first_arrival, count(*) AS arrivals,
       arg_min(message, arrival) AS message, arg_min(author, arrival) AS author,
       arg_min(metadata.date, arrival) AS date, arg_min(metadata.type, arrival) AS type,
       arg_min(metadata.source_import, arrival) AS source_import,
       arg_min(metadata.message_words, arrival) AS message_words
FROM scored_batches GROUP BY metadata.url
"""

# Enabled reports with their effective type and id.
ACTIVE_REPORTS_SQL = """
SELECT name, coalesce(_id, substr(sha256(name), 1, 24)) AS report_id,
       coalesce(type, 'wordvec') AS type, mode, parameters
FROM reports WHERE enabled
"""

# Active word-vector reports with their seeds that have no vector, in order, once each.
SEED_VOCABULARY_CHECK_SQL = """
WITH r AS (
  SELECT name, parameters FROM reports WHERE enabled AND coalesce(type, 'wordvec') = 'wordvec'
),
s AS (
  SELECT name, unnest(parameters) AS seed, generate_subscripts(parameters, 1) AS pos FROM r
),
u AS (
  SELECT name, seed, min(pos) AS pos FROM s
  WHERE seed NOT IN (SELECT word FROM vectors) GROUP BY name, seed
),
l AS (SELECT name, list(seed ORDER BY pos) AS unknown_seeds FROM u GROUP BY name)
SELECT r.name, coalesce(l.unknown_seeds, []) AS unknown_seeds,
       CASE WHEN len(coalesce(r.parameters, [])) = 0 THEN 'no_seeds'
            WHEN l.unknown_seeds IS NOT NULL THEN 'unknown_seeds' ELSE 'ok' END AS status
FROM r LEFT JOIN l ON l.name = r.name
"""

# Stored messages with a topic result in [0.3, 0.6): best score and count.
MESSAGES_BY_SCORE_SQL = """
WITH rid AS (SELECT coalesce(_id, substr(sha256(name), 1, 24)) AS id FROM reports WHERE name = 'koortsgolf'),
m AS (
  SELECT _id, metadata.url AS url,
         list_filter(reports, lambda r: r.id = rid.id AND r.score >= 0.3 AND r.score < 0.6) AS hits
  FROM stored_messages, rid
)
SELECT _id, url, list_max(list_transform(hits, lambda r: r.score)) AS best, CAST(len(hits) AS INTEGER) AS matches
FROM m WHERE len(hits) > 0
"""

# Per pseudonymised author: stored messages, those scoring >= 0.5 for the topic, share.
AUTHOR_ACTIVITY_SQL = """
WITH rid AS (SELECT coalesce(_id, substr(sha256(name), 1, 24)) AS id FROM reports WHERE name = 'koortsgolf'),
m AS (
  SELECT author,
         coalesce(len(list_filter(reports, lambda r: r.id = rid.id AND r.score >= 0.5)) > 0, false) AS hit
  FROM stored_messages, rid
)
SELECT author, count(*) AS messages, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM m GROUP BY author
"""

# Per UTC day, the ten words in most stored messages scoring >= 0.5 for the topic.
DAILY_TOPIC_WORDS_SQL = """
WITH rid AS (SELECT coalesce(_id, substr(sha256(name), 1, 24)) AS id FROM reports WHERE name = 'koortsgolf'),
m AS (
  SELECT CAST(timezone('UTC', metadata.date) AS DATE) AS day,
         list_distinct(flatten(list_transform(
           list_filter(reports, lambda r: r.id = rid.id AND r.score >= 0.5),
           lambda r: coalesce(r.scored_words, CAST([] AS VARCHAR[]))))) AS words
  FROM stored_messages, rid WHERE metadata.date IS NOT NULL
),
g AS (SELECT day, word, count(*) AS messages FROM (SELECT day, unnest(words) AS word FROM m) GROUP BY day, word),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY messages DESC, word ASC) AS INTEGER) AS rank,
             word, messages FROM g)
SELECT day, rank, word, messages FROM r WHERE rank <= 10
"""

ORACLE_SQL = {
    "author_activity": AUTHOR_ACTIVITY_SQL,
    "daily_topic_words": DAILY_TOPIC_WORDS_SQL,
    "first_write_wins": FIRST_WRITE_WINS_SQL,
    "active_reports": ACTIVE_REPORTS_SQL,
    "seed_vocabulary_check": SEED_VOCABULARY_CHECK_SQL,
    "messages_by_score": MESSAGES_BY_SCORE_SQL,
    "sample_every_nth": SAMPLE_EVERY_NTH_SQL,
    "drop_empty_text": DROP_EMPTY_TEXT_SQL,
    "messages_by_date": MESSAGES_BY_DATE_SQL,
    "latest_message": LATEST_MESSAGE_SQL,
    "messages_by_url": MESSAGES_BY_URL_SQL,
    "report_results_long": REPORT_RESULTS_LONG_SQL,
    "daily_topic_share": DAILY_TOPIC_SHARE_SQL,
    "top_k_by_score": TOP_K_BY_SCORE_SQL,
}
