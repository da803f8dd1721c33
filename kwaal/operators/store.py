"""The message store: a keyed merge on url, plus the reads dashboards use.

Merge rule: the body (text, author, metadata, id) is written once, by the
first arrival of a url; analysis results only accumulate, as a set of whole
results. Every row carries its arrival position in ``_order`` (stored rows
first), so the merge is one aggregation per url whatever the batching, and a
replayed batch changes nothing.

The merge is a single hash aggregation on url: ``min_by`` keeps a bounded
buffer and ``collect_set`` drops repeated result arrays on the map side, so
a url that arrives very often costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwaal.functions.hashing import object_id
from kwaal.operators.ingest import TIER_STORED, arrival_order
from kwaal.schemas import MESSAGE, METADATA, RESULTS, STORE_COLUMNS

BODY_COLUMNS = [
    "_id",
    "message",
    "author",
    "date",
    "type",
    "source",
    "source_import",
    "lang",
    "message_words",
]
METADATA_FIELDS = [f.name for f in METADATA.fields]


def flatten_messages(docs: DataFrame) -> DataFrame:
    """Nested message documents -> flat store rows (metadata fields as columns)."""
    extra = [c for c in docs.columns if c not in ("_id", "message", "author", "metadata", "reports")]
    return docs.select(
        F.col("metadata.url").alias("url"),
        "_id",
        "message",
        "author",
        *[F.col(f"metadata.{f}").alias(f) for f in METADATA_FIELDS if f != "url"],
        "reports",
        *extra,
    )


def nest_messages(flat: DataFrame) -> DataFrame:
    """Flat store rows -> nested message documents."""
    return flat.select(
        "_id",
        "message",
        "author",
        F.struct(*[F.col(f) for f in METADATA_FIELDS]).alias("metadata"),
        "reports",
    )


def sort_results(col: Column) -> Column:
    """Results ordered by id, then score (nulls first), then the other fields."""
    return F.sort_array(col)


def stored_rows(stored_docs: DataFrame) -> DataFrame:
    """Stored documents as merge input: flat, arriving before everything else."""
    return flatten_messages(stored_docs).select(*STORE_COLUMNS, arrival_order(TIER_STORED).alias("_order"))


def incoming_rows(flat: DataFrame, order: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Incoming flat rows as merge input, and the columns in ``keep``; a missing ``_id`` derives from the url."""
    df = flat
    if "_id" not in df.columns:
        df = df.withColumn("_id", F.lit(None).cast("string"))
    df = df.withColumn("_id", F.coalesce(F.col("_id"), object_id(F.col("url"))))
    if order is not None:
        df = df.withColumn("_order", order)
    if "reports" not in df.columns:
        df = df.withColumn("reports", F.array().cast(RESULTS))
    if "message_words" not in df.columns:
        df = df.withColumn("message_words", F.lit(None).cast("array<string>"))
    return df.select(*STORE_COLUMNS, "_order", *keep)


def merge_rows(rows: DataFrame) -> DataFrame:
    """Merge rows (flat store columns + ``_order``) into one such row per url.

    The result can be merged again with later or earlier rows, in any order.
    """
    body = F.struct(*[F.col(c) for c in BODY_COLUMNS])
    merged = rows.groupBy("url").agg(
        F.min_by(body, F.col("_order")).alias("_b"),
        F.collect_set(F.coalesce(F.col("reports"), F.array().cast(RESULTS))).alias("_r"),
        F.min("_order").alias("_order"),
    )
    return merged.select(
        "url",
        *[F.col(f"_b.{c}").alias(c) for c in BODY_COLUMNS],
        sort_results(F.array_distinct(F.flatten("_r"))).alias("reports"),
        "_order",
    )


def merge_store(rows: DataFrame) -> DataFrame:
    """Merge rows (flat store columns + ``_order``) into the store: one row per url."""
    return merge_rows(rows).drop("_order")


def upsert_messages(stored_docs: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming flat rows (with ``_order``) into the stored documents.

    Returns the whole store in flat form, one row per url. Merge before any
    date filter: duplicates of a url may carry different dates.
    """
    return merge_store(stored_rows(stored_docs).unionByName(incoming_rows(incoming)))


def batches_as_incoming(batches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Scored write batches (nested documents) as merge input, ordered by arrival, and the columns in ``keep``."""
    flat = flatten_messages(batches.withColumn("_id", F.lit(None).cast("string")))
    return incoming_rows(flat, arrival_order(1, F.col("arrival")), keep)


def first_write_wins(rows: DataFrame) -> DataFrame:
    """One body per url from its earliest arrival, with the arrival count."""
    body = F.struct("arrival", *[F.col(c) for c in BODY_COLUMNS if c != "_id"])
    return (
        rows.groupBy("url")
        .agg(F.min_by(body, F.col("arrival")).alias("_b"), F.count(F.lit(1)).alias("arrivals"))
        .select(
            "url",
            F.col("_b.arrival").alias("first_arrival"),
            "arrivals",
            *[F.col(f"_b.{c}").alias(c) for c in ("message", "author", "date", "type", "source_import", "message_words")],
        )
    )


def merge_reports(rows: DataFrame) -> DataFrame:
    """Distinct union of every result per url, sorted; order of arrival is irrelevant."""
    return rows.groupBy("url").agg(
        sort_results(F.array_distinct(F.flatten(F.collect_set("reports")))).alias("reports")
    )


def latest_message(rows: DataFrame, batch_col: str = "batch_id", order_col: str = "arrival") -> DataFrame:
    """The last arrival of each write batch (by arrival, not by date)."""
    last = F.struct(F.col(order_col).alias("arrival"), "url", "message")
    return (
        rows.groupBy(batch_col)
        .agg(F.max_by(last, F.col(order_col)).alias("_l"))
        .select(batch_col, "_l.arrival", "_l.url", "_l.message")
    )


# --- reads of the stored table ---------------------------------------------


def messages_by_url(flat: DataFrame, urls: DataFrame) -> DataFrame:
    """Stored rows whose url is in ``urls`` (column url); each row at most once."""
    return flat.join(urls.select("url").distinct(), "url", "left_semi")


def _id_scores() -> Column:
    """(id, score) of every result; extracting the two fields lets Parquet skip the rest."""
    return F.arrays_zip(F.col("reports.id").alias("id"), F.col("reports.score").alias("score"))


def _matching(report_id: str, lo: float | None = None, hi: float | None = None) -> Column:
    def pred(r: Column) -> Column:
        p = (r["id"] == F.lit(report_id)) & r["score"].isNotNull()
        if lo is not None:
            p = p & (r["score"] >= F.lit(lo))
        if hi is not None:
            p = p & (r["score"] < F.lit(hi))
        return p

    return F.filter(_id_scores(), pred)


def messages_by_score(flat: DataFrame, report_id: str, lo: float, hi: float) -> DataFrame:
    """Rows holding a result of ``report_id`` with lo <= score < hi: best score and count.

    Evaluated inside each row (no shuffle); nothing is pushed into the array.
    """
    m = _matching(report_id, lo, hi)
    return (
        flat.select("_id", "url", m.alias("_m"))
        .filter(F.size("_m") > 0)
        .select(
            "_id",
            "url",
            F.array_max(F.transform("_m", lambda r: r["score"])).alias("best"),
            F.size("_m").cast("int").alias("matches"),
        )
    )


def best_score(report_id: str) -> Column:
    """Largest non-null score of ``report_id`` in a row's results, or null."""
    return F.array_max(F.transform(_matching(report_id), lambda r: r["score"]))


def top_k_by_score(flat: DataFrame, report_id: str, k: int = 20) -> DataFrame:
    """The k rows scoring highest for a report (ties by url), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k with one small
    merge, so only k rows per task ever move.
    """
    best = flat.select("url", best_score(report_id).alias("score")).filter(F.col("score").isNotNull())
    top = best.orderBy(F.col("score").desc(), F.col("url").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("url").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "url", "score")


def messages_by_date(flat: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with start <= date < end (UTC instants); null dates never match.

    Where ``flat`` has the ``day`` of a store snapshot, only the folders of the
    days in question are read.
    """
    s = F.to_timestamp(F.lit(start))
    e = F.to_timestamp(F.lit(end))
    if "day" in flat.columns:
        flat = flat.filter(F.col("day").between(utc_day(s), utc_day(e)))
    return flat.filter((F.col("date") >= s) & (F.col("date") < e)).select("_id", "url", "date")


def report_results_long(flat: DataFrame) -> DataFrame:
    """One row per stored result: message id, url, date and the result's fields."""
    return flat.select("_id", "url", "date", F.explode("reports").alias("r")).select(
        "_id",
        "url",
        "date",
        F.col("r.id").alias("report_id"),
        F.col("r.score").alias("score"),
        F.size(F.col("r.scored_words")).alias("_n"),
        F.col("r.scored_words").isNull().alias("_nsw"),
        F.col("r.polarity").alias("polarity"),
        F.col("r.subjectivity").alias("subjectivity"),
    ).select(
        "_id",
        "url",
        "date",
        "report_id",
        "score",
        F.when(~F.col("_nsw"), F.col("_n")).cast("int").alias("n_scored_words"),
        "polarity",
        "subjectivity",
    )


def utc_day(col: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def daily_topic_share(flat: DataFrame, report_id: str, threshold: float = 0.5) -> DataFrame:
    """Per UTC day: messages, those with a result of the report scoring >= threshold, share."""
    hit = F.exists(
        _id_scores(), lambda r: (r["id"] == F.lit(report_id)) & (r["score"] >= F.lit(threshold))
    )
    return (
        flat.filter(F.col("date").isNotNull())
        .select(utc_day(F.col("date")).alias("day"), F.coalesce(hit, F.lit(False)).alias("_hit"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("_hit").alias("hits"))
        .select("day", "messages", "hits", (F.col("hits") / F.col("messages")).alias("share"))
    )


def by_day(df: DataFrame, date: Column) -> DataFrame:
    """``df`` with its UTC ``day``, each day's rows in few tasks, so that it is written as few files.

    Adaptive execution splits large days again.
    """
    return df.withColumn("day", utc_day(date)).hint("rebalance", F.col("day"))


def write_store(flat: DataFrame, path: str) -> None:
    """Write a store snapshot as nested documents, partitioned by UTC day.

    Each run writes a new folder; the snapshot being read is never
    overwritten. Day partitions let date-range reads prune files.
    """
    docs = by_day(nest_messages(flat), F.col("metadata.date"))
    docs.write.mode("errorifexists").partitionBy("day").parquet(path)


def read_store(spark, path: str) -> DataFrame:
    """Read a snapshot written by :func:`write_store`: nested documents and their ``day``."""
    schema = T.StructType(MESSAGE.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def _high_results(report_id: str, threshold: float) -> Column:
    return F.filter(
        F.col("reports"),
        lambda r: (r["id"] == F.lit(report_id)) & (r["score"] >= F.lit(threshold)),
    )


def daily_topic_words(flat: DataFrame, report_id: str, threshold: float = 0.5, k: int = 10) -> DataFrame:
    """Per UTC day, the k words found in most high-scoring messages of a topic report.

    A word counts once per message (the union of the scored words of the
    message's high results). Counting per (day, word) first keeps the ranking
    window to one row per distinct word of a day.
    """
    words = F.array_distinct(F.flatten(F.transform(_high_results(report_id, threshold), lambda r: F.coalesce(r["scored_words"], F.array().cast("array<string>")))))
    per = (
        flat.filter(F.col("date").isNotNull())
        .select(utc_day(F.col("date")).alias("day"), F.explode(words).alias("word"))
        .groupBy("day", "word")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("word").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "day", "rank", "word", "messages"
    )


def author_activity(flat: DataFrame, report_id: str, threshold: float = 0.5) -> DataFrame:
    """Per pseudonymised author: stored messages, high-scoring ones and their share.

    One aggregation with partial counts on the map side, so an account that
    writes a large part of all messages costs one row per task.
    """
    high = F.size(_high_results(report_id, threshold)) > 0
    return (
        flat.select("author", F.coalesce(high, F.lit(False)).alias("_hit"))
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("_hit").alias("hits"))
        .select("author", "messages", "hits", (F.col("hits") / F.col("messages")).alias("share"))
    )
