"""Map raw rows of each source to messages in one flat schema.

Flat message columns: url, date, type, source, source_import, lang, message,
author. Each normaliser also carries the row's position columns and an
``_order`` struct giving its place in arrival order, which the store merge
uses to decide which body arrived first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwaal.functions.locale import locale_of
from kwaal.schemas import FLAT_MESSAGE_COLUMNS
from kwaal.sources.archive import accepted_tweets
from kwaal.sources.status_feed import parse_status_feed

CSV_DATE_FORMAT = "yyyy-MM-dd HH:mm"
CSV_ZONE = "Europe/Amsterdam"

# Arrival tiers: stored rows arrive before anything imported.
TIER_STORED = 0
TIER_EXPORT = 1
TIER_ARCHIVE = 2
TIER_FEED = 3


def arrival_order(
    tier: int,
    t: Column | None = None,
    f: Column | None = None,
    n: Column | None = None,
) -> Column:
    """Arrival position: (tier, time or sequence, file, position) compared in order."""
    return F.struct(
        F.lit(tier).alias("tier"),
        (t if t is not None else F.lit(0)).cast("bigint").alias("t"),
        (f if f is not None else F.lit("")).cast("string").alias("f"),
        (n if n is not None else F.lit(0)).cast("bigint").alias("n"),
    )


def local_time(col: Column, fmt: str = CSV_DATE_FORMAT, zone: str = CSV_ZONE) -> Column:
    """Local wall-clock text in ``fmt`` -> UTC instant; null unless it matches exactly."""
    return F.try_to_timestamp(F.concat(col, F.lit(" " + zone)), F.lit(fmt + " VV"))


def drop_empty_text(rows: DataFrame, col: str = "bericht_tekst") -> DataFrame:
    """Drop export rows with a null or empty text; whitespace-only text stays."""
    return rows.filter(F.col(col).isNotNull() & (F.length(F.col(col)) > 0))


def normalize_csv_export(
    rows: DataFrame, fmt: str = CSV_DATE_FORMAT, zone: str = CSV_ZONE
) -> DataFrame:
    """Export rows -> messages: Dutch columns mapped, local date parsed, language fixed."""
    return drop_empty_text(rows).select(
        "source_file",
        "row_no",
        F.col("url"),
        local_time(F.col("datum"), fmt, zone).alias("date"),
        F.col("type"),
        F.lit("twitter").alias("source"),
        F.lit("coosto").alias("source_import"),
        F.lit("nl_NL.UTF-8").alias("lang"),
        F.col("bericht_tekst").alias("message"),
        F.col("auteur").alias("author"),
        arrival_order(TIER_EXPORT, None, F.col("source_file"), F.col("row_no")).alias("_order"),
    )


def normalize_archive(tweets: DataFrame) -> DataFrame:
    """Accepted archive tweets -> messages (id as url, epoch-ms date, locale, type post)."""
    return tweets.select(
        "source_file",
        "line_no",
        F.col("id").cast("string").alias("url"),
        F.timestamp_millis(F.col("timestamp_ms").cast("bigint")).alias("date"),
        F.lit("post").alias("type"),
        F.lit("twitter").alias("source"),
        F.lit("twinl").alias("source_import"),
        locale_of(F.col("lang")).alias("lang"),
        F.col("text").alias("message"),
        F.col("user_name").alias("author"),
        arrival_order(TIER_ARCHIVE, None, F.col("source_file"), F.col("line_no")).alias("_order"),
    )


def archive_messages(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw archive lines -> (messages of accepted lines, rejected lines with reason)."""
    tweets, rejected = accepted_tweets(lines)
    return normalize_archive(tweets), rejected


def normalize_status(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed feed rows of kind status -> messages (source live_twitter), and the columns in ``keep``.

    They arrive by landing time, then file and, where there is one, ``line_no``.
    """
    line = F.col("line_no") if "line_no" in parsed.columns else None
    return parsed.filter(F.col("kind") == "status").select(
        "feed_file",
        "landed_at",
        F.col("id").cast("string").alias("url"),
        F.col("created_at").alias("date"),
        F.lit("post").alias("type"),
        F.lit("twitter").alias("source"),
        F.lit("live_twitter").alias("source_import"),
        locale_of(F.col("lang")).alias("lang"),
        F.col("text").alias("message"),
        F.col("user_name").alias("author"),
        arrival_order(TIER_FEED, F.unix_micros(F.col("landed_at")), F.col("feed_file"), line).alias(
            "_order"
        ),
        *keep,
    )


def feed_messages(feed: DataFrame) -> DataFrame:
    """Raw feed rows -> messages of every status (no box or language filter)."""
    return normalize_status(parse_status_feed(feed))


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Multiset union of normalised sources in the flat message schema (+ ``_order``)."""
    cols = FLAT_MESSAGE_COLUMNS + ["_order"]
    out = None
    for df in dfs:
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("union_sources needs at least one source")
    return out


def in_language(locale: Column, lang: str = "nl") -> Column:
    """Whether the locale contains ``lang`` (case-sensitive); false for a null one."""
    return F.coalesce(locale.contains(lang), F.lit(False))


def filter_language(df: DataFrame, lang: str = "nl") -> DataFrame:
    """Keep rows whose locale contains ``lang`` (case-sensitive); null locale goes."""
    return df.filter(in_language(F.col("lang"), lang))


def normalize_locale(codes: DataFrame) -> DataFrame:
    """Distinct raw codes (column ``code``) with their locale and row count."""
    return (
        codes.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("code", locale_of(F.col("code")).alias("locale"), "rows")
    )
