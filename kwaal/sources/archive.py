"""Gzip JSON-lines tweet archive: raw lines, parsed tweets and the reject split.

Lines are kept raw until the reject split has looked at them, so a broken
line stays visible with its file and line number instead of vanishing inside
a JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.sources.files import read_text_lines, write_text_files

# Keys every accepted archive tweet must carry (user.name is checked inside user).
REQUIRED_KEYS = ("id", "text", "user", "timestamp_ms", "lang")


def read_tweet_archive(
    spark: SparkSession, paths: str | list[str], root: str | None = None
) -> DataFrame:
    """Raw archive lines: (source_file, line_no, line), gzip decompressed."""
    return read_text_lines(spark, paths, root=root)


def write_tweet_archive(lines: DataFrame, root: str) -> None:
    """One gzip JSON-lines file per ``source_file``, lines in ``line_no`` order."""
    write_text_files(lines, root, "source_file", "line_no", "line", "gzip")


def is_json_object(line: Column) -> Column:
    """True when the text is one JSON object, with white space around it at most.

    Empty, truncated and other JSON is false, and so are several objects in a
    row or an object with anything behind it.
    """
    # The parser stops behind the first object; as a list the whole text must parse.
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.json_object_keys(line).isNotNull() & F.coalesce(alone, F.lit(False))


TWEET_FIELDS = ("id", "text", "lang", "timestamp_ms", "user_name")

# Raw capture of one line: the user object is kept as JSON text so that its
# keys can be checked without parsing the whole line again.
_RAW = "id bigint, text string, lang string, timestamp_ms string, user string"


def _scan(lines: DataFrame) -> DataFrame:
    """Each line parsed once: its top-level keys, whether it is one object, and the raw tweet fields.

    The parsed row passes through ``inline`` (a generator), which filters on
    the parsed columns cannot be pushed below; otherwise the optimizer would
    inline the JSON parsing into every filter and parse each line again. The
    user object takes a second ``inline``: within one, each use of a parsed
    field would parse the whole line anew.
    """
    user = F.col("_t.user")
    line = F.col("line")
    parsed = _computed(
        lines, F.json_object_keys(line).alias("_keys"), is_json_object(line).alias("_object"), F.from_json(line, _RAW).alias("_t")
    )
    return _computed(
        parsed, F.json_object_keys(user).alias("_ukeys"), F.from_json(user, "name string")["name"].alias("_uname")
    )


def _computed(df: DataFrame, *cols: Column) -> DataFrame:
    """``df`` with more columns, each computed once per row whatever reads it."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns], *cols))))


def _reason() -> Column:
    """First reason to reject a scanned line, or null.

    invalid_json, then missing_key (a key absent), then null_value (id, user,
    user.name or timestamp_ms is JSON null), then bad_timestamp (not a
    non-empty run of ASCII digits). A missing key and a null value differ.
    """
    keys, ukeys = F.col("_keys"), F.col("_ukeys")
    missing = F.lit(False)
    for k in REQUIRED_KEYS:
        missing = missing | ~F.array_contains(keys, k)
    missing = missing | (ukeys.isNotNull() & ~F.array_contains(ukeys, "name"))
    nulls = (
        F.col("_t.id").isNull()
        | ukeys.isNull()
        | F.col("_uname").isNull()
        | F.col("_t.timestamp_ms").isNull()
    )
    bad_ts = ~F.coalesce(F.col("_t.timestamp_ms").rlike(r"^[0-9]+$"), F.lit(False))
    return (
        F.when(~F.col("_object"), F.lit("invalid_json"))
        .when(missing, F.lit("missing_key"))
        .when(nulls, F.lit("null_value"))
        .when(bad_ts, F.lit("bad_timestamp"))
    )


def parse_tweet_archive(lines: DataFrame) -> DataFrame:
    """Typed tweet fields of every line; ``valid`` marks JSON objects.

    The schema is fixed and the id is read as a 64-bit integer by the JSON
    parser, so it is exact. Fields are null for invalid lines.
    """
    scanned = _scan(lines).withColumnRenamed("_object", "valid")

    def field(c: Column) -> Column:
        return F.when(F.col("valid"), c)

    return scanned.select(
        "source_file",
        "line_no",
        "valid",
        field(F.col("_t.id")).alias("id"),
        field(F.col("_t.text")).alias("text"),
        field(F.col("_t.lang")).alias("lang"),
        field(F.col("_t.timestamp_ms")).alias("timestamp_ms"),
        field(F.col("_uname")).alias("user_name"),
    )


def split_incomplete_archive(lines: DataFrame) -> DataFrame:
    """Every line with ``accepted`` and the first ``reason`` it is rejected for."""
    return _scan(lines).withColumn("reason", _reason()).select(
        "source_file",
        "line_no",
        F.col("reason").isNull().alias("accepted"),
        "reason",
    )


def tagged_tweets(lines: DataFrame) -> DataFrame:
    """Every line with the ``reason`` to reject it, or null, and its tweet fields; rejected lines keep their text.

    Persist it where accepted and rejected lines are both needed, and give it to
    ``accepted_tweets`` in place of the lines.
    """
    return _scan(lines).withColumn("reason", _reason()).select(
        "source_file",
        "line_no",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        *(F.col(f"_t.{c}").alias(c) for c in TWEET_FIELDS if c != "user_name"),
        F.col("_uname").alias("user_name"),
    )


def accepted_tweets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted parsed tweets, rejected lines with reason) of raw lines or of ``tagged_tweets``."""
    tagged = lines if "reason" in lines.columns else tagged_tweets(lines)
    rejected = tagged.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    return tagged.filter(F.col("reason").isNull()).select("source_file", "line_no", *TWEET_FIELDS), rejected


def sample_every_nth(lines: DataFrame, n: int = 10) -> DataFrame:
    """Keep lines 0, n, 2n, ... of each file, counted before any parse.

    A file of m lines keeps ceil(m / n) lines. The choice is fixed by the
    line number, never random, so the sample is repeatable.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return lines.filter(F.pmod(F.col("line_no"), F.lit(n)) == 0)
