"""Extended-JSON message documents: bulk import and export of the store.

The legacy export wraps the object id as ``{"$oid": ...}``, the date as
``{"$date": ISO text or epoch ms}`` and a numeric url as
``{"$numberLong": ...}``. Wrapped values are pulled out with JSON-path
expressions; the rest is parsed with the fixed message schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwaal.schemas import RESULTS
from kwaal.sources.archive import is_json_object

_BODY = (
    "struct<message:string,author:string,"
    "metadata:struct<type:string,source:string,source_import:string,lang:string,"
    "message_words:array<string>>>"
)


def reject_reason(line: Column) -> Column:
    """Why a line cannot be imported: invalid_json, no_metadata, or null."""
    meta = F.get_json_object(line, "$.metadata")
    return F.when(~is_json_object(line), F.lit("invalid_json")).when(
        ~F.coalesce(is_json_object(meta), F.lit(False)), F.lit("no_metadata")
    )


def _unwrap(raw: Column, key: str) -> Column:
    """Value of ``{"<key>": v}`` as text, or the raw value when it is not an object."""
    wrapped = F.from_json(raw, f"struct<`{key}`:string>")[key]
    return F.when(F.json_object_keys(raw).isNotNull(), wrapped).otherwise(raw)


def iso_or_millis(col: Column) -> Column:
    """ISO-8601 text with an offset, or epoch milliseconds -> UTC instant."""
    millis = F.when(col.rlike(r"^-?[0-9]+$"), F.timestamp_millis(col.cast("bigint")))
    return F.coalesce(
        millis,
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
        col.try_cast("timestamp"),
    )


def parse_extended_json(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` and, for accepted lines, the message fields."""
    line = F.col("line")
    body = F.from_json(line, _BODY)
    results = F.from_json(F.get_json_object(line, "$.reports"), RESULTS)
    date_raw = F.get_json_object(line, "$.metadata.date")
    url_raw = F.get_json_object(line, "$.metadata.url")
    parsed = lines.select(
        "source_file",
        "line_no",
        reject_reason(line).alias("reason"),
        _unwrap(F.get_json_object(line, "$._id"), "$oid").alias("_id"),
        _unwrap(url_raw, "$numberLong").alias("url"),
        iso_or_millis(_unwrap(date_raw, "$date")).alias("date"),
        body["metadata"]["type"].alias("type"),
        body["metadata"]["source"].alias("source"),
        body["metadata"]["source_import"].alias("source_import"),
        body["metadata"]["lang"].alias("lang"),
        body["metadata"]["message_words"].alias("message_words"),
        body["message"].alias("message"),
        body["author"].alias("author"),
        results.alias("reports"),
    )
    # ``inline`` keeps the reason filter from being pushed below the parse.
    return parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns]))))


def read_extended_json(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted documents in flat message form, rejected lines with reason)."""
    parsed = parse_extended_json(lines)
    ok = parsed.filter(F.col("reason").isNull()).drop("reason")
    rejected = lines.select("source_file", "line_no", "line", reject_reason(F.col("line")).alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return ok, rejected


def utc_iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS+0000`` in UTC, whatever the session time zone."""
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(86_400_000_000))
    rem = us - day * F.lit(86_400_000_000)
    return F.format_string(
        "%sT%02d:%02d:%02d.%03d+0000",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (rem / 3_600_000_000).cast("int"),
        F.pmod((rem / 60_000_000).cast("bigint"), F.lit(60)).cast("int"),
        F.pmod((rem / 1_000_000).cast("bigint"), F.lit(60)).cast("int"),
        F.pmod((rem / 1_000).cast("bigint"), F.lit(1000)).cast("int"),
    )


def _json_string(col: Column) -> Column:
    """A JSON string literal for a text column (escaped by the JSON writer)."""
    arr = F.to_json(F.array(col))
    return F.regexp_extract(arr, r"(?s)^\[(.*)\]$", 1)


def to_extended_json(flat: DataFrame) -> DataFrame:
    """Flat store rows -> (_id, line): one extended-JSON document per message.

    The date becomes ``{"$date": ISO text}``, an all-digit url
    ``{"$numberLong": url}``; null fields of a result are omitted, other
    nulls are written as JSON null.
    """
    date_json = F.when(
        F.col("date").isNull(), F.lit("null")
    ).otherwise(F.concat(F.lit('{"$date":"'), utc_iso_millis(F.col("date")), F.lit('"}')))
    url_str = _json_string(F.col("url"))
    url_json = F.when(F.col("url").isNull(), F.lit("null")).when(
        F.col("url").rlike(r"^[0-9]+$"), F.concat(F.lit('{"$numberLong":'), url_str, F.lit("}"))
    ).otherwise(url_str)
    keep_nulls = {"ignoreNullFields": "false"}
    rest = F.to_json(F.struct("type", "source", "source_import", "lang", "message_words"), keep_nulls)
    rest_inner = F.regexp_extract(rest, r"(?s)^\{(.*)\}$", 1)
    meta = F.concat(
        F.lit('{"date":'),
        date_json,
        F.lit(',"url":'),
        url_json,
        F.concat(F.lit(","), rest_inner),
        F.lit("}"),
    )
    body = F.regexp_extract(F.to_json(F.struct("message", "author"), keep_nulls), r"(?s)^\{(.*)\}$", 1)
    results = F.coalesce(F.to_json(F.col("reports")), F.lit("null"))
    doc_inner = F.concat(body, F.lit(',"reports":'), results)
    line = F.concat(
        F.lit('{"_id":{"$oid":'),
        _json_string(F.col("_id")),
        F.lit('},"metadata":'),
        meta,
        F.lit(","),
        doc_inner,
        F.lit("}"),
    )
    return flat.select("_id", line.alias("line"))


def write_extended_json(flat: DataFrame, path: str) -> None:
    """Write the store as UTF-8 text files, one extended-JSON document per line."""
    to_extended_json(flat).select("line").write.mode("errorifexists").text(path)
