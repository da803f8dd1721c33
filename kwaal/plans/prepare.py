"""The stateless import chain and the analysis fan-out.

``prepare_messages`` is one narrow plan (no shuffle): language gate,
pseudonymise, clean, lower-case, tokenise. It works unchanged on batch and
streaming DataFrames, and each output row depends on its input row alone.

``analysis_results`` gives every prepared message to every analysis
(word-vector topic score and lexicon sentiment) and returns the results as
rows keyed like the messages, ready for the store merge.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kwaal.operators import text as ops_text
from kwaal.operators.ingest import filter_language
from kwaal.operators.scoring import TopicSnapshot, message_scores, score_messages
from kwaal.operators.sentiment import fits_in_place, message_sentiment, score_sentiment
from kwaal.schemas import FLAT_MESSAGE_COLUMNS, RESULT

PREPARED_COLUMNS = [
    "url",
    "date",
    "type",
    "source_import",
    "lang",
    "author",
    "message",
    "message_words",
]


def prepare_messages(
    df: DataFrame,
    secret: str,
    lang: str = "nl",
    mode: str = "literal",
    algo: str = "blake2b",
    token_mode: str | None = None,
) -> DataFrame:
    """Gate by language, pseudonymise authors and mentions, clean, lower-case, tokenise.

    Other columns of ``df`` (positions, arrival order) are carried along.
    With the default ``blake2b`` algorithm the secret stays out of the plan.

    The cleaner judges the masked text, but a digest is lower-case hex, which
    can neither hold nor complete ``rt`` or ``http``; so the cleaner's verdict
    is taken in the JVM on the text with every mention replaced by ``@0``, and
    only the surviving rows go through the Python pseudonymisation.
    """
    gated = filter_language(df, lang)
    kept = gated.filter(ops_text.kept_by_cleaner(F.col("message"), mode))
    return (
        kept.transform(ops_text.pseudonymize_mentions, secret, algo)
        .transform(ops_text.pseudonymize_authors, secret, algo)
        .transform(ops_text.clean, mode)
        .transform(ops_text.tokenize, token_mode or mode)
    )


def import_table(
    raw: DataFrame,
    mapping: dict[str, Column],
    secret: str,
    lang: str = "nl",
    algo: str = "blake2b",
    source: str = "twitter",
    source_import: str = "table",
) -> DataFrame:
    """Map any table to messages with a column mapping, then gate and pseudonymise.

    ``mapping`` gives a Column for each message field it sets (url, date,
    type, lang, message, author, ...); missing fields are null, ``source`` and
    ``source_import`` default to the given names, and ``reports`` starts
    empty. Rows whose locale does not contain ``lang`` are dropped; authors
    and mentions are replaced by their digests.
    """
    fields = {c: F.lit(None).cast("string") for c in FLAT_MESSAGE_COLUMNS}
    fields["date"] = F.lit(None).cast("timestamp")
    fields["source"] = F.lit(source)
    fields["source_import"] = F.lit(source_import)
    fields.update(mapping)
    msgs = raw.select(
        *[fields[c].alias(c) for c in FLAT_MESSAGE_COLUMNS],
        F.array().cast(f"array<{RESULT.simpleString()}>").alias("reports"),
    )
    return (
        filter_language(msgs, lang)
        .transform(ops_text.pseudonymize_authors, secret, algo)
        .transform(ops_text.pseudonymize_mentions, secret, algo)
    )


def apply_stage(df: DataFrame, fn: Callable[[dict], dict | None], schema=None) -> DataFrame:
    """Run a user step mapping one message (a dict) to one message or None.

    The step runs in Arrow batches inside the tasks, on batch and streaming
    frames alike; rows it maps to None are dropped. Values are plain Python
    ones, so that large integers, nulls and lists stay exact. The output schema
    defaults to the input schema.
    """
    out_schema = schema or df.schema
    same, arrow_schema = schema is None, to_arrow_schema(out_schema)

    def run(batches):
        for batch in batches:
            rows = [out for row in batch.to_pylist() if (out := fn(row)) is not None]
            yield pa.RecordBatch.from_pylist(rows, batch.schema if same else arrow_schema)

    return df.mapInArrow(run, out_schema)


def stage_outcomes(df: DataFrame, fn: Callable[[dict], dict | None], schema: T.StructType | None = None) -> DataFrame:
    """Run a user step as ``apply_stage`` does, but set messages aside on which it fails.

    One row per message, and one call of the step: ``row`` (the message as it
    came), ``outcome`` (``kept``, ``dropped`` when the step gave None, ``failed``
    when it raised or gave what the schema can't hold), ``result`` (of a kept
    message) and ``error`` (of a failed one). Write the frame once, partitioned
    by ``outcome``, to get kept and failed messages from one pass; a stream can
    write it in the same way.
    """
    made = T.StructType(
        [
            T.StructField("row", df.schema),
            T.StructField("result", schema or df.schema),
            T.StructField("error", T.StringType()),
            T.StructField("outcome", T.StringType()),
        ]
    )
    arrow_schema = to_arrow_schema(made)
    result_type = arrow_schema.field("result").type

    def call(row: dict) -> tuple[dict | None, str | None, str]:
        try:
            out = fn(row)
            pa.array([out], result_type)
        except Exception as error:  # whatever a user's step raises
            return None, f"{type(error).__name__}: {error}", "failed"
        return out, None, "dropped" if out is None else "kept"

    def run(batches):
        for batch in batches:
            results, errors, outcomes = zip(*map(call, batch.to_pylist()), strict=True) if len(batch) else ((), (), ())
            rows = pa.StructArray.from_arrays(batch.columns, fields=list(batch.schema)).cast(arrow_schema.field("row").type)
            columns = [rows, pa.array(results, result_type), pa.array(errors, pa.string()), pa.array(outcomes, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(run, made)


def topic_results(
    msgs: DataFrame, snap: TopicSnapshot, vectors: DataFrame, keys: list[str]
) -> DataFrame:
    """keys + reports: the word-vector results of each message, as one array."""
    if not snap.reports:
        return msgs.select(*keys, F.array().cast(f"array<{RESULT.simpleString()}>").alias("reports")).filter(F.lit(False))
    long = score_messages(msgs, snap, vectors, keys)
    res = F.struct(
        F.col("report_id").alias("id"),
        F.col("score"),
        F.col("scored_words"),
        F.lit(None).cast("double").alias("polarity"),
        F.lit(None).cast("double").alias("subjectivity"),
    )
    return long.select(*keys, F.array(res).alias("reports"))


def sentiment_results(
    msgs: DataFrame, report_ids: list[str], lexicon: DataFrame, keys: list[str]
) -> DataFrame:
    """keys + reports: the sentiment results of each message."""
    long = score_sentiment(msgs, report_ids, lexicon, keys)
    res = F.struct(
        F.col("report_id").alias("id"),
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("array<string>").alias("scored_words"),
        F.col("polarity"),
        F.col("subjectivity"),
    )
    return long.select(*keys, F.array(res).alias("reports"))


def analysis_results(
    msgs: DataFrame,
    keys: list[str],
    snap: TopicSnapshot,
    vectors: DataFrame,
    sentiment_ids: list[str],
    lexicon: DataFrame | None,
) -> DataFrame:
    """Every analysis over every message: rows of keys + reports (one result each).

    ``keys`` must include a column unique per message row. The word-vector and
    sentiment branches read the same (persisted upstream) messages.
    """
    parts = []
    if snap.reports:
        parts.append(topic_results(msgs, snap, vectors, keys))
    if sentiment_ids and lexicon is not None:
        parts.append(sentiment_results(msgs, sentiment_ids, lexicon, keys))
    if not parts:
        return msgs.select(*keys, F.array().cast(f"array<{RESULT.simpleString()}>").alias("reports")).filter(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_results(
    msgs: DataFrame, snap: TopicSnapshot, sentiment_ids: list[str], lexicon: DataFrame | None
) -> DataFrame | None:
    """``msgs`` with the results of every analysis as ``reports``, in one pass and without a shuffle.

    None where the vectors or the lexicon can't be looked up in place; ``analysis_results`` works there too.
    """
    sentiment = bool(sentiment_ids) and lexicon is not None
    scored = message_scores(msgs, snap)
    if scored is None or sentiment and not fits_in_place(lexicon):
        return None

    def result(report_id: Column, **values: Column) -> Column:
        fields = (values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RESULT.fields if f.name != "id")
        return F.struct(report_id.alias("id"), *fields)

    results = F.transform("scores", lambda s: result(s["report_id"], score=s["score"], scored_words=s["scored_words"]))
    if sentiment:
        scored = message_sentiment(scored, lexicon, scored.columns)
        felt = {"polarity": F.col("polarity"), "subjectivity": F.col("subjectivity")}
        results = F.concat(results, F.transform(F.array(*map(F.lit, sentiment_ids)), lambda i: result(i, **felt)))
    return scored.select(*msgs.columns, results.alias("reports"))
