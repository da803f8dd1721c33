"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``. Toxic
documents go, one document of each group of near-duplicates stays, documents
with benchmark items go, personal data is masked, and the sources are mixed to
their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.llm import decontamination, personal_data, simhash_dedup, source_mixing, toxicity
from kwaal.llm.shared import free_name, table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.train_toxicity(docs, table(spark, tables_dir, "labels"))
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, model.column(F.col("text"))).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.without_benchmark_items(docs, table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by marks and ``n_chars`` brought up to date."""
    return _with_length(personal_data.mask_personal_data(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: a row for every copy of a document that the mix takes, in mixing order."""
    return _with_length(source_mixing.taken_documents(docs))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
