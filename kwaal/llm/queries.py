"""Training-data jobs over a folder of tables, one function of (spark, tables_dir) each.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwaal.llm import (
    decontamination,
    html_extraction,
    language_id,
    lexical_search,
    ngram_lm,
    personal_data,
    prefix_trie,
    simhash_dedup,
    source_mixing,
    toxicity,
    uniform_sharding,
    url_filter,
    vector_search,
)
from kwaal.llm.shared import table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from its labelled part."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_filter.page_url_verdicts(table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings closest to every fiftieth one."""
    return vector_search.nearest_embeddings(table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return source_mixing.source_mix_report(table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page."""
    return language_id.page_languages(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a bigram model of the corpus."""
    return ngram_lm.language_model_scores(table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.page_articles(table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 24 uniformly shuffled shards of equal row counts."""
    return uniform_sharding.shard_report(table(spark, tables_dir, "documents"))


def item_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return lexical_search.best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def conversation_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every opening that conversations share, as the nodes of a trie."""
    return prefix_trie.conversation_trie(table(spark, tables_dir, "conversations"))
