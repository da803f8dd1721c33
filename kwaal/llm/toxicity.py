"""Toxicity scores from a sparse linear model over hashed word features.

The features of a text are its words, their beginnings, pairs of neighbouring
words and pairs with one word between them, each hashed to a bucket and counted
once a text. Logistic regression is fitted with FTRL-proximal: each bucket has
its own learning rate, and the L1 term keeps weights of uninformative buckets
at exactly zero, so that the fitted model is a short list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwaal.llm import word_arrays
from kwaal.llm.shared import held_out

BUCKETS = 1 << 22
# Word beginnings, in bytes of UTF-8: compounds share them with their stems.
STEMS = (4, 5, 6, 7, 8)

# Texts are read so many bytes at a time; each byte takes about a hundred while features are made.
GROUP_BYTES = 1 << 19

ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.0
EPOCHS = 6
# The model is fitted on at most so many labelled texts, chosen by the hash of
# their id, by learners that see LEARNER_ROWS texts each and are then averaged.
MAX_TRAINING_ROWS = 20_000
LEARNER_ROWS = 5_000
# Buckets of fewer of a learner's texts say nothing about other texts.
MIN_TEXTS = 3


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, then the row and bucket of every feature, repeats included."""
    for w in word_arrays.words(pc.utf8_lower(texts), stems=STEMS, group_bytes=GROUP_BYTES):
        rows, word = w.rows, w.hashes[0]
        found = [(rows, h) for h in w.hashes]
        for gap in (1, 2):
            same = rows[:-gap] == rows[gap:]
            found.append((rows[:-gap][same], word_arrays.chain(word[:-gap][same], word[gap:][same] + np.uint64(gap))))
        hashes = np.concatenate([h for _, h in found])
        yield w.first_row, w.n_rows, np.concatenate([r for r, _ in found]), (hashes % np.uint64(BUCKETS)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and intercept after EPOCHS passes over the examples' distinct features."""
    z, n, l1 = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, L1)
    l1[size] = 0  # the intercept is not pulled to zero

    def weights(at):
        zs = z[at]
        return np.where(np.abs(zs) <= l1[at], 0, (np.sign(zs) * l1[at] - zs) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], size)
            w = weights(at)
            slope = 1 / (1 + math.exp(-max(-30.0, min(30.0, w.sum())))) - labels[i]
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope * slope
    all_weights = weights(np.arange(size + 1))
    return all_weights[:size], float(all_weights[size])


def _learn(part: pa.Table) -> pa.Table:
    part = part.sort_by("id")
    text, texts = part["text"].combine_chunks(), np.zeros(BUCKETS, np.int32)

    def distinct() -> Iterator[tuple[int, np.ndarray]]:
        for _, n_rows, rows, buckets in features(text):
            yield n_rows, word_arrays.distinct(rows * BUCKETS + buckets)

    for _, pairs in distinct():
        np.add.at(texts, pairs % BUCKETS, 1)
    # Learn on the common buckets only, numbered anew so that the arrays are small. Features are
    # worked out a second time for this, as those of all texts take far more memory than these.
    common = np.flatnonzero(texts >= MIN_TEXTS)
    number = np.full(BUCKETS, -1, np.int32)
    number[common] = np.arange(len(common))
    examples = []
    for n_rows, pairs in distinct():
        pairs = pairs[number[pairs % BUCKETS] >= 0]
        examples += np.split(number[pairs % BUCKETS], np.searchsorted(pairs, np.arange(1, n_rows) * BUCKETS))
    weights, intercept = fit_ftrl(examples, part["toxic"].to_numpy().astype(np.float64), len(common))
    at = np.flatnonzero(weights)
    return pa.table({"bucket": np.append(common[at], -1), "weight": np.append(weights[at], intercept)})


class ToxicityModel:
    """Sparse weights of word-feature buckets and an intercept."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, intercept: float):
        self.buckets, self.weights, self.intercept = buckets, weights, intercept
        self._table = None

    def __getstate__(self):
        return {**self.__dict__, "_table": None}

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        if self._table is None:
            self._table = np.zeros(BUCKETS, np.float32)
            self._table[self.buckets] = self.weights
        totals = np.zeros(len(texts))
        for first, n_rows, rows, buckets in features(texts):
            heavy = self._table[buckets] != 0
            pairs = word_arrays.distinct(rows[heavy] * BUCKETS + buckets[heavy])
            totals[first : first + n_rows] = np.bincount(
                pairs // BUCKETS, weights=self._table[pairs % BUCKETS], minlength=n_rows
            )
        return 1 / (1 + np.exp(-np.clip(totals + self.intercept, -30, 30)))

    def column(self, text: Column) -> Column:
        """Score of a text column; null counts as the empty text."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.score(texts))

        # Not repeated in a plan that both filters on the score and returns it.
        return toxicity.asNondeterministic()(text)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the model on labelled documents.

    ``labels`` has the id and a 0/1 label; null labels and ids are left out,
    and an id labelled both ways counts as toxic. At most ``max_rows`` ids are
    used, each with one text: the first in order if documents share the id.
    Without any labelled text every score is 0.5.
    """
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label_column).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    learners = max(1, -(-chosen.count() // LEARNER_ROWS))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))
    parts = examples.withColumn("learner", F.pmod(F.xxhash64("id"), F.lit(learners)))
    learned = parts.groupBy("learner").applyInArrow(_learn, "bucket long, weight double")
    found = learned.groupBy("bucket").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).toPandas()
    if found.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    intercept = found["bucket"] == -1
    used = int(found.loc[intercept, "n"].iloc[0])
    found, base = found[~intercept], float(found.loc[intercept, "weight"].iloc[0]) / used
    return ToxicityModel(found["bucket"].to_numpy(), found["weight"].to_numpy() / used, base)


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every document with a model that never saw fold 0 of the ids.

    Returns one row per document: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.5).
    """
    model = train_toxicity(documents, labels.where(~held_out(F.col("doc_id"), folds, 0)))
    scored = documents.select("doc_id", held_out(F.col("doc_id"), folds, 0).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
