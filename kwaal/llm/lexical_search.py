"""Ranked search for many items at once, with the sums that items share worked out once.

A document's score for an item is a sum over the item's terms. Items have many
terms in common, so sets of terms that stand together in several items are
mined first and named as steps: each adds up two earlier terms or steps. For a
document, every step is worked out once, and an item adds up the few steps and
terms that it is left with. Steps of one round depend on earlier rounds only,
so a round is one array addition for many documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwaal.llm import word_arrays
from kwaal.llm.shared import written

TOP = 10
# Items are searched in blocks of about this many terms, so that many items take more passes and not more memory.
BLOCK_TERMS = 50_000
# Documents are scored so many at a time that terms, steps and items of all of them fit in this many numbers.
CELLS = 1 << 22


class SharedSums(NamedTuple):
    """Steps and what each item adds up; numbers below ``n_terms`` are terms, the next ones are steps."""

    n_terms: int
    rounds: list[np.ndarray]  # the two summands of each step, a row for each, by round
    items: list[list[int]]

    @property
    def n_cells(self) -> int:
        return self.n_terms + sum(len(r) for r in self.rounds) + len(self.items)

    def totals(self, terms: np.ndarray) -> np.ndarray:
        """A row for each item from a row of numbers for each term."""
        sums = [terms]
        for summands in self.rounds:
            known = np.concatenate(sums) if len(sums) > 1 else sums[0]
            sums = [known, known[summands[:, 0]] + known[summands[:, 1]]]
        known = np.concatenate(sums) if len(sums) > 1 else sums[0]
        starts = np.cumsum([0, *map(len, self.items[:-1])])
        return np.add.reduceat(known[np.concatenate(self.items)], starts, axis=0)


def share_sums(items: Sequence[Sequence[int]], n_terms: int) -> SharedSums:
    """Find what items have in common. An item is a list of distinct terms, not empty.

    Terms are put in order of how many items hold them, so that common ones
    stand side by side. Neighbours that several items have become one step, and
    the search goes on with steps in their place until no two items share a pair.
    """
    holders = Counter(t for item in items for t in item)
    rows = [sorted(item, key=lambda t: (-holders[t], t)) for item in items]
    rounds, n = [], n_terms
    while True:
        pairs = Counter(pair for row in rows for pair in set(zip(row, row[1:], strict=False)))
        steps: dict[tuple[int, int], int] = {}
        for i, row in enumerate(rows):
            out, at = [], 0
            while at < len(row):
                pair = tuple(row[at : at + 2])
                if pairs[pair] > 1:
                    out.append(steps.setdefault(pair, n + len(steps)))
                    at += 2
                else:
                    out.append(row[at])
                    at += 1
            rows[i] = out
        if not steps:
            return SharedSums(n_terms, rounds, rows)
        rounds.append(np.array(list(steps)))
        n += len(steps)


def _item_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in word_arrays.words(batch.column(1)):
                rows = pa.array(found.rows + found.first_row)
                yield pa.record_batch([batch.column(0).take(rows), pa.array(found.hashes[0].view(np.int64))], ["item", "term"])

    named = items.select(F.col(id_column).cast("long").alias("item"), text_column)
    return named.mapInArrow(hashed, "item long, term long").groupBy("item").agg(F.collect_set("term").alias("terms"))


def _blocks(items: DataFrame) -> Iterator[tuple[list[int | None], list[list[int]]]]:
    ids, terms, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["item"])
        terms.append(row["terms"])
        size += len(row["terms"])
        if size >= BLOCK_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
    if ids:
        yield ids, terms


def _term_counts(documents: DataFrame, id_column: str, text_column: str, vocabulary: np.ndarray) -> DataFrame:
    """Per document: ``doc``, ``n`` (all its terms) and how often it has each of the ``vocabulary``'s terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in word_arrays.words(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, found.hashes[0]), len(vocabulary) - 1)
                known = vocabulary[place] == found.hashes[0]
                pairs, times = np.unique(found.rows[known] * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(found.n_rows + 1) * len(vocabulary)).astype(np.int32)
                columns = [
                    batch.column(0).slice(found.first_row, found.n_rows),
                    pa.array(np.bincount(found.rows, minlength=found.n_rows)),
                    pa.ListArray.from_arrays(ends, (pairs % len(vocabulary)).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, times),
                ]
                yield pa.record_batch(columns, ["doc", "n", "terms", "times"])

    named = documents.select(F.col(id_column).cast("long").alias("doc"), text_column)
    return named.mapInArrow(counted, "doc long, n long, terms array<int>, times array<long>")


def _best(counts: DataFrame, sums: SharedSums, weights: np.ndarray, n_documents: int, n_all: int, k: int) -> DataFrame:
    """Documents that may be among an item's ``k`` best: ``item`` (its place), ``doc`` and ``score``."""
    size = max(1, CELLS // sums.n_cells)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((len(sums.items), k), np.int64)  # the highest scores so far
        for whole in batches:
            whole = whole.take(pc.sort_indices(whole.column(0)))  # null last; equal scores go by document
            for first in range(0, len(whole), size):
                batch = whole.slice(first, size)
                rows = len(batch)
                terms, times = batch.column(2), batch.column(3)
                row = np.repeat(np.arange(rows), np.diff(terms.offsets.to_numpy()))
                term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy()
                length = 10 + (90 * batch.column(1).to_numpy() * n_documents) // n_all
                parts = np.zeros((sums.n_terms, rows), np.int64)
                parts[term, row] = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * length[row]))
                totals = sums.totals(parts)
                top = min(k, rows)
                ranked = totals * rows + (rows - 1 - np.arange(rows))
                at = np.argpartition(ranked, rows - top, axis=1)[:, rows - top :]
                score = np.take_along_axis(totals, at, axis=1)
                kept = np.sort(np.concatenate([kept, score], axis=1), axis=1)[:, -k:]
                item, place = np.nonzero((score > 0) & (score >= kept[:, :1]))
                docs = batch.column(0).take(pa.array(at[item, place]))
                yield pa.record_batch([pa.array(item), docs, pa.array(score[item, place])], ["item", "doc", "score"])

    return counts.select("doc", "n", "terms", "times").mapInArrow(scored, "item long, doc long, score long")


def best_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = TOP,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents that rank highest for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII,
    with A-Z in lower case, over whole texts. A term weighs more the fewer
    documents have it, and counts for less each time it is repeated and the
    longer the document is. All of that is integer arithmetic, so scores are the
    same on every machine. Equal scores go by ascending id, null ids last.

    Rows with one item id are one item with the terms of all their texts; an item
    without a term in any document has no rows. Null and empty texts have no
    terms. Repeated documents are ranked each on its own.
    """
    spark = documents.sparkSession
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, terms in _blocks(written(_item_terms(items, item_column, text_column), "search_items")):
        vocabulary, places = np.unique(np.concatenate([np.array(t, np.int64).view(np.uint64) for t in terms]), return_inverse=True)
        ends = np.cumsum([len(t) for t in terms])[:-1]
        sums = share_sums([p.tolist() for p in np.split(places, ends)], len(vocabulary))
        counts = written(_term_counts(documents, id_column, text_column, vocabulary), "search_counts")
        n_documents, n_all = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_all:
            return out
        held = dict(map(tuple, counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
        weights = np.array(
            [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))]
        )
        by_score = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
        ranked = (
            _best(counts, sums, weights, n_documents, n_all, k)
            .withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= k)
        )
        names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
        named = ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")
        out = out.unionByName(written(named, "search_results"))
    return out
