"""Exact top-k search by inner product with KD-trees.

Every task builds KD-trees over the vectors it reads: a set is split at the
median of its widest dimension until leaves are small, and each leaf has a
tight bounding box. The highest inner product that a box allows bounds its
leaf; a query visits its best box first and then only boxes whose bound reaches
its k-th best score so far, which is carried from tree to tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwaal.llm.shared import written

TREE_ROWS = 1 << 14
LEAF_ROWS = 256
# Queries that are sent to all tasks at once; more queries take more passes.
QUERY_BLOCK = 8192
# The first k-th scores come from so many of the queries, taken as candidates.
FIRST_CANDIDATES = 512

_NONE = -np.iinfo(np.int64).max


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Integer vectors as rows of floats; shorter ones are filled up with zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def leaves(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of the leaves of a KD-tree with median splits."""
    todo = [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            yield np.sort(rows)
            continue
        widest = np.ptp(vectors[rows], axis=0).argmax()
        order = rows[np.argpartition(vectors[rows, widest], len(rows) // 2)]
        todo += [order[: len(rows) // 2], order[len(rows) // 2 :]]


class Best:
    """The ``k`` best candidates of every query so far, ties to the smaller id.

    ``least`` is a k-th best score already known for each query.
    """

    def __init__(self, queries: np.ndarray, k: int, least: np.ndarray | int = _NONE):
        self.queries, self.k, self.least = queries, k, least
        self.scores = np.full((len(queries), k), _NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Add all rows of one tree; ``ids`` must rise."""
        parts = list(leaves(vectors))
        low = np.stack([vectors[p].min(0) for p in parts])
        high = np.stack([vectors[p].max(0) for p in parts])
        bounds = np.maximum(self.queries, 0) @ high.T + np.minimum(self.queries, 0) @ low.T
        first = bounds.argmax(1)
        for leaf, part in enumerate(parts):
            self._visit(np.flatnonzero(first == leaf), ids[part], vectors[part])
        for leaf in (-bounds.max(0)).argsort():
            open_ = (first != leaf) & (bounds[:, leaf] >= np.maximum(self.scores[:, -1], self.least))
            self._visit(np.flatnonzero(open_), ids[parts[leaf]], vectors[parts[leaf]])

    def _visit(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(rows):
            return
        # One number orders by score, then by the smaller id, since ids rise.
        n = len(ids)
        keys = (self.queries[rows] @ vectors.T).astype(np.int64) * n + np.arange(n)[::-1]
        if n > self.k:
            keys = np.partition(keys, n - self.k, axis=1)[:, n - self.k :]
        scores = np.concatenate([self.scores[rows], keys // n], axis=1)
        found = np.concatenate([self.ids[rows], ids[n - 1 - keys % n]], axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(found, order, 1)


def quantised(embedding: Column) -> Column:
    """``floor(256 * x)`` of every component."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * 256))


def is_finite(embedding: Column) -> Column:
    """True for vectors without null, NaN and infinite components."""
    inside = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(embedding.isNotNull() & inside, F.lit(False))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``vectors`` for each row of ``queries``, itself left out.

    Both have ``id`` (long) and ``vector`` (integers); the queries are rows of
    ``vectors``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the inner product; ties go to the smaller id, and fewer rows are returned
    when there are fewer candidates. Repeated rows are rows of their own, also
    as queries. Vectors of different lengths are compared as if the shorter one
    went on with zeros. Scores are exact up to 2^53.
    """
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = [_search_block(vectors, _block(queries, i, blocks), i, k) for i in range(blocks)]
    schema = "block int, query int, query_id long, own long, vec_id long, score long"
    best = reduce(DataFrame.union, found, vectors.sparkSession.createDataFrame([], schema))
    by_query = Window.partitionBy("block", "query")
    ranked = best.withColumn("place", F.row_number().over(by_query.orderBy(F.desc("score"), "vec_id")))
    ranked = ranked.where(F.col("place") <= k + 1)
    # The query itself is one candidate with its id and its own score.
    own = F.min(F.when((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own")), F.col("place")))
    ranked = ranked.withColumn("at", F.coalesce(own.over(by_query), F.lit(k + 2))).where("place != at")
    rank = F.col("place") - F.when(F.col("place") > F.col("at"), 1).otherwise(0)
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _block(queries: DataFrame, i: int, blocks: int) -> pa.Table:
    return queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).orderBy("id", "vector").toArrow()


def _search_block(vectors: DataFrame, queries: pa.Table, block: int, k: int) -> DataFrame:
    query_ids = queries["id"].to_numpy()
    wanted = matrix(queries["vector"].combine_chunks())
    own = (wanted * wanted).sum(1).astype(np.int64)
    start = Best(wanted, k + 1)
    if len(wanted):
        start.search(query_ids[:FIRST_CANDIDATES], wanted[:FIRST_CANDIDATES])
    least = start.scores[:, -1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(wanted, k + 1, least)
        for rows in _trees(batches):
            ids = rows["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            found = matrix(rows["vector"].combine_chunks(), wanted.shape[1])
            if found.shape[1] > best.queries.shape[1]:
                best.queries = np.pad(wanted, ((0, 0), (0, found.shape[1] - wanted.shape[1])))
            elif found.shape[1] < best.queries.shape[1]:
                found = np.pad(found, ((0, 0), (0, best.queries.shape[1] - found.shape[1])))
            best.search(ids[order], found[order])
        query, place = np.nonzero(best.scores > _NONE)
        columns = {
            "block": np.full(len(query), block, np.int32),
            "query": query.astype(np.int32),
            "query_id": query_ids[query],
            "own": own[query],
            "vec_id": best.ids[query, place],
            "score": best.scores[query, place],
        }
        yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(search, "block int, query int, query_id long, own long, vec_id long, score long")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task, a tree's worth at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= TREE_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose ``vec_id`` is divisible by ``every``, the ``k`` highest inner products.

    Components are quantised to integers first. Rows without an id and vectors
    that are null or have a null or non-finite component take no part.
    """
    vectors = written(
        embeddings.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding")).alias("vector")
        ),
        "vectors",
    )
    return top_k(vectors, vectors.where(F.col("id") % every == 0), k)
