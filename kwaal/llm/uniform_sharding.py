"""Shards of equal row counts in uniformly random order.

Every shard is cut into blocks of exact sizes. How many rows each input
partition sends to each block is drawn first, from the distribution that a
uniform shuffle of all rows would give: rows of a matrix whose sums are the
partition sizes and the block sizes. A partition then deals its rows by a random
order of that many block labels, the rows are exchanged, and each block puts
what it got into random order. Together these steps are one uniform shuffle of
the whole table, and no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwaal.llm.shared import written

BLOCK_ROWS = 50_000
# numpy draws hypergeometric counts from fewer rows than this.
EXACT_DRAWS = 10**9
_PLACE_BITS = 33  # monotonically_increasing_id keeps the place in a partition in its low bits


def draw_counts(sizes: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` rows, drawn without replacement, fall in groups of these sizes.

    Above a billion rows the groups are first halved by a normal draw, which at
    that size differs from the exact distribution by less than one part in
    ten thousand; the counts still add up to ``n`` and never exceed a group.
    """
    total = int(sizes.sum())
    if total < EXACT_DRAWS:
        return rng.multivariate_hypergeometric(sizes, n)
    if len(sizes) == 1:
        return np.array([n])
    half = len(sizes) // 2
    first = int(sizes[:half].sum())
    share = first / total
    spread = np.sqrt(n * share * (1 - share) * (total - n) / (total - 1))
    left = min(max(round(rng.normal(n * share, spread)), n - (total - first), 0), n, first)
    return np.concatenate([draw_counts(sizes[:half], left, rng), draw_counts(sizes[half:], n - left, rng)])


def partition_counts(part: int, part_rows: np.ndarray, block_rows: np.ndarray, seed: int) -> np.ndarray:
    """The matrix row of one partition: how many of its rows go to each block.

    The partitions are halved again and again, and each half's share of every
    block is drawn from a seed of its own. A task so finds its row alone, in as
    many draws as there are halvings, and agrees with all others.
    """
    first, last, left = 0, len(part_rows), block_rows
    while last - first > 1:
        middle = (first + last) // 2
        lower = draw_counts(left, int(part_rows[first:middle].sum()), np.random.default_rng([seed, first, last]))
        first, last, left = (first, middle, lower) if part < middle else (middle, last, left - lower)
    return left


def uniform_shards(documents: DataFrame, n_shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows dealt uniformly at random to shards whose sizes differ by one at most.

    Returns a row for every input row: ``doc`` (all its columns as a struct),
    ``shard`` (0 to ``n_shards`` - 1) and ``slot``, its place in the shard,
    gapless from 0. Repeated and null rows are rows like any other; with fewer
    rows than shards the last shards are empty. The same partitions and seed
    give the same shards.

    The input is written once with each row's place, so that a lost executor
    can't change how rows were counted.
    """
    staged = written(documents.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("at")), "sharding")
    sizes = staged.groupBy(F.shiftright("at", _PLACE_BITS).alias("part")).count().orderBy("part").collect()
    parts, part_rows = np.array([r["part"] for r in sizes], np.int64), np.array([r["count"] for r in sizes], np.int64)
    rows = int(part_rows.sum())
    blocks = max(1, -(-rows // (n_shards * block_rows)))  # in each shard
    shard_rows = rows // n_shards + (np.arange(n_shards) < rows % n_shards)
    blocks_rows = (shard_rows[:, None] // blocks + (np.arange(blocks) < shard_rows[:, None] % blocks)).ravel()

    @F.pandas_udf("long")
    def block_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dealt, labels = None, None
        for at in batches:
            part, place = at.to_numpy() >> _PLACE_BITS, at.to_numpy() & ((1 << _PLACE_BITS) - 1)
            out = np.empty(len(at), np.int64)
            for p in np.unique(part):
                if p != dealt:
                    number = int(np.searchsorted(parts, p))
                    counts = partition_counts(number, part_rows, blocks_rows, seed)
                    labels = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                    np.random.default_rng([seed, number]).shuffle(labels)
                    dealt = p
                out[part == p] = labels[place[part == p]]
            yield pd.Series(out)

    order = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "at"), "at")
    shard, block = F.floor(F.col("block") / blocks), F.col("block") % blocks
    size = F.lit(rows // n_shards) + (F.col("shard") < rows % n_shards).cast("long")
    start = block * F.floor(size / blocks) + F.least(block, size % blocks)
    return (
        staged.withColumn("block", block_of("at"))
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumn("shard", shard.cast("int"))
        .select("doc", "shard", (start + F.col("place")).cast("long").alias("slot"))
    )


def shard_report(documents: DataFrame, n_shards: int = 24) -> DataFrame:
    """Where every document went: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8. The law kept is ``rows``: shard
    sizes differ by one row at most, so equal texts are spread like all others
    and ``grown_shard``, which needs placement by key, is null.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return uniform_shards(documents, n_shards).select(
        "doc.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
