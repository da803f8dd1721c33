"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

Fingerprints are shared out by the upper levels of a vantage-point tree: a
vantage point splits the others by their Hamming distance to it. By the
triangle inequality, two fingerprints within ``max_bits`` of each other can lie
on both sides of a split only when the inner one is within ``max_bits`` of the
boundary, so only those are copied to the outer side and no pair is missed.
Inside a shard the same splits go on, and the last small sets are compared bit
by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kwaal.llm.components import connected_components
from kwaal.llm.shared import free_name, written

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2

# Fingerprints that a shard should hold.
SHARD_ROWS = 4096
# The shards' splits are chosen on a sample with this many fingerprints a
# shard, and at most so many in all; every fingerprint is then placed.
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 1 << 18
# Sets of this size are compared directly.
DIRECT = 1024
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    ASCII letters are lowered; words are what ASCII white space separates. A
    bit is set when more than half of the shingle hashes, repeats included,
    have it. Fewer words than a shingle make one shingle; no words make 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = max(1, len(words) - shingle_words + 1)
    hashes, counts = map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.zeros(64, np.int64)
    for done in range(0, total, _HASHES_AT_ONCE):
        part = np.fromiter(hashes, "<u8", min(_HASHES_AT_ONCE, total - done))
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """Column of signed 64-bit SimHash fingerprints of a text column."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash(text.cast("binary"))


def best_split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that leave the least to compare, if that is worth a split."""
    n, best, found = len(points), 0.9 * len(points) ** 2, None
    for vantage in points[:: max(1, n // 8)][:8]:
        within = np.bincount(np.bitwise_count(points ^ vantage), minlength=65).cumsum().astype(float)
        outside = n - np.concatenate([np.zeros(max_bits), within])[:65]
        cost = within**2 + outside**2
        radius = int(cost.argmin())
        if cost[radius] < best and max(within[radius], outside[radius]) < n:
            best, found = cost[radius], (vantage, radius)
    return found


def _sides(points: np.ndarray, vantage: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    away = np.bitwise_count(points ^ vantage)
    return points[away <= radius], points[away > radius - max_bits]


def grow_tree(points: np.ndarray, leaf: int, max_bits: int, numbers: Iterator[int]):
    """Nested ``(vantage, radius, inner, outer)``; a leaf is the number of its shard."""
    split = best_split(points, max_bits) if len(points) > leaf else None
    if split is None:
        return next(numbers)
    return (*split, *(grow_tree(side, leaf, max_bits, numbers) for side in _sides(points, *split, max_bits)))


def place(points: np.ndarray, tree, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """What each shard gets of ``points``: pairs of its number and fingerprints."""
    if isinstance(tree, int):
        if len(points):
            yield tree, points
        return
    vantage, radius, *branches = tree
    for side, branch in zip(_sides(points, vantage, radius, max_bits), branches):
        yield from place(side, branch, max_bits)


def _direct_links(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stars that join the points of each component, found by walking from point to point."""
    rest = points
    while len(rest) > 1:
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for i in range(0, len(front), 64):
                near |= (np.bitwise_count(front[i : i + 64, None] ^ rest) <= max_bits).any(0)
            front, rest = rest[near], rest[~near]
            if len(front):
                yield front, np.full(len(front), root)


def near_links(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly those of the distinct ``points`` that chains of near pairs connect."""
    todo = [points]
    while todo:
        points = todo.pop()
        split = best_split(points, max_bits) if len(points) > DIRECT else None
        if split is None:
            yield from _direct_links(points, max_bits)
        else:
            todo += _sides(points, *split, max_bits)


def near_fingerprints(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join all groups of fingerprints reachable in steps of ``max_bits`` bits.

    ``points`` has one column of distinct signed 64-bit fingerprints. A group
    comes as a few stars per shard, never as all its pairs.
    """
    (name,) = points.columns
    n = points.count()
    shards = -(-n // SHARD_ROWS)
    tree = 0
    if shards > 1:
        every = max(1, n // min(shards * SAMPLE_PER_SHARD, MAX_SAMPLE))
        sample = points.where(F.pmod(F.xxhash64(name), F.lit(every)) == 0).toPandas()[name]
        leaf = max(2, len(sample) // shards)
        tree = grow_tree(np.sort(sample.to_numpy().view(np.uint64)), leaf, max_bits, count())

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, part in place(batch.column(0).to_numpy().view(np.uint64), tree, max_bits):
                columns = [np.full(len(part), shard), part.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "point"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["point"].to_numpy()).view(np.uint64)
        found = list(near_links(points, max_bits))
        ends = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.uint64)]).view(np.int64) for i in (0, 1))
        return pd.DataFrame(dict(zip("ab", ends)))

    return points.mapInArrow(to_shards, "shard long, point long").groupBy("shard").applyInPandas(link, "a long, b long")


def _grouped(texts: DataFrame, max_bits: int) -> DataFrame:
    """Every distinct ``point`` of ``texts`` (``id``, ``point``, ...) with its group's ``root`` and smallest id."""
    points = written(texts.groupBy("point").agg(F.min("id").alias("least")), "points")
    roots = connected_components(near_fingerprints(points.select("point"), max_bits))
    rooted = points.join(roots, points["point"] == roots["node"], "left").select(
        "point", "least", F.coalesce("root", "point").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(groups, "root").select("point", "root", "component_id")


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id among the documents that chains of
    fingerprints, each at most ``max_bits`` bits from the next, reach. Null,
    empty and blank texts have fingerprint 0 and are linked like any other.
    Null ids are kept; a group has a null name only if it has no other id.
    """
    prints = written(
        documents.select(
            F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("point")
        ),
        "fingerprints",
    )
    return prints.join(_grouped(prints, max_bits), "point").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Documents without near-duplicates: the row with the smallest id of each group stays.

    Among rows of one id the smallest text hash decides, and wholly repeated
    rows leave one. A null id comes first. All columns are kept as they are.
    """
    text_hash = F.xxhash64(text_column)
    prints = written(
        documents.select(
            F.col(id_column).alias("id"),
            text_hash.alias("text_hash"),
            fingerprint_column(F.col(text_column), shingle_words).alias("point"),
        ),
        "fingerprints",
    )
    chosen = (
        prints.join(_grouped(prints, max_bits), "point")
        .groupBy("root")
        .agg(F.min(F.struct("id", "text_hash")).alias("first"))
        .select("first.*")
    )
    mark = free_name(documents, "text_hash")
    rows = documents.withColumn(mark, text_hash)
    kept = rows.join(chosen, rows[id_column].eqNullSafe(chosen["id"]) & (rows[mark] == chosen["text_hash"]), "left_semi")
    return kept.dropDuplicates([id_column, mark]).drop(mark)
