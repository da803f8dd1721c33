"""Benchmark items found inside documents by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, so the
search is for containment: the share of the item's word shingles that the
document has. Items are partitioned by size. In a partition whose largest item
may miss m shingles, the signature of an item is its m + 1 smallest shingle
hashes: a document that contains enough of the item has at least one of them,
so no match is lost. Documents that hit a signature are then checked against
all of the item's shingles.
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

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Items are searched for in blocks of about this many bytes of text, each sent
# to every task, so that a large benchmark takes more passes and not more memory.
BLOCK_BYTES = 8 << 20


class ItemIndex:
    """Signatures and shingles of some benchmark items.

    With ``short_inside`` items of fewer words than a shingle are also looked for
    inside longer texts, as whole word sequences.
    """

    def __init__(
        self, ids: list[int], texts: list[str | None], shingle_words: int, containment: float, short_inside: bool = False
    ):
        self.containment = containment
        items = pa.array(texts, pa.large_string())
        sizes = {int(n) for found in _words(items) for n in np.bincount(found.rows, minlength=found.n_rows)}
        short = [n for n in range(1, shingle_words) if n in sizes] if short_inside else []
        self.lengths = [shingle_words, *short]
        item, shingle = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, rows, hashes in _text_shingles(items, [shingle_words]):
            item.append(rows + first)
            shingle.append(hashes)
        pairs = np.unique(np.rec.fromarrays([np.concatenate(item), np.concatenate(shingle)], names="item,shingle"))
        self.ids = np.array(ids)
        # Shingles stand by item and, within one, by hash, so its signature comes first.
        self.shingles = np.ascontiguousarray(pairs["shingle"])
        self.sizes = np.bincount(pairs["item"], minlength=len(ids))
        self.starts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(len(pairs)) - self.starts[pairs["item"]]
        largest = 2 ** np.ceil(np.log2(np.maximum(self.sizes, 1) + 1)) - 1
        signed = np.flatnonzero(place <= np.floor((1 - containment) * largest + 1e-9)[pairs["item"]])
        signed = signed[np.argsort(self.shingles[signed], kind="stable")]
        self.signature, self.signed_items = self.shingles[signed], pairs["item"][signed]
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self.signature >> np.uint64(44)] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Row, item and containment of every item that a text contains.

        Texts that share a signature hash with an item are candidates; only for
        these are all of the item's shingles looked up.
        """
        for first, rows, hashes in _text_shingles(texts, self.lengths):
            maybe = np.flatnonzero(self.bits[hashes >> np.uint64(44)])
            begin, end = (np.searchsorted(self.signature, hashes[maybe], side) for side in ("left", "right"))
            counts = end - begin
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begin, counts)
            candidates = np.unique(np.repeat(rows[maybe], counts) * len(self.ids) + self.signed_items[at])
            last, have = -1, hashes[:0]
            for row, item in zip(*np.divmod(candidates, max(1, len(self.ids))), strict=True):
                if row != last:
                    last, have = row, np.sort(hashes[rows == row])
                wanted = self.shingles[self.starts[item] : self.starts[item] + self.sizes[item]]
                place = np.minimum(np.searchsorted(have, wanted), len(have) - 1)
                share = np.count_nonzero(have[place] == wanted) / len(wanted)
                if share >= self.containment - 1e-9:
                    yield first + int(row), int(self.ids[item]), float(share)

    def holds_none(self, text: Column) -> Column:
        """True for texts without any of the items."""

        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            out = np.ones(len(texts), bool)
            out[[row for row, _, _ in self.matches(texts)]] = False
            return pa.array(out)

        return clean(text)


def _words(texts: pa.Array) -> Iterator[word_arrays.Words]:
    return word_arrays.words(pc.utf8_lower(texts))


def _text_shingles(texts: pa.Array, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, and rows and hashes of all shingles of these lengths, for a few texts at a time."""
    for found in _words(texts):
        rows, hashes = zip(*(word_arrays.shingles(found, n) for n in lengths), strict=True)
        yield found.first_row, np.concatenate(rows), np.concatenate(hashes)


def item_blocks(
    benchmark: DataFrame, item_column: str, text_column: str, shingle_words: int, containment: float, short_inside: bool = False
) -> Iterator[ItemIndex]:
    """Indexes over all benchmark items, a bounded number of bytes at a time."""
    items = benchmark.select(F.col(item_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    size = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().toPandas()
        if len(part):
            yield ItemIndex(part["id"].tolist(), part["text"].tolist(), shingle_words, containment, short_inside)


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Benchmark items that documents contain.

    Returns ``doc_id``, ``item_id`` and ``containment``, the share of the item's
    distinct shingles that the document has, for shares of at least
    ``containment``. Words are runs of letters and digits in lower case. An item of
    fewer words than a shingle is found wherever its words stand in a row. Null and wordless texts match nothing;
    repeated documents are reported again. Item ids are integers.
    """
    schema = "doc_id long, item_id long, containment double"
    out = documents.sparkSession.createDataFrame([], schema)
    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column))
    for index in item_blocks(benchmark, item_column, item_text_column, shingle_words, containment, short_inside=True):

        def find(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(zip(*index.matches(batch.column(1)))) or [[], [], []]
                doc_ids = batch.column(0).take(pa.array(found[0], pa.int64()))
                columns = [doc_ids, pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

        out = out.union(rows.mapInArrow(find, schema))
    return out


def without_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Documents that contain no benchmark item, with all their columns as they are.

    An item of fewer words than a shingle takes only documents that say nothing
    else: within longer ones, a phrase that short is mostly there by chance.
    """
    for index in item_blocks(benchmark, item_column, item_text_column, shingle_words, containment):
        documents = documents.where(index.holds_none(F.col(text_column)))
    return documents
