"""Bigram language model in an Elias-Fano trie, counted from the corpus it scores.

The first level of the trie holds all words, the second the successors of each
word. Words are kept as sorted hashes and the start of each word's successors as
rising pointers, both Elias-Fano coded; discounted probabilities and back-off
weights take one byte each. The trie is cut into shards by the hash of the first
word. Tasks write the shards as Arrow files to the shared working folder, and
scoring maps these files into memory, so that a task loads only what it looks up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwaal.llm import word_arrays
from kwaal.llm.elias_fano import EliasFano
from kwaal.llm.shared import held_out, written
from kwaal.session import work_dir

# Taken off the count of every bigram and given to the back-off, so that new successors keep a fair share.
DISCOUNT = 0.75
# Each shard covers about this many characters of training text.
SHARD_CHARS = 1 << 25
# A task counts up so many words before it passes the counts on.
COUNT_AT_ONCE = 1 << 22
# Weight of the back-off in words: a context seen this often is trusted by half.
PRIOR_WORDS = 50.0

_STEPS = 32.0  # steps of a quantised probability for each power of ten
_BEGIN, _END = np.uint64(0x5BD1E995A3F1D0C7), np.uint64(0xC2B2AE3D27D4EB4F)  # stand for text begin and end


def quantise(share: np.ndarray) -> np.ndarray:
    """One byte for a share from 1 down to 1e-7.9."""
    return np.clip(np.rint(-np.log10(np.maximum(share, 1e-9)) * _STEPS), 0, 255).astype(np.uint8)


_SHARES = 10 ** (-np.arange(256) / _STEPS)


def token_groups(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, number of rows, row and hash of each token, and where texts begin; every text ends in one end."""
    for found in word_arrays.words(texts, word_arrays.NON_SPACE):
        n, rows = found.n_rows, found.rows
        sizes = np.bincount(rows, minlength=n) + 1
        token = np.full(len(rows) + n, _END)
        token[np.arange(len(rows)) + rows] = found.hashes[0]
        yield found.first_row, n, np.repeat(np.arange(n), sizes), token, np.cumsum(sizes) - sizes


def _before(values: np.ndarray, begins: np.ndarray, at_begin) -> np.ndarray:
    """The value of the token before each token."""
    out = np.roll(values, 1)
    out[begins] = at_begin
    return out


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of words, or of pairs by their first word."""
    return ((keys >> np.uint64(32)) % np.uint64(shards)).astype(np.uint32 if shards > 65536 else np.uint16)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first & np.uint64(0xFFFFFFFF00000000)) | (second >> np.uint64(32))


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], np.add.reduceat(counts, begins) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> Iterator[pa.RecordBatch]:
        token, before = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        held.clear()
        for level, keys in ((1, token), (2, _pair(before, token))):
            keys, counts = np.unique(keys, return_counts=True)
            shard = _shard_of(keys, shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            for i in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[i] : cuts[i + 1]]
                blobs = (keys[part].tobytes(), counts[part].astype(np.uint32).tobytes())
                yield pa.RecordBatch.from_pydict(
                    {"shard": pa.array([i], pa.int32()), "level": pa.array([level], pa.int32()), "keys": [blobs[0]], "counts": [blobs[1]]}
                )

    for batch in batches:
        for _, _, _, token, begins in token_groups(batch.column(0)):
            held.append((token, _before(token, begins, _BEGIN)))
            if sum(len(t) for t, _ in held) >= COUNT_AT_ONCE:
                yield from counted()
    if held:
        yield from counted()


class Shard(NamedTuple):
    """Both levels of the trie for the first words of one shard."""

    words: EliasFano
    word_bits: int  # bits of a word's hash that are kept
    counts: np.ndarray
    back_off: np.ndarray
    starts: EliasFano
    successors: np.ndarray
    shares: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray) -> Shard:
        """From sorted words and pairs with their counts, all pairs of a word included."""
        # So many bits that the low part fills whole bytes; over 2^55 values for each word.
        word_bits = len(words).bit_length() + (64 - len(words).bit_length()) // 8 * 8
        first = np.searchsorted(words >> np.uint64(32), pairs >> np.uint64(32))
        total = np.bincount(first, weights=pair_counts, minlength=len(words))
        shares = quantise((pair_counts - DISCOUNT) / (total[first] + PRIOR_WORDS))
        used = np.bincount(first, weights=_SHARES[shares], minlength=len(words))
        return cls(
            EliasFano.encode(words >> np.uint64(64 - word_bits)),
            word_bits,
            counts,
            quantise(1 - used),
            EliasFano.encode(np.append(0, np.cumsum(np.bincount(first, minlength=len(words))))),
            pairs.astype(np.uint32),
            shares,
        )

    def entries(self, words: np.ndarray) -> np.ndarray:
        """For each word its count, the back-off weight after it and the range of its successors."""
        out = np.zeros((4, len(words)))
        out[1] = 1
        at = self.words.find(words >> np.uint64(64 - self.word_bits))
        known = np.flatnonzero(at >= 0)
        at = at[known]
        out[:, known] = self.counts[at], _SHARES[self.back_off[at]], self.starts.get(at), self.starts.get(at + 1)
        return out

    def successor_shares(self, low: np.ndarray, end: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Share of each token among the successors in its range, 0 where it is none of them."""
        wanted, high, share = (token >> np.uint64(32)).astype(np.uint32), end.copy(), np.zeros(len(token))
        open_ = np.arange(len(token))
        while len(open_):  # binary search in all ranges at once
            middle = (low[open_] + high[open_]) >> 1
            right = self.successors[middle] < wanted[open_]
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
            open_ = open_[low[open_] < high[open_]]
        there = np.flatnonzero(low < end)
        there = there[self.successors[low[there]] == wanted[there]]
        share[there] = _SHARES[self.shares[low[there]]]
        return share

    def save(self, path: str) -> None:
        """Write the arrays as one Arrow file."""
        low = [e.low.shape for e in (self.words, self.starts)]
        arrays = [
            *(a.reshape(-1) for a in (*self.words.arrays, *self.starts.arrays)),
            self.counts, self.back_off, self.successors, self.shares, np.array([self.word_bits, *low[0], *low[1]]),
        ]
        columns = [pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for a in arrays]
        table = pa.table(columns, [str(i) for i in range(len(columns))])
        storage, place = fs.FileSystem.from_uri(path)
        storage.create_dir(place.rpartition("/")[0], recursive=True)
        with storage.open_output_stream(place) as out, pa.ipc.new_file(out, table.schema) as writer:
            writer.write_table(table)

    @classmethod
    def load(cls, path: str) -> Shard:
        """Map a file into memory; from storage that has no local path it is read whole."""
        storage, place = fs.FileSystem.from_uri(path)
        source = pa.memory_map(place) if isinstance(storage, fs.LocalFileSystem) else storage.open_input_file(place)
        columns = pa.ipc.open_file(source).read_all().columns
        *arrays, sizes = (c.chunk(0).values.to_numpy() for c in columns)
        word_bits, *low = map(int, sizes)
        arrays[3], arrays[7] = arrays[3].reshape(low[:2]), arrays[7].reshape(low[2:])
        counts, back_off, successors, shares = arrays[8:]
        return cls(EliasFano(*arrays[:4]), word_bits, counts, back_off, EliasFano(*arrays[4:8]), successors, shares)


_open_shard = lru_cache(maxsize=None)(Shard.load)


class NgramModel(NamedTuple):
    """A trained trie: the files of its shards and the totals of its first level."""

    paths: tuple[str, ...]
    tokens: int
    words: int

    def score(self, texts: pa.Array) -> pa.Array:
        """For each text its tokens, those known, and log10 probabilities by frequency alone and by the model."""
        out = np.zeros((4, len(texts)))
        for first, n, rows, token, begins in token_groups(texts):
            words, place = np.unique(np.append(token, _BEGIN), return_inverse=True)
            count, weight, low, end = self._entries(words)
            before = _before(place[:-1], begins, place[-1])
            share = self._successor_shares(words, low.astype(np.int64), end.astype(np.int64), before, token)
            count = count[place[:-1]]
            alone = (count + 1) / (self.tokens + self.words + 1)
            for i, value in enumerate((None, count > 0, np.log10(alone), np.log10(share + weight[before] * alone))):
                out[i, first : first + n] = np.bincount(rows, weights=value, minlength=n)
        columns = [out[0].astype(np.int64), out[1].astype(np.int64), out[2], out[3]]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_tokens", "n_known", "base_score", "score"])

    def _by_shard(self, shard: np.ndarray) -> Iterator[tuple[Shard, np.ndarray]]:
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(self.paths) + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            yield _open_shard(self.paths[i]), order[cuts[i] : cuts[i + 1]]

    def _entries(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros((4, len(words)))
        for shard, at in self._by_shard(_shard_of(words, len(self.paths))):
            out[:, at] = shard.entries(words[at])
        return out

    def _successor_shares(self, words, low, end, before, token) -> np.ndarray:
        share = np.zeros(len(token))
        some = np.flatnonzero((low < end)[before])
        for shard, at in self._by_shard(_shard_of(words, len(self.paths))[before[some]]):
            at = some[at]
            share[at] = shard.successor_shares(low[before[at]], end[before[at]], token[at])
        return share

    def column(self, text: Column) -> Column:
        """Struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for a text column."""

        @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
        def ngram_score(texts: pa.Array) -> pa.Array:
            return self.score(texts)

        return ngram_score.asNondeterministic()(text)


def train_ngram_model(documents: DataFrame, text_column: str = "text") -> NgramModel:
    """Count all texts and write the trie; a null text counts as an empty one.

    Tokens are what ASCII white space separates, with A-Z lowered, and one end
    for every text.
    """
    texts = documents.select(text_column)
    size = texts.agg(F.sum(F.length(text_column))).first()[0] or 0
    shards = 1 + size // SHARD_CHARS
    folder = work_dir(documents.sparkSession, "llm", "ngrams")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count(batches, shards)

    def build(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        levels = []
        for level in (1, 2):
            some = parts[parts["level"] == level]
            keys = np.frombuffer(b"".join(some["keys"]), np.uint64)
            levels += _added_up(keys, np.frombuffer(b"".join(some["counts"]), np.uint32).astype(np.int64))
        words, counts = levels[:2]
        seen = len(words)
        if _shard_of(_BEGIN, shards) == key[0]:  # comes before words and is none
            at = int(np.searchsorted(words, _BEGIN))
            words, counts = np.insert(words, at, _BEGIN), np.insert(counts, at, 0)
        # A new name for each attempt: the one that is returned is complete.
        path = f"{folder}/{key[0]}-{uuid.uuid4().hex}.arrow"
        Shard.build(words, counts, *levels[2:]).save(path)
        return pd.DataFrame({"shard": [key[0]], "path": [path], "tokens": [int(counts.sum())], "words": [seen]})

    counted = texts.mapInArrow(count, "shard int, level int, keys binary, counts binary")
    built = counted.groupBy("shard").applyInPandas(build, "shard int, path string, tokens long, words long")
    files = {r["shard"]: r for r in written(built, "ngram_shards").collect()}
    if len(files) < shards:  # hardly any text: a shard may have got no word
        empty = f"{folder}/empty.arrow"
        nothing = np.zeros(0, np.uint64)
        Shard.build(nothing, nothing, nothing, nothing).save(empty)
    paths = tuple(files[i]["path"] if i in files else empty for i in range(shards))
    return NgramModel(paths, sum(r["tokens"] for r in files.values()), sum(r["words"] for r in files.values()))


def language_model_scores(documents: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Score every document with a model that never saw one fold of the ids.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by add-one
    word frequencies) and ``score`` (the bigram model's).
    """
    outside = held_out(F.col("doc_id"), folds, fold)
    model = train_ngram_model(documents.where(~outside))
    scored = documents.select("doc_id", outside.alias("held_out"), model.column(F.col("text")).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.n_tokens",
        "found.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "found.base_score",
        "found.score",
    )
