"""Words of Arrow text columns as numpy arrays, without a Python loop over words.

A batch's text buffer is read in place. Every word gets a 64-bit polynomial
hash from one running sum over the bytes, so hashing a word, or only its first
letters, costs a few array operations for the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
# Words of letters and digits; every non-ASCII byte counts as a letter.
LETTERS = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
# Words of anything but ASCII white space.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint64) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, GROUP_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Words(NamedTuple):
    """Words of ``n_rows`` texts, in order: the row of each and its hashes.

    ``hashes[0]`` covers whole words, ``hashes[i]`` their first ``stems[i-1]`` bytes.
    """

    first_row: int
    n_rows: int
    rows: np.ndarray
    hashes: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; null is the empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_groups(bounds: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each; a longer row stands alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _hash_piece(data: np.ndarray, row_starts: np.ndarray, letters: np.ndarray, stems: tuple[int, ...]):
    inside = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = row_starts[row_starts < len(data)]
    begins[at] |= inside[at]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * powers[: len(data)], out=sums[1:])
    before, scale = sums[start], inverses[start]
    hashes = [mix((sums[end] - before) * scale)]
    for k in stems:
        hashes.append(mix((sums[np.minimum(start + k, end)] - before) * scale + np.uint64(k)))
    return start, np.stack(hashes)


def words(
    column: pa.Array, letters: np.ndarray = LETTERS, stems: tuple[int, ...] = (), group_bytes: int = GROUP_BYTES
) -> Iterator[Words]:
    """Hashed words of whole texts, a bounded group of rows at a time (``group_bytes``, at most GROUP_BYTES).

    ASCII letters are hashed in lower case. A text longer than a group is read
    in pieces that end between words.
    """
    data, bounds = text_buffer(column)
    for first, last in row_groups(bounds, group_bytes):
        part = data[bounds[first] : bounds[last]]
        starts = bounds[first : last + 1] - bounds[first]
        if len(part) <= GROUP_BYTES:
            at, hashes = _hash_piece(part, starts, letters, stems)
            rows = np.searchsorted(starts, at, "right") - 1
        else:  # one long text
            pieces, begin = [], 0
            while begin < len(part):
                end = begin + GROUP_BYTES
                while end < len(part) and letters[part[end]] and letters[part[end - 1]]:
                    rest = np.flatnonzero(~letters[part[end : end + GROUP_BYTES]])
                    end = end + int(rest[0]) if len(rest) else min(end + GROUP_BYTES, len(part))
                pieces.append(_hash_piece(part[begin:end], np.zeros(1, np.int64), letters, stems)[1])
                begin = end
            hashes = np.concatenate(pieces, axis=1)
            rows = np.zeros(hashes.shape[1], np.int64)
        yield Words(first, last - first, rows, hashes)


def chain(*parts: np.ndarray) -> np.ndarray:
    """One hash for several words in order, given the arrays of their hashes."""
    out = parts[0]
    for part in parts[1:]:
        out = mix(out * np.uint64(0x2545F4914F6CDD1D) + part)
    return out


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``length`` words, repeats included.

    A text of fewer words, if it has any, is one shingle of all its words.
    """
    rows, word = found.rows, found.hashes[0]
    counts = np.bincount(rows, minlength=found.n_rows)
    size = max(0, len(word) - length + 1)
    whole = rows[:size] == rows[length - 1 :]
    run = chain(*(word[i : i + size][whole] for i in range(length)))
    out_rows, out = [rows[:size][whole]], [run]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        first = np.cumsum(counts) - counts
        for n in range(1, length):
            some = short[counts[short] == n]
            out_rows.append(some)
            out.append(chain(*(word[first[some] + i] for i in range(n))))
    return np.concatenate(out_rows), np.concatenate(out)
