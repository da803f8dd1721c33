"""Elias-Fano coding of rising integer sequences, searched with array operations.

A value is split into high and low bits. The high bits stand in a bit string
with a 0 for each possible high part followed by a 1 for each value that has
it; the low bits are stored as whole bytes. This takes about two bits a value
besides the low bytes, and any value can be read or found in place.
"""

from __future__ import annotations

import numpy as np

_SAMPLE = 64
_ONE = np.uint64(1)
_ONES, _ZEROS = np.uint64(0), ~np.uint64(0)  # what to flip in order to look for set or for clear bits


def _select(bits: np.ndarray, flip: np.uint64, samples: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Position of the ``which``-th bit looked for, for an array of numbers.

    ``samples`` has the position of every 64th such bit.
    """
    at = samples[which // _SAMPLE].astype(np.int64)
    need = which % _SAMPLE
    word = at >> 6
    rest = (bits[word] ^ flip) & (~np.uint64(0) << (at & 63).astype(np.uint64))
    seen = np.bitwise_count(rest).astype(np.int64)
    go = np.flatnonzero(need >= seen)
    while len(go):
        need[go] -= seen[go]
        word[go] += 1
        rest[go] = bits[word[go]] ^ flip
        seen[go] = np.bitwise_count(rest[go])
        go = go[need[go] >= seen[go]]
    position = word << 6
    for width in (32, 16, 8, 4, 2, 1):
        low = rest & ((_ONE << np.uint64(width)) - _ONE)
        below = np.bitwise_count(low).astype(np.int64)
        right = need >= below
        need -= below * right
        position += width * right
        rest = np.where(right, rest >> np.uint64(width), low)
    return position


def _samples(bits: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))[::_SAMPLE].astype(np.uint64)


class EliasFano:
    """A non-decreasing sequence of unsigned integers, made of four arrays."""

    def __init__(self, bits: np.ndarray, one_samples: np.ndarray, zero_samples: np.ndarray, low: np.ndarray):
        self.arrays = (bits, one_samples, zero_samples, low)
        self.bits, self.one_samples, self.zero_samples, self.low = self.arrays
        self.size, self.low_bytes = low.shape

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code a sorted array."""
        values = values.astype("<u8")
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bytes = min(7, ((top // max(1, n)).bit_length() + 4) // 8)
        high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
        bits = np.zeros(-(-((top >> (8 * low_bytes)) + n + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(n) + 1] = 1
        bits = np.packbits(bits, bitorder="little").view(np.uint64)
        low = np.ascontiguousarray(values.view(np.uint8).reshape(n, 8)[:, :low_bytes])
        return cls(bits, _samples(bits), _samples(~bits), low)

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for i in range(self.low_bytes):
            out |= self.low[at, i].astype(np.uint64) << np.uint64(8 * i)
        return out

    def get(self, at: np.ndarray) -> np.ndarray:
        """Values at the given places."""
        at = np.asarray(at, np.int64)
        high = _select(self.bits, _ONES, self.one_samples, at) - at - 1
        return (high.astype(np.uint64) << np.uint64(8 * self.low_bytes)) | self._low(at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1 where the sequence doesn't have it."""
        out = np.full(len(values), -1)
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        open_ = np.flatnonzero(high < len(self.bits) * 64 - self.size)
        if not self.size or not len(open_):
            return out
        high, values = high[open_], values[open_]
        bit = _select(self.bits, _ZEROS, self.zero_samples, high) + 1
        at = bit - high - 1
        low = values & ((_ONE << np.uint64(8 * self.low_bytes)) - _ONE)
        while len(open_):  # step through the few values with this high part
            inside = (bit < len(self.bits) * 64) & (at < self.size)
            inside[inside] = (self.bits[bit[inside] >> 6] >> (bit[inside] & 63).astype(np.uint64)) & _ONE == 1
            open_, low, bit, at = open_[inside], low[inside], bit[inside], at[inside]
            hit = self._low(at) == low
            out[open_[hit]] = at[hit]
            open_, low, bit, at = open_[~hit], low[~hit], bit[~hit] + 1, at[~hit] + 1
        return out
