"""Elias-Fano coded sets of integers: about two bits per key above its low bits, searchable in place.

The low bits of the sorted keys are packed one after another. Their high parts never
decrease, and are written in unary: for each value a one per key that has it, then a
zero. The zeros are pointers: two of them bound the keys with a given high part, and a
binary search among their low bits ends the look-up. The ones lead from a place to its
key, so a set of positions serves as a row of pointers. Arrays may be memory-mapped.
"""

import numpy as np

ONE = np.uint64(1)


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Unsigned integers of ``bits`` bits (at most 63), one after another."""
    packed = np.zeros(len(values) * bits // 64 + 2, np.uint64)
    if bits:
        at = np.arange(len(values), dtype=np.uint64) * np.uint64(bits)
        word, offset = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        np.bitwise_or.at(packed, word, values << offset)
        spill = offset + np.uint64(bits) > 64
        np.bitwise_or.at(packed, word[spill] + 1, values[spill] >> (np.uint64(64) - offset[spill]))
    return packed


def unpack(packed: np.ndarray, bits: int, index: np.ndarray) -> np.ndarray:
    """The integers at these places of a packed array."""
    if not bits:
        return np.zeros(len(index), np.uint64)
    at = index.astype(np.uint64) * np.uint64(bits)
    word, offset = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    # Shifting by 63 - offset and once more keeps the shift below 64.
    return (packed[word] >> offset | packed[word + 1] << (np.uint64(63) - offset) << ONE) & np.uint64((1 << bits) - 1)


def successor(packed: np.ndarray, bits: int, wanted: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Per value its first place in packed[start:stop], which is sorted, that holds no smaller one; ``stop`` if none does."""
    low, stop = start.copy(), stop.copy()
    open_ = np.flatnonzero(low < stop)
    while open_.size:
        middle = (low[open_] + stop[open_]) // 2
        less = unpack(packed, bits, middle) < wanted[open_]
        low[open_[less]] = middle[less] + 1
        stop[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < stop[open_]]
    return low


class EliasFano:
    """A sorted set of distinct unsigned 64-bit keys. ``arrays`` is all there is to store."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.size, self.low_bits, self.low, self.high = size, low_bits, low, high
        self.ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))
        self.zeros = 64 * np.arange(len(high) + 1) - self.ones
        self.mask = np.uint64((1 << low_bits) - 1)

    @classmethod
    def of(cls, keys: np.ndarray) -> "EliasFano":
        size, top = len(keys), int(keys[-1]) if len(keys) else 0
        low_bits = max(0, ((top + 1) // max(size, 1)).bit_length() - 1)
        shift, mask = np.uint64(low_bits), np.uint64((1 << low_bits) - 1)
        unary = np.zeros((size + (top >> low_bits) + 2 + 63) // 64 * 64, np.uint8)
        unary[(keys >> shift).astype(np.int64) + np.arange(size)] = 1
        return cls(size, low_bits, pack(keys & mask, low_bits), np.packbits(unary, bitorder="little").view(np.uint64))

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the one or zero with this rank in the unary part, from 0."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, rank, side="right") - 1
        left, bits, at = rank - before[word], self.high[word] if ones else ~self.high[word], np.zeros(len(rank), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            beyond = left >= below
            left = left - np.where(beyond, below, 0)
            bits = np.where(beyond, bits >> np.uint64(width), bits)
            at += width * beyond
        return 64 * word + at

    def at(self, index: np.ndarray) -> np.ndarray:
        """The keys at these places of the sorted set."""
        high = (self._select(index, True) - index).astype(np.uint64)
        return high << np.uint64(self.low_bits) | unpack(self.low, self.low_bits, index)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key in the sorted set, -1 if it is not there."""
        found = np.full(len(keys), -1, np.int64)
        high = keys >> np.uint64(self.low_bits)
        asked = np.flatnonzero(high < np.uint64(max(0, int(self.zeros[-1]))))
        if not self.size or not len(asked):
            return found
        part, wanted = high[asked].astype(np.int64), keys[asked] & self.mask
        end = self._select(part, False) - part
        start = np.where(part > 0, self._select(np.maximum(part - 1, 0), False) - part + 1, 0)
        low = successor(self.low, self.low_bits, wanted, start, end)
        there = np.flatnonzero(low < end)
        there = there[unpack(self.low, self.low_bits, low[there]) == wanted[there]]
        found[asked[there]] = low[there]
        return found
