"""Ascending integers in little more than two bits and their low bits (Elias-Fano)."""

from __future__ import annotations

import numpy as np

WORD = np.uint64
EACH, TOPS = WORD(0x0101010101010101), WORD(0x8080808080808080)
#: For each byte, the places of its ones.
NTH_ONE = np.array([[*(i for i in range(8) if b >> i & 1), *[0] * 8][:8] for b in range(256)])


class MonotoneSequence:
    """Distinct ascending unsigned integers that can be searched without unpacking.

    Their lowest ``bits`` bits are stored end to end. The rest splits them into buckets,
    of which a bit vector gives the sizes: a one for each integer, then a zero. ``zeros``
    counts the zeros before each word of it. The arrays may lie in a mapped file."""

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, bits: int):
        self.low, self.high, self.zeros, self.bits = low, high, zeros, int(bits)
        # One integer may begin at any bit, so eight bytes are read from the byte it begins in.
        self.reads = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))

    @classmethod
    def of(cls, values: np.ndarray) -> MonotoneSequence:
        n = len(values)
        bits = min(max((int(values[-1]) // n).bit_length() - 1, 0), 56) if n else 0
        chunks = [
            np.packbits(np.unpackbits((v & WORD((1 << bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :bits], bitorder="little")
            for v in (values[i : i + (1 << 16)] for i in range(0, n, 1 << 16))
        ]
        buckets = int(values[-1] >> WORD(bits)) + 1 if n else 1
        ones = np.zeros(buckets + n + 63 & ~63, np.uint8)
        ones[buckets + n :] = 1
        for i in range(0, n, 1 << 16):
            some = (values[i : i + (1 << 16)] >> WORD(bits)).astype(np.int64)
            ones[some + np.arange(i, i + len(some))] = 1
        high = np.packbits(ones, bitorder="little").view("<u8")
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))])
        return cls(np.concatenate([*chunks, np.zeros(8, np.uint8)]), high, zeros, bits)

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """The place of each numbered zero in the bit vector."""
        word = np.searchsorted(self.zeros, number, "right") - 1
        rest, free = (number - self.zeros[word]).astype(WORD), ~self.high[word]
        # Zeros up to each byte of the word, side by side in one word.
        count = free - (free >> WORD(1) & EACH * WORD(0x55))
        count = (count & EACH * WORD(0x33)) + (count >> WORD(2) & EACH * WORD(0x33))
        upto = (count + (count >> WORD(4)) & EACH * WORD(0x0F)) * EACH
        passed = np.bitwise_count((rest * EACH | TOPS) - upto & TOPS).astype(WORD) * WORD(8)
        rest -= (upto << WORD(8)) >> passed & WORD(0xFF)
        return 64 * word + passed.astype(np.int64) + NTH_ONE[(free >> passed & WORD(0xFF)).astype(np.intp), rest.astype(np.intp)]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The low bits of the integers at some places."""
        bit = at * self.bits
        return (self.reads[bit >> 3] >> (bit & 7).astype(WORD)) & WORD((1 << self.bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: the successor within its bucket is compared."""
        found = np.full(len(values), -1)
        bucket = values >> WORD(self.bits)
        inside = np.flatnonzero(bucket < WORD(self.zeros[-1]))
        if not len(inside):
            return found
        bucket, low = bucket[inside].astype(np.int64), values[inside] & WORD((1 << self.bits) - 1)
        begin = np.where(bucket > 0, self._zero(np.maximum(bucket - 1, 0)) - bucket + 1, 0)
        end = last = self._zero(bucket) - bucket
        open_ = np.flatnonzero(begin < end)
        begin, end = begin.copy(), end.copy()
        while len(open_):
            middle = (begin[open_] + end[open_]) >> 1
            less = self[middle] < low[open_]
            begin[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[begin[open_] < end[open_]]
        held = np.flatnonzero(begin < last)
        held = held[self[begin[held]] == low[held]]
        found[inside[held]] = begin[held]
        return found
