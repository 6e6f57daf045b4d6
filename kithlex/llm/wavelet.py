"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorized rank and select queries."""

from collections.abc import Collection

import numpy as np


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self.zeros = len(bits) - int(self._before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word, bit = np.divmod(positions, 64)
        return self._before[word] + np.bitwise_count(
            self._words[word] & ((1 << bit.astype(np.uint64)) - 1)
        )


class WaveletMatrix:
    """A sequence of small integer symbols, stored as one bit vector per bit position, most significant first.

    Each level stably partitions the symbols of the previous level, zero bits first. Equal symbols therefore end up
    contiguous, and mapping a position to the next level takes one rank query.
    """

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self._size = len(symbols)
        self._levels: dict[int, BitVector] = {}
        for bit in reversed(range(bits)):
            is_set = symbols & (1 << bit) > 0
            self._levels[bit] = BitVector(is_set)
            if bit:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def rank(self, symbols: Collection[int], positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position."""
        counts = np.zeros(len(positions), np.int64)
        for symbol in symbols:
            offsets = np.append(0, positions)
            for bit, level in self._levels.items():
                offsets = (
                    level.zeros + level.rank(offsets)
                    if symbol >> bit & 1
                    else offsets - level.rank(offsets)
                )
            counts += offsets[1:] - offsets[0]
        return counts

    def select(self, symbols: Collection[int], ranks: np.ndarray) -> np.ndarray:
        """Find the position of the n-th (zero-based) occurrence of any of ``symbols`` for each n in ``ranks``.

        Uses binary search over rank queries. Returns the sequence length where there are too few occurrences.
        """
        positions = np.zeros(len(ranks), np.int64)
        for bit in reversed(range(self._size.bit_length())):
            probes = np.minimum(positions + (1 << bit), self._size)
            positions = np.where(self.rank(symbols, probes) <= ranks, probes, positions)
        return positions
