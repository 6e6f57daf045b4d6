"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code, so that similar fingerprints share a key.

The code is perfect: every 23-bit word is within Hamming distance three of exactly one of its 4,096 codewords. When
two words differ in one bit, one of them has odd parity. An odd-parity word is keyed by its own codeword and those of
all its neighbours (one or six in total), and an even-parity word only by its own, so the two always share a key.

A fingerprint is split into three segments. By the pigeonhole principle, three differing bits either fall one per
segment, or leave one segment identical and another with at most one difference. Each case has its own key layout.
"""

from enum import Enum, auto
from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101

# The bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class SegmentMode(Enum):
    """How a segment is encoded in a key."""

    EXACT = auto()
    FUZZY = auto()
    IGNORED = auto()


_KEY_LAYOUTS = ((SegmentMode.FUZZY,) * 3, *permutations(SegmentMode))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each 23-bit polynomial modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns that lead to its six nearest codewords, nearest first.

    A word three bits from its codeword is four bits from five others. For any other word, only the first entry is set.
    """
    table = np.full((1 << CHECK_BITS, 6), -1)
    entry_counts = np.zeros(1 << CHECK_BITS, int)
    error_patterns = [
        sum(bits)
        for weight in range(5)
        for bits in combinations([1 << bit for bit in range(WORD_BITS)], weight)
    ]
    for pattern, syndrome in zip(error_patterns, _syndromes(np.array(error_patterns))):
        table[syndrome, entry_counts[syndrome]] = pattern
        entry_counts[syndrome] += 1
    return table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the codeword indices used as its keys, padded to six with -1."""
    error_patterns = _build_correction_table()[_syndromes(words)]
    error_patterns[np.bitwise_count(words) % 2 == 0, 1:] = -1
    return np.where(
        error_patterns < 0, -1, (words[:, None] ^ error_patterns) >> CHECK_BITS
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of signed 64-bit fingerprints (about fifty each) and the fingerprint index of each key.

    Two fingerprints that differ in at most ``MAX_DISTANCE`` bits always share a key.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    all_keys, all_source_rows = [], []
    for layout_id, layout in enumerate(_KEY_LAYOUTS, start=1):
        keys = np.zeros_like(fingerprints)
        source_rows = np.arange(len(fingerprints))
        for mode, segment, indices in zip(layout, segments, codewords):
            if mode is SegmentMode.EXACT:
                keys = keys << WORD_BITS | segment[source_rows]
            elif mode is SegmentMode.FUZZY:
                rows, columns = np.nonzero(indices[source_rows] >= 0)
                keys = keys[rows] << INDEX_BITS | indices[source_rows[rows], columns]
                source_rows = source_rows[rows]
        all_keys.append(keys << 3 | layout_id)
        all_source_rows.append(source_rows)
    return np.concatenate(all_keys), np.concatenate(all_source_rows)
