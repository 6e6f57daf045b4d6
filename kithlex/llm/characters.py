"""Vectorized tokenization and hashing over a batch of texts stored as a single array of code points."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np

# Character classes. Letters from caseless scripts are treated as lowercase.
SPACE, SYMBOL, DIGIT, LOWER, UPPER = range(5)

NEWLINE = ord("\n")

# An odd multiplier, and the two constants of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@cache
def kind_table() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    all_chars = np.arange(0x110000, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(all_chars)
    masks = [
        is_letter & np.strings.isupper(all_chars),
        is_letter,
        np.strings.isdigit(all_chars),
        np.strings.isspace(all_chars),
    ]
    return np.select(masks, [UPPER, LOWER, DIGIT, SPACE], SYMBOL).astype(np.uint8)


@cache
def lower_table() -> np.ndarray:
    """Return a lookup table from code point to lowercase code point."""
    table = np.arange(0x110000, dtype=np.uint64)
    uppercase_codes = np.flatnonzero(kind_table() == UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


@cache
def shape_table() -> np.ndarray:
    """Return a word shape table: ``X`` for uppercase, ``x`` for other letters, ``0`` for digits, the rest unchanged."""
    table = np.arange(0x110000, dtype=np.uint64)
    for kind, shape in ((UPPER, "X"), (LOWER, "x"), (DIGIT, "0")):
        table[kind_table() == kind] = ord(shape)
    return table


@dataclass(frozen=True)
class Characters:
    """The concatenated code points of a batch of texts, with a newline after each text."""

    codes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray
    """The start offset of each text, followed by the length of ``codes``."""

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        return cls(
            codes,
            kind_table().take(codes),
            np.cumsum([0, *(len(text) + 1 for text in texts)]),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be in ascending order."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(counts)), counts)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair from ``starts`` and ``counts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def combine_hashes(hashes: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine unsigned 64-bit arrays element-wise into 64-bit hashes. The result depends on argument order."""
    for other in others:
        hashes = hashes * _HASH_BASE + other
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes = (hashes ^ (hashes >> shift)) * multiplier
    return hashes ^ (hashes >> 31)


@lru_cache(maxsize=2)
def _hash_base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def hash_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit rolling hash for each non-empty slice of an array of 64-bit values."""
    powers, inverse_powers = _hash_base_powers(1 << max(20, len(values).bit_length()))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.view(np.uint64) * powers[: len(values)], out=prefix_sums[1:])
    return combine_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix with the number of occurrences of each (row, column) index pair."""
    return np.bincount(
        rows * shape[1] + columns, minlength=shape[0] * shape[1]
    ).reshape(shape)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


class HashIndex:
    """A lookup index over a fixed set of well-mixed 64-bit hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.keys = np.unique(hashes)
        # Prefilter on the low bits to reject nearly all missing hashes before the binary search.
        self._occupied = np.zeros(1 << min(26, len(self.keys).bit_length() + 5), bool)
        self._occupied[self._slots(self.keys)] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` found in the set, and their corresponding indices in ``keys``."""
        candidate_indices = np.flatnonzero(self._occupied.take(self._slots(hashes)))
        candidate_hashes = hashes[candidate_indices]
        key_indices = np.minimum(
            np.searchsorted(self.keys, candidate_hashes), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == candidate_hashes
        return candidate_indices[is_match], key_indices[is_match]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the 1-based index of each hash in ``keys``, or 0 if it is missing."""
        ids = np.zeros(len(hashes), np.intp)
        match_indices, key_indices = self.find(hashes)
        ids[match_indices] = key_indices + 1
        return ids

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)
