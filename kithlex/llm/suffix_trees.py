"""Word-level sparse suffix trees: suffix sampling and per-task repeat detection within subtrees.

Only *anchored* suffixes are leaves. A window's anchor is its minimizer: the position of its ``anchor_words``-word
n-gram with the smallest hash. This depends only on the window's content, so identical windows have their anchors at
the same offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithlex.llm.characters import hash_slices, combine_hashes, concat_ranges, find_runs

# Anchors are selected for this many windows at a time, so a word position in a section fits in a hash's low bits.
SECTION_WINDOWS = 1 << 18
_PLACE_BITS = 20


@dataclass(frozen=True)
class RepeatRule:
    """Minimum repeat length and search partitioning settings. Only ``window_words`` affects the result."""

    window_words: int = 50
    anchor_words: int = 16
    group_bytes: int = 16 << 20
    """Maximum total text size of the suffixes sharing a prefix. A task needs about ten times as much memory."""

    def __post_init__(self) -> None:
        if not (
            0 < self.anchor_words <= self.window_words <= 1_024 and self.group_bytes > 0
        ):
            raise ValueError(f"invalid settings: {self}")


class Anchors(NamedTuple):
    """Anchored suffixes. Positions are word offsets into the concatenated texts."""

    owners: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    """Start position of the first window with this anchor."""
    ends: np.ndarray
    """End position of the last window with this anchor."""
    hashes: np.ndarray
    """Hash of the suffix's first ``anchor_words`` words."""
    numbers: np.ndarray
    """Dense rank of the hash within its text."""


class SpacedWords:
    """Word offsets for a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._content = b" ".join([*texts, b" " * 8])
        codes = np.frombuffer(self._content, np.uint8)
        self.starts, self._ends = find_runs(
            (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
        )
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        """Position of each text's first word, followed by the total word count."""

    def phrase(self, first: int, end: int) -> bytes:
        """Return the words in ``[first, end)``, joined by single spaces."""
        return (
            b" ".join(self._content[self.starts[first] : self._ends[end - 1]].split())
            if first < end
            else b""
        )

    def anchors(self, config: RepeatRule) -> Anchors:
        """Return the anchors of all windows that do not cross a text boundary."""
        sections = (
            self._choose(start, config)
            for start in range(0, len(self.starts) + 1, SECTION_WINDOWS)
        )
        positions, starts, ends, hashes = map(np.concatenate, zip(*sections))
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        starts = np.maximum(starts, self.bounds[text_idx])
        ends = np.minimum(ends, self.bounds[text_idx + 1])
        valid_idx = np.flatnonzero(ends - starts >= config.window_words)
        valid_idx = valid_idx[np.lexsort((hashes[valid_idx], text_idx[valid_idx]))]
        text_idx = text_idx[valid_idx]
        hashes = hashes[valid_idx]
        run_ids = np.cumsum(hashes != np.roll(hashes, 1))
        ranks = run_ids - run_ids[np.searchsorted(text_idx, text_idx)]
        return Anchors(
            text_idx,
            positions[valid_idx],
            starts[valid_idx],
            ends[valid_idx],
            hashes,
            ranks,
        )

    def _word_hashes(self, words: slice) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes. The suffix tree resolves collisions."""
        starts = self.starts[words]
        lengths = self._ends[words] - self.starts[words]
        u64_view = np.ndarray(
            len(self._content) - 7, "<u8", self._content, strides=(1,)
        )
        pad_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
        heads = u64_view[starts] << pad_bits
        tails = u64_view[starts + np.maximum(lengths - 8, 0)] << pad_bits
        return combine_hashes(heads >> pad_bits, tails, lengths.view(np.uint64))

    def _choose(self, start: int, config: RepeatRule) -> tuple[np.ndarray, ...]:
        """Return one section's anchor positions, window starts, window ends and hashes, ignoring text boundaries."""
        word_hashes = self._word_hashes(
            slice(start, start + SECTION_WINDOWS + config.window_words - 1)
        )
        positions = np.arange(len(word_hashes) - config.anchor_words + 1)
        hashes = hash_slices(word_hashes, positions, positions + config.anchor_words)
        minimizers = hashes >> _PLACE_BITS << _PLACE_BITS | positions.view(np.uint64)
        span = 1
        while step := min(span, config.window_words - config.anchor_words + 1 - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        anchors = minimizers.view(np.int64) & ((1 << _PLACE_BITS) - 1)
        run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        ends = np.append(run_starts, len(anchors))[1:] + config.window_words - 1
        return (
            start + anchors[run_starts],
            start + run_starts,
            start + ends,
            hashes[anchors[run_starts]],
        )


class SuffixTree:
    """A compressed trie over rows of symbols, each terminated by its first zero.

    It is stored as the sorted leaves plus a longest common prefix (LCP) array comparing each leaf with the previous
    one. An internal node of depth d is a maximal run of leaves linked by LCP values of at least d.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._leaves = np.argsort(
            symbols.view(f"S{symbols.shape[1] * symbols.itemsize}").ravel()
        )
        sorted_rows = symbols[self._leaves]
        matches = (sorted_rows[1:] == sorted_rows[:-1]) & (sorted_rows[1:] > 0)
        self._depths = np.append(
            0, np.logical_and.accumulate(matches, axis=1).sum(axis=1)
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return an id for each row's highest ancestor at ``depth`` or deeper, falling back to its own leaf."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._depths < depth)
        return node_ids


def _encode_phrases(
    phrases: pa.ChunkedArray, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode phrases as zero-padded rows of positive word ids. Return the rows and their word counts."""
    phrases = phrases.combine_chunks()
    words = pc.split_pattern(pc.if_else(pc.equal(phrases, b""), None, phrases), b" ")
    counts = pc.list_value_length(words).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(counts)), counts)
    columns = concat_ranges(np.zeros_like(counts), counts)
    symbols = np.zeros((len(counts), width), np.int32)
    word_ids = pc.list_flatten(words).dictionary_encode().indices.to_numpy()
    symbols[rows, counts[rows] - 1 - columns if backwards else columns] = word_ids + 1
    return symbols, counts


def find_repeats_in_subtrees(suffixes: pa.Table, config: RepeatRule) -> pa.RecordBatch:
    """Return ``(doc_id, version, start, end, source_id)`` spans of each suffix's windows seen in an earlier document.

    ``suffixes`` contains all leaves under a set of prefixes, each with the words ``before`` and ``after`` its ``place``
    that its windows cover. A deep node is a right-maximal repeat, and a second tree over the reversed left context
    determines how far it extends to the left. Leaves share a window if they share a node in each tree and the two
    depths add up to the window length.
    """
    suffixes = suffixes.sort_by("doc_id")
    doc_ids = suffixes["doc_id"].to_numpy()
    positions = suffixes["place"].to_numpy()
    num_offsets = config.window_words - config.anchor_words + 1
    after, after_counts = _encode_phrases(
        suffixes["after"], config.window_words, backwards=False
    )
    before, before_counts = _encode_phrases(
        suffixes["before"], num_offsets, backwards=True
    )
    right_tree = SuffixTree(after)
    left_tree = SuffixTree(before)
    starts = positions.copy()
    ends = positions.copy()
    source_ids = doc_ids.copy()
    for left_depth in range(num_offsets):
        right_depth = config.window_words - left_depth
        leaves = np.flatnonzero(
            (before_counts >= left_depth) & (after_counts >= right_depth)
        )
        node_keys = (
            right_tree.nodes(right_depth)[leaves] * (len(positions) + 1)
            + left_tree.nodes(left_depth)[leaves]
        )
        _, first_leaves, group_idx = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        earliest_ids = doc_ids[leaves[first_leaves]][group_idx]
        source_ids[leaves] = np.minimum(source_ids[leaves], earliest_ids)
        repeated = leaves[earliest_ids < doc_ids[leaves]]
        starts[repeated] = positions[repeated] - left_depth
        ends[repeated] = np.maximum(ends[repeated], positions[repeated] + right_depth)
    spans = {
        "doc_id": doc_ids,
        "version": suffixes["version"].to_numpy(),
        "start": starts,
        "end": ends,
    }
    return pa.record_batch(spans | {"source_id": source_ids}).filter(
        source_ids < doc_ids
    )
