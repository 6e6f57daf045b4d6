"""Detect benchmark contamination in training documents with size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles that occur in the document.
MinHash estimates Jaccard similarity instead, which is tiny between a short item and a long document. Items are
therefore partitioned by size, and for each partition documents are split into windows no larger than its items.
Under a random permutation, the minimum of an item's ``q`` shingles is one of the ``s`` shared with the document with
probability ``s / q``. It is then also the minimum of its window of ``w`` shingles with probability at least
``q / (q + w - 1)``, regardless of its position in the document. Each partition uses enough permutations to keep the
false negative probability below ``miss_chance`` under this bound. Candidates are then verified on the actual words.

Words are runs of letters and digits after case folding, so matching ignores case, punctuation and layout. In scripts
written without spaces, each character is treated as a word, which yields character shingles.
"""

import logging
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, octet_length

from kithlex.llm.batches import (
    Materializer,
    broadcast_blocks,
    iter_text_chunks,
    make_text_udf,
)
from kithlex.llm.characters import (
    DIGIT,
    Characters,
    HashIndex,
    hash_slices,
    combine_hashes,
    concat_ranges,
    find_runs,
)
from kithlex.llm.sections import split_sections, separate_long_texts
from kithlex.operators.skew import repartition_if_small

_log = logging.getLogger(__name__)

Match = tuple[int | None, int, float]
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, shared_shingles: int, containment: double>>"
)

# Index overhead per item, excluding its text: about forty signature entries.
_ITEM_BYTES = 1_000

# Inclusive code point ranges for Thai and Lao, Myanmar, Khmer, kana and Han characters.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3005, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)
UNSPACED_RANGES = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_SCRIPTS
)
_WORD_BOUNDARY_PATTERN = re.compile(rf"[\s{UNSPACED_RANGES}]")


@dataclass(frozen=True)
class ContainmentConfig:
    """Match criteria and the per-pass size limit of the benchmark index."""

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 5
    """Shorter items match by chance and do not indicate leakage. An unspaced-script character counts as half a word."""
    miss_chance: float = 1e-9
    index_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and min(self.shingle_words, self.min_words) > 0
        ):
            raise ValueError(f"invalid settings: {self}")

    def permutations(self, item_size: int, window_size: int) -> int:
        """Return the number of permutations needed to meet ``miss_chance`` for an item of ``item_size`` shingles."""
        hit_prob = math.ceil(self.threshold * item_size - 1e-9) / (
            item_size + window_size - 1
        )
        return (
            1
            if hit_prob >= 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-hit_prob))
        )


@cache
def _unspaced_script_table() -> np.ndarray:
    table = np.zeros(0x110000, bool)
    for first, last in UNSPACED_SCRIPTS:
        table[first : last + 1] = True
    return table


class Words:
    """A batch of texts tokenized into words."""

    def __init__(self, texts: Sequence[str]) -> None:
        self._texts = [text.casefold() for text in texts]
        self._characters = Characters.of(self._texts)
        in_word = self._characters.kinds >= DIGIT
        is_unspaced = _unspaced_script_table().take(self._characters.codes)
        starts, ends = find_runs(in_word & ~is_unspaced)
        self._singles = np.flatnonzero(in_word & is_unspaced)
        indices = np.searchsorted(starts, self._singles)
        self._starts, self._ends = np.insert(starts, indices, self._singles), np.insert(
            ends, indices, self._singles + 1
        )
        self._bounds = np.searchsorted(self._starts, self._characters.offsets)
        self._hashes = hash_slices(self._characters.codes, self._starts, self._ends)
        self.counts = np.diff(self._bounds)

    def lengths(self) -> np.ndarray:
        """Return the word count of each text, counting each unspaced-script character as half a word."""
        return (
            self.counts
            - np.diff(np.searchsorted(self._singles, self._characters.offsets)) / 2
        )

    def of(self, row: int, skip: int = 0) -> list[str]:
        """Return the words of the text at ``row``, omitting the first ``skip``."""
        word_range = slice(self._bounds[row] + skip, self._bounds[row + 1])
        offset = self._characters.offsets[row]
        spans = map(
            slice,
            (self._starts[word_range] - offset).tolist(),
            (self._ends[word_range] - offset).tolist(),
        )
        return list(map(self._texts[row].__getitem__, spans))

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and the shingle count of each text."""
        counts = np.maximum(self.counts - width + 1, 0)
        total = max(len(self._hashes) - width + 1, 0)
        all_hashes = combine_hashes(
            *(self._hashes[offset : offset + total] for offset in range(width))
        )
        return all_hashes[concat_ranges(self._bounds[:-1], counts)], counts


def shingles(words: Sequence[str], width: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(width)))


def _iter_overlapping_sections(text: str, overlap: int) -> Iterator[Words]:
    """Yield the words of each section, prefixed with the preceding ``overlap`` words."""
    overlap_words: list[str] = []
    for section in split_sections(text, _WORD_BOUNDARY_PATTERN):
        yield (words := Words([" ".join([*overlap_words, section])]))
        overlap_words = words.of(0, skip=max(words.counts[0] - overlap, 0))


def _multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which defines a permutation of the 64-bit hashes."""
    return combine_hashes(np.arange(1, count + 1, dtype=np.uint64)) | 1


class SizePartition:
    """MinHash signatures of the items whose shingle count is in ``[window_size, 2 * window_size)``."""

    def __init__(
        self, window_size: int, items: dict[int, np.ndarray], config: ContainmentConfig
    ) -> None:
        self._window = window_size
        self._multipliers = _multipliers(
            max(
                config.permutations(len(hashes), window_size)
                for hashes in items.values()
            )
        )
        signatures = np.concatenate(
            [
                np.outer(self._multipliers, hashes).min(axis=1)
                for hashes in items.values()
            ]
        )
        order = np.argsort(signatures)
        self._index = HashIndex(signatures)
        self._bounds = np.append(
            np.searchsorted(signatures[order], self._index.keys), len(order)
        )
        self._items = np.repeat(np.fromiter(items, np.int32), len(self._multipliers))[
            order
        ]

    def candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the ``(text, item)`` index pairs where a window of the text shares a MinHash value with the item."""
        window_counts = -(-counts // self._window)
        text_ids = np.repeat(np.arange(len(counts)), window_counts)
        ends = np.cumsum(counts)
        starts = (ends - counts)[text_ids] + concat_ranges(
            np.zeros_like(window_counts), window_counts
        ) * self._window
        # One column per window. Each text's final window is padded with its last shingle.
        windows = hashes[
            np.minimum(starts + np.arange(self._window)[:, None], ends[text_ids] - 1)
        ]
        signatures = np.concatenate(
            [(windows * multiplier).min(axis=0) for multiplier in self._multipliers]
        )
        hits, keys = self._index.find(signatures)
        rows, keys = np.unique(
            np.stack([text_ids[hits % max(len(text_ids), 1)], keys]), axis=1
        )
        sizes = self._bounds[keys + 1] - self._bounds[keys]
        return set(
            zip(
                np.repeat(rows, sizes).tolist(),
                self._items[concat_ranges(self._bounds[keys], sizes)].tolist(),
            )
        )


class BenchmarkIndex:
    """Search index over a block of benchmark items, partitioned by shingle width and count."""

    def __init__(self, items: pa.Table, config: ContainmentConfig) -> None:
        self._rule = config
        self._ids = items["item_id"].to_pylist()
        self._phrases: list[str] = []
        items_by_size, num_short = defaultdict(dict), 0
        for words in map(Words, iter_text_chunks(items["text"])):
            widths = np.where(
                words.lengths() >= config.min_words,
                np.minimum(words.counts, config.shingle_words),
                0,
            )
            num_short += np.count_nonzero(widths == 0)
            for width in set(widths.tolist()) - {0}:
                hashes, counts = words.shingle_hashes(width)
                hashes_by_item = np.split(hashes, np.cumsum(counts)[:-1])
                for row in np.flatnonzero(widths == width).tolist():
                    distinct = np.unique(hashes_by_item[row])
                    items_by_size[width, 1 << (len(distinct).bit_length() - 1)][
                        len(self._phrases) + row
                    ] = distinct
            self._phrases += [" ".join(words.of(row)) for row in range(len(widths))]
        if num_short:
            _log.warning(
                "%d benchmark items are too short to search for; unspecific_items() lists them",
                num_short,
            )
        self._partitions = defaultdict(list)
        for (width, window_size), partition_items in items_by_size.items():
            self._partitions[width].append(
                SizePartition(window_size, partition_items, config)
            )

    def search(self, texts: list[str]) -> list[list[Match]]:
        """Return the ``(item_id, shared_shingles, containment)`` matches for each text."""
        short_texts, long_texts = separate_long_texts(texts)
        words = Words(short_texts)
        matches: list[list[Match]] = [[] for _ in texts]
        for width in self._partitions:
            for row, items in self._suspects(words, width).items():
                matches[row] += self._verified(
                    set(shingles(words.of(row), width)), items, width
                )
            for row, text in long_texts.items():
                matches[row] += self._search_sections(text, width)
        return matches

    def _suspects(self, words: Words, width: int) -> dict[int, list[int]]:
        """Return the candidate items for each text."""
        hashes, counts = words.shingle_hashes(width)
        candidates = defaultdict(list)
        for partition in self._partitions[width]:
            for row, item in sorted(partition.candidates(hashes, counts)):
                candidates[row].append(item)
        return candidates

    def _search_sections(self, text: str, width: int) -> Iterator[Match]:
        """Search a long text, verifying each candidate against all sections because its shingles may span several."""
        items = {
            item
            for words in _iter_overlapping_sections(text, width - 1)
            for item in self._suspects(words, width)[0]
        }
        if candidate_shingles := {
            shingle for item in items for shingle in self._shingles(item, width)
        }:
            matched_shingles = set()
            for words in _iter_overlapping_sections(text, width - 1):
                matched_shingles |= candidate_shingles.intersection(
                    shingles(words.of(0), width)
                )
            yield from self._verified(matched_shingles, sorted(items), width)

    def _shingles(self, item: int, width: int) -> set[tuple[str, ...]]:
        return set(shingles(self._phrases[item].split(" "), width))

    def _verified(
        self, text_shingles: set[tuple[str, ...]], items: list[int], width: int
    ) -> Iterator[Match]:
        for item in items:
            item_shingles = self._shingles(item, width)
            num_shared = len(item_shingles & text_shingles)
            if num_shared / len(item_shingles) >= self._rule.threshold:
                yield self._ids[item], num_shared, num_shared / len(item_shingles)


def _iter_block_matches(
    benchmark: DataFrame, config: ContainmentConfig
) -> Iterator[tuple[Column, Materializer]]:
    """Yield a column of ``text`` matches and a materializer per benchmark block; see :func:`broadcast_blocks`."""
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    size = octet_length("text") + _ITEM_BYTES
    for index, materialize in broadcast_blocks(
        items, size, config.index_bytes, lambda block: BenchmarkIndex(block, config)
    ):
        search_udf = make_text_udf(
            benchmark.sparkSession,
            lambda texts, index=index: index.value.search(texts),
            _MATCHES_SCHEMA,
        )
        yield search_udf("text"), materialize


def find_short_items(
    benchmark: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return ``(item_id, text, words)`` for distinct items shorter than ``config.min_words``, including null texts."""
    word_count_udf = make_text_udf(
        benchmark.sparkSession, lambda texts: Words(texts).lengths(), "double"
    )
    items = benchmark.select("item_id", "text").distinct()
    return items.withColumn("words", word_count_udf("text")).filter(
        col("words") < config.min_words
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``(doc_id, item_id, shared_shingles, containment)`` for each benchmark item found in a document.

    Documents are ``(doc_id, text)`` rows and items are ``(item_id, text)`` rows; other columns are ignored and null
    ids are passed through. Null texts and texts without words match nothing. Items reported by :func:`find_short_items`
    are skipped and their count is logged; any other item shorter than a shingle must occur in full to match.
    Items are deduplicated, but duplicate documents are each reported. If either input is empty, so is the result.

    Documents are never shuffled. They are scanned once per ``config.index_bytes`` of the benchmark index.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    match_dfs = (
        materialize(texts.select("doc_id", inline(matches)))
        for matches, materialize in _iter_block_matches(benchmark, config)
    )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` match, unchanged. An empty benchmark keeps all rows."""
    documents = repartition_if_small(documents)
    for matches, materialize in _iter_block_matches(benchmark, config):
        documents = materialize(documents.filter(F.size(matches) == 0))
    return documents
