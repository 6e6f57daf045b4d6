"""Partition hash buckets into task-sized tiles and run top-k search within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithlex.llm.characters import concat_ranges
from kithlex.llm.multiprobe import TABLE_BITS

RESULTS_SCHEMA = "query_id bigint, vec_id bigint, row bigint, score double"

# Approximate number of query-candidate scores held in memory at once.
_PAIRS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Tiling:
    """Maps buckets to tiles. A tile covers one hash table, so it has no duplicate rows; skewed buckets span tiles."""

    per_table: int
    crowded: np.ndarray
    """Sorted keys of the skewed buckets: those with more than half a tile's rows, so at most two per tile."""
    pieces: np.ndarray
    """Number of tiles each skewed bucket is split across."""

    def pieces_of(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.crowded, keys)
        return np.where(
            np.append(self.crowded, -1)[indices] == keys,
            np.append(self.pieces, 1)[indices],
            1,
        )

    def tiles(self, keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the tile id for each bucket key, with ``salts`` selecting the split of the bucket."""
        hashes, tables = np.divmod(keys, 1 << TABLE_BITS)
        return tables * self.per_table + (hashes + salts) % self.per_table

    def route(
        self, query_idx: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Group probes by query and tile, returning each group's query index, tile id and bucket keys."""
        counts = self.pieces_of(keys)
        query_idx = np.repeat(query_idx, counts)
        keys = np.repeat(keys, counts)
        tiles = self.tiles(keys, concat_ranges(np.zeros_like(counts), counts))
        order = np.lexsort((tiles, query_idx))
        query_idx, tiles = query_idx[order], tiles[order]
        starts = np.flatnonzero(
            np.diff(query_idx, prepend=-1) | np.diff(tiles, prepend=-1)
        )
        return (
            query_idx[starts],
            tiles[starts],
            pa.ListArray.from_arrays(np.append(starts, len(keys)), keys[order]),
        )


class Tile:
    """A partition of vectors sorted by bucket ``keys``. The row numbers in ``rows`` distinguish duplicate ids."""

    def __init__(
        self, keys: np.ndarray, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray
    ) -> None:
        self._keys, self._starts, self._sizes = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._ids = ids
        self._rows = rows
        self._vectors = vectors
        self._rounding = 1e-12 * np.linalg.norm(vectors, axis=1).max()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, probes: pa.Array, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` rows in each query's buckets, excluding its own id. Null ``probes`` scan all buckets."""
        counts = pc.list_value_length(probes).fill_null(0).to_numpy()
        query_idx = np.repeat(np.arange(len(ids)), counts)
        keys = pc.list_flatten(probes).to_numpy()
        buckets = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        in_tile = self._keys[buckets] == keys
        full_scan_idx = np.flatnonzero(probes.is_null())
        ranges = np.stack([query_idx, self._starts[buckets], self._sizes[buckets]])[
            :, in_tile
        ]
        ranges = np.hstack(
            [
                ranges,
                [full_scan_idx, 0 * full_scan_idx, 0 * full_scan_idx + len(self._ids)],
            ]
        )
        ranges = ranges[:, np.argsort(ranges[0], kind="stable")]
        batch_ids = (
            np.cumsum(np.bincount(ranges[0], ranges[2]))[ranges[0]] // _PAIRS_PER_BATCH
        )
        for batch in (
            np.hsplit(ranges, np.flatnonzero(np.diff(batch_ids)) + 1)
            if ranges.size
            else ()
        ):
            yield self._answer(ids, queries, *batch, k)

    def _scores(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return concatenated dot products of queries with row ranges. Identical ranges share one matrix product."""
        offsets = np.cumsum(sizes) - sizes
        scores = np.empty(sizes.sum())
        order = np.lexsort((sizes, starts))
        for group in np.split(
            order, np.flatnonzero(np.diff(starts[order]) | np.diff(sizes[order])) + 1
        ):
            candidates = self._vectors[starts[group[0]] :][: sizes[group[0]]]
            scores[offsets[group, None] + np.arange(len(candidates))] = (
                queries[query_idx[group]] @ candidates.T
            )
        return scores

    def _answer(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        approx_scores = self._scores(queries, query_idx, starts, sizes)
        candidates = concat_ranges(starts, sizes)
        query_idx, group_starts = np.unique(query_idx, return_index=True)
        results = []
        for i, (start, end) in zip(
            query_idx, pairwise([0, *np.cumsum(np.add.reduceat(sizes, group_starts))])
        ):
            not_self = self._ids[candidates[start:end]] != ids[i]
            scores = np.where(not_self, approx_scores[start:end], -np.inf)
            cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            top_idx = candidates[start:end][
                not_self
                & (scores >= cutoff - self._rounding * np.linalg.norm(queries[i]))
            ]
            # Rescore row by row: unlike a matrix product, this scores identical vectors identically at any position.
            exact_scores = (self._vectors[top_idx] * queries[i]).sum(axis=1)
            top_k = np.lexsort(
                (self._rows[top_idx], self._ids[top_idx], -exact_scores)
            )[:k]
            results.append(
                (np.full(len(top_k), ids[i]), top_idx[top_k], exact_scores[top_k])
            )
        query_ids, matches, scores = map(np.concatenate, zip(*results))
        columns = {
            "query_id": query_ids,
            "vec_id": self._ids[matches],
            "row": self._rows[matches],
            "score": scores,
        }
        return pa.record_batch(columns)
