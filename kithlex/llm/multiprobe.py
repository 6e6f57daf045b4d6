"""Multi-probe locality-sensitive hashing (LSH) with Gaussian (2-stable) projections (Lv et al., 2007).

Vectors are partitioned into bands of similar norm (Yan et al., 2018). Each vector is divided by its band's maximum norm
and augmented with one coordinate to give it unit norm. Within a band, this reduces maximum inner product search to
nearest neighbour search for a normalized query. High-norm outliers get their own bands, so they do not distort the
scaling of the other vectors.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from kithlex.llm.characters import combine_hashes, l2_normalize_rows

TABLE_BITS = 6

# Projection slot width, as a multiple of the typical distance between a query and its neighbours.
_WIDTH_IN_DISTANCES = 3.0

# Candidate numbers of projections per table to evaluate during tuning.
_HASH_DEPTHS = (2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32)

# Perturbation sets (candidate buckets) scored per table for each query. At most half as many are probed.
_SETS_PER_TABLE = 256

# Probing a bucket costs about as much as scoring this many rows.
_ROWS_PER_PROBE = 8

# Adjacent bands are grouped for tuning until they contain this many of the sampled queries' true neighbours.
_NEIGHBOURS_PER_FAMILY = 400

# Bands with at most this many rows use a single bucket.
_MAX_UNHASHED_ROWS = 64


@cache
def perturbations(depth: int, count: int) -> np.ndarray:
    """Return up to ``count`` perturbation sets most likely to reach a neighbour, as rows of a 0/1 matrix.

    Columns are a query's ``2 * depth`` slot boundaries, ordered from nearest to farthest. The first set is empty.
    """
    last = 2 * depth - 1
    near_distances = np.arange(1, depth + 1) / (2 * depth + 2)
    costs = np.append(near_distances, 1 - near_distances[::-1]) ** 2
    selected = [()]
    heap = [(costs[0], (0,))] if depth else []
    while heap and len(selected) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(last - boundary in boundaries for boundary in boundaries):
            selected.append(boundaries)
        if boundaries[-1] < last:
            for successor in (
                (*boundaries[:-1], boundaries[-1] + 1),
                (*boundaries, boundaries[-1] + 1),
            ):
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [np.isin(np.arange(2 * depth), boundaries) for boundaries in selected],
        np.uint64,
    )


def augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([l2_normalize_rows(queries), np.zeros(len(queries))])


@dataclass(frozen=True)
class HashFamily:
    """The hash functions for all tables and the total number of buckets to probe per query."""

    longest: float
    projections: np.ndarray
    """Indexed by (coordinate, table, hash function), in units of the slot width."""
    shifts: np.ndarray
    multipliers: np.ndarray
    """A bucket's key is a weighted sum of its slots, so crossing a boundary adds or subtracts one multiplier."""
    probes: int

    @classmethod
    def draw(
        cls,
        max_norm: float,
        dim: int,
        tables: int,
        depth: int,
        width: float,
        probes: int,
    ) -> "HashFamily":
        rng = np.random.default_rng(0)
        shape = (tables if depth else 1, depth)
        projections = rng.standard_normal((dim + 1, *shape)) / width
        return cls(
            max_norm,
            projections,
            rng.random(shape),
            rng.integers(1 << 64, size=shape, dtype="u8"),
            probes,
        )

    @classmethod
    def single_bucket(cls, max_norm: float, dim: int) -> "HashFamily":
        return cls.draw(max_norm, dim, tables=1, depth=0, width=1.0, probes=1)

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's bucket in each table and its fractional offset (0 to 1) within each slot."""
        slots, offsets = np.divmod(
            np.tensordot(points, self.projections, 1) + self.shifts, 1
        )
        return (slots.astype(np.int64).view(np.uint64) * self.multipliers).sum(
            axis=2
        ), offsets

    def _keys(self, slot_sums: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Build non-negative, band-specific bucket keys whose low ``TABLE_BITS`` bits encode the table index."""
        hashes = combine_hashes(slot_sums, np.float64(self.longest).view(np.uint64))
        return (hashes >> (TABLE_BITS + 1)).view(np.int64) << TABLE_BITS | tables

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._keys(
            self._locate(augment_vectors(vectors, self.longest))[0],
            np.arange(len(self.shifts)),
        )

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe keys across all tables, by descending probability of containing a neighbour.

        With Gaussian projections, that probability falls with the sum of squared distances to the crossed boundaries.
        """
        slot_sums, offsets = self._locate(augment_queries(queries))
        distances = np.concatenate([offsets, 1 - offsets], axis=2)
        deltas = np.broadcast_to(
            np.concatenate([-self.multipliers, self.multipliers], axis=1),
            distances.shape,
        )
        order = np.argsort(distances, axis=2)
        perturbation_sets = perturbations(self.shifts.shape[1], _SETS_PER_TABLE).T
        costs = np.take_along_axis(distances, order, 2) ** 2 @ perturbation_sets.astype(
            float
        )
        perturbed_sums = (
            slot_sums[:, :, None]
            + np.take_along_axis(deltas, order, 2) @ perturbation_sets
        )
        probe_indices = np.argsort(costs.reshape(len(queries), -1), axis=1)[
            :, : self.probes
        ]
        probe_sums = np.take_along_axis(
            perturbed_sums.reshape(len(queries), -1), probe_indices, 1
        )
        return self._keys(probe_sums, probe_indices // perturbation_sets.shape[1])


def _count_probes_needed(
    family: HashFamily, order: np.ndarray, neighbours: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the number of probes needed to find each true neighbour, or ``family.probes + 1`` if it is missed."""
    probe_counts = []
    for keys, query_neighbours in zip(order, neighbours):
        key_order = np.argsort(keys)
        buckets = family.buckets(query_neighbours)
        positions = key_order[
            np.minimum(np.searchsorted(keys, buckets, sorter=key_order), len(keys) - 1)
        ]
        probe_counts.append(
            np.where(keys[positions] == buckets, positions + 1, family.probes + 1).min(
                axis=1
            )
        )
    return np.concatenate(probe_counts)


def tune_hash_family(
    queries: np.ndarray,
    neighbours: Sequence[np.ndarray],
    sample: np.ndarray,
    num_rows: int,
    tables: int,
    recall: float,
) -> tuple[HashFamily, float]:
    """Return the lowest-cost hash family that meets ``recall`` on the true ``neighbours``, and its measured recall.

    The cost covers probing buckets and scoring candidates, with the candidate count extrapolated from ``sample`` to
    ``num_rows`` rows. Neighbour and sample vectors must have a norm of at most 1.
    """
    diffs = [
        augment_vectors(vectors, 1.0) - query
        for query, vectors in zip(augment_queries(queries), neighbours)
    ]
    width = _WIDTH_IN_DISTANCES * max(
        np.quantile(np.linalg.norm(np.vstack(diffs), axis=1), 0.9), 1e-6
    )
    best = (HashFamily.single_bucket(1.0, queries.shape[1]), 1.0)
    best_cost = np.inf
    for depth in _HASH_DEPTHS:
        family = HashFamily.draw(
            1.0, queries.shape[1], tables, depth, width, tables * _SETS_PER_TABLE // 2
        )
        order = family.probe_order(queries)
        probes_needed = _count_probes_needed(family, order, neighbours)
        probes = int(np.quantile(probes_needed, recall, method="higher"))
        if probes > family.probes or probes * _ROWS_PER_PROBE > best_cost:
            break
        keys = np.sort(family.buckets(sample), axis=None)
        hit_counts = np.searchsorted(
            keys, order[:, :probes], "right"
        ) - np.searchsorted(keys, order[:, :probes])
        if (
            cost := probes * _ROWS_PER_PROBE
            + hit_counts.sum() / len(queries) * num_rows / len(sample)
        ) < best_cost:
            best = (
                replace(family, probes=probes),
                float(np.mean(probes_needed <= probes)),
            )
            best_cost = cost
    return best


def _assign_bands(vectors: np.ndarray, max_norms: np.ndarray) -> np.ndarray:
    """Assign each vector to the last band that covers its norm (within rounding error), defaulting to the first."""
    return np.maximum(
        np.searchsorted(
            -max_norms, -np.linalg.norm(vectors, axis=1) * (1 - 1e-12), "right"
        )
        - 1,
        0,
    )


@dataclass(frozen=True)
class NormBands:
    """The hash families for all bands, in descending order of norm."""

    families: Sequence[HashFamily]
    leading: int
    """Number of bands that every query probes. The rest are probed only if they could improve the results."""
    recall: float
    """Recall measured on the sampled queries."""

    @property
    def size(self) -> int:
        return len(self.families[0].projections) - 1

    @property
    def tables(self) -> int:
        return max(len(family.shifts) for family in self.families)

    def buckets(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each vector's bucket keys, one per hash table in its band."""
        keys = [None] * len(vectors)
        band_ids = _assign_bands(
            vectors, np.array([family.longest for family in self.families])
        )
        for band in np.unique(band_ids):
            rows = np.flatnonzero(band_ids == band)
            for row, row_keys in zip(rows, self.families[band].buckets(vectors[rows])):
                keys[row] = row_keys
        return keys

    def probes(
        self, queries: np.ndarray, min_scores: np.ndarray, bands: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return aligned query indices and probe keys for the ``bands`` that could reach each query's minimum score."""
        rows = [np.zeros(0, int)]
        keys = [np.zeros(0, int)]
        norms = np.linalg.norm(queries, axis=1)
        for family in self.families[bands]:
            if len(
                query_indices := np.flatnonzero(
                    norms * family.longest * (1 + 1e-9) >= min_scores
                )
            ):
                order = family.probe_order(queries[query_indices])
                rows.append(np.repeat(query_indices, order.shape[1]))
                keys.append(order.ravel())
        return np.concatenate(rows), np.concatenate(keys)


def tune_bands(
    bands: Sequence[tuple[float, int]],
    queries: np.ndarray,
    neighbours: Sequence[np.ndarray],
    sample: np.ndarray,
    tables: int,
    recall: float,
) -> NormBands:
    """Tune ``bands``, given as ``(max_norm, num_rows)`` in descending norm order, with :func:`tune_hash_family`."""
    max_norms, row_counts = map(np.array, zip(*bands))
    families = [
        HashFamily.single_bucket(max_norm, queries.shape[1]) for max_norm in max_norms
    ]
    band_ids = [_assign_bands(vectors, max_norms) for vectors in neighbours]
    neighbour_counts = np.bincount(
        np.concatenate([np.zeros(0, int), *band_ids]), minlength=len(bands)
    )
    num_leading = (
        int(np.searchsorted(np.cumsum(neighbour_counts), 0.99 * neighbour_counts.sum()))
        + 1
    )

    hashed_bands = np.flatnonzero(row_counts > _MAX_UNHASHED_ROWS)
    groups = []
    accumulated = _NEIGHBOURS_PER_FAMILY
    remaining = neighbour_counts[hashed_bands].sum()
    for band in hashed_bands if remaining else ():
        if not groups or min(accumulated, remaining) >= _NEIGHBOURS_PER_FAMILY:
            groups.append([])
            accumulated = 0
        groups[-1].append(band)
        accumulated = accumulated + neighbour_counts[band]
        remaining = remaining - neighbour_counts[band]

    sample = sample / max_norms[_assign_bands(sample, max_norms), None]
    miss_rate = 0.0
    for group in groups:
        targets = [
            (vectors / max_norms[ids, None])[np.isin(ids, group)]
            for vectors, ids in zip(neighbours, band_ids)
        ]
        family, group_recall = tune_hash_family(
            queries, targets, sample, row_counts[group].max(), tables, recall
        )
        miss_rate += (
            (1 - group_recall) * neighbour_counts[group].sum() / neighbour_counts.sum()
        )
        for band in group:
            families[band] = replace(family, longest=max_norms[band])
    return NormBands(families, num_leading, 1 - miss_rate)
