"""Approximate maximum inner product search using multi-probe LSH and exact reranking.

Each vector is hashed once into the few hash tables of its norm band. Buckets are partitioned into tiles, and a single
shuffle routes each vector to the tiles of its buckets and each query to the tiles it probes. A task holds one tile in
memory and streams its queries, so skew from duplicate vectors or queries only adds work, and bucket sizes are never
capped. The top-k results from all tiles are then merged.

A second pass handles unresolved queries: those whose k-th score could still be beaten in a lower-norm band, and those
with fewer than k candidates, which fall back to a full scan.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc_nulls_last,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    rint,
    sqrt,
    xxhash64,
)

from kithlex.llm.batches import Batches, parse_arrow_schema, map_batches, rebatch
from kithlex.llm.characters import combine_hashes
from kithlex.llm.matrices import (
    is_finite,
    max_vector_size,
    pack_rows,
    to_matrix,
    unpack_rows,
)
from kithlex.llm.multiprobe import TABLE_BITS, NormBands, tune_bands
from kithlex.llm.tiles import RESULTS_SCHEMA, Tile, Tiling
from kithlex.operators.ranking import top_k
from kithlex.operators.skew import repartition_if_small
from kithlex.settings import SHUFFLE_PARTITIONS
from kithlex.sources.scratch import (
    materialize,
    materialize_with_count,
    releasing_shuffles,
)

# Target in-memory size of a tile's vectors.
BLOCK_BYTES = 32 << 20

# Maximum ratio between the largest and smallest norm in a band.
BAND_RATIO = 1.25

# Maximum tiles per hash table; beyond this, tiles grow instead. This bounds the list of skewed buckets.
_MAX_TILES = 1 << 20

# Batch size for hashing vectors.
_SLICE_ROWS = 512

# Sample size for estimating bucket sizes during tuning.
_SAMPLED_ROWS = 2_048

_HASHED_SCHEMA = "vec_id bigint, vector binary, keys array<bigint>"
_INDEX_ROWS_SCHEMA = "tile bigint, key bigint, vec_id bigint, row bigint, vector binary"
_QUERY_PROBES_SCHEMA = "tile bigint, vec_id bigint, vector binary, probes array<bigint>"


def _embedding_norm() -> Column:
    return sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite vector whose squared norm is representable as a positive double."""
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    return typed.filter(
        col("vec_id").isNotNull()
        & is_finite("embedding")
        & (F.abs(log10(max_abs)) < 150)
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id", "embedding")).limit(sample_size).toArrow()


def _compute_band_stats(vectors: DataFrame) -> tuple[list[tuple[float, int]], int]:
    """Return ``(max_norm, num_rows)`` per band in descending norm order, and the largest vector dimension."""

    def compute_vector_stats(batches: Batches) -> Batches:
        for batch in batches:
            norms = np.linalg.norm(
                to_matrix(batch["embedding"], max_vector_size(batch["embedding"])),
                axis=1,
            )
            yield pa.record_batch(
                {"length": norms, "size": pc.list_value_length(batch["embedding"])}
            )

    # Unit norm is common, so it is centred in a band. The range of doubles allows only a few thousand bands.
    bands = map_batches(
        vectors, compute_vector_stats, "length double, size int"
    ).groupBy(rint(log(BAND_RATIO, "length")))
    stats = sorted(
        bands.agg(F.max("length"), count("*"), F.max("size")).collect(), reverse=True
    ) or [(0, 1.0, 0, 1)]
    return [(max_norm, num_rows) for _, max_norm, num_rows, _ in stats], max(
        dim for *_, dim in stats
    )


def _find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, k: int, dim: int
) -> list[np.ndarray]:
    """Return the exact top-``k`` vectors for each query in a small set, using brute-force search."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = to_matrix(queries["embedding"], dim)

    def search_batches(batches: Batches) -> Batches:
        for rows in rebatch(batches, BLOCK_BYTES // (8 * dim) + 1):
            row_ids = np.arange(rows.num_rows)
            tile = Tile(
                0 * row_ids,
                rows["vec_id"].to_numpy(),
                row_ids,
                to_matrix(rows["embedding"], dim),
            )
            for hits in tile.search(
                query_ids,
                query_matrix,
                pa.nulls(len(query_ids), pa.list_(pa.int64())),
                k,
            ):
                yield hits.append_column(
                    "vector",
                    pack_rows(to_matrix(rows["embedding"].take(hits["row"]), dim)),
                )

    candidates = map_batches(
        vectors, search_batches, f"{RESULTS_SCHEMA}, vector binary"
    )
    results = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k).toArrow()
    result_query_ids = results["query_id"].to_numpy()
    neighbours = unpack_rows(results["vector"], dim)
    return [neighbours[result_query_ids == query_id] for query_id in query_ids]


def tune_hashing(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    tables: int = 4,
    max_queries: int = 200,
) -> NormBands:
    """Choose bands and hash functions that reach ``recall`` on a sample of at most ``max_queries`` queries.

    Ground-truth neighbours are computed by brute force over all ``vectors``. Each hash table adds one shuffled copy
    of every vector.
    """
    if not (k > 0 and 0 < recall <= 1 and 0 < tables <= 1 << TABLE_BITS):
        raise ValueError(f"invalid settings: k={k}, recall={recall}, tables={tables}")
    vectors = _filter_valid_vectors(vectors)
    bands, dim = _compute_band_stats(vectors)
    query_sample, vector_sample = _sample_vectors(
        _deduplicate_queries(queries), max_queries
    ), _sample_vectors(vectors, _SAMPLED_ROWS)
    neighbours = _find_exact_neighbours(vectors, query_sample, k, dim)
    query_sample, vector_sample = (
        to_matrix(rows["embedding"], dim) for rows in (query_sample, vector_sample)
    )
    return tune_bands(bands, query_sample, neighbours, vector_sample, tables, recall)


def _split_by_tile_and_side(
    batches: Batches,
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches by tile and side (index or query), yielding ``(tile_id, is_query, rows)``."""
    for batch in batches:
        group_keys = 2 * batch["tile"].to_numpy() + batch["key"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        ):
            yield group_keys[start] // 2, bool(group_keys[start] % 2), batch[start:end]


class VectorIndex:
    """A materialized, reusable LSH index over the valid rows of a ``(vec_id, embedding)`` DataFrame."""

    def __init__(
        self, vectors: DataFrame, bands: NormBands, block_bytes: int = BLOCK_BYTES
    ) -> None:
        sc = vectors.sparkSession.sparkContext
        schema = parse_arrow_schema(_HASHED_SCHEMA)

        def hash_rows(batches: Batches) -> Batches:
            for rows in rebatch(batches, _SLICE_ROWS):
                matrix = to_matrix(rows["embedding"], bands.size)
                yield pa.record_batch(
                    [
                        rows["vec_id"].to_numpy(),
                        pack_rows(matrix),
                        bands.buckets(matrix),
                    ],
                    schema,
                )

        hashed = map_batches(
            _filter_valid_vectors(vectors), hash_rows, _HASHED_SCHEMA
        ).withColumn("row", monotonically_increasing_id())
        self._hashed, num_rows = materialize_with_count(hashed)
        target_tiles = max(
            num_rows * 8 * bands.size / block_bytes,
            sc.defaultParallelism / bands.tables,
        )
        tiles_per_table = min(math.ceil(target_tiles), _MAX_TILES)
        num_splits = least(
            ceil(count("*") * (2 * tiles_per_table / max(num_rows, 1))),
            lit(tiles_per_table),
        ).alias("pieces")
        buckets = (
            self._hashed.select(explode("keys").alias("key"))
            .groupBy("key")
            .agg(num_splits)
        )
        skewed = buckets.filter("pieces > 1").toArrow().sort_by("key")
        self._tiling = sc.broadcast(
            Tiling(
                tiles_per_table, skewed["key"].to_numpy(), skewed["pieces"].to_numpy()
            )
        )
        self._bands = bands
        self._partitions = min(
            tiles_per_table * bands.tables, SHUFFLE_PARTITIONS.of(vectors)
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """See :func:`nearest_neighbours`."""
        queries = _deduplicate_queries(queries)
        num_leading = self._bands.leading
        with releasing_shuffles(queries.sparkSession):
            candidates = self._answers(
                queries.withColumn("floor", lit(-math.inf)), slice(num_leading), k
            )
            results = materialize(_merge_top_k(candidates, k))
        min_scores = (
            results.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        is_unresolved = col("floor").isNull()
        if remaining_families := self._bands.families[num_leading:]:
            is_unresolved |= col("floor") <= _embedding_norm() * remaining_families[
                0
            ].longest * (1 + 1e-9)
        unresolved, num_unresolved = materialize_with_count(
            queries.join(min_scores, "vec_id", "left").filter(is_unresolved)
        )
        if num_unresolved:
            results = _merge_top_k(
                results.drop("rank").union(
                    self._answers(unresolved, slice(num_leading, None), k)
                ),
                k,
            )
        return results.select("query_id", "rank", "vec_id", "score")

    def _residents(self) -> DataFrame:
        """Explode the index to one row per vector and bucket, and assign each row to a tile."""
        tiling = self._tiling
        schema = parse_arrow_schema(_INDEX_ROWS_SCHEMA)

        def assign_tiles(batches: Batches) -> Batches:
            for batch in batches:
                rows = batch.select(schema.names[2:]).take(
                    pc.list_parent_indices(batch["keys"])
                )
                keys = batch["keys"].flatten().to_numpy()
                salts = combine_hashes(rows["row"].to_numpy().view(np.uint64))
                tile_ids = tiling.value.tiles(
                    keys, salts.view(np.int64) % tiling.value.pieces_of(keys)
                )
                yield pa.record_batch([tile_ids, keys, *rows.columns], schema)

        return map_batches(self._hashed, assign_tiles, _INDEX_ROWS_SCHEMA)

    def _visits(self, queries: DataFrame, band_slice: slice) -> DataFrame:
        """Route each query to the tiles it probes. A null ``floor`` triggers a full scan of the first hash table."""
        tiling = self._tiling
        bands = self._bands
        schema = parse_arrow_schema(_QUERY_PROBES_SCHEMA)

        def route_queries(batches: Batches) -> Batches:
            for rows in rebatch(batches, _SLICE_ROWS):
                ids = rows["vec_id"].to_numpy()
                matrix = to_matrix(rows["embedding"], bands.size)
                packed, min_scores = pack_rows(matrix), rows["floor"].to_numpy()
                routes = [
                    tiling.value.route(*bands.probes(matrix, min_scores, band_slice))
                ]
                scan_tiles = np.arange(tiling.value.per_table)
                routes += [
                    (0 * scan_tiles + row, scan_tiles, pa.nulls(len(scan_tiles)))
                    for row in np.flatnonzero(np.isnan(min_scores))
                ]
                for query_indices, tile_ids, probes in routes:
                    for start in range(0, len(query_indices), 16 * _SLICE_ROWS):
                        chunk = slice(start, start + 16 * _SLICE_ROWS)
                        indices = query_indices[chunk]
                        yield pa.record_batch(
                            [
                                tile_ids[chunk],
                                ids[indices],
                                packed.take(indices),
                                probes[chunk],
                            ],
                            schema,
                        )

        return map_batches(
            repartition_if_small(queries), route_queries, _QUERY_PROBES_SCHEMA
        )

    def _answers(self, queries: DataFrame, band_slice: slice, k: int) -> DataFrame:
        """Return the top ``k`` candidates per query and probed tile for the bands in ``band_slice``."""
        dim = self._bands.size

        def search_tiles(batches: Batches) -> Batches:
            current_tile_id = None
            index_batches = []
            tile = None
            for tile_id, is_query, rows in _split_by_tile_and_side(batches):
                if tile_id != current_tile_id:
                    current_tile_id = tile_id
                    index_batches = []
                    tile = None
                if not is_query:
                    index_batches.append(rows)
                elif index_batches:
                    tile = tile or _build_tile(
                        pa.Table.from_batches(index_batches), dim
                    )
                    query_matrix = unpack_rows(rows["vector"], dim)
                    yield from tile.search(
                        rows["vec_id"].to_numpy(), query_matrix, rows["probes"], k
                    )

        rows = self._residents().unionByName(
            self._visits(queries, band_slice), allowMissingColumns=True
        )
        partitioned = rows.repartitionById(self._partitions, col("tile").cast("int"))
        return map_batches(
            partitioned.sortWithinPartitions("tile", asc_nulls_last("key")),
            search_tiles,
            RESULTS_SCHEMA,
        )


def _build_tile(rows: pa.Table, dim: int) -> Tile:
    return Tile(
        *(rows[name].to_numpy() for name in ("key", "vec_id", "row")),
        unpack_rows(rows["vector"], dim),
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's deduplicated top ``k`` rows with ``rank``. Relies on a row scoring the same in all tables."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id", "row")
    return (
        candidates.withColumn("rank", dense_rank().over(rank_window))
        .filter(col("rank") <= k)
        .distinct()
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    bands: NormBands | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product as ``(query_id, rank, vec_id, score)``.

    Both inputs have the schema ``(vec_id, embedding)``; other columns are ignored. Scores are exact in double
    precision, ties go to the smaller id, and a query never matches its own id. If there are at most ``k`` other rows,
    all are returned. Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite
    component. Lower-dimensional vectors are zero-padded. Queries are deduplicated by id, keeping the lexicographically
    smallest vector; duplicate rows in ``vectors`` may each appear in the results. Queries with fewer than ``k`` LSH
    candidates fall back to exact search. The result is empty if either input is empty.
    """
    return VectorIndex(
        vectors, bands or tune_hashing(vectors, queries, k), block_bytes
    ).search(queries, k)
