"""Test multiprobe LSH nearest-neighbour search against brute-force search."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlex.llm import queries
from kithlex.llm.multiprobe import perturbations, tune_hash_family
from kithlex.llm.neighbours import VectorIndex, nearest_neighbours, tune_hashing
from tests.building import read_rows
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(results, vectors: np.ndarray, query_ids, k: int) -> float:
    """Validate the ranks and scores of all results, and return recall@k against brute-force search."""
    results_by_query = defaultdict(list)
    for row in sorted(results, key=lambda row: row.rank):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in results_by_query.items():
        scores = vectors @ vectors[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert np.allclose(
            [row.score for row in rows],
            scores[[row.vec_id for row in rows]],
            rtol=1e-12,
        )
        scores[query_id] = -np.inf
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(results_by_query))


def test_perturbations_returns_all_valid_sets_in_ascending_cost_order():
    perturbation_sets = perturbations(3, 100)
    assert sorted(map(tuple, perturbation_sets)) == sorted(
        s for s in product((0, 1), repeat=6) if not np.dot(s, s[::-1])
    )
    assert np.all(
        np.diff(perturbation_sets @ (np.array([1, 2, 3, 5, 6, 7]) / 8) ** 2) >= 0
    )


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(200, 32)), 20, axis=0)
        + rng.normal(size=(4_000, 32)) / 8
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = vectors[::40]
    neighbours = [
        vectors[np.argsort(-vectors @ query)[1:11]] for query in query_vectors
    ]
    family, achieved_recall = tune_hash_family(
        query_vectors, neighbours, vectors, 100 * len(vectors), 16, 0.95
    )
    buckets = family.buckets(vectors)
    candidate_fraction = np.mean(
        [
            np.isin(buckets, probes).any(axis=1).mean()
            for probes in family.probe_order(query_vectors[:20])
        ]
    )
    assert achieved_recall >= 0.95 and family.probes > 16 and candidate_fraction < 0.02


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.7])
def test_recall_holds_for_queries_outside_tuning_sample(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 24)) * rng.lognormal(
        0, spread_of_lengths, (3_000, 1)
    )
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.where("vec_id % 5 = 0")
    results_df = nearest_neighbours(
        vectors_df,
        queries_df,
        10,
        tune_hashing(vectors_df, queries_df, 10, max_queries=60),
        block_bytes=150_000,
    )
    assert recall(results_df.collect(), vectors, range(0, 3_000, 5), 10) >= 0.9


def test_large_norm_outlier_has_little_effect_on_candidate_fraction(spark):
    rng = np.random.default_rng(4)
    vectors = (
        np.repeat(rng.normal(size=(150, 32)), 40, axis=0)
        + rng.normal(size=(6_000, 32)) / 8
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_fractions = []
    for factor in (1, 10):
        vectors[1] *= factor
        vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
        bands = tune_hashing(vectors_df, vectors_df.where("vec_id % 20 = 0"), 20)
        bucket_keys = np.concatenate(bands.buckets(vectors))
        query_indices, probes = bands.probes(
            vectors[7::100], np.full(60, -np.inf), slice(None)
        )
        candidate_fractions.append(
            np.mean(
                [
                    np.isin(bucket_keys, probes[query_indices == i]).sum()
                    for i in range(60)
                ]
            )
            / len(vectors)
        )
    assert (
        max(candidate_fractions) < 0.1
        and candidate_fractions[1] < 1.5 * candidate_fractions[0]
    )
    results_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 7"), 20, bands, block_bytes=100_000
    )
    assert recall(results_df.collect(), vectors, range(7, 6_000, 20), 20) >= 0.9


def test_searches_low_norm_bands_when_needed(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [rng.normal(size=(60, 4)) + [30, 0, 0, 0], rng.normal(size=(60, 4))]
    )
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    bands = tune_hashing(vectors_df, vectors_df.where("vec_id < 60"), 5)
    assert bands.leading < len(bands.families)
    assert (
        recall(
            nearest_neighbours(vectors_df, vectors_df, 5, bands).collect(),
            vectors,
            range(120),
            5,
        )
        == 1
    )


def test_skewed_bucket_is_split_across_tiles_and_queries_are_not_collected(
    spark, monkeypatch
):
    vectors = np.random.default_rng(6).normal(size=(3_000, 8))
    vectors[::3] = 2.0
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = VectorIndex(
        vectors_df, tune_hashing(vectors_df, vectors_df, 3), block_bytes=100 * 8 * 8
    )
    assert (
        index._residents().groupBy("tile").count().agg(F.max("count")).first()[0] < 400
    )
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas"):
            patch.setattr(type(vectors_df), action, None)
        results_df = index.search(vectors_df, 3)
    assert [
        row.vec_id for row in results_df.where("query_id = 6").orderBy("rank").collect()
    ] == [0, 3, 9]
    assert results_df.count() == 3 * len(vectors)


def test_duplicate_rows_are_returned_once_per_occurrence(spark):
    vectors = np.random.default_rng(7).normal(size=(400, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*enumerate(vectors.tolist()), *[(-1, vectors[0].tolist())] * 2],
    )
    results_df = (
        nearest_neighbours(vectors_df, vectors_df.where("vec_id >= 0"), 4)
        .where("query_id = 0")
        .orderBy("rank")
    )
    assert [row.vec_id == -1 for row in results_df.collect()] == [
        True,
        True,
        False,
        False,
    ]


def test_outlier_queries_get_exact_neighbours_regardless_of_row_order(spark):
    rng = np.random.default_rng(3)
    clustered = (
        np.repeat(rng.normal(size=(20, 32)), 20, axis=0)
        + rng.normal(size=(400, 32)) / 100
    )
    vectors = np.vstack([clustered, rng.normal(size=(5, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = list(enumerate(vectors.tolist()))
    vectors_df, reversed_df = (
        table(spark, VECTORS_SCHEMA, data) for data in (rows, rows[::-1])
    )
    bands = tune_hashing(vectors_df, vectors_df.where("vec_id < 400"), 5)
    queries_df = vectors_df.where("vec_id >= 380")
    results, reversed_results = (
        nearest_neighbours(df, queries_df, 5, bands).collect()
        for df in (vectors_df, reversed_df)
    )
    assert (
        recall(
            [row for row in results if row.query_id >= 400], vectors, range(400, 405), 5
        )
        == 1
    )
    assert recall(results, vectors, range(380, 405), 5) >= 0.9
    assert sorted(results) == sorted(reversed_results)


def test_ties_between_identical_vectors_are_broken_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8)) / 10
    vectors[::3] = 0.3
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    results_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IN (0, 600)"), 3
    ).orderBy("query_id", "rank")
    assert [row.vec_id for row in results_df.collect()] == [3, 6, 9, 0, 3, 6]


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [(0, [1.0, 2.0]), (1, [-1.0, -2.0]), (2, [3.0]), (3, [1.0, 1.0, 9.0])]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        )
    )
    queries_df = vectors_df.where("vec_id = 0 OR vec_id >= 10")
    assert sorted(
        nearest_neighbours(vectors_df, queries_df.union(queries_df), 20).collect()
    ) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    assert nearest_neighbours(vectors_df, vectors_df, 5).count() == 0


def test_nearest_embeddings_query_meets_recall_target(spark, medium_dir):
    vectors = np.array([row[1] for row in sorted(read_rows(medium_dir, "embeddings"))])
    results = queries.nearest_embeddings(spark, medium_dir).collect()
    assert recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9
