"""Check SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from kithlex.llm import queries
from kithlex.llm.golay import fuzzy_keys, nearby_codewords
from kithlex.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_groups,
    near_duplicate_groups,
    spanning_links,
    tiled_buckets,
)
from tests.building import read_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


def reference_component_labels(fingerprints, max_distance=3) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component of near-duplicates."""
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(bits)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def make_fingerprint_cluster(
    seed: int, size: int, max_flips: int, among: int = 64
) -> np.ndarray:
    """Generate distinct fingerprints within Hamming distance ``max_flips`` of a random centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flippable_bits = rng.sample(range(64), among)
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, max_flips)))
        for _ in range(size)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        ("One", ["one"]),
        (" A\x0bÉ ", ["a É"]),
        ("a b\tc\r\nd", ["a b c", "b c d"]),
        ("a a a a b\xa0c", ["a a a", "a a a", "a a b\xa0c"]),
        ("a b c d e", ["a b c", "b c d", "c d e"]),
    ],
)
def test_fingerprint_bit_requires_strict_majority_of_shingle_hashes(
    spark, text, shingles
):
    hashes = (
        spark.range(1).select(*(xxhash64(lit(shingle)) for shingle in shingles)).first()
    )
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    assert fingerprint(text) % 2**64 == expected


def test_each_word_has_one_or_six_nearby_codewords():
    counts = (
        nearby_codewords(np.random.default_rng(0).integers(1 << 23, size=5_000)) >= 0
    ).sum(axis=1)
    assert set(counts) == {1, 6}


def test_fingerprints_within_hamming_distance_three_share_a_key():
    error_masks = [
        sum(bits)
        for count in range(4)
        for bits in combinations([1 << bit for bit in range(64)], count)
    ]
    for centre in (0, -1, *np.random.default_rng(1).integers(-(2**63), 2**63, size=4)):
        keys, row_indices = fuzzy_keys(
            np.array(error_masks, np.uint64).view(np.int64) ^ centre
        )
        assert len(
            np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])
        ) == len(error_masks)


def test_bucket_emits_spanning_forest_instead_of_all_pairs():
    fingerprints = make_fingerprint_cluster(0, 3_000, 3)
    leaves, _ = spanning_links(np.zeros(len(fingerprints), np.int64), fingerprints, 3)
    assert len(leaves) == len(fingerprints) - 1


@pytest.mark.parametrize(("max_distance", "block_size"), [(3, 4_096), (3, 16), (1, 16)])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, max_distance, block_size
):
    chain = np.array([(1 << 3 * step) - 1 for step in range(22)])
    fingerprints = np.concatenate(
        [
            make_fingerprint_cluster(1, 500, 8, among=24),
            chain,
            *(make_fingerprint_cluster(seed, 8, 4) for seed in range(2, 60)),
        ]
    ).tolist()
    df = table(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    groups = dict(fingerprint_groups(df, max_distance, block_size).collect())
    labels = [groups.get(value, value) for value in fingerprints]
    assert [labels.index(label) for label in labels] == reference_component_labels(
        fingerprints, max_distance
    )


def test_oversized_buckets_are_split(spark):
    df = table(
        spark,
        "fingerprint bigint",
        [(value,) for value in make_fingerprint_cluster(3, 2_000, 3).tolist()],
    )
    untiled_max_df, tiled_max_df = (
        tiled_buckets(df, size).groupBy("bucket").count().agg(F.max("count"))
        for size in (4_096, 32)
    )
    assert untiled_max_df.first()[0] > 300 and tiled_max_df.first()[0] < 100


def test_groups_match_brute_force_with_edge_cases_and_many_duplicates(
    spark, everything_is_big
):
    long_text = generate_prose(0, 4_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{long_text} {n}" for n in range(10)),
        *[generate_prose(1, 30)] * 40,
        *(generate_prose(n, 9) for n in range(30)),
    ]
    groups = collect_by_id(
        near_duplicate_groups(with_conflicting_columns(make_documents(spark, texts))),
        "component_id",
    )
    assert [groups[n] for n in range(len(texts))] == reference_component_labels(
        [fingerprint(text or "") for text in texts]
    )
    assert groups[2] == 0 and groups[len(EDGE_CASE_TEXTS) + 9] == len(EDGE_CASE_TEXTS)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d, e = (generate_prose(seed, 30) for seed in range(5))
    rows = [
        (5, a),
        (2, a),
        (2, a),
        (None, a),
        (2, b),
        (7, b),
        (None, c),
        (None, c),
        (9, d),
        (9, a),
        (3, None),
        (4, e),
    ]
    input_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(2, a), (2, b), (None, c), (9, d), (3, None), (4, e)]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, medium_dir):
    ids, texts = zip(*sorted(row[:2] for row in read_rows(medium_dir, "documents")))
    fingerprints = [fingerprint(text) for text in texts]
    expected = [
        (doc_id, f"{value % 2**64:016x}", ids[label])
        for doc_id, value, label in zip(
            ids, fingerprints, reference_component_labels(fingerprints)
        )
    ]
    assert (
        sorted(map(tuple, queries.simhash_components(spark, medium_dir).collect()))
        == expected
    )
