"""Tests for the invariants of two-sided introduction matching, checked on all user pairs of synthetic graphs."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from kithlex.cli import main
from kithlex.plans.recommendations import match_introductions
from kithlex.settings import HOT_KEY_ROWS
from tests.building import frame, make_edge_case_lists, read_rows, write_rows
from tests.comparing import rows


def compute_candidate_strengths(lists):
    """Return each user's eligible candidates and their strengths (mutual friend counts)."""
    friend_sets = [(owner, set(friends or []) - {None}) for owner, friends in lists]
    edges = {(owner, friend) for owner, ids in friend_sets for friend in ids}
    strengths = defaultdict(
        Counter,
        {user: Counter() for owner, ids in friend_sets for user in (owner, *ids)},
    )
    for _, ids in friend_sets:
        for user, candidate in permutations(ids, 2):
            if (user, candidate) not in edges and (candidate, user) not in edges:
                strengths[user][candidate] += 1
    return strengths


def assert_valid_introductions(result, lists, k):
    strengths = compute_candidate_strengths(lists)
    assert [(user, count) for user, _, count in result] == sorted(
        (user, len(candidates)) for user, candidates in strengths.items()
    )
    partners = {
        user: [int(other) for other in ids_csv.split(",") if other]
        for user, ids_csv, _ in result
    }
    cutoffs = {
        user: strengths[user][ids[-1]] if len(ids) == k else 0
        for user, ids in partners.items()
    }
    for user, ids in partners.items():
        assert len(ids) <= k and ids == sorted(
            set(ids), key=lambda other: (-strengths[user][other], other)
        )
        assert all(
            other in strengths[user] and user in partners[other] for other in ids
        )
        for candidate, strength in strengths[user].items():
            assert (
                candidate in ids or max(cutoffs[user], cutoffs[candidate]) >= strength
            )


def test_introductions_are_valid_on_sample_graph(spark, small_dir):
    assert_valid_introductions(
        rows(match_introductions(spark, small_dir)),
        read_rows(small_dir, "friend_lists"),
        10,
    )


def test_popular_user_is_matched_with_strongest_candidate(spark, tmp_path):
    lists = (
        [(10, [1, 2])] * 3 + [(11, [1, 3])] * 2 + [(12, [3, 4]), (13, [5, 6]), (6, [5])]
    )
    write_rows(tmp_path / "lists.parquet", "friend_lists", lists)
    main(
        [
            "match-introductions",
            f"{tmp_path}/lists.parquet",
            f"{tmp_path}/out",
            "-k",
            "1",
        ]
    )
    expected = [(1, "2", 2), (2, "1", 1), (3, "4", 2), (4, "3", 1)] + [
        (user, "", 0) for user in (5, 6, 10, 11, 12, 13)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == expected


def make_overlapping_lists():
    """Build short edge-case lists and three long overlapping lists (one a duplicate) whose owners are also listed."""
    rng = random.Random(0)
    duplicate = (3, [3, None, *rng.sample(range(40), 28)])
    return [
        *make_edge_case_lists(4, users=24),
        duplicate,
        duplicate,
        (7, list(range(15, 70))),
        (44, [45, 46]),
        (60, [61]),
    ]


def greedy_pairs(spark, lists, k):
    """Match pairs greedily by descending strength, breaking ties by hash, with at most ``k`` matches per user."""
    pairs = [
        (a, b, strength)
        for a, candidates in compute_candidate_strengths(lists).items()
        for b, strength in candidates.items()
        if a < b
    ]
    sort_keys_df = frame(
        spark, "a bigint, b bigint, strength bigint", pairs
    ).selectExpr("-strength", "hash(a, b)", "a", "b")
    match_counts, matches = Counter(), []
    for neg_strength, _, a, b in sorted(sort_keys_df.collect()):
        if max(match_counts[a], match_counts[b]) < k:
            match_counts.update([a, b])
            matches += [(a, b, -neg_strength), (b, a, -neg_strength)]
    return sorted(matches)
