"""Shuffle behavior of the recommenders on long friend lists. All test data is synthetic."""

import random

import pytest
from kithlex.operators.friends import mutual, recommend, stripes
from kithlex.settings import HOT_KEY_ROWS, LONG_LIST_SIZE, PROFILE_COST, TASK_ROWS
from tests import brute_force
from tests.building import configured, frame, make_edge_case_lists
from tests.comparing import rows
from tests.measuring import shuffles_left


def make_random_lists(num_lists, list_size, num_users):
    rng = random.Random(list_size)
    return [
        (owner, rng.sample(range(num_users), list_size)) for owner in range(num_lists)
    ]


def best(lists, k):
    return [
        (user, candidate, count, rank)
        for user, counts in brute_force.candidate_counts(lists).items()
        for rank, (candidate, count) in enumerate(
            sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k], 1
        )
    ]


def test_unserved_users_skips_shuffle_for_users_with_guaranteed_candidates(spark):
    lists = [*make_random_lists(60, 1_000, 5_000), (-1, [-1, -2])]
    with shuffles_left(spark) as shuffle_sizes, configured(
        spark, {"spark.sql.shuffle.partitions": 100}
    ):
        actual = rows(recommend.unserved_users(frame(spark, "friend_lists", lists)))
    assert actual == [(-1, 1, "knows_all")]
    assert max(shuffle_sizes) < 8_000_000


@pytest.mark.parametrize("hot_rows", [30, 500_000])
def test_top_candidates_match_brute_force_when_users_exceed_broadcast_limit(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(stripes, "BROADCAST_IDS", 0)
    lists = make_edge_case_lists(1)
    user_ids = [*range(0, 60, 2), 0, None]
    users_df = frame(spark, "user_id bigint", [(user,) for user in user_ids])
    with configured(spark, {HOT_KEY_ROWS.key: hot_rows}):
        actual = recommend.top_candidates(
            frame(spark, "friend_lists", lists), 3, users=users_df
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        row for row in best(lists, 3) if row[0] in user_ids
    )


def test_members_receive_only_a_prefix_of_their_longest_list(spark, monkeypatch):
    lists = make_random_lists(1, 400, 1_000) + make_random_lists(1_000, 8, 1_000)
    id_counts = []

    def tally_spy(stripes_df, *args, **kwargs):
        id_counts.append(stripes_df.selectExpr("sum(size(friends))").first()[0])
        return stripes.tally(stripes_df, *args, **kwargs)

    monkeypatch.setattr(recommend, "tally", tally_spy)
    with configured(spark, {LONG_LIST_SIZE.key: 100}):
        actual = recommend.top_candidates(frame(spark, "friend_lists", lists)).collect()
    assert sorted(map(tuple, actual)) == sorted(best(lists, 10))
    assert sum(id_counts) < 400**2


@pytest.mark.parametrize(
    "rank",
    [recommend.top_candidates, recommend.top_by_adamic_adar, recommend.top_by_jaccard],
)
def test_long_list_handling_preserves_ranking_for_overlapping_and_duplicate_lists(
    spark, rank
):
    lists_df = frame(
        spark,
        "friend_lists",
        make_edge_case_lists(2) + 2 * make_random_lists(3, 25, 90),
    )
    expected = sorted(map(tuple, rank(lists_df, 3).collect()))
    with configured(
        spark, {LONG_LIST_SIZE.key: 12, PROFILE_COST.key: 10**6, HOT_KEY_ROWS.key: 150}
    ):
        actual = sorted(map(tuple, rank(lists_df, 3).collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [pytest.approx(row[3:]) for row in expected]


def test_pair_counting_scales_beyond_configured_shuffle_partitions(spark):
    lists = make_random_lists(100, 20, 500)
    num_cores = spark.sparkContext.defaultParallelism
    with configured(
        spark,
        {TASK_ROWS.key: 1_000 // num_cores, "spark.sql.shuffle.partitions": num_cores},
    ):
        ranked_df = recommend.top_candidates(frame(spark, "friend_lists", lists), 2)
        actual = rows(ranked_df.selectExpr("*", "spark_partition_id()"))
    assert [row[:-1] for row in actual] == sorted(best(lists, 2)) and len(
        {row[-1] for row in actual}
    ) > num_cores


@pytest.fixture
def beside_a_long_list(spark, monkeypatch):
    """Yield friend lists with one long list, then assert each tally received fewer IDs than that list has pairs."""
    id_counts = []

    def tally_spy(stripes_df, *args, **kwargs):
        id_counts.append(stripes_df.selectExpr("sum(size(friends))").first()[0] or 0)
        return stripes.tally(stripes_df, *args, **kwargs)

    monkeypatch.setattr(recommend, "tally", tally_spy)
    with configured(spark, {LONG_LIST_SIZE.key: 50}):
        yield [(-1, list(range(200))), *make_random_lists(300, 8, 400)]
    assert max(id_counts) < 200**2


def test_fallback_suggestions_avoid_pair_explosion_on_long_list(
    spark, beside_a_long_list
):
    actual = recommend.top_with_fallback(
        frame(spark, "friend_lists", beside_a_long_list), 3
    ).collect()
    mutual_rows = [
        (row.user_id, row.candidate_id, row.mutual_count, row.rank)
        for row in actual
        if row.basis == "mutual"
    ]
    assert sorted(mutual_rows) == sorted(
        row for row in best(beside_a_long_list, 3) if row[0] < 300
    )
    assert len(actual) == 3 * len(beside_a_long_list)


def test_explanations_search_only_long_lists(spark, monkeypatch):
    lists = (
        make_random_lists(2, 150, 300)
        + make_random_lists(200, 6, 300)
        + make_random_lists(20, 6, 300)
    )
    membership_counts = []
    original_lookup = mutual.lists_holding_both

    def lookup_spy(pairs, pair_count, memberships):
        membership_counts.append(memberships.count())
        return original_lookup(pairs, pair_count, memberships)

    def expected_via_ids(*pair):
        return ",".join(
            map(
                str,
                sorted(
                    {owner for owner, friends in lists if set(pair) <= set(friends)}
                ),
            )
        )

    monkeypatch.setattr(mutual, "lists_holding_both", lookup_spy)
    actual = rows(
        recommend.top_candidates_with_explanations(
            frame(spark, "friend_lists", lists), 3
        )
    )
    assert actual == sorted(
        (*row, expected_via_ids(*row[:2])) for row in best(lists, 3)
    ) and membership_counts == [300]


@pytest.mark.parametrize("broadcast_ids", [0, 1_000])
def test_packed_stripe_ranking_matches_brute_force(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(stripes, "BROADCAST_IDS", broadcast_ids)
    lists = [*make_edge_case_lists(2), (3, [-(2**63), 2**63 - 1, 0])]
    user_ids = [*range(0, 60, 2), -(2**63), 2**63 - 1, None]
    users_df = frame(spark, "user_id bigint", [(user,) for user in user_ids])
    excluded_df = frame(
        spark, "user_id bigint, candidate_id bigint", [(None, 1), (-(2**63), None)]
    )
    with configured(spark, {HOT_KEY_ROWS.key: 200}):
        result_df = recommend.top_candidates(
            frame(spark, "friend_lists", lists), 3, users=users_df, withheld=excluded_df
        )
        assert sorted(map(tuple, result_df.collect())) == sorted(
            row for row in best(lists, 3) if row[0] in user_ids
        )


def test_fallback_suggestions_shuffle_less_than_one_byte_per_pair(spark):
    lists = make_random_lists(2_000, 40, 3_000) + [(-1, [5]), (-2, None)]
    lists_df = frame(spark, "friend_lists", lists)
    expected = rows(recommend.top_with_fallback(lists_df, 3))
    with shuffles_left(spark) as shuffle_sizes, configured(
        spark, {HOT_KEY_ROWS.key: 50_000}
    ):
        actual = rows(recommend.top_with_fallback(lists_df, 3))
    assert actual == expected and len(actual) == 3 * len(lists)
    assert sum(shuffle_sizes) < 2_000 * 40**2
