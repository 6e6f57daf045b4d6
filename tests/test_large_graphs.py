"""Tests for the large-graph code paths, using small synthetic graphs."""

import random
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest

from kithlex.operators.graph import blocks, communities, cores, reach, triangles, walks
from kithlex.operators.graph.network import Network
from kithlex.settings import HOT_KEY_ROWS
from kithlex.sources.scratch import releasing_shuffles
from tests import brute_force
from tests.building import configured, frame, make_edge_case_lists
from tests.measuring import shuffles_left


def make_random_lists(user_count, list_size):
    rng = random.Random(0)
    return [
        (user, rng.sample(range(user_count), list_size)) for user in range(user_count)
    ]


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(key)
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == original_value


@pytest.fixture
def in_blocks(spark, monkeypatch):
    """Yield lists that exceed the per-task edge limit but have no hubs, then assert the blockwise path was used."""
    calls, original_gathering = [], blocks.gathering
    monkeypatch.setattr(
        blocks,
        "gathering",
        lambda *args: calls.append(args) or original_gathering(*args),
    )
    with configured(spark, {HOT_KEY_ROWS.key: 250}):
        yield make_edge_case_lists(3, users=120) + make_random_lists(90, 2)
    assert calls


def test_blockwise_core_numbers_match_brute_force(spark, in_blocks):
    actual_df = cores.find_core_numbers(
        Network.of(frame(spark, "friend_lists", in_blocks))
    )
    assert dict(actual_df.drop("friend_count").collect()) == brute_force.core_numbers(
        brute_force.build_friendship_graph(in_blocks)
    )


def test_blockwise_page_rank_matches_brute_force(spark, in_blocks):
    actual_df = walks.page_rank(
        Network.of(frame(spark, "friend_lists", in_blocks), directed=True)
    )
    assert dict(actual_df.collect()) == pytest.approx(
        brute_force.page_rank(brute_force.build_directed_graph(in_blocks)), rel=1e-9
    )


def test_blockwise_label_propagation_matches_brute_force(spark, in_blocks):
    actual_df = communities.propagate_labels(
        Network.of(frame(spark, "friend_lists", in_blocks))
    ).drop("community_size")
    assert dict(actual_df.collect()) == brute_force.propagate_labels(
        brute_force.build_friendship_graph(in_blocks)
    )


def test_friend_circles_uses_distributed_components_only_for_hubs(spark, monkeypatch):
    lists = [*make_random_lists(150, 3), (-1, list(range(150)))]
    distributed_users = []
    connected_groups = triangles.connected_groups

    def connected_groups_spy(edges, count):
        distributed_users.extend(
            user for (user,) in edges.select("user_id.user_id").distinct().collect()
        )
        return connected_groups(edges, count)

    monkeypatch.setattr(triangles, "connected_groups", connected_groups_spy)
    graph = brute_force.build_friendship_graph(lists)
    expected = []
    for user, friends in graph.items():
        circles = brute_force.components(
            {friend: graph[friend] & friends for friend in friends}
        )
        sizes = Counter(circles.values())
        expected += [
            (user, friend, circle, sizes[circle], len(sizes))
            for friend, circle in circles.items()
        ]
    with configured(spark, {HOT_KEY_ROWS.key: 200}):
        actual = triangles.friend_circles(
            Network.of(frame(spark, "friend_lists", lists))
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected) and distributed_users == [-1]


def test_blockwise_modularity_finds_the_same_communities(spark, in_blocks):
    network = Network.of(frame(spark, "friend_lists", in_blocks))
    with configured(spark, {HOT_KEY_ROWS.key: HOT_KEY_ROWS.default}):
        expected = sorted(communities.maximize_modularity(network).collect())
    assert sorted(communities.maximize_modularity(network).collect()) == expected


def test_distance_profile_leaves_no_sketches_in_shuffle_files(spark):
    network = Network.of(frame(spark, "friend_lists", make_random_lists(2_000, 4)))
    with shuffles_left(spark) as shuffle_bytes:
        profile = reach.distance_profile(network, max_hops=4).collect()
    assert (
        len(profile) == 4
        and sum(shuffle_bytes) < network.user_count << reach.SKETCH_BITS
    )


def test_blockwise_sketches_match_rowwise_profile_with_fewer_shuffle_bytes(
    spark, monkeypatch
):
    for module in ("network", "registers"):
        monkeypatch.setattr(
            f"kithlex.operators.graph.{module}.releasing_shuffles", nullcontext
        )
    lists = [*make_random_lists(2_000, 4), (-1, list(range(1_200))), (2**40, [])]
    network = Network.of(frame(spark, "friend_lists", lists))
    with shuffles_left(spark) as rowwise_bytes:
        expected = sorted(reach.distance_profile(network, max_hops=4).collect())
    with configured(spark, {HOT_KEY_ROWS.key: 1_000}):
        network = Network.of(frame(spark, "friend_lists", lists))
        with shuffles_left(spark) as blockwise_bytes:
            actual = sorted(
                map(tuple, reach.distance_profile(network, max_hops=4).collect())
            )
    assert network.hubs and actual == [
        (hops, pytest.approx(pairs, rel=0.02), users) for hops, pairs, users in expected
    ]
    assert sum(blockwise_bytes) < sum(rowwise_bytes) / 2
