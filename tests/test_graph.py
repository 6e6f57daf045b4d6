"""Tests comparing the graph algorithms with brute-force reference implementations."""

from collections import Counter

import pytest
from kithlex.operators.graph.components import find_components
from kithlex.operators.graph.network import Network
from tests import brute_force
from tests.building import frame, make_edge_case_lists, read_rows, write_rows
from tests.comparing import rows


@pytest.fixture(scope="module")
def shaped_dir(tmp_path_factory):
    """Write a dataset of edge-case friend lists with hubs, an attached chain and a disconnected clique."""
    dataset_dir = tmp_path_factory.mktemp("graph")
    chain = [(2000, [3]), *((user, [user - 1]) for user in range(2001, 2008))]
    clique = [(user, list(range(3000, user))) for user in range(3000, 3005)]
    write_rows(
        dataset_dir / "friend_lists.parquet",
        "friend_lists",
        make_edge_case_lists(7) + chain + clique,
    )
    watched_users = [(user,) for user in (7, 7, None, -1, 12, 900, 906, 907, 999, 2001)]
    write_rows(dataset_dir / "watched_users.parquet", "watched_users", watched_users)
    return str(dataset_dir)


@pytest.fixture(scope="module", params=["small_dir", "shaped_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_graph(data_dir):
    return brute_force.build_friendship_graph(read_rows(data_dir, "friend_lists"))


def read_watched_user_ids(data_dir):
    return sorted({user for (user,) in read_rows(data_dir, "watched_users")} - {None})


def with_group_sizes(groups):
    sizes = Counter(groups.values())
    return sorted((user, group, sizes[group]) for user, group in groups.items())


def test_long_chain_is_a_single_connected_component(spark):
    chain_df = frame(
        spark, "friend_lists", [(user, [user + 1]) for user in range(2_000)]
    )
    assert rows(find_components(Network.of(chain_df)).drop("user_id").distinct()) == [
        (0, 2_001)
    ]
