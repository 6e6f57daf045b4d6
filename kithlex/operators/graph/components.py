"""Connected components of the friend graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    xxhash64,
)

from kithlex.operators.friends.lists import EDGE
from kithlex.operators.graph.network import Network, relabel
from kithlex.operators.skew import HotKeys, frequent_keys, salted_join, with_group_size
from kithlex.settings import HOT_KEY_ROWS
from kithlex.sources.scratch import materialize, materialize_with_count

_RADIUS = 3


def merge_groups(
    members: DataFrame, member_count: int, group_mapping: DataFrame
) -> DataFrame:
    """Remap the groups of ``(user_id, group_id)`` rows using ``group_mapping``. Unmapped groups are unchanged."""
    hot_groups = frequent_keys(members, "group_id", member_count)
    merged = salted_join(
        members,
        group_mapping.toDF("group_id", "merged_id"),
        "group_id",
        hot_groups,
        "left",
    )
    return merged.select("user_id", coalesce("merged_id", "group_id").alias("group_id"))


def name_groups(network: Network, members: DataFrame, prefix: str) -> DataFrame:
    """Convert ``(user_id, group_id)`` rows to ``(user_id, <prefix>_id, <prefix>_size)``.

    Each group is labelled with its smallest user id. Users missing from ``members`` form singleton groups.
    """
    group = coalesce("group_id", "user_id").alias("group_id")
    all_users = materialize(
        network.users.join(members, "user_id", "left").select("user_id", group)
    )
    with_sizes = with_group_size(
        all_users, "group_id", f"{prefix}_size", F.min("user_id").alias(f"{prefix}_id")
    )
    return with_sizes.select("user_id", f"{prefix}_id", f"{prefix}_size")


def _broadcast_if_small(groups: DataFrame, edge_count: int) -> DataFrame:
    """Broadcast ``groups`` if the graph has too few edges for any user to need salting."""
    return broadcast(groups) if edge_count <= HOT_KEY_ROWS.of(groups) else groups


def _find_local_leaders(
    edges: DataFrame, edge_count: int, hubs: HotKeys | None, seed: int
) -> DataFrame:
    """Return ``(user_id, group_id)``, mapping each user with an edge to the min-hash user within ``_RADIUS`` hops."""
    endpoints = explode(array(*EDGE))
    leader = min_by("group_id", xxhash64("group_id", lit(seed))).alias("group_id")
    groups = (
        edges.select("user_id", endpoints.alias("group_id"))
        .groupBy("user_id")
        .agg(leader)
    )
    for _ in range(_RADIUS - 1):
        messages = salted_join(
            edges, _broadcast_if_small(groups, edge_count), "user_id", hubs
        )
        groups = (
            messages.select(endpoints.alias("user_id"), "group_id")
            .groupBy("user_id")
            .agg(leader)
        )
    return groups


def connected_groups(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``(user_id, group_id)`` for the endpoints of ``edges``, which must contain each edge in both directions.

    Two ids share a group if and only if a path connects them. The group id is the id of an arbitrary member.

    Each pass assigns every user to the nearby user with the smallest hash, then contracts the groups into the nodes
    of a smaller graph. A pass removes a constant fraction of the nodes on average, so the number of passes is
    logarithmic in the graph's size, regardless of its diameter.
    """
    passes = []
    for seed in count():
        hubs = frequent_keys(edges, "user_id", edge_count)
        groups, user_count = materialize_with_count(
            _find_local_leaders(edges, edge_count, hubs, seed)
        )
        passes.append((groups, user_count))
        cross_edges = relabel(
            edges, _broadcast_if_small(groups, edge_count), hubs
        ).filter(col("user_id") != col("friend_id"))
        edges, edge_count = materialize_with_count(cross_edges.distinct())
        if not edge_count:
            break

    # Working back from the smallest graph keeps all but the last join small.
    members, _ = passes.pop()
    for groups, user_count in reversed(passes):
        members = merge_groups(groups, user_count, members)
    return members


def find_components(network: Network) -> DataFrame:
    """Return ``(user_id, component_id, component_size)`` for all users, using randomized contraction."""
    return name_groups(
        network, connected_groups(network.edges, network.edge_count), "component"
    )
