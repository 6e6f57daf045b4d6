"""Community detection using label propagation and the Louvain method."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from kithlex.operators.friends.lists import EDGE
from kithlex.operators.graph.blocks import Arrays, Gather, stepping, sum_messages_by
from kithlex.operators.graph.components import merge_groups, name_groups
from kithlex.operators.graph.network import Network, Send, relabel, repeat
from kithlex.operators.graph.triangles import compute_tie_strength
from kithlex.operators.skew import HotKeys, frequent_keys, salted_join, with_group_size
from kithlex.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# If all nodes moved at once, two neighbours could swap groups forever, so one in this many skips each sweep.
_SKIP_MOVE_ONE_IN = 4
_SWEEPS_PER_LEVEL = 4


def _min_cost_ids(users: np.ndarray, costs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the lowest-cost id for each zero-based user index, breaking ties by smallest id."""
    min_costs = np.full(users.max() + 1, costs.max())
    best_ids = np.full(users.max() + 1, ids.max())
    np.minimum.at(min_costs, users, costs)
    is_best = costs == min_costs[users]
    np.minimum.at(best_ids, users[is_best], ids[is_best])
    return best_ids


def _vote_labels(send: Send, labels: DataFrame) -> DataFrame:
    votes = F.sum("weight").alias("votes")
    top_label = (
        F.min(struct(-col("votes"), "community_id"))
        .getField("community_id")
        .alias("community_id")
    )
    return (
        send(labels)
        .groupBy("user_id", "community_id")
        .agg(votes)
        .groupBy("user_id")
        .agg(top_label)
    )


def _vote_labels_in_blocks(gather: Gather, labels: DataFrame) -> DataFrame:
    def select_top_labels(_: Arrays, messages: Arrays) -> Arrays:
        users, ids, votes = sum_messages_by(messages, ["community_id"], "weight")
        return {"community_id": _min_cost_ids(users, -votes, ids)}

    return gather(labels, ["community_id"], select_top_labels, "community_id bigint")


def propagate_labels(network: Network, steps: int = 10) -> DataFrame:
    """Return ``(user_id, community_id, community_size)`` after ``steps`` rounds of weighted label propagation.

    A friend's vote has a weight of the common friend count plus one, and a user's own vote has a weight of one.
    Ties go to the smallest label.
    """
    both_directions = stack(lit(2), "user_a", "user_b", "user_b", "user_a").alias(*EDGE)
    friendships = compute_tie_strength(network).select(
        both_directions, (col("common_friends") + 1).alias("weight")
    )
    links = materialize(friendships.union(network.loops().withColumn("weight", lit(1))))
    with stepping(
        links,
        network.edge_count,
        network.user_count,
        network.hubs,
        _vote_labels,
        _vote_labels_in_blocks,
    ) as vote:
        labels = repeat(vote, network.loops().toDF("user_id", "community_id"), steps)
    return with_group_size(labels, "community_id", "community_size").select(
        *labels.columns, "community_size"
    )


def _move_nodes(
    send: Send, nodes: DataFrame, may_move: Column, total_volume: int
) -> DataFrame:
    """Return ``(user_id, volume, group_id)`` after one sweep, given each node's ``group_id`` and ``group_volume``."""
    is_self_loop = col("user_id") == col("sender_id")
    volume = col("volume")
    is_current_group = col("is_home")
    aggs = [
        F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("pull"),
        bool_or(is_self_loop).alias("is_home"),
    ]
    others_volume = col("group_volume") - when(is_current_group, volume).otherwise(0)
    loss = volume / total_volume * others_volume - col("pull")
    best_group = F.min(struct(loss, "group_id")).getField("group_id").alias("group_id")
    candidates = (
        send(nodes).groupBy("user_id", "volume", "group_id", "group_volume").agg(*aggs)
    )
    return (
        candidates.filter(is_current_group | may_move)
        .groupBy("user_id", "volume")
        .agg(best_group)
    )


def _move_nodes_in_blocks(
    gather: Gather, nodes: DataFrame, may_move: Column, total_volume: int
) -> DataFrame:
    group_columns = ["group_id", "group_volume"]

    def select_best_groups(state: Arrays, messages: Arrays) -> Arrays:
        volumes = np.zeros_like(state["group_volume"])
        volumes[messages["receiver"]] = messages["volume"]
        candidates = messages | {
            "pull": np.where(messages["is_own"], 0, messages["weight"])
        }
        users, ids, group_volumes, weights, self_loops = sum_messages_by(
            candidates, group_columns, "pull", "is_own"
        )
        is_current_group = self_loops > 0
        volume = volumes[users]
        losses = (
            volume / total_volume * (group_volumes - is_current_group * volume)
            - weights
        )
        losses[~(is_current_group | state["may_move"][users])] = np.inf
        return {"volume": volumes, "group_id": _min_cost_ids(users, losses, ids)}

    return gather(
        nodes.withColumn("may_move", may_move),
        group_columns,
        select_best_groups,
        "volume bigint, group_id bigint",
    )


def _run_local_moves(
    links: DataFrame,
    link_count: int,
    nodes: DataFrame,
    node_count: int,
    total_volume: int,
    hubs: HotKeys | None,
) -> DataFrame:
    """Return ``(user_id, group_id)`` after a few sweeps that move nodes to the group with the best modularity gain.

    A node's ``volume`` is the total degree of the users in it. Every node must have a self-loop.
    """
    checkpointer = IterationCheckpointer()
    state = nodes.withColumn("group_id", col("user_id"))
    with_receiver_volume = salted_join(
        links, nodes.toDF("friend_id", "volume"), "friend_id", hubs
    )
    with stepping(
        with_receiver_volume,
        link_count,
        node_count,
        hubs,
        _move_nodes,
        _move_nodes_in_blocks,
    ) as move:
        for sweep in range(_SWEEPS_PER_LEVEL):
            volumes = state.groupBy("group_id").agg(
                F.sum("volume").alias("group_volume")
            )
            hot_groups = frequent_keys(state, "group_id", node_count)
            may_move = (
                xxhash64("user_id", lit(sweep), lit(node_count)) % _SKIP_MOVE_ONE_IN
                != 0
            )
            with_group_volume = salted_join(
                state.drop("volume"), volumes, "group_id", hot_groups
            )
            state, _ = checkpointer.checkpoint(
                move(with_group_volume, may_move, total_volume)
            )
    return materialize(state.select("user_id", "group_id"))


def maximize_modularity(network: Network, min_gain: float = 0.01) -> DataFrame:
    """Return ``(user_id, community_id, community_size)`` using a parallel variant of the Louvain method.

    Users move between neighbouring groups, then each group is contracted into one node of a smaller weighted graph.
    This repeats until a level improves modularity by less than ``min_gain``. Groups only grow along
    edges, so a community never spans two connected components.
    """
    links = network.edges.withColumn("weight", lit(1)).union(
        network.loops().withColumn("weight", lit(0))
    )
    nodes = network.users.filter(col("friend_count") > 0).toDF("user_id", "volume")
    members = network.loops().toDF("user_id", "group_id")
    node_count = network.user_count
    hubs = network.hubs
    total_volume = network.edge_count
    modularity = -1.0
    gain = min_gain
    link_count = total_volume
    while total_volume and gain >= min_gain:
        groups = _run_local_moves(
            links, link_count, nodes, node_count, total_volume, hubs
        )
        links, link_metrics = materialize_with_metrics(
            relabel(links, groups, hubs)
            .groupBy(*EDGE)
            .agg(F.sum("weight").alias("weight")),
            rows=count("*"),
            inside=F.sum(when(col("user_id") == col("friend_id"), col("weight")))
            / total_volume,
        )
        nodes, node_metrics = materialize_with_metrics(
            links.groupBy("user_id").agg(F.sum("weight").alias("volume")),
            rows=count("*"),
            expected=F.sum(F.pow(col("volume") / total_volume, 2)),
        )
        node_count = node_metrics["rows"]
        link_count = link_metrics["rows"]
        hubs = frequent_keys(links, "user_id", link_count)
        gain = link_metrics["inside"] - node_metrics["expected"] - modularity
        if gain > 0:
            modularity += gain
            members = materialize(merge_groups(members, network.user_count, groups))
    return name_groups(network, members, "community")
