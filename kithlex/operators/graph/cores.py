"""K-core decomposition of the friend graph.

A user's core number estimate starts at their degree and is lowered to the h-index of their friends' estimates: the
largest h such that h friends have an estimate of at least h. All cores converge together instead of being peeled one
at a time. An estimate that drops from a to b can only lower estimates in (b, a], and never below b. Users outside the
band of the latest changes have therefore converged, and are dropped from the iteration along with their edges.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    stack,
    when,
)

from kithlex.operators.friends.lists import EDGE
from kithlex.operators.graph.blocks import Arrays, Gather, stepping, sum_messages_by
from kithlex.operators.graph.chains import Chains
from kithlex.operators.graph.network import STEPS_PER_CHECKPOINT, Network, Send
from kithlex.operators.skew import HotKeys, frequent_keys, salted_join
from kithlex.sources.scratch import IterationCheckpointer, materialize


def _refine_estimates(send: Send, estimates: DataFrame, floor: int) -> DataFrame:
    """Return ``(user_id, core_number, before)`` after one step. Pre-aggregating by estimate keeps hub sorts small."""
    own_estimate = when(col("user_id") == col("sender_id"), col("core_number"))
    cumulative_friends = F.sum("friends").over(
        Window.partitionBy("user_id").orderBy(desc("core_number"))
    )
    return (
        send(estimates.select("user_id", "core_number"))
        .groupBy("user_id", "core_number")
        .agg(F.sum("friends").alias("friends"), F.max(own_estimate).alias("before"))
        .withColumn("supported", least("core_number", cumulative_friends))
        .groupBy("user_id")
        .agg(
            greatest(F.max("supported"), lit(floor)).alias("core_number"),
            F.max("before").alias("before"),
        )
    )


def _refine_estimates_in_blocks(
    gather: Gather, estimates: DataFrame, floor: int
) -> DataFrame:
    """Run the block-based equivalent of :func:`_refine_estimates`."""

    def compute_h_index(state: Arrays, messages: Arrays) -> Arrays:
        users, values, _ = sums = sum_messages_by(messages, ["core_number"], "friends")
        order = np.argsort((users.astype(np.int64) << 32) - values)
        users, values, friends = (column[order] for column in sums)
        running_total = friends.cumsum()
        cumulative_friends = (
            running_total - (running_total - friends)[np.searchsorted(users, users)]
        )
        new_estimates = np.full_like(state["core_number"], floor)
        np.maximum.at(new_estimates, users, np.minimum(values, cumulative_friends))
        return {"core_number": new_estimates, "before": state["core_number"]}

    estimates = estimates.select("user_id", "core_number")
    return gather(
        estimates, ["core_number"], compute_h_index, "core_number bigint, before bigint"
    )


def _restrict_links_to_band(
    links: DataFrame,
    estimates: DataFrame,
    floor: int,
    ceiling: int,
    hubs: HotKeys | None,
) -> DataFrame:
    """Return the links among users in the band. Friends above it always count, so they are added to the self-loop."""
    estimate = col("core_number")
    in_band = estimates.filter(estimate.between(floor + 1, ceiling)).select(
        col("user_id").alias("friend_id")
    )
    inbound = salted_join(links, in_band, "friend_id", hubs, "left_semi")
    inbound = salted_join(inbound, estimates.filter(estimate > floor), "user_id", hubs)
    sender = (
        when(estimate > ceiling, col("friend_id"))
        .otherwise(col("user_id"))
        .alias("user_id")
    )
    return inbound.groupBy(sender, "friend_id").agg(F.sum("friends").alias("friends"))


def _converge_core_numbers(
    edges: DataFrame, edge_count: int, user_count: int, hubs: HotKeys | None
) -> DataFrame:
    """Return ``(user_id, core_number)`` for the endpoints of ``edges``, of which there are at most ``user_count``."""
    estimates = materialize(
        edges.groupBy("user_id").agg(count("*").alias("core_number"))
    )
    links = edges.withColumn("friends", lit(1)).union(
        estimates.select("user_id", "user_id", lit(0))
    )
    estimate = col("core_number")
    decreased = estimate < col("before")
    band = {
        "floor": F.min(when(decreased, estimate)),
        "ceiling": F.max(when(decreased, col("before"))),
    }
    checkpointer = IterationCheckpointer()
    link_checkpointer = IterationCheckpointer()
    converged = []
    floor = 0
    while True:
        with stepping(
            links,
            edge_count,
            user_count,
            hubs,
            _refine_estimates,
            _refine_estimates_in_blocks,
        ) as refine:
            while True:
                for _ in range(STEPS_PER_CHECKPOINT):
                    estimates = refine(estimates, floor)
                estimates, metrics = checkpointer.checkpoint(estimates, **band)
                if metrics["floor"] is None:
                    return reduce(DataFrame.union, [estimates, *converged]).drop(
                        "before"
                    )
                in_band = estimate.between(metrics["floor"] + 1, metrics["ceiling"])
                if (
                    2 * (active_count := estimates.filter(in_band).count())
                    <= user_count
                ):
                    break
        floor, user_count = metrics["floor"], active_count
        converged.append(materialize(estimates.filter(~in_band)))
        active_links = _restrict_links_to_band(
            links, estimates, floor, metrics["ceiling"], hubs
        )
        links, link_metrics = link_checkpointer.checkpoint(
            active_links, rows=count("*")
        )
        estimates = estimates.filter(in_band)
        edge_count = link_metrics["rows"]


def find_core_numbers(network: Network) -> DataFrame:
    """Return ``(user_id, core_number, friend_count)`` for all users.

    All users in a chain share a core number regardless of its length, so it is collapsed to one representative.
    """
    chains = Chains.of(network)
    rep_id = least("first_id", "last_id")
    chain_edges = chains.links.filter(col("hops") > 1).select(
        stack(lit(2), "user_id", rep_id, rep_id, "user_id")
    )
    edges = chains.links.filter(col("hops") == 1).select(*EDGE).union(chain_edges)
    cores = _converge_core_numbers(
        edges, network.edge_count, network.user_count, network.hubs
    ).toDF("stand_in", "core_number")
    representatives = chains.exits.groupBy("user_id").agg(
        F.min("last_id").alias("stand_in")
    )
    users = network.users.join(representatives, "user_id", "left").withColumn(
        "stand_in", coalesce("stand_in", "user_id")
    )
    # Unmatched users are either isolated or on a cycle of degree-2 users, so their core number is their degree.
    core_number = coalesce("core_number", "friend_count").alias("core_number")
    long_chains = frequent_keys(users, "stand_in", network.user_count)
    return salted_join(users, cores, "stand_in", long_chains, "left").select(
        "user_id", core_number, "friend_count"
    )
