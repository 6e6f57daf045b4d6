"""Estimate the number of users within a given number of hops using HyperLogLog sketches.

Each user has a sketch of their neighbourhood, and merging their friends' sketches extends it by one hop.
A hub sends one fixed-size sketch instead of its whole friend list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    zeroifnull,
)

from kithlex.operators.graph import registers
from kithlex.operators.graph.network import Network
from kithlex.operators.skew import salted_join
from kithlex.sources.scratch import IterationCheckpointer

# 2^10 registers give a standard error of about 3%.
SKETCH_BITS = 10


def _neighbour_sketches(links: DataFrame, bits: int) -> DataFrame:
    return links.groupBy("user_id").agg(
        hll_sketch_agg("friend_id", bits).alias("sketch")
    )


def two_hop_reach(network: Network, bits: int = SKETCH_BITS + 1) -> DataFrame:
    """Return ``(user_id, friend_count, reach_estimate)``, estimating the number of other users within two hops.

    The default sketch size is larger because the error in a hub's sketch affects all of its friends.
    """
    links = network.edges.union(network.loops())
    estimates = (
        salted_join(links, _neighbour_sketches(links, bits), "user_id", network.hubs)
        .groupBy(col("friend_id").alias("user_id"))
        .agg(
            (count("*") - 1).alias("friend_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    reach = least(hll_sketch_estimate("sketch"), lit(network.user_count)) - 1
    return estimates.select(
        "user_id",
        "friend_count",
        greatest(reach, "friend_count").alias("reach_estimate"),
    )


def _pairs_within(network: Network, max_hops: int, bits: int) -> list[int]:
    """Run the row-based equivalent of :func:`registers.pairs_within` (one row per sketch), which works on any graph."""
    links = network.edges.union(network.loops())
    checkpointer = IterationCheckpointer()
    sketches = _neighbour_sketches(links, bits)
    pair_counts = []
    with network.routing(links, 1 << bits) as send:
        for _ in range(1, max_hops):
            sketches, metrics = checkpointer.checkpoint(
                send(sketches.select("user_id", "sketch"))
                .groupBy("user_id")
                .agg(hll_union_agg("sketch").alias("sketch"))
                .withColumn("others", hll_sketch_estimate("sketch") - 1),
                pairs=zeroifnull(F.sum("others")),
            )
            pair_counts.append(metrics["pairs"])
    return pair_counts


def distance_profile(
    network: Network, max_hops: int = 8, bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``(hops, pair_estimate, user_count)``, estimating the number of ordered user pairs within ``hops``."""
    max_pairs = network.user_count * (network.user_count - 1)
    pair_counts = [network.edge_count]
    estimate_pairs = (
        registers.pairs_within
        if registers.should_use_blocks(network)
        else _pairs_within
    )
    for estimate in estimate_pairs(network, max_hops, bits):
        pair_counts.append(max(pair_counts[-1], min(estimate, max_pairs)))
    hops = network.users.sparkSession.range(1, max_hops + 1, numPartitions=1).toDF(
        "hops"
    )
    return hops.withColumns(
        {
            "pair_estimate": element_at(lit(pair_counts), col("hops").cast("int")).cast(
                "bigint"
            ),
            "user_count": lit(network.user_count).cast("bigint"),
        }
    )
