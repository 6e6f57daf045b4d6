"""Random-walk scores: PageRank and personalized PageRank."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, posexplode, zeroifnull

from kithlex.functions.vectors import one_hot, sum_vectors, vector_bytes
from kithlex.operators.graph.blocks import Arrays, Gather, stepping
from kithlex.operators.graph.network import Network, Send, repeat
from kithlex.operators.ranking import number_rows, top_k
from kithlex.operators.skew import union_hot_keys, frequent_keys, salted_join
from kithlex.sources.scratch import IterationCheckpointer, materialize_with_count

DAMPING = 0.85

# Number of source users whose walks are batched into one vector.
_WALKS_PER_VECTOR = 16


def _propagate_scores(send: Send, scores: DataFrame) -> DataFrame:
    return (
        send(scores)
        .groupBy("user_id")
        .agg(F.sum(col("score") * col("share")).alias("received"))
    )


def _propagate_scores_in_blocks(gather: Gather, scores: DataFrame) -> DataFrame:
    def sum_contributions(_: Arrays, messages: Arrays) -> Arrays:
        return {
            "received": np.bincount(
                messages["receiver"], messages["score"] * messages["share"]
            )
        }

    return gather(scores, ["score"], sum_contributions, "received double")


def page_rank(network: Network, steps: int = 20, damping: float = DAMPING) -> DataFrame:
    """Return ``(user_id, score)`` after ``steps`` power iterations from a uniform distribution. Scores sum to 1.

    Probability mass lost to damping or dangling nodes is redistributed uniformly. It equals one minus the
    propagated mass, which is measured while each iteration is checkpointed.
    """
    edges = network.even_shares().union(network.loops().withColumn("share", lit(0.0)))
    hubs = union_hot_keys(
        network.hubs, frequent_keys(network.edges, "friend_id", network.edge_count)
    )
    user_count = max(network.user_count, 1)
    checkpointer = IterationCheckpointer()
    scores = network.users.select("user_id", lit(1 / user_count).alias("score"))
    with stepping(
        edges,
        network.edge_count,
        user_count,
        hubs,
        _propagate_scores,
        _propagate_scores_in_blocks,
    ) as propagate:
        for _ in range(steps):
            damped, metrics = checkpointer.checkpoint(
                propagate(scores).withColumn("received", damping * col("received")),
                total=zeroifnull(F.sum("received")),
            )
            scores = damped.select(
                "user_id",
                (col("received") + (1 - metrics["total"]) / user_count).alias("score"),
            )
    return scores


def recommend_by_walk(
    network: Network,
    users: DataFrame,
    k: int = 10,
    steps: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(user_id, candidate_id, score, rank)``: each user's top ``k`` non-friends by personalized PageRank.

    At every step, the walk restarts from its source user with probability ``1 - damping``.
    """
    source_users = network.users.filter(col("friend_count") > 0).join(
        users, "user_id", "left_semi"
    )
    walks, walk_count = materialize_with_count(
        number_rows(source_users.select("user_id"), [], ["user_id"], "walk")
    )
    initial_scores = walks.select(
        "user_id",
        floor(col("walk") / _WALKS_PER_VECTOR).alias("batch"),
        one_hot(col("walk") % _WALKS_PER_VECTOR, _WALKS_PER_VECTOR).alias("scores"),
    )
    restarts = initial_scores.withColumn("share", lit(1 - damping))
    weighted_sum = sum_vectors("scores", _WALKS_PER_VECTOR, "share")

    edges = network.even_shares().withColumn("share", damping * col("share"))
    with network.routing(edges, vector_bytes(walk_count + _WALKS_PER_VECTOR)) as send:

        def step(scores: DataFrame) -> DataFrame:
            return (
                send(scores)
                .drop("sender_id")
                .unionByName(restarts)
                .groupBy("user_id", "batch")
                .agg(weighted_sum)
            )

        final_scores = repeat(step, initial_scores, steps)

    excluded = salted_join(
        network.edges.union(network.loops()), walks, "user_id", network.hubs
    )
    candidates = (
        final_scores.select(
            "user_id", "batch", posexplode("scores").alias("lane", "score")
        )
        .filter(col("score") > 0)
        .select(col("batch") * _WALKS_PER_VECTOR + col("lane"), "user_id", "score")
        .toDF("walk", "friend_id", "score")
        .join(excluded, ["walk", "friend_id"], "left_anti")
        # Round to ten decimals so floating-point summation order does not decide ties.
        .withColumn("level", F.round("score", 10))
    )
    top_candidates = top_k(candidates, ["walk"], [desc("level"), "friend_id"], k).join(
        walks, "walk"
    )
    return top_candidates.select(
        "user_id", col("friend_id").alias("candidate_id"), "score", "rank"
    )
