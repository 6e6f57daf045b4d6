"""Triangle enumeration and triangle-based metrics for the friendship graph.

Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by the square root of twice
the number of friendships, so adjacency lists stay short even around hubs, and every triangle is
found exactly once by intersecting two of them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kithlex.operators.friends.lists import EDGE
from kithlex.operators.graph.components import connected_groups
from kithlex.operators.graph.network import Network
from kithlex.operators.skew import (
    HotKeys,
    frequent_keys,
    salted_join,
    tasks_for,
    with_group_size,
)
from kithlex.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
)
from kithlex.sources.shipping import distribute_package
from kithlex.sources.store import TableStore


def _orient_edges(network: Network) -> DataFrame:
    """Return each edge once, oriented towards its higher-degree endpoint, with the degree sum as ``degrees``."""
    edges = network.edges
    for endpoint in EDGE:
        edges = salted_join(
            edges,
            network.users.toDF(endpoint, f"{endpoint}_degree"),
            endpoint,
            network.hubs,
        )
    src_degree = col("user_id_degree")
    dst_degree = col("friend_id_degree")
    is_forward = (src_degree < dst_degree) | (
        (src_degree == dst_degree) & (col("user_id") < col("friend_id"))
    )
    return materialize(
        edges.filter(is_forward).select(
            *EDGE, (src_degree + dst_degree).alias("degrees")
        )
    )


def _enumerate_triangles(oriented_edges: DataFrame, hubs: HotKeys | None) -> DataFrame:
    """Return each triangle as ``(first, second, third)``, with edges oriented from earlier to later vertices."""
    adjacency = oriented_edges.groupBy("user_id").agg(
        collect_list("friend_id").alias("onward")
    )
    wedges = adjacency.select(
        col("user_id").alias("first"), "onward", explode("onward").alias("second")
    )
    return salted_join(
        wedges, adjacency.toDF("second", "further"), "second", hubs
    ).select(
        "first", "second", explode(array_intersect("onward", "further")).alias("third")
    )


def _count_edge_support(triangles: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, common_friends)`` for each oriented edge in at least one triangle."""
    edge_cols = stack(
        lit(3), "first", "second", "first", "third", "second", "third"
    ).alias(*EDGE)
    return (
        triangles.select(edge_cols)
        .groupBy(*EDGE)
        .agg(count("*").alias("common_friends"))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least(*EDGE).alias("user_a"), greatest(*EDGE).alias("user_b"), "*"
    ).drop(*EDGE)


def triangles_by_user(network: Network) -> DataFrame:
    """Return ``(user_id, friend_count, triangle_count, clustering)``; clustering is null below two friends."""
    vertex_col = explode(array("first", "second", "third")).alias("user_id")
    counts = (
        _enumerate_triangles(_orient_edges(network), network.hubs)
        .select(vertex_col)
        .groupBy("user_id")
        .count()
    )
    degree = col("friend_count")
    triangle_count = zeroifnull("count")
    return network.users.join(counts, "user_id", "left").select(
        "user_id",
        degree,
        triangle_count.alias("triangle_count"),
        try_divide(2 * triangle_count, degree * (degree - 1.0)).alias("clustering"),
    )


def compute_tie_strength(network: Network) -> DataFrame:
    """Return ``(user_a, user_b, common_friends, overlap)``: each edge's mutual friend count and Jaccard overlap."""
    edges = _orient_edges(network)
    support = zeroifnull("common_friends")
    scored_edges = edges.join(
        _count_edge_support(_enumerate_triangles(edges, network.hubs)), EDGE, "left"
    ).select(
        *EDGE,
        support.alias("common_friends"),
        try_divide(support, col("degrees") - 2 - support).alias("overlap"),
    )
    return _canonicalize_edges(scored_edges)


def _broken_triangles(
    near: DataFrame, is_weak: Column, hubs: HotKeys | None
) -> DataFrame:
    """Return the triangles containing a weak edge.

    Every edge of such a triangle shares an endpoint with the weak edge, so ``near`` only needs those incident edges.
    """
    neighbor_lists = struct(
        collect_list("friend_id").alias("all"),
        collect_list(when(~is_weak, col("friend_id"))).alias("strong"),
    )
    adjacency = near.groupBy("user_id").agg(neighbor_lists).toDF("first", "onward")
    wedges = adjacency.withColumn("second", explode("onward.all"))
    common, strong_common = (
        array_intersect(f"onward.{kind}", f"further.{kind}")
        for kind in ("all", "strong")
    )
    is_strong = array_contains("onward.strong", col("second"))
    third = explode(
        when(is_strong, array_except(common, strong_common)).otherwise(common)
    ).alias("third")
    return salted_join(
        wedges, adjacency.toDF("second", "further"), "second", hubs
    ).select("first", "second", third)


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Return two rows per edge, one with each endpoint as ``end_id``."""
    return edges.select(explode(array(*EDGE)).alias("end_id"), "*")


def truss(network: Network, min_common: int = 2) -> DataFrame:
    """Return the largest subgraph in which every edge belongs to at least ``min_common`` of its triangles.

    Edge support is computed once and stored bucketed by user. Each iteration reads the buckets of users whose edges
    just fell below the threshold, deletes those edges, and upserts counts only for edges that lost a triangle.
    """
    if min_common < 1:
        raise ValueError(f"min_common must be positive, not {min_common}")
    is_weak = col("common_friends") < min_common
    key_cols = ["end_id", *EDGE]
    store = TableStore.in_scratch(network.edges.sparkSession)
    checkpointer = IterationCheckpointer()
    updates = _count_edge_support(
        _enumerate_triangles(_orient_edges(network), network.hubs)
    )
    deletes = None
    while True:
        weak_edges = store.upsert(
            "counts", _explode_endpoints(updates), key_cols, deletes
        ).filter(is_weak)
        incident_edges = store.look_up("counts", weak_edges).drop("end_id").distinct()
        neighborhood, metrics = checkpointer.materialize(
            incident_edges, rows=count("*")
        )
        if not metrics["rows"]:
            return _canonicalize_edges(
                store.read("counts").filter("end_id = user_id").drop("end_id")
            )
        lost_support = _count_edge_support(
            _broken_triangles(neighborhood, is_weak, network.hubs)
        ).toDF(*EDGE, "lost")
        remaining_support = (col("common_friends") - col("lost")).alias(
            "common_friends"
        )
        updates = (
            neighborhood.filter(~is_weak)
            .join(lost_support, EDGE)
            .select(*EDGE, remaining_support)
        )
        deletes = _explode_endpoints(neighborhood.filter(is_weak).select(*EDGE))


def _circles_in_task(ties: pa.Table) -> pa.Table:
    """Compute friend circles in memory, using union-find over nodes indexed by ``(user, friend)``.

    ``ties`` must contain all rows for each user in the batch.
    """
    user_ids, user_indices = np.unique(ties["user_id"].to_numpy(), return_inverse=True)
    friend_ids, edges = np.unique(
        [ties[name].to_numpy() for name in ("friend_id", "other_id")],
        return_inverse=True,
    )
    nodes, edges = np.unique(
        user_indices * len(friend_ids) + edges.reshape(2, -1), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    node_users, node_friends = np.divmod(nodes, len(friend_ids))
    return pa.table(
        {
            "user_id": user_ids[node_users],
            "friend_id": friend_ids[node_friends],
            "circle_id": friend_ids[node_friends[parents]],
            "circle_size": np.bincount(parents)[parents],
            "circle_count": np.bincount(node_users[parents == np.arange(len(nodes))])[
                node_users
            ],
        }
    )


def _circles_across_tasks(ties: DataFrame, hubs: HotKeys) -> DataFrame:
    """Compute friend circles with distributed connected components over ``(user, friend)`` nodes."""

    def make_node(friend_col: str) -> Column:
        return struct("user_id", friend_col).cast(
            "struct<user_id: bigint, friend_id: bigint>"
        )

    endpoints = [make_node("friend_id"), make_node("other_id")]
    is_edge = col("friend_id") != col("other_id")
    edges = ties.filter(is_edge).select(
        stack(lit(2), *endpoints, *reversed(endpoints)).alias(*EDGE)
    )
    components = connected_groups(*materialize_with_count(edges)).select(
        "user_id.*", "group_id"
    )
    nodes = ties.filter(~is_edge).select(*EDGE).join(components, EDGE, "left")
    nodes = nodes.withColumn("group_id", coalesce("group_id", make_node("friend_id")))
    labelled = with_group_size(
        materialize(nodes),
        "group_id",
        "circle_size",
        F.min("friend_id").alias("circle_id"),
    )
    circles = materialize(labelled.select(*EDGE, "circle_id", "circle_size"))
    counts = circles.groupBy("user_id").agg(
        count_if(col("friend_id") == col("circle_id")).alias("circle_count")
    )
    return salted_join(circles, counts, "user_id", hubs)


def friend_circles(network: Network) -> DataFrame:
    """Find the connected components among each user's friends.

    Returns ``(user_id, friend_id, circle_id, circle_size, circle_count)``.

    A triangle connects two friends of each of its vertices, and every friend gets a self-loop. Each user's rows are
    processed in a single task, except for hot keys, which have too many rows and use the distributed algorithm.
    """
    distribute_package(network.edges.sparkSession)
    triangles, triangle_count = materialize_with_count(
        _enumerate_triangles(_orient_edges(network), network.hubs)
    )
    tie_cols = stack(
        lit(3),
        "first",
        "second",
        "third",
        "second",
        "first",
        "third",
        "third",
        "first",
        "second",
    )
    ties = network.edges.withColumn("other_id", col("friend_id")).union(
        triangles.select(tie_cols)
    )
    tie_count = network.edge_count + 3 * triangle_count
    num_tasks = tasks_for(ties, tie_count)
    hot_keys = frequent_keys(ties, "user_id", tie_count)

    def compute_per_task(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(
            "task", pmod(F.hash("user_id"), lit(num_tasks))
        ).repartitionById(num_tasks, "task")
        schema = ", ".join(
            f"{name} bigint"
            for name in (*EDGE, "circle_id", "circle_size", "circle_count")
        )
        return bucketed.groupBy("task").applyInArrow(_circles_in_task, schema)

    if not hot_keys:
        return compute_per_task(ties)
    tagged = hot_keys.attach(ties, "user_id", "salts")
    is_hot = col("salts").isNotNull()
    return compute_per_task(tagged.filter(~is_hot).drop("salts")).union(
        _circles_across_tasks(tagged.filter(is_hot), hot_keys)
    )
