"""Shortest paths in the friend graph. Searches run between junctions, so a chain of degree-2 users is one step."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kithlex.functions.records import join_ids
from kithlex.operators.friends.lists import EDGE
from kithlex.operators.graph.chains import Chains
from kithlex.operators.graph.network import (
    ROW_BYTES,
    STEPS_PER_CHECKPOINT,
    Network,
    Send,
    routing,
)
from kithlex.operators.ranking import ascending_pairs
from kithlex.operators.skew import frequent_keys, salted_join
from kithlex.sources.scratch import IterationCheckpointer, materialize
from kithlex.sources.store import TableStore

_ENDPOINTS = ["from_id", "to_id"]


def _expand_frontier(send: Send, reached: DataFrame) -> DataFrame:
    """Return ``(user_id, hops, nearest_id, is_new)`` after relaxing the links of newly updated users."""
    is_self_loop = col("length") == 0
    candidate = struct(
        (col("hops") + col("length")).alias("hops"),
        "nearest_id",
        (~is_self_loop).alias("is_new"),
    )
    messages = send(reached).filter(is_self_loop | col("is_new"))
    return (
        messages.groupBy("user_id")
        .agg(F.min(candidate).alias("best"))
        .select("user_id", "best.*")
    )


def _search_junctions(
    network: Network, chains: Chains, sources: DataFrame
) -> DataFrame:
    """Return ``(user_id, hops, nearest_id)`` for the junctions reachable from ``sources``.

    Users closer than the whole frontier are settled. Once half the users are settled, they and their links are pruned.
    """
    links = chains.links.select(*EDGE, col("hops").alias("length")).union(
        network.loops().select("*", lit(0))
    )
    initial = {
        "hops": lit(0).cast("bigint"),
        "nearest_id": col("user_id"),
        "is_new": lit(True),
    }
    reached = (
        network.users.select("user_id")
        .join(sources, "user_id", "left_semi")
        .withColumns(initial)
    )
    checkpointer = IterationCheckpointer()
    link_checkpointer = IterationCheckpointer()
    settled = []
    user_count = network.user_count
    while True:
        with routing(links, network.hubs, user_count * ROW_BYTES) as send:
            while True:
                for _ in range(STEPS_PER_CHECKPOINT):
                    reached = _expand_frontier(send, reached)
                reached, metrics = checkpointer.checkpoint(
                    reached, front=F.min(when(col("is_new"), col("hops")))
                )
                if metrics["front"] is None:
                    return reduce(DataFrame.union, [reached, *settled]).drop("is_new")
                is_settled = col("hops") < metrics["front"]
                if (
                    2 * (settled_count := reached.filter(is_settled).count())
                    >= user_count
                ):
                    break
        settled.append(materialize(reached.filter(is_settled)))
        for endpoint in EDGE:
            links = salted_join(
                links,
                settled[-1].select(col("user_id").alias(endpoint)),
                endpoint,
                network.hubs,
                "left_anti",
            )
        links, _ = link_checkpointer.checkpoint(links)
        reached = reached.filter(~is_settled)
        user_count = user_count - settled_count


def nearest_sources(network: Network, sources: DataFrame) -> DataFrame:
    """Return ``(user_id, hops, nearest_id)`` with each user's distance to the nearest source, or null if unreachable.

    Ties are broken by the smallest source id.
    """
    chains = Chains.of(network, sources)
    junctions = _search_junctions(network, chains, sources)
    route = struct((col("hops") + col("end_hops")).alias("hops"), "nearest_id")
    interior_users = (
        salted_join(
            chains.exits,
            junctions.toDF("end_id", "end_hops", "nearest_id"),
            "end_id",
            network.hubs,
        )
        .groupBy("user_id")
        .agg(F.min(route).alias("best"))
        .select("user_id", "best.*")
    )
    return network.users.select("user_id").join(
        junctions.union(interior_users), "user_id", "left"
    )


def _route_step(junction: str, successor: str) -> Column:
    """Build a single-step route. Routes are arrays of steps that sort in the same order as the paths they represent."""
    return array(struct(col(junction).alias("end_id"), col(successor).alias("last_id")))


def _expand_search_radius(
    network: Network, store: TableStore, labels: DataFrame
) -> DataFrame:
    """Return the updated labels after each search expands the users at its current ``radius``.

    A label holds the minimum known ``hops`` from ``source_id`` to ``user_id``, the number of such paths (``chains``),
    and the lexicographically smallest one read ``outward`` from the source and ``inward`` towards it. Labels within
    the radius are exact.

    The links and the ``followed`` labels are bucketed by user. Only the buckets on a search frontier are read, and
    followed labels are only fetched for users that some search has just reached or has yet to expand.
    """
    pending = labels.filter(col("hops") > col("radius")).drop("radius")
    to_expand = labels.filter(col("hops") == col("radius")).withColumn(
        "followed", lit(True)
    )
    frontier = store.append(
        "followed", to_expand.select("user_id", *pending.drop("user_id").columns)
    )
    links = store.read("links", near=frontier).withColumnRenamed("hops", "length")
    new_labels = salted_join(links, frontier, "user_id", network.hubs).select(
        "source_id",
        col("friend_id").alias("user_id"),
        (col("hops") + col("length")).alias("hops"),
        "chains",
        concat("outward", _route_step("user_id", "first_id")).alias("outward"),
        concat(_route_step("friend_id", "last_id"), "inward").alias("inward"),
        lit(False).alias("followed"),
    )
    candidates = new_labels.unionByName(pending)
    agg_funcs = {
        "chains": F.sum,
        "outward": F.min,
        "inward": F.min,
        "followed": bool_or,
    }
    return (
        candidates.unionByName(store.look_up("followed", candidates))
        .groupBy("source_id", "user_id", "hops")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .groupBy("source_id", "user_id")
        .agg(F.min(struct("hops", *agg_funcs)).alias("least"))
        .select("source_id", "user_id", "least.*")
    )


def _find_meeting_pairs(labels: DataFrame) -> DataFrame:
    """Return ``(from_id, to_id, shortest)`` for pairs whose distance is at most the sum of their search radii.

    Each shortest path is counted at the first user that the forward search has not yet expanded.
    """
    forward = labels.filter(~col("followed")).select(
        "user_id", struct("*").alias("near")
    )
    backward = labels.filter(col("hops") <= col("radius")).select(
        "user_id", struct("*").alias("far")
    )
    hops = col("near.hops") + col("far.hops")
    return (
        forward.join(backward, "user_id")
        .filter(
            "near.source_id < far.source_id AND near.hops + far.hops <= near.radius + far.radius"
        )
        .groupBy(
            col("near.source_id").alias("from_id"),
            col("far.source_id").alias("to_id"),
            hops.alias("hops"),
        )
        .agg(
            F.sum(col("near.chains") * col("far.chains")).alias("path_count"),
            F.min(concat("near.outward", "far.inward")).alias("route"),
        )
        .groupBy(*_ENDPOINTS)
        .agg(F.min(struct("hops", "path_count", "route")).alias("shortest"))
    )


def _reconstruct_paths(pairs: DataFrame, exits: DataFrame) -> DataFrame:
    """Return ``(from_id, to_id, path_ids)``, restoring the interior chain users between each route's junctions."""
    steps = pairs.select(
        *_ENDPOINTS, posexplode("shortest.route").alias("turn", "at")
    ).select(*_ENDPOINTS, "turn", "at.*")
    interior_users = steps.join(exits, ["end_id", "last_id"]).select(
        *_ENDPOINTS, "turn", "hops", "user_id"
    )
    ids = sort_array(collect_list(struct("turn", "hops", "user_id")))["user_id"]
    path_users = interior_users.union(
        steps.select(*_ENDPOINTS, "turn", lit(0), "end_id")
    )
    return path_users.groupBy(*_ENDPOINTS).agg(
        join_ids(array_append(ids, col("to_id"))).alias("path_ids")
    )


def shortest_paths(network: Network, users: DataFrame) -> DataFrame:
    """Return ``(from_id, to_id, hops, path_count, path_ids)`` for every pair of ``users``, which must be distinct.

    ``path_ids`` is the lexicographically smallest shortest path. The search is bidirectional, so each side
    covers half the distance and most of the graph is never visited.
    """
    chains = Chains.of(network, users)
    store = TableStore.in_scratch(users.sparkSession)
    store.append("links", chains.links)
    pairs = materialize(
        ascending_pairs(users, "user_id")
        .select("low.user_id", "high.user_id")
        .toDF(*_ENDPOINTS)
    )
    zero = lit(0).cast("bigint")
    empty_route = F.slice(_route_step("user_id", "user_id"), 1, 0)
    initial = {
        "hops": zero,
        "chains": zero + 1,
        "outward": empty_route,
        "inward": empty_route,
        "followed": lit(False),
    }
    labels = users.select(col("user_id").alias("source_id"), "user_id").withColumns(
        initial | {"radius": zero}
    )
    label_checkpointer = IterationCheckpointer()
    pair_checkpointer = IterationCheckpointer()
    is_unresolved = col("shortest").isNull()
    progress = pairs.withColumn("shortest", lit(None))
    while True:
        labels, metrics = label_checkpointer.materialize(
            _expand_search_radius(network, store, labels), rows=count("*")
        )
        hot_sources = frequent_keys(labels, "source_id", metrics["rows"])
        radii = materialize(
            labels.filter(~col("followed"))
            .groupBy("source_id")
            .agg(F.min("hops").alias("radius"))
        )
        # A search with an empty frontier has exhausted its component, so its unresolved pairs are unreachable.
        unresolved = progress.filter(is_unresolved).select(*_ENDPOINTS)
        for endpoint in _ENDPOINTS:
            unresolved = unresolved.join(
                radii.select(col("source_id").alias(endpoint)), endpoint, "left_semi"
            )
        updated = unresolved.join(
            _find_meeting_pairs(salted_join(labels, radii, "source_id", hot_sources)),
            _ENDPOINTS,
            "left",
        )
        progress, metrics = pair_checkpointer.materialize(
            updated.unionByName(progress.filter(~is_unresolved)),
            open=count_if(is_unresolved),
        )
        if not metrics["open"]:
            break
        active_sources = progress.filter(is_unresolved).select(
            explode(array(*_ENDPOINTS)).alias("source_id")
        )
        labels = salted_join(
            labels,
            radii.join(active_sources, "source_id", "left_semi"),
            "source_id",
            hot_sources,
        )
    resolved = progress.join(_reconstruct_paths(progress, chains.exits), _ENDPOINTS)
    path_count = zeroifnull("shortest.path_count").alias("path_count")
    return pairs.join(resolved, _ENDPOINTS, "left").select(
        *_ENDPOINTS, "shortest.hops", path_count, "path_ids"
    )
