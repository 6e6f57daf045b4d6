"""Approximate recommendations that use blocking to limit pair generation in long lists, with a measured error.

A user's *signature* holds the ids of the long lists that contain them. The members of a long list are sorted by the
rest of their signatures and split into blocks, so users who share other lists tend to share a block. Anyone who shares
a block or a short list with a user is a candidate and gets an exact count: long lists contribute the size of the
signature intersection. The only source of error is missed candidates. It is measured against exact results for a
sample of users, and the block size is doubled until the error is small enough.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kithlex.operators.friends.hubs import LONGEST_SIGNATURE, LOOKUP_COST
from kithlex.operators.friends.lists import normalize_lists
from kithlex.operators.friends.recommend import DEFAULT_K, top_candidates
from kithlex.operators.friends.stripes import (
    PAIR,
    Workload,
    find_hot_users,
    build_marker_stripes,
    stripe_columns,
    tally,
)
from kithlex.operators.ranking import number_rows, top_k
from kithlex.operators.skew import (
    frequent_keys,
    partitions_for,
    salted_join,
    repartition_if_small,
    with_group_size,
)
from kithlex.sources.scratch import materialize, materialize_with_count

# Number of long-list members sampled for exact validation, and standard errors subtracted to get the lower bound.
_AUDITED_USERS = 200
_STANDARD_ERRORS = 3


def _estimate_pair_counts(
    friend_sets: DataFrame, block_size: int
) -> tuple[float, float]:
    """Estimate the number of pairs across all lists, without and with blocking."""
    size = F.size("friends").cast("double")
    return friend_sets.select(
        *(zeroifnull(F.sum(size * n)) for n in (size, least(size, lit(block_size))))
    ).first()


def _split_into_blocks(memberships: DataFrame, block_size: int) -> DataFrame:
    """Split each long list into evenly sized blocks, returned as ``(list_id, are_stars, friends)``.

    Members without a signature get separate blocks. Row numbers are assigned over equal-sized ranges, so no task
    collects more than one block of a list.
    """
    list_id = col("list_id")
    # Rotate each signature to start after the current list id, so different lists group different users together.
    rotated = concat(
        F.filter("signature", lambda n: n > list_id),
        F.filter("signature", lambda n: n < list_id),
    )
    group_key = struct(list_id, col("signature").isNull().alias("are_stars")).alias(
        "side"
    )
    sort_keys = {"next": F.slice(rotated, 1, 8), "lot": xxhash64("user_id", list_id)}
    keyed = memberships.withColumns(sort_keys).select(group_key, *sort_keys, "user_id")
    numbered = materialize(
        number_rows(keyed, ["side"], [*sort_keys, "user_id"], "place").drop(*sort_keys)
    )
    rows_per_block = ceil(col("size") / ceil(col("size") / block_size))
    return (
        with_group_size(numbered, "side", "size")
        .groupBy("side", floor((col("place") - 1) / rows_per_block))
        .agg(collect_list("user_id").alias("friends"))
        .select("side.*", "friends")
    )


def _top_within_blocks(
    friend_sets: DataFrame, k: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's top ``k`` candidates under blocking, and ``(user_id, signature)`` for all long-list members.

    A *star* is a high-degree user who is in too many long lists to have a signature. Stars are candidates for every
    member of those lists, but get no recommendations of their own here.
    """
    is_long = F.size("friends") > block_size
    # List ids only need to be unique: one task writes all rows of a list, and later steps read the materialized ids.
    long_lists = friend_sets.filter(is_long).withColumn(
        "list_id", xxhash64(monotonically_increasing_id())
    )
    memberships = materialize(
        long_lists.select("list_id", explode("friends").alias("user_id"))
    )
    within_limit = col("lists") <= LONGEST_SIGNATURE
    with_counts = with_group_size(memberships, "user_id", "lists")
    signature = when(
        within_limit, sort_array(collect_list(when(within_limit, col("list_id"))))
    ).alias("signature")
    members = materialize(
        with_counts.groupBy("user_id", "lists").agg(signature).drop("lists")
    )
    with_signatures = members.withColumn("list_id", explode("signature"))
    all_memberships = with_signatures.unionByName(
        with_counts.filter(~within_limit), allowMissingColumns=True
    )
    all_blocks, block_count = materialize_with_count(
        _split_into_blocks(all_memberships, block_size)
    )
    blocks = all_blocks.filter(~col("are_stars"))
    star_blocks = all_blocks.filter(col("are_stars")).select(
        "list_id", col("friends").alias("stars")
    )
    blocks_with_stars = salted_join(
        blocks, star_blocks, "list_id", frequent_keys(blocks, "list_id", block_count)
    )

    groups = (
        friend_sets.filter(~is_long)
        .select("friends", lit(1).alias("copies"))
        .union(blocks.select("friends", lit(0)))
    )
    member = explode("friends").alias("member_id")
    stripes = (
        repartition_if_small(groups)
        .select("*", member)
        .select(*stripe_columns("member_id", "friends", col("copies")))
    )
    star_stripes = blocks_with_stars.select("*", member).select(
        *stripe_columns("member_id", "stars", 1)
    )
    workload = Workload.of(friend_sets)
    hot_keys = find_hot_users(friend_sets, workload)
    num_tasks = partitions_for(friend_sets, workload.entries * block_size)
    totals = tally(
        stripes.union(star_stripes).union(build_marker_stripes(friend_sets, None)),
        hot_keys,
        tasks=num_tasks,
    ).filter(col("marks") == 0)
    for id_col in PAIR:
        lookup = members.select("*", col("signature").isNull()).toDF(
            id_col, f"{id_col}_lists", f"{id_col}_is_star"
        )
        totals = salted_join(totals, lookup, id_col, hot_keys, "left")
    overlap = zeroifnull(
        array_size(array_intersect("user_id_lists", "candidate_id_lists"))
    )
    scored = totals.filter(~col("user_id_is_star").eqNullSafe(True)).select(
        *PAIR, col("mutual_count") + overlap
    )
    ranked = top_k(
        scored.toDF(*PAIR, "mutual_count"),
        ["user_id"],
        [desc("mutual_count"), "candidate_id"],
        k,
    )
    return materialize(ranked), members


def _recovery_lower_bound(
    approximate: DataFrame, exact: DataFrame, sampled_users: DataFrame
) -> float:
    """Estimate a lower confidence bound on the ratio of approximate to exact top-k counts from ``sampled_users``."""
    sums = sampled_users
    for name, df in (("found", approximate), ("best", exact)):
        per_user = (
            df.join(broadcast(sampled_users), "user_id")
            .groupBy("user_id")
            .agg(F.sum("mutual_count").alias(name))
        )
        sums = sums.join(per_user, "user_id", "left")
    sample = sums.select(zeroifnull("found"), zeroifnull("best")).collect()
    total = sum(exact_sum for _, exact_sum in sample)
    if not total:
        return 1.0
    ratio = sum(approx_sum for approx_sum, _ in sample) / total
    return (
        ratio
        - _STANDARD_ERRORS
        * math.hypot(
            *(approx_sum - ratio * exact_sum for approx_sum, exact_sum in sample)
        )
        / total
    )


def approximate_top_candidates(
    lists: DataFrame,
    k: int = DEFAULT_K,
    min_recovered: float = 0.95,
    block_size: int = 32,
) -> DataFrame:
    """Return ``(user_id, candidate_id, count_estimate, rank)`` for ``k`` valid candidates per user, or all if fewer.

    Each count is exact, and their sum is at least ``min_recovered`` of the exact top-``k`` sum, according to the
    sampled bound. Falls back to exact results for users whose blocks yield too few candidates, and for all users if
    blocking would save no work.
    """
    friend_sets = normalize_lists(lists)
    while True:
        all_pairs, block_pairs = _estimate_pair_counts(friend_sets, block_size)
        if LOOKUP_COST * block_pairs >= all_pairs:
            return top_candidates(lists, k).withColumnRenamed(
                "mutual_count", "count_estimate"
            )
        approximate, members = _top_within_blocks(friend_sets, k, block_size)
        complete_users = approximate.filter(col("rank") == k).select("user_id")
        incomplete_users = members.select("user_id").join(
            complete_users, "user_id", "left_anti"
        )
        hash_ordered = complete_users.join(members, "user_id", "left_semi").orderBy(
            xxhash64("user_id", lit(block_size))
        )
        sampled_users = materialize(hash_ordered.limit(_AUDITED_USERS))
        exact_users = materialize(incomplete_users.union(sampled_users))
        exact = materialize(top_candidates(lists, k, users=exact_users))
        if _recovery_lower_bound(approximate, exact, sampled_users) >= min_recovered:
            result = approximate.join(exact_users, "user_id", "left_anti").unionByName(
                exact
            )
            return result.withColumnRenamed("mutual_count", "count_estimate")
        block_size *= 2
