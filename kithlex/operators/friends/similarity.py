"""Set similarity join with prefix filtering, to find owners with similar friend sets.

All sets are sorted in the same global order, rarest ids first. Two sets with enough overlap must share an id in
their prefixes, so only prefix ids are used as join keys. Popular ids sort last and generate no candidate pairs.
The filter has no false negatives, so the result is exact. Sets stay exploded as rows, so they can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    desc,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from kithlex.operators.friends.lists import entries
from kithlex.operators.ranking import number_rows
from kithlex.operators.skew import frequent_keys, materialize_sizes, salted_join
from kithlex.sources.scratch import materialize, materialize_with_count


def _meets_bound(count: Column, bound: Column) -> Column:
    """Check whether an integer count is at least ``bound``, allowing for floating-point error in the bound."""
    return count >= bound * (1 - 1e-12)


def _candidate_pairs(
    members: DataFrame, hot_friends: list[int], threshold: float
) -> DataFrame:
    """Return ``(left_set, right_set, both_sizes)`` for the pairs of sets that pass the prefix filter.

    Each row of ``members`` has the ``size`` of its set and ``rest``, the length of the suffix starting at its id.
    """
    overlap_ratio = threshold / (1 + threshold)

    def select_prefixes(side: str, min_overlap: float) -> DataFrame:
        prefixes = members.filter(_meets_bound(col("rest"), min_overlap * col("size")))
        return prefixes.select(
            "friend_id",
            *(col(name).alias(f"{side}_{name}") for name in ("set", "size", "rest")),
        )

    total_size = col("left_size") + col("right_size")
    left_is_smaller = struct("left_size", "left_set") < struct(
        "right_size", "right_set"
    )
    return (
        salted_join(
            select_prefixes("right", threshold),
            select_prefixes("left", 2 * overlap_ratio),
            "friend_id",
            hot_friends,
        )
        .filter(
            left_is_smaller
            & _meets_bound(least("left_rest", "right_rest"), overlap_ratio * total_size)
        )
        .select("left_set", "right_set", total_size.alias("both_sizes"))
        .distinct()
    )


def _similar_sets(
    members: DataFrame, hot_sets: list[int], threshold: float
) -> DataFrame:
    """Return ``(left_set, right_set, shared_friends, jaccard)`` for the pairs of sets that meet ``threshold``.

    ``members`` holds distinct sets as ``(set, size, friend_id)`` rows.
    """
    frequencies, hot_friends = materialize_sizes(
        members.groupBy("friend_id").count(), "friend_id", "count"
    )
    frequency_order = [desc("count"), "friend_id"]
    ordered = number_rows(
        salted_join(members, frequencies, "friend_id", hot_friends),
        ["set"],
        frequency_order,
        "rest",
    )
    pairs, pair_count = materialize_with_count(
        _candidate_pairs(materialize(ordered), hot_friends, threshold)
    )

    left, right = (
        members.select("set", "friend_id").toDF(side, "friend_id")
        for side in ("left_set", "right_set")
    )
    overlap = F.count("*")
    return (
        salted_join(
            pairs,
            left,
            "left_set",
            frequent_keys(pairs, "left_set", pair_count),
            hot_right=hot_sets,
        )
        .join(right, right.columns, "left_semi")
        .groupBy(*pairs.columns)
        .agg(
            overlap.alias("shared_friends"),
            (overlap / (col("both_sizes") - overlap)).alias("jaccard"),
        )
        .filter(col("jaccard") >= threshold)
        .drop("both_sizes")
    )


def similar_owners(
    lists: DataFrame, threshold: float = 0.5, min_friends: int = 5
) -> DataFrame:
    """Return ``(user_a, user_b, shared_friends, jaccard)`` for owners whose merged lists meet ``threshold``.

    Only owners with at least ``min_friends`` friends are considered. Identical sets are deduplicated by a 128-bit
    fingerprint, keyed by their smallest owner id and compared only once.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    edges = materialize(entries(lists).distinct())
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), "friend_id"))) for seed in range(2))
    owners, hot_sets = materialize_sizes(
        edges.groupBy("user_id")
        .agg(F.count("*").alias("size"), concat_ws("-", *hashes).alias("fingerprint"))
        .filter(col("size") >= min_friends),
        "user_id",
        "size",
    )
    deduped = owners.groupBy("fingerprint", "size").agg(
        F.min("user_id").alias("set"), F.count("*").alias("owners")
    )
    sets, hot_fingerprints = materialize_sizes(deduped, "fingerprint", "owners")
    members = salted_join(
        edges.toDF("set", "friend_id"), sets.select("set", "size"), "set", hot_sets
    )

    exact_matches = sets.filter(col("owners") > 1).select(
        "set", "set", "size", lit(1.0)
    )
    matches = _similar_sets(materialize(members), hot_sets, threshold).union(
        exact_matches
    )
    for side in ("left", "right"):
        keyed_matches = matches.join(
            sets.select(col("set").alias(f"{side}_set"), "fingerprint"), f"{side}_set"
        )
        set_owners = owners.select("fingerprint", col("user_id").alias(side))
        matches = salted_join(
            set_owners, keyed_matches, "fingerprint", hot_fingerprints
        ).drop("fingerprint")
    return matches.filter(
        (col("left_set") != col("right_set")) | (col("left") < col("right"))
    ).select(
        least("left", "right").alias("user_a"),
        greatest("left", "right").alias("user_b"),
        "shared_friends",
        "jaccard",
    )
