"""Mutual friends, computed from the lists that contain both users of a pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kithlex.functions.records import join_ids
from kithlex.operators.friends.lists import normalize_lists, entries
from kithlex.operators.friends.stripes import (
    FLAGGED,
    LISTED,
    PAIR,
    Workload,
    find_hot_users,
    build_marker_stripes,
    explode_members,
    stripe_columns,
    tally,
)
from kithlex.operators.skew import (
    frequent_keys,
    materialize_sizes,
    salted_join,
    repartition_if_small,
)
from kithlex.sources.scratch import materialize, materialize_with_count

# Up to this size, replicating a list to all of its members is cheaper than a lookup for each of their top pairs.
_HANDED_LIST_SIZE = 128


def count_mutual_friends(
    lists: DataFrame, users: DataFrame | None = None, flagged: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, candidate_id, mutual_count, already_listed)`` for all ordered pairs that share a list.

    ``users`` filters the pairs by ``user_id``. If ``flagged`` pairs are given, an extra boolean column ``flagged``
    indicates whether each pair is among them.
    """
    sets = normalize_lists(lists)
    workload = Workload.of(sets)
    stripes = explode_members(sets, workload).select(
        *stripe_columns("member_id", "friends", copies=1)
    )
    totals = tally(
        stripes.union(build_marker_stripes(sets, flagged)),
        find_hot_users(sets, workload, flagged),
        users,
    )
    flag_bits = {"already_listed": LISTED} | (
        {} if flagged is None else {"flagged": FLAGGED}
    )
    return totals.filter(col("mutual_count") > 0).select(
        *PAIR,
        "mutual_count",
        *(
            (col("marks").bitwiseAND(bit) > 0).alias(name)
            for name, bit in flag_bits.items()
        ),
    )


def all_candidates(
    lists: DataFrame, users: DataFrame | None = None, flagged: DataFrame | None = None
) -> DataFrame:
    """Return the rows of :func:`count_mutual_friends` where the user does not already list the candidate."""
    return (
        count_mutual_friends(lists, users, flagged)
        .filter(~col("already_listed"))
        .drop("already_listed")
    )


def lists_holding_both(
    pairs: DataFrame, pair_count: int, memberships: DataFrame
) -> DataFrame:
    """Join each row of ``pairs`` to one ``(list_id, member_id, ...)`` row per list that contains both users.

    Only the lists containing the less frequently listed user are probed for the other user, so the cost of a pair
    is bounded by its less popular user. Both inputs are read several times.
    """
    list_counts, hot_members = materialize_sizes(
        memberships.groupBy("member_id").count(), "member_id", "count"
    )

    joined = pairs
    for key in PAIR:
        joined = salted_join(
            joined,
            list_counts.toDF(key, f"{key}_lists"),
            key,
            frequent_keys(pairs, key, pair_count),
        )
    user_is_rarer = col("user_id_lists") <= col("candidate_id_lists")
    probes = materialize(
        joined.select(
            *pairs.columns,
            when(user_is_rarer, col("user_id"))
            .otherwise(col("candidate_id"))
            .alias("member_id"),
            when(user_is_rarer, col("candidate_id"))
            .otherwise(col("user_id"))
            .alias("sought_id"),
        )
    )
    hot_probe_keys = frequent_keys(probes, "member_id", pair_count)
    probed = salted_join(
        repartition_if_small(probes),
        memberships,
        "member_id",
        hot_probe_keys,
        hot_right=hot_members,
    )
    lookup = memberships.select("list_id", col("member_id").alias("sought_id"))
    return probed.join(lookup, lookup.columns, "left_semi")


def shared_lists(pairs: DataFrame, pair_count: int, lists: DataFrame) -> DataFrame:
    """Return each row of ``pairs`` once per distinct list that contains its ``user_id`` and ``candidate_id``.

    Adds the list's owner ``via_id``, its ``list_size`` and its number of ``copies``. ``pairs`` is read several times.
    """
    distinct_lists = (
        normalize_lists(lists)
        .filter(size("friends") > 1)
        .groupBy("user_id", "friends")
        .count()
    )
    # The ids only need to be unique: one task writes all rows of a list, and later steps read the materialized result.
    memberships = materialize(
        distinct_lists.toDF("via_id", "friends", "copies")
        .withColumns(
            {"list_id": monotonically_increasing_id(), "list_size": size("friends")}
        )
        .select(
            "list_id",
            "via_id",
            "list_size",
            "copies",
            explode("friends").alias("member_id"),
        )
    )
    return lists_holding_both(pairs, pair_count, memberships).select(
        *pairs.columns, "via_id", "list_size", "copies"
    )


def pairs_by_list(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Return ``(user_id, candidate_id, via_id)`` for each pair and each list that contains both users.

    ``pairs`` must be distinct. ``via_id`` is the list's owner, and duplicate lists produce duplicate rows.
    """
    shared = shared_lists(*materialize_with_count(pairs.select(*PAIR)), lists)
    return shared.select(
        *PAIR,
        explode(array_repeat("via_id", col("copies").cast("int"))).alias("via_id"),
    )


def candidates_among(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Return ``(user_id, candidate_id, mutual_count)`` for the pairs that share a list and are not already listed.

    ``pairs`` must be distinct.
    """
    unlisted = pairs.select(*PAIR).join(
        entries(lists).toDF(*PAIR).distinct(), PAIR, "left_anti"
    )
    shared = shared_lists(*materialize_with_count(unlisted), lists)
    return shared.groupBy(*PAIR).agg(F.sum("copies").alias("mutual_count"))


def _shared_lists_via_stripes(
    pairs: DataFrame, pair_count: int, lists: DataFrame
) -> DataFrame:
    """Return each pair once per shared list, and once more with a null ``via_id``.

    Pairs are grouped by user and then joined to that user's stripes.
    """
    sets = normalize_lists(lists)
    is_long = size("friends") > _HANDED_LIST_SIZE
    short_lists = repartition_if_small(sets.filter(~is_long)).toDF("via_id", "friends")
    exploded = short_lists.select(
        explode("friends").alias("user_id"), "friends", "via_id", lit(1).alias("copies")
    )
    probed = shared_lists(pairs, pair_count, sets.filter(is_long)).unionByName(
        pairs, allowMissingColumns=True
    )
    stripes = exploded.union(
        probed.select("user_id", array("candidate_id"), "via_id", "copies")
    )
    user_pairs = pairs.groupBy("user_id").agg(
        collect_list(struct(*pairs.drop("user_id").columns)).alias("pairs")
    )
    return (
        salted_join(
            stripes,
            user_pairs.hint("shuffle_hash"),
            "user_id",
            frequent_keys(entries(lists), "friend_id"),
        )
        .select(*stripes.columns, inline("pairs"))
        .filter(array_contains("friends", col("candidate_id")))
    )


def explain_pairs(
    pairs: DataFrame, lists: DataFrame, few_per_user: bool = False
) -> DataFrame:
    """Add ``mutual_count`` and ``via_ids``, the owners of the shared lists, to distinct pairs of users.

    Set ``few_per_user`` to reduce shuffling when most users have some pairs, no user has many and no id is null.
    """
    pairs, pair_count = materialize_with_count(pairs)
    if few_per_user:
        shared = _shared_lists_via_stripes(pairs, pair_count, lists)
    else:
        shared = shared_lists(pairs, pair_count, lists).unionByName(
            pairs, allowMissingColumns=True
        )
    return shared.groupBy(*pairs.columns).agg(
        zeroifnull(F.sum("copies")).alias("mutual_count"),
        join_ids(sort_array(collect_set("via_id"))).alias("via_ids"),
    )
