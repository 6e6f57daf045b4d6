"""Friend lists: each ``(user_id, friends)`` row is an adjacency list owned by that user.

A list is treated as the set of its non-null entries. Rows are not deduplicated, rows with the same owner are not
merged, and edges are directed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    rtrim,
    sort_array,
    split,
    stack,
    struct,
    try_divide,
    when,
)

from kithlex.functions.records import parse_id, parse_ids
from kithlex.operators.ranking import running_totals
from kithlex.operators.skew import frequent_keys, salted_join
from kithlex.sources.scratch import materialize_with_count, materialize_with_metrics

EDGE = ["user_id", "friend_id"]

ACCEPTED = "accepted"
SKIPPED = "skipped"
MALFORMED = "malformed"


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse ``user<TAB>id,id,...`` lines, adding ``status``, ``reason``, ``user_id`` and ``friends`` columns.

    Trailing tabs and commas are ignored. A line that is null, blank or has an invalid owner or entry is marked
    malformed and gets nulls. A line with no entries or with extra fields is marked skipped and gets an empty list.
    """
    trimmed = rtrim("line", lit("\t"))
    fields = split(trimmed, "\t")
    raw_friends = when(F.size(fields) == 2, rtrim(get(fields, 1), lit(","))).otherwise(
        ""
    )
    parsed = lines.withColumns(
        {"user_id": parse_id(get(fields, 0)), "friends": raw_friends}
    )
    parsed = parsed.withColumn("friends", parse_ids(col("friends")))
    is_valid = col("user_id").isNotNull() & col("friends").isNotNull()
    no_owner_reason = (
        when(trimmed.isNull(), "null_line")
        .when(trimmed == "", "blank")
        .otherwise("bad_owner")
    )
    reason = (
        when(col("user_id").isNull(), no_owner_reason)
        .when(col("friends").isNull(), "bad_entry")
        .when(F.size("friends") > 0, "ok")
        .when(F.size(fields) > 2, "extra_fields")
        .otherwise("no_friends")
    )
    record = struct(
        when(~is_valid, MALFORMED)
        .when(F.size("friends") == 0, SKIPPED)
        .otherwise(ACCEPTED)
        .alias("status"),
        reason.alias("reason"),
        when(is_valid, col("user_id")).alias("user_id"),
        when(is_valid, col("friends")).alias("friends"),
    )
    # The generator blocks predicate pushdown, so downstream filters reuse the parsed values instead of reparsing.
    return parsed.select(*lines.columns, inline(array(record)))


def accepted_lists(parsed: DataFrame) -> DataFrame:
    """Return the accepted friend lists from the output of :func:`parse_adjacency`."""
    return parsed.filter(col("status") == ACCEPTED).select("user_id", "friends")


def normalize_lists(lists: DataFrame) -> DataFrame:
    """Remove nulls and duplicates from each list and sort it in ascending order. A null list becomes empty."""
    friend_ids = array_except(coalesce("friends", array()), array(lit(None)))
    return lists.select("user_id", sort_array(friend_ids).alias("friends"))


def entries(lists: DataFrame) -> DataFrame:
    """Explode each list into one ``(user_id, friend_id)`` row per distinct non-null id."""
    return lists.select(
        "user_id", explode(array_distinct("friends")).alias("friend_id")
    ).dropna()


def all_users(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, times_listed)`` for every owner and listed id, counting the lists that contain it."""
    listed = entries(lists).select(
        col("friend_id").alias("user_id"), lit(1).alias("times_listed")
    )
    owners = lists.select("user_id", lit(0))
    return (
        listed.union(owners)
        .groupBy("user_id")
        .agg(F.sum("times_listed").alias("times_listed"))
    )


def listed_counts(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, listed)``: the distinct friend count of each owner with at least one friend."""
    return (
        entries(lists)
        .groupBy("user_id")
        .agg(count_distinct("friend_id").alias("listed"))
    )


def directed_edges(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, list_count, listed_back)`` for each distinct directed edge.

    Both directions of a pair are aggregated in one group to avoid a self-join.
    """
    is_ascending = col("user_id") <= col("friend_id")
    is_descending = col("user_id") > col("friend_id")
    pairs = entries(lists).groupBy(
        least(*EDGE).alias("low"), greatest(*EDGE).alias("high")
    )
    directions = stack(lit(2), "low", "high", "up", "down", "high", "low", "down", "up")
    is_reciprocal = (col("reverse_count") > 0) | (col("user_id") == col("friend_id"))
    return (
        pairs.agg(
            count_if(is_ascending).alias("up"), count_if(is_descending).alias("down")
        )
        .select(directions.alias(*EDGE, "list_count", "reverse_count"))
        .filter(col("list_count") > 0)
        .select(*EDGE, "list_count", is_reciprocal.alias("listed_back"))
    )


def confirmed_lists(lists: DataFrame) -> DataFrame:
    """Return one sorted list of reciprocal friends per owner, excluding self-loops."""
    reciprocal = directed_edges(lists).filter(
        col("listed_back") & (col("user_id") != col("friend_id"))
    )
    return (
        reciprocal.select(*EDGE)
        .unionByName(lists.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(sort_array(collect_list("friend_id")).alias("friends"))
    )


def audit_lists(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, issue, issue_count)`` for each owner and each data quality issue in their rows."""
    non_null_ids = array_compact("friends")
    row_issues = lists.groupBy("user_id").agg(
        (count("*") - 1).alias("extra_row"),
        count_if(col("friends").isNull()).alias("null_list"),
        F.sum(array_size("friends") - array_size(non_null_ids)).alias("null_entry"),
        F.sum(
            array_size(non_null_ids) - array_size(array_distinct(non_null_ids))
        ).alias("repeated_entry"),
        count_if(array_contains("friends", col("user_id"))).alias("self_entry"),
    )

    one_way_edges, edge_count = materialize_with_count(
        directed_edges(lists).filter(~col("listed_back")).select(*EDGE)
    )
    owners = lists.select(
        col("user_id").alias("friend_id"), lit(True).alias("known")
    ).distinct()
    edge_issues = (
        salted_join(
            one_way_edges,
            owners,
            "friend_id",
            frequent_keys(one_way_edges, "friend_id", edge_count),
            "left",
        )
        .groupBy("user_id")
        .agg(
            count_if(col("known").isNull()).alias("unknown_friend"),
            count("known").alias("one_way"),
        )
    )
    by_row, by_edge = (
        wide.unpivot("user_id", None, "issue", "issue_count")
        for wide in (row_issues, edge_issues)
    )
    return by_row.union(by_edge).filter(col("issue_count") > 0)


def changed_edges(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, change_kind)`` for the edges ``added`` or ``removed`` between two snapshots."""
    old_edges = entries(old_lists).withColumn("is_new", lit(False))
    new_edges = entries(new_lists).withColumn("is_new", lit(True))
    return (
        old_edges.union(new_edges)
        .groupBy(*EDGE)
        .agg(
            bool_and("is_new").alias("only_new"), (~bool_or("is_new")).alias("only_old")
        )
        .filter(col("only_new") | col("only_old"))
        .select(
            *EDGE,
            when(col("only_new"), "added").otherwise("removed").alias("change_kind"),
        )
    )


def list_size_profile(lists: DataFrame) -> DataFrame:
    """Count lists and pairs by list size, with the cumulative fraction of each at that size or larger."""
    size = col("list_size")
    histogram, totals = materialize_with_metrics(
        normalize_lists(lists)
        .groupBy(F.size("friends").cast("bigint").alias("list_size"))
        .agg(count("*").alias("list_count"))
        .withColumn("pair_count", col("list_count") * size * (size - 1)),
        list=F.sum("list_count"),
        pair=F.sum("pair_count"),
    )
    cumulative = running_totals(
        histogram, [], [size.desc()], **{unit: col(f"{unit}_count") for unit in totals}
    )
    shares = (
        try_divide(unit, lit(totals[unit])).alias(f"{unit}_share_at_least")
        for unit in ("list", "pair")
    )
    return cumulative.select(*histogram.columns, *shares)
