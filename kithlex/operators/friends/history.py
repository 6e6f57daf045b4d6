"""Point-in-time friend graph features, computed without rebuilding a snapshot for each timestamp.

Every measure is a sum of deltas ``(at, change)``: +1 when something starts to count and -1 when it stops. A null
timestamp marks the initial state. Query timestamps are sorted together with the deltas, so one running total answers
all queries. A hot user's cost is thus the sum of their deltas and impressions, not the product, and their rows are
range-partitioned.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from kithlex.operators.friends.events import listing_periods
from kithlex.operators.friends.lists import EDGE
from kithlex.operators.friends.mutual import lists_holding_both
from kithlex.operators.friends.stripes import PAIR
from kithlex.operators.ranking import running_totals
from kithlex.operators.skew import frequent_keys, salted_join
from kithlex.sources.scratch import materialize, materialize_with_count

_MEASURE_KEY = ["measure", "first_id", "second_id"]


def listing_changes(lists: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id, at, change)`` for the start and end of each edge's validity intervals."""
    is_zero_length = coalesce(col("valid_from") == col("valid_to"), lit(False))
    boundaries = stack(lit(2), "valid_from", lit(1), "valid_to", lit(-1)).alias(
        "at", "change"
    )
    changes = (
        listing_periods(lists, events).filter(~is_zero_length).select(*EDGE, boundaries)
    )
    return changes.filter((col("change") > 0) | col("at").isNotNull())


def _mutual_changes(
    pairs: DataFrame, pair_count: int, changes: DataFrame, change_count: int
) -> DataFrame:
    """Return ``(user_id, candidate_id, at, change)`` each time an owner starts or stops listing both users."""
    memberships = materialize(
        changes.select(*EDGE).distinct().toDF("list_id", "member_id")
    )
    shared_lists = lists_holding_both(
        pairs.filter(col("user_id") != col("candidate_id")), pair_count, memberships
    )

    def edge_key(owner_col: str, friend_col: str) -> Column:
        return struct(col(owner_col).alias("owner"), col(friend_col).alias("friend"))

    both_edges = explode(array(*(edge_key("list_id", id_col) for id_col in PAIR)))
    edges, edge_count = materialize_with_count(
        shared_lists.select(*PAIR, both_edges.alias("entry"))
    )
    edge_changes = changes.select(edge_key(*EDGE).alias("entry"), "at", "change")
    hot_edges = frequent_keys(edge_changes, "entry", change_count)
    joined = salted_join(
        edges,
        edge_changes,
        "entry",
        frequent_keys(edges, "entry", edge_count),
        hot_right=hot_edges,
    )
    deltas = joined.select(*PAIR, "entry.*", "at", "change")
    # At equal timestamps, removals sort before additions, so no edge is double-counted.
    totals = running_totals(
        deltas, [*PAIR, "owner"], ["at", "change", "friend"], held=col("change")
    )
    return totals.filter(greatest("held", col("held") - col("change")) == 2).select(
        *PAIR, "at", "change"
    )


def _measure_key(measure: str, *id_cols: str) -> Column:
    """Build the aggregation key from a measure name and one or two id columns."""
    return struct(
        *map(
            Column.alias,
            (lit(measure), col(id_cols[0]), col(id_cols[-1])),
            _MEASURE_KEY,
        )
    )


def _with_prior_totals(queries: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``total`` to each query row: the sum of the changes for its key strictly before its timestamp ``at``."""
    net_changes = changes.groupBy(*_MEASURE_KEY, "at").agg(
        F.sum("change").alias("change")
    )
    # Query rows have a null change, so they sort before a change with the same timestamp.
    order = ["at", "change", "suggestion_id"]
    timeline = queries.unionByName(net_changes, allowMissingColumns=True)
    return running_totals(
        timeline, _MEASURE_KEY, order, total=zeroifnull("change")
    ).filter(col("change").isNull())


def features_as_of(
    impressions: DataFrame, lists: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute graph features as of just before each impression ``(suggestion_id, user_id, candidate_id, shown_at)``.

    ``friend_count`` is the user's out-degree, ``times_listed`` is the candidate's in-degree, and ``mutual_count`` is
    the number of users who listed both, or null if user and candidate are the same. ``already_listed`` indicates
    whether the user listed the candidate. Lists with the same owner are merged, and unknown ids have counts of 0.
    Events at or after ``shown_at`` never affect a row. The four input columns must be non-null, and ``suggestion_id``
    must be unique.
    """
    changes, change_count = materialize_with_count(listing_changes(lists, events))
    pairs, pair_count = materialize_with_count(impressions.select(*PAIR).distinct())
    pair_changes = salted_join(
        changes,
        pairs.toDF(*EDGE),
        EDGE,
        frequent_keys(changes, "user_id", change_count),
        "left_semi",
    )
    # Measure name -> (changes, key columns in the changes, key columns in the impressions).
    measures = {
        "friend_count": (changes, ["user_id"], ["user_id"]),
        "times_listed": (changes, ["friend_id"], ["candidate_id"]),
        "mutual_count": (
            _mutual_changes(pairs, pair_count, changes, change_count),
            PAIR,
            PAIR,
        ),
        "already_listed": (pair_changes, EDGE, PAIR),
    }
    all_changes = (
        df.select(inline(array(_measure_key(name, *keys))), "at", "change")
        for name, (df, keys, _) in measures.items()
    )
    query_keys = inline(
        array(*(_measure_key(name, *keys) for name, (_, _, keys) in measures.items()))
    )
    queries = impressions.select(
        "suggestion_id", *PAIR, query_keys, col("shown_at").alias("at")
    )
    return (
        _with_prior_totals(queries, reduce(DataFrame.union, all_changes))
        .groupBy("suggestion_id", *PAIR)
        .agg(
            *(
                F.max(when(col("measure") == name, col("total"))).alias(name)
                for name in measures
            )
        )
        .withColumn(
            "mutual_count",
            when(col("user_id") != col("candidate_id"), col("mutual_count")),
        )
        .withColumn("already_listed", col("already_listed") > 0)
    )
