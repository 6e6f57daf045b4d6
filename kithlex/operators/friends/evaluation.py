"""Recommendation metrics: user exposure and how well recommendations predict new friendships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    stack,
    try_divide,
    when,
)

from kithlex.operators.friends.events import friend_adds
from kithlex.operators.friends.lists import EDGE, all_users, entries
from kithlex.operators.friends.mutual import all_candidates
from kithlex.operators.friends.recommend import DEFAULT_K, top_candidates
from kithlex.operators.friends.stripes import PAIR
from kithlex.operators.ranking import running_totals
from kithlex.operators.skew import frequent_keys, salted_join
from kithlex.sources.scratch import materialize_with_count


def compute_exposure(lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Count how often each user is listed, recommended, ranked first, and recommended reciprocally."""
    is_ascending = col("user_id") < col("candidate_id")
    # Group both directions of a pair to detect reciprocity without a second pass over the recommendations.
    pairs = (
        top_candidates(lists, k)
        .groupBy(least(*PAIR).alias("low"), greatest(*PAIR).alias("high"))
        .agg(
            F.max(when(~is_ascending, col("rank"))).alias("low_rank"),
            F.max(when(is_ascending, col("rank"))).alias("high_rank"),
            (count("*") == 2).alias("both_ways"),
        )
    )
    exposure = (
        pairs.select(
            "both_ways",
            stack(lit(2), "low", "low_rank", "high", "high_rank").alias(
                "user_id", "rank"
            ),
        )
        .groupBy("user_id")
        .agg(
            count("rank").alias("times_recommended"),
            count_if(col("rank") == 1).alias("times_first"),
            count_if("both_ways").alias("times_reciprocal"),
        )
    )
    return all_users(lists).join(exposure, "user_id", "left").fillna(0)


def _added_pairs(events: DataFrame) -> DataFrame:
    adds = friend_adds(events).filter(col("user_id") != col("friend_id"))
    return adds.select(*EDGE).toDF(*PAIR).distinct()


def backtest(lists: DataFrame, events: DataFrame, max_k: int = DEFAULT_K) -> DataFrame:
    """Compute precision, recall and hit rate at each k up to ``max_k``, using later friend adds as ground truth."""
    existing_pairs = entries(lists).toDF(*PAIR).distinct()
    new_pairs, pair_count = materialize_with_count(
        _added_pairs(events).join(existing_pairs, PAIR, "left_anti")
    )
    users, user_count = materialize_with_count(new_pairs.select("user_id").distinct())
    k = col("k")
    per_user = (
        top_candidates(lists, max_k, users=users)
        .join(new_pairs.withColumn("hit", lit(True)), PAIR, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("length"),
            collect_list(when(col("hit"), col("rank"))).alias("ranks"),
        )
        .withColumn("k", explode(sequence(lit(1), lit(max_k))))
        .select(
            k,
            least(k, "length").alias("shown"),
            size(F.filter("ranks", lambda r: r <= k)).alias("hits"),
        )
    )
    all_cutoffs = lists.sparkSession.range(1, max_k + 1, numPartitions=1).select(
        "id", lit(0), lit(0)
    )
    shown, hits = F.sum("shown"), F.sum("hits")
    return (
        per_user.union(all_cutoffs)
        .groupBy(k)
        .agg(
            shown.alias("shown"),
            hits.alias("hits"),
            try_divide(hits, shown).alias("precision_at_k"),
            try_divide(hits, lit(pair_count)).alias("recall_at_k"),
            try_divide(count_if(col("hits") > 0), lit(user_count)).alias("hit_rate"),
        )
    )


def closure_rates(lists: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the fraction of candidates that were later added as friends, by mutual friend count."""
    return (
        all_candidates(lists, flagged=_added_pairs(events))
        .groupBy("mutual_count")
        .agg(count("*").alias("pair_count"), count_if("flagged").alias("added_count"))
        .withColumn("closure_rate", col("added_count") / col("pair_count"))
    )


def attribute_adds(events: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Attribute each distinct friend add, excluding self-adds, to the pair's latest impression at or before it.

    Returns ``(event_id, user_id, friend_id, suggestion_id, delay_seconds, showing_count)``. Without an impression, the
    count is 0 and ``suggestion_id`` and ``delay_seconds`` are null. The join key includes each pair's running
    impression count, which avoids a many-to-many join between adds and impressions.
    """
    adds = friend_adds(events).filter(col("user_id") != col("friend_id")).distinct()
    impressions = suggestions.select("suggestion_id", *PAIR, "shown_at").toDF(
        "id", *EDGE, "time"
    )
    is_add = col("is_add")
    timeline = impressions.withColumn("is_add", lit(False)).union(
        adds.withColumn("is_add", lit(True))
    )
    counted, row_count = materialize_with_count(
        running_totals(
            timeline,
            EDGE,
            ["time", "is_add", "id"],
            showing_count=(~is_add).cast("int"),
        )
    )
    join_keys = [*EDGE, "showing_count"]
    lookup = counted.filter(~is_add).select(
        *join_keys, col("id").alias("suggestion_id"), col("time").alias("shown_at")
    )
    attributed = salted_join(
        counted.filter(is_add),
        lookup,
        join_keys,
        frequent_keys(counted, "user_id", row_count),
        "left",
    )
    delay = expr("(unix_micros(time) - unix_micros(shown_at)) div 1000000").alias(
        "delay_seconds"
    )
    return attributed.select(
        col("id").alias("event_id"), *EDGE, "suggestion_id", delay, "showing_count"
    )
