"""Scalability checks: balanced partitions, few shuffles and no Python UDFs in the hot path."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from kithlex.operators import skew
from kithlex.operators.friends.recommend import top_candidates
from kithlex.operators.ranking import RANGE, partition_by_range, running_totals
from kithlex.operators.skew import (
    SALT,
    frequent_keys,
    salted_join,
    assign_salts,
    repartition_if_small,
)
from kithlex.operators.words.counts import count_words
from kithlex.operators.words.positions import postings
from kithlex.settings import HOT_KEY_ROWS
from kithlex.sources.scratch import write_table
from kithlex.sources.tables import read_table
from tests.building import configured
from tests.comparing import rows


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, overrides | {HOT_KEY_ROWS.key: 5_000}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 30,000 rows, about a third of which have key 0."""
    return spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    )


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


def largest_partition_fraction(df, partition_col):
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    names_df = spark.range(0, 1_000, 2).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    hot_keys = frequent_keys(skewed.union(skewed.withColumn("key", lit(1))), "key")
    assert rows(salted_join(skewed, names_df, "key", hot_keys, how)) == rows(
        skewed.join(names_df, "key", how)
    )


def test_salted_join_reduces_skew_on_either_side(spark, skewed):
    keys_df = spark.range(1_000).toDF("key")
    hot_keys = frequent_keys(skewed, "key")
    assert rows(hot_keys.table) == [(0, 8)]
    assert (
        largest_partition_fraction(skewed.join(keys_df, "key"), spark_partition_id())
        > 1 / 3
    )
    for joined_df in (
        salted_join(skewed, keys_df, "key", hot_keys),
        salted_join(keys_df, skewed, "key", None, hot_right=hot_keys),
    ):
        assert joined_df.count() == 30_000
        assert largest_partition_fraction(joined_df, spark_partition_id()) < 1 / 4


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_thousands_of_hot_keys_are_all_salted(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "_HOT_KEY_BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(90_000).withColumn("key", col("id") % 3_000)
    with configured(spark, {HOT_KEY_ROWS.key: 20}):
        hot_keys = frequent_keys(df, "key")
    salt_counts_df = (
        assign_salts(df, "key", hot_keys)
        .groupBy("key")
        .agg(count_distinct(SALT).alias("salts"))
    )
    assert salt_counts_df.filter("salts > 2").count() == 3_000
    assert (
        salted_join(
            df, df.toDF("other", "key"), "key", hot_keys, hot_right=hot_keys
        ).count()
        == 3_000 * 30 * 30
    )


def test_running_totals_accumulate_across_range_partitions_of_hot_key(skewed):
    assert (
        largest_partition_fraction(partition_by_range(skewed, ["key", "id"]), RANGE)
        < 1 / 4
    )
    totals_df = (
        running_totals(skewed, ["key"], [desc("id")], total=col("id"))
        .filter("key = 0")
        .select("id", "total")
    )
    ids = [
        row_id
        for row_id in reversed(range(30_000))
        if row_id % 3 == 0 or row_id % 1_000 == 0
    ]
    assert dict(totals_df.collect()) == dict(zip(ids, accumulate(ids), strict=True))


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**12)
    assert (
        repartition_if_small(large_df) is large_df
        and repartition_if_small(small_df) is not small_df
    )


def test_word_count_uses_one_shuffle_with_partial_aggregation(spark, capsys):
    plan = get_explain_output(
        count_words(spark.range(10**12).select(F.hex("id").alias("line"))), capsys
    )
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan and "Python" not in plan
    )


def test_word_count_prunes_unused_columns(spark, small_dir, capsys):
    assert "ReadSchema: struct<line:string>" in get_explain_output(
        count_words(read_table(spark, small_dir, "text_lines")), capsys
    )


def test_top_candidates_avoids_joins_and_pair_shuffles(spark, small_dir, capsys):
    plan = get_explain_output(
        top_candidates(read_table(spark, small_dir, "friend_lists")), capsys
    )
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 1 and "candidate_id" not in shuffles[0]
    assert "WindowGroupLimit" in plan and "Join" not in plan and "Python" not in plan


def test_stored_index_lookup_uses_predicate_pushdown(
    spark, small_dir, tmp_path, capsys
):
    index_df = write_table(
        postings(read_table(spark, small_dir, "text_lines")), f"{tmp_path}/index"
    )
    assert "EqualTo(word,ko)" in get_explain_output(
        index_df.filter(col("word") == "ko"), capsys
    )
    file_ranges = rows(
        index_df.groupBy("_metadata.file_name").agg(F.min("word"), F.max("word"))
    )
    bounds = [word for _, *word_range in file_ranges for word in word_range]
    assert len(file_ranges) > 1 and bounds == sorted(bounds)
