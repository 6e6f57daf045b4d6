"""Tests for the streaming jobs with out-of-order input, duplicates and worst-case restarts."""

import pytest

from kithlex.cli import main
from kithlex.plans.catalog import report_sql
from kithlex.settings import BUCKET_ROWS
from kithlex.streaming.words import start_word_counts_query
from tests.building import configured, read_rows, write_rows
from tests.comparing import assert_matches_sql, rows

# Job name -> (source table, extra arguments, output table).
JOBS = {
    "stream_word_count": ("text_feed", ["{store}"], "counts"),
    "stream_hourly_word_count": ("text_feed", ["{store}", "{work}/aside"], "counts"),
    "stream_trending_words": ("text_feed", ["{store}"], "trending"),
    "stream_new_words": ("text_feed", ["{work}/known.txt", "{store}"], "new_words"),
    "stream_recommend_friends": ("friend_lists", ["{store}"], "recommendations"),
    "stream_friend_counts": (
        "friend_events",
        ["{data}/friend_lists.parquet", "{store}"],
        "counts",
    ),
    "stream_add_sessions": ("friend_events", ["{store}"], "sessions"),
}


@pytest.fixture(autouse=True)
def few_state_stores_and_small_buckets(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2, BUCKET_ROWS.key: 100}):
        yield


def write_input_batch(input_dir, table, data_dir, batch_index):
    write_rows(
        input_dir / f"{batch_index}.parquet",
        table,
        read_rows(data_dir, table)[batch_index::2],
    )


def test_late_messages_are_quarantined_exactly_once(spark, odd_dir, tmp_path):
    for batch_index in range(2):
        write_input_batch(tmp_path / "in", "text_feed", odd_dir, batch_index)
        main(
            [
                "stream-hourly-word-count",
                f"{tmp_path}/in",
                f"{tmp_path}/store",
                f"{tmp_path}/aside",
            ]
        )
    late_sql = "SELECT DISTINCT * FROM text_feed WHERE sent_at IS NULL OR received_at - sent_at > INTERVAL 1 HOUR"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/aside"), late_sql, odd_dir)


def test_confirmations_are_appended_exactly_once_with_out_of_order_events(
    spark, odd_dir, tmp_path
):
    for batch_index in range(2):
        write_input_batch(tmp_path / "in", "friend_events", odd_dir, batch_index)
        main(["stream-confirmed-friendships", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        report_sql("stream_confirmed_friendships"),
        odd_dir,
    )
