"""Word counts over a stream of ``(message_id, line, sent_at, received_at)`` that may contain duplicate messages.

Each job maintains its tables in a :class:`~kithlex.sources.store.TableStore` at ``path``, and resumes from
there on restart. Counts are aggregated in streaming state; only changed rows are written.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode_outer,
    size,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from kithlex.functions.tokens import whitespace_words
from kithlex.operators.ranking import top_k
from kithlex.operators.words.counts import tokenize
from kithlex.sources.scratch import materialize
from kithlex.sources.store import FIRST_BATCH, TableStore
from kithlex.streaming.runner import append_to_files, merge_into_store

MAX_DELAY = timedelta(hours=1)

# Trend windows span two slots and slide by one. A word needs MIN_TREND_COUNT occurrences in a window to be ranked.
TREND_SLOT_DURATION = timedelta(hours=3)
MIN_TREND_COUNT = 3


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    return messages.select("message_id", *columns).dropDuplicates(["message_id"])


def _explode_timestamped_words(messages: DataFrame) -> DataFrame:
    """Return ``(message_id, sent_at, word)`` for each word occurrence in deduplicated messages with a ``sent_at``."""
    timestamped = _deduplicate_messages(
        messages.dropna(subset=["sent_at", "line"]), "sent_at", "line"
    )
    return timestamped.select(
        "message_id", "sent_at", explode(whitespace_words(col("line"))).alias("word")
    )


def _count_by_tumbling_window(messages: DataFrame, duration: timedelta) -> DataFrame:
    """Return ``(window_start, word, word_count)`` for tumbling windows on ``sent_at``, aligned to UTC midnight."""
    window = F.window("sent_at", f"{int(duration.total_seconds())} seconds")
    counts = (
        _explode_timestamped_words(messages)
        .groupBy(window, "word")
        .agg(count("*").alias("word_count"))
    )
    return counts.select(
        col("window.start").alias("window_start"), "word", "word_count"
    )


def start_word_counts_query(
    messages: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each word's ``word_count`` and ``message_count`` into the ``counts`` table."""
    # Append each message's distinct words to its word array so that one pass computes both counts.
    is_occurrence = col("position") < col("size")
    exploded_words = posexplode_outer(concat("words", array_distinct("words"))).alias(
        "position", "word"
    )
    totals = (
        _deduplicate_messages(messages.dropna(subset="line"), "line")
        .select(whitespace_words(col("line")).alias("words"))
        .select(size("words").alias("size"), exploded_words)
        .dropna(subset="word")
        .groupBy("word")
        .agg(
            count_if(is_occurrence).alias("word_count"),
            count_if(~is_occurrence).alias("message_count"),
        )
    )
    return merge_into_store(
        totals,
        path,
        lambda store, batch_df: store.upsert("counts", batch_df, ["word"]),
        trigger_interval,
    )


def start_hourly_counts_queries(
    messages: DataFrame,
    path: str,
    dead_letter_path: str,
    trigger_interval: str | None = None,
) -> Sequence[StreamingQuery]:
    """Start queries that maintain the ``counts`` table of word counts per UTC hour of ``sent_at``.

    Messages with no ``sent_at``, or received more than ``MAX_DELAY`` after it, are appended to the Parquet
    table at ``dead_letter_path``. Lateness depends only on a message's own timestamps, not on batch boundaries.
    """
    delay = unix_micros("received_at") - unix_micros("sent_at")
    is_on_time = coalesce(delay <= MAX_DELAY // timedelta(microseconds=1), lit(False))

    def upsert_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.upsert("counts", batch_df, ["window_start", "word"])

    return (
        merge_into_store(
            _count_by_tumbling_window(messages.filter(is_on_time), timedelta(hours=1)),
            path,
            upsert_batch,
            trigger_interval,
        ),
        append_to_files(
            messages.filter(~is_on_time).dropDuplicates(["message_id"]),
            dead_letter_path,
            trigger_interval,
        ),
    )


def _expand_slots_to_windows(slots: DataFrame, direction: int = 1) -> DataFrame:
    """Replicate each slot row for the two windows containing it (``shift`` <= 0) and the two following it.

    With ``direction=-1``, map windows back to the slots they depend on.
    """
    start = unix_seconds("window_start") + col("shift") * direction * int(
        TREND_SLOT_DURATION.total_seconds()
    )
    shifted = slots.withColumn("shift", explode(lit([-1, 0, 1, 2])))
    return shifted.withColumn("window_start", timestamp_seconds(start))


def start_trending_words_query(
    messages: DataFrame, path: str, k: int = 10, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``trending``: each window's top ``k`` words by growth over the previous period.

    Counts are stored per slot. Each micro-batch re-ranks only the windows that depend on a slot it changed.
    """

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("word_count")).otherwise(0))

    def upsert_batch(store: TableStore, batch_df: DataFrame) -> None:
        changed_slots = store.upsert("slots", batch_df, ["window_start", "word"])
        stale_windows = materialize(
            _expand_slots_to_windows(changed_slots.select("window_start").distinct())
            .drop("shift")
            .distinct()
        )
        word_growth = (
            _expand_slots_to_windows(
                store.look_up("slots", _expand_slots_to_windows(stale_windows, -1))
            )
            .join(stale_windows, "window_start", "left_semi")
            .groupBy("window_start", "word")
            .agg(
                sum_counts_if(col("shift") <= 0).alias("word_count"),
                sum_counts_if(col("shift") > 0).alias("previous_count"),
            )
            .filter(col("word_count") >= MIN_TREND_COUNT)
            .withColumn("growth", col("word_count") / (col("previous_count") + 1))
        )
        store.upsert(
            "trending",
            top_k(word_growth, ["window_start"], [desc("growth"), "word"], k),
            ["window_start"],
        )

    return merge_into_store(
        _count_by_tumbling_window(messages, TREND_SLOT_DURATION),
        path,
        upsert_batch,
        trigger_interval,
    )


def start_new_words_query(
    messages: DataFrame,
    known_lines: DataFrame,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``new_words``: words absent from ``known_lines``, with their earliest message.

    The known vocabulary is stored on the first run. It is joined to aggregated counts, never to word occurrences.
    """
    store = TableStore(messages.sparkSession, path)
    if not store.has_batch(FIRST_BATCH):
        store.append("vocabulary", tokenize(known_lines).distinct())
        store.commit(FIRST_BATCH)

    def upsert_batch(store: TableStore, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        store.upsert(
            "new_words",
            batch_df.join(store.read("vocabulary", near=batch_df), "word", "left_anti"),
            ["word"],
        )

    first_message = struct(
        col("sent_at").alias("first_sent_at"),
        col("message_id").alias("first_message_id"),
    )
    word_stats = (
        _explode_timestamped_words(messages)
        .groupBy("word")
        .agg(count("*").alias("word_count"), F.min(first_message).alias("first"))
    )
    return merge_into_store(
        word_stats.select("word", "word_count", "first.*"),
        path,
        upsert_batch,
        trigger_interval,
    )
