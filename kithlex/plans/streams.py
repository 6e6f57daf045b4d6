"""Reports that run the streaming jobs over all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.operators.friends.events import confirmations
from kithlex.plans.inputs import friend_lists, text_lines
from kithlex.plans.sql_views import (
    CANDIDATES,
    FEED_WORDS,
    FINAL_ENTRIES,
    SERVED_LISTS,
    WORDS,
)
from kithlex.sources.scratch import scratch_path
from kithlex.sources.store import TableStore
from kithlex.sources.tables import stream_table
from kithlex.streaming import friends, words
from kithlex.streaming.runner import await_all


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running occurrence and message counts for each word in the feed."""
    path = scratch_path(spark, "stream")
    await_all(
        words.start_word_counts_query(stream_table(spark, data_dir, "text_feed"), path)
    )
    return TableStore(spark, path).read("counts")


STREAM_WORD_COUNT_SQL = f"""
WITH {FEED_WORDS}
SELECT word, count(*) AS word_count, count(DISTINCT message_id) AS message_count FROM feed_words GROUP BY word
"""


def stream_hourly_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in hourly tumbling windows on ``sent_at``, excluding messages that arrived over an hour late."""
    path = scratch_path(spark, "stream")
    quarantine_path = scratch_path(spark, "set-aside")
    await_all(
        *words.start_hourly_counts_queries(
            stream_table(spark, data_dir, "text_feed"), path, quarantine_path
        )
    )
    return TableStore(spark, path).read("counts")


STREAM_HOURLY_WORD_COUNT_SQL = f"""
WITH {FEED_WORDS}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start, word, count(*) AS word_count
FROM feed_words WHERE epoch_us(received_at) - epoch_us(sent_at) <= 3600e6 GROUP BY ALL
"""


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words in each six-hour sliding window by growth relative to the previous six hours."""
    path = scratch_path(spark, "stream")
    await_all(
        words.start_trending_words_query(
            stream_table(spark, data_dir, "text_feed"), path
        )
    )
    return TableStore(spark, path).read("trending")


STREAM_TRENDING_WORDS_SQL = f"""
WITH {FEED_WORDS},
windows AS (
    SELECT floor(epoch(sent_at) / 10800) - back AS slot, word, count(*) AS n
    FROM (SELECT *, unnest([0, 1]) AS back FROM feed_words WHERE sent_at IS NOT NULL) GROUP BY ALL
)
SELECT to_timestamp(w.slot * 10800) AS window_start, w.word, w.n AS word_count,
       coalesce(p.n, 0) AS previous_count, word_count / (previous_count + 1) AS growth,
       row_number() OVER (PARTITION BY w.slot ORDER BY growth DESC, w.word) AS rank
FROM windows w LEFT JOIN windows p ON p.word = w.word AND p.slot = w.slot - 2
WHERE w.n >= 3 QUALIFY rank <= 10
"""


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed words that are absent from the stored texts, with their first occurrence."""
    path = scratch_path(spark, "stream")
    feed = stream_table(spark, data_dir, "text_feed")
    reference_lines = text_lines(spark, data_dir)
    await_all(words.start_new_words_query(feed, reference_lines, path))
    return TableStore(spark, path).read("new_words")


STREAM_NEW_WORDS_SQL = f"""
WITH {WORDS}, {FEED_WORDS}
SELECT word, count(*) AS word_count, min(sent_at) AS first_sent_at,
       first(message_id ORDER BY sent_at, message_id) AS first_message_id
FROM feed_words ANTI JOIN words USING (word) WHERE sent_at IS NOT NULL GROUP BY word
"""


def stream_recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 recommendations, updated as friend lists arrive."""
    path = scratch_path(spark, "stream")
    await_all(
        friends.start_recommendations_query(
            stream_table(spark, data_dir, "friend_lists"), path
        )
    )
    return TableStore(spark, path).read("recommendations")


STREAM_RECOMMEND_FRIENDS_SQL = f"WITH {CANDIDATES} {SERVED_LISTS}"


def stream_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's friend count, updated from add and remove events."""
    path = scratch_path(spark, "stream")
    events = stream_table(spark, data_dir, "friend_events")
    initial_lists = friend_lists(spark, data_dir)
    await_all(friends.start_friend_counts_query(events, initial_lists, path))
    return TableStore(spark, path).read("counts")


STREAM_FRIEND_COUNTS_SQL = f"""
WITH {FINAL_ENTRIES}
SELECT user_id, count(*) FILTER (listed) AS friend_count, friend_count - count(*) FILTER (initial) AS net_change,
       max(event_time) AS last_event_time
FROM states GROUP BY user_id HAVING last_event_time IS NOT NULL
"""


def stream_confirmed_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend adds that were reciprocated within 24 hours."""
    path = scratch_path(spark, "stream")
    events = stream_table(spark, data_dir, "friend_events")
    await_all(friends.start_confirmations_query(events, path))
    return spark.read.schema(confirmations(events).schema).parquet(path)


STREAM_CONFIRMED_FRIENDSHIPS_SQL = """
WITH adds AS (SELECT DISTINCT * FROM friend_events WHERE kind = 'add' AND user_id <> friend_id)
SELECT a.event_id AS request_id, b.event_id AS reply_id, a.user_id, a.friend_id,
       a.event_time AS requested_at, b.event_time AS confirmed_at
FROM adds a JOIN adds b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
WHERE (a.event_time, a.event_id) < (b.event_time, b.event_id)
  AND epoch_us(b.event_time) - epoch_us(a.event_time) <= 86400e6
"""


def stream_add_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's friend adds to help detect bulk imports."""
    path = scratch_path(spark, "stream")
    await_all(
        friends.start_add_sessions_query(
            stream_table(spark, data_dir, "friend_events"), path
        )
    )
    return TableStore(spark, path).read("sessions")


STREAM_ADD_SESSIONS_SQL = """
WITH adds AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM (SELECT DISTINCT * FROM friend_events WHERE kind = 'add' AND friend_id IS NOT NULL)
)
SELECT user_id, min(event_time) AS first_add_at, max(event_time) AS last_add_at, count(*) AS add_count,
       count(DISTINCT friend_id) AS distinct_friends
FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY event_time) AS run FROM adds)
GROUP BY user_id, run
"""
