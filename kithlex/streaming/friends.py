"""Streaming jobs that compute friend counts, sessions, confirmations and recommendations from lists and events.

Each job stores its tables and checkpoint at ``path`` and resumes from there on restart. Results are
independent of input order and batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count_if, explode, xxhash64
from pyspark.sql.streaming import StreamingQuery

from kithlex.jobs.stored_graph import is_listed, merge_entries, start_entries
from kithlex.operators.friends.events import (
    add_sessions,
    confirmations,
    friend_adds,
    last_events,
)
from kithlex.operators.friends.lists import normalize_lists
from kithlex.operators.friends.recommend import (
    DEFAULT_K,
    format_recommendations,
    served_users,
    top_candidates,
)
from kithlex.sources.scratch import materialize
from kithlex.sources.store import FIRST_BATCH, TableStore
from kithlex.streaming.runner import append_to_files, merge_into_store


def start_recommendations_query(
    friend_lists: DataFrame,
    path: str,
    k: int = DEFAULT_K,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``recommendations`` table from a stream of friend lists.

    Lists are stored without expanding them into pairs, and ``mentions`` indexes the lists each user owns or appears
    in. Each micro-batch uses them to recompute recommendations for the owners and members of its lists, and upserts
    only the rows that changed.
    """

    def merge_batch(store: TableStore, batch_df: DataFrame) -> None:
        # Hash collisions are harmless: lists that share an id are simply fetched together.
        relevant_lists = store.append(
            "lists",
            batch_df.select(xxhash64("user_id", "friends").alias("list_id"), "*"),
        )
        mentioned_user = explode(array_append("friends", col("user_id"))).alias(
            "user_id"
        )
        store.append("mentions", relevant_lists.select(mentioned_user, "list_id"))
        affected_users = materialize(served_users(relevant_lists))
        is_update = store.has_table("recommendations")
        if is_update:
            relevant_lists = materialize(
                store.look_up("lists", store.look_up("mentions", affected_users))
            )
        updates = format_recommendations(
            top_candidates(relevant_lists, k, users=affected_users), affected_users
        )
        if is_update:
            updates = updates.join(
                store.read("recommendations", near=affected_users),
                updates.columns,
                "left_anti",
            )
        store.upsert("recommendations", updates, ["user_id"])

    return merge_into_store(
        normalize_lists(friend_lists), path, merge_batch, trigger_interval
    )


def start_friend_counts_query(
    events: DataFrame,
    initial_lists: DataFrame,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``counts`` table: ``friend_count``, ``net_change`` and ``last_event_time`` per active user.

    State is keyed by (user, friend), so a user with many events does not skew a single task.
    """
    store = TableStore(events.sparkSession, path)
    if not store.has_batch(FIRST_BATCH):
        start_entries(store, initial_lists)
        store.commit(FIRST_BATCH)

    def merge_batch(store: TableStore, batch_df: DataFrame) -> None:
        friend_count = count_if(is_listed())
        counts = (
            store.look_up("entries", merge_entries(store, batch_df))
            .groupBy("user_id")
            .agg(
                friend_count.alias("friend_count"),
                (friend_count - count_if("initial")).alias("net_change"),
                F.max("last.event_time").alias("last_event_time"),
            )
        )
        store.upsert("counts", counts, ["user_id"])

    return merge_into_store(last_events(events), path, merge_batch, trigger_interval)


def start_confirmations_query(
    events: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append add events that are reciprocated within a day to the Parquet table at ``path``.

    Both events are buffered in stream-stream join state, so they can arrive in either order.
    """
    return append_to_files(confirmations(events), path, trigger_interval)


def start_add_sessions_query(
    events: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``sessions`` table by sessionizing each user's add events.

    A late event can merge two sessions, so each micro-batch replaces all sessions of the affected users.
    """

    def merge_batch(store: TableStore, batch_df: DataFrame) -> None:
        add_events = store.look_up(
            "adds",
            store.append("adds", batch_df.select("user_id", "friend_id", "event_time")),
        )
        store.upsert("sessions", add_sessions(add_events), ["user_id"])

    return merge_into_store(
        friend_adds(events).dropDuplicates(["event_id"]),
        path,
        merge_batch,
        trigger_interval,
    )
