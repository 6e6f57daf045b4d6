"""A persistent word frequency table that is updated incrementally from new messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from kithlex.operators.words.counts import count_words
from kithlex.sources.scratch import materialize
from kithlex.sources.store import FIRST_BATCH, TableStore


def create_counts(lines_df: DataFrame, path: str) -> None:
    """Initialize the table with the word counts of ``lines_df``. Does nothing if it is already initialized."""
    store = TableStore(lines_df.sparkSession, path)
    if store.has_batch(FIRST_BATCH):
        return
    store.upsert(
        "counts",
        count_words(lines_df).withColumn("added_count", lit(0).cast("bigint")),
        ["word"],
    )
    store.commit(FIRST_BATCH)


def merge_messages(messages_df: DataFrame, path: str, batch_id: str) -> None:
    """Add the word counts of ``(message_id, line)`` rows to the table, upserting only the affected words.

    Message ids are stored in the same commit as the counts, so each message is counted exactly once even if it
    appears in multiple batches.
    """
    store = TableStore(messages_df.sparkSession, path)
    if store.has_batch(batch_id):
        return
    new_messages_df = materialize(messages_df.select("message_id", "line").distinct())
    if store.has_table("merged_messages"):
        new_messages_df = materialize(
            new_messages_df.join(
                store.read("merged_messages", near=new_messages_df),
                "message_id",
                "left_anti",
            )
        )
    deltas_df = materialize(
        count_words(new_messages_df).withColumnRenamed("word_count", "gain")
    )
    total_exprs = (
        (zeroifnull(column) + col("gain")).alias(column)
        for column in ("word_count", "added_count")
    )
    updated_df = deltas_df.join(
        store.read("counts", near=deltas_df), "word", "left"
    ).select("word", *total_exprs)
    store.upsert("counts", updated_df, ["word"])
    store.append("merged_messages", new_messages_df.select("message_id"))
    store.commit(batch_id)


def read_stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(word, word_count, added_count, is_new)``, where ``is_new`` flags words seen only in merged messages."""
    counts_df = TableStore(spark, path).read("counts")
    return counts_df.withColumn("is_new", col("word_count") == col("added_count"))
