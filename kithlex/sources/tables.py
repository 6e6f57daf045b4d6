"""Schemas and readers for the Parquet tables used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMAS = {
    "text_lines": "corpus string, file_name string, line_no bigint, line string",
    "text_files": "file_path string, raw_bytes binary",
    "text_feed": "message_id bigint, corpus string, line string, sent_at timestamp, received_at timestamp",
    "documents": "doc_id bigint, text string, source string",
    "count_lines": "run_name string, line string",
    "word_lists": "list_name string, word string",
    "adjacency_text": "file_name string, line_no bigint, line string",
    "friend_lists": "user_id bigint, friends array<bigint>",
    "friend_events": (
        "event_id bigint, user_id bigint, friend_id bigint, kind string, "
        "event_time timestamp, received_at timestamp"
    ),
    "suggestion_log": (
        "suggestion_id bigint, user_id bigint, candidate_id bigint, shown_at timestamp, outcome string"
    ),
    "watched_users": "user_id bigint",
}


def read_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return read_files(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Return the distinct words in a manually maintained word list."""
    entries = read_table(spark, data_dir, "word_lists").filter(
        col("list_name") == list_name
    )
    return entries.select("word").dropna().distinct()


def read_watched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of the users selected for inspection."""
    return read_table(spark, data_dir, "watched_users").dropna().distinct()


def stream_files(
    spark: SparkSession, path: str, table_name: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` using the schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a stream."""
    # The file stream source accepts a single file only if its path is a glob.
    return stream_files(spark, f"{data_dir}/{table_name}[.]parquet", table_name)
