"""A data-skipping index for a directory of ``user<TAB>ids`` files, storing the min and max user id per file.

Job output is sorted by user, so an id falls within at most one file's range. The index only prunes files that it has
an entry for. Files added or modified after indexing are always read, and unsorted files simply have wide ranges.

Spark never reuses a file name, so its files are identified by relative path and size, and their directory can be
moved or copied. Other files, such as ``part-r-00000``, may have been rewritten with the same size, so their identity
also includes the modification time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    lit,
    stack,
    substr,
    substring_index,
    unix_micros,
    when,
)

from kithlex.functions.records import parse_id
from kithlex.operators.ranking import running_totals
from kithlex.sources.paths import SharedPath, literal
from kithlex.sources.results import current_output, replace_output
from kithlex.sources.text import decode_uri

INDEX = "_index/files"

_FILE = ["file_name", "file_size", "file_version"]
_SCHEMA = "file_name string, file_size bigint, file_version bigint, least_id bigint, greatest_id bigint"

_SPARK_FILE_NAME = r"\Apart-[0-9]+-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def _file_identity_columns(directory: SharedPath) -> list[Column]:
    """Return the columns that identify a row's source file: path relative to ``directory``, size and version."""
    relative_path = substr(
        decode_uri("_metadata.file_path"), lit(len(str(directory / "x")))
    )
    is_spark_file = col("_metadata.file_name").rlike(_SPARK_FILE_NAME)
    version = when(is_spark_file, 0).otherwise(
        unix_micros("_metadata.file_modification_time")
    )
    return [
        relative_path.alias("file_name"),
        col("_metadata.file_size").alias("file_size"),
        version.alias("file_version"),
    ]


def write_index(spark: SparkSession, path: str) -> None:
    """Index a directory's files in one pass, replacing any existing index. The files need not be written by Spark."""
    directory = current_output(spark, path)
    lines = spark.read.text(literal(str(directory)), recursiveFileLookup=True)
    users = lines.select(
        *_file_identity_columns(directory),
        parse_id(substring_index("value", "\t", 1)).alias("user_id")
    )
    ranges = users.groupBy(*_FILE).agg(
        F.min("user_id").alias("least_id"), F.max("user_id").alias("greatest_id")
    )
    replace_output(spark, str(directory / INDEX), ranges.write.parquet)


def _prune_files(
    spark: SparkSession, path: str, select_skippable: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """List the files that ``select_skippable`` does not select from the index, or the directory itself if unindexed."""
    directory = current_output(spark, path)
    index_path = current_output(spark, str(directory / INDEX))
    if not index_path.exists():
        return [str(directory)]
    ranges = spark.read.schema(_SCHEMA).parquet(literal(str(index_path)))
    files = spark.read.load(
        literal(str(directory)), "binaryFile", recursiveFileLookup=True
    ).select(*_file_identity_columns(directory))
    return sorted(
        str(directory / row.file_name)
        for row in files.join(select_skippable(ranges), _FILE, "left_anti").collect()
    )


def find_files_for_ids(
    spark: SparkSession, path: str, user_ids: Sequence[int]
) -> list[str]:
    """List the files that may contain any of ``user_ids`` without opening them, or the directory if unindexed."""
    requested_ids = lit(list(user_ids)).cast("array<bigint>")
    in_range = exists(
        requested_ids,
        lambda user_id: user_id.between(col("least_id"), col("greatest_id")),
    )
    return _prune_files(
        spark, path, lambda ranges: ranges.filter(~in_range.eqNullSafe(True))
    )


def _unmatched_ranges(ranges: DataFrame, users: DataFrame) -> DataFrame:
    """Return the files whose id range contains no ``user_id`` from ``users``.

    Uses a sweep line over the sorted range endpoints and user ids. A range has no match if the running user count
    is the same at both endpoints. This avoids comparing every user with every file, even when ranges overlap.
    """
    start_kind = lit(0)
    user_kind = lit(1)
    end_kind = lit(2)
    endpoints = ranges.select(
        *_FILE,
        stack(lit(2), "least_id", start_kind, "greatest_id", end_kind).alias(
            "user_id", "kind"
        )
    )
    points = endpoints.unionByName(
        users.select("user_id", user_kind.alias("kind")), allowMissingColumns=True
    )
    running_counts = running_totals(
        points,
        [],
        ["user_id", "kind", *_FILE],
        passed=(col("kind") == user_kind).cast("bigint"),
    )
    users_in_range = (F.max("passed") - F.min("passed")).alias("inside")
    return (
        running_counts.filter(col("kind") != user_kind)
        .groupBy(*_FILE)
        .agg(users_in_range)
        .filter(col("inside") == 0)
    )


def find_files_for_user_table(users: DataFrame, path: str) -> list[str]:
    """Like :func:`find_files_for_ids`, but for a DataFrame of any size with a non-null ``user_id`` column.

    Only file metadata is collected to the driver.
    """
    return _prune_files(
        users.sparkSession, path, lambda ranges: _unmatched_ranges(ranges, users)
    )
