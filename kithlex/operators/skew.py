"""Data skew handling: partition sizing, hot key detection and salted joins."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)

from kithlex.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS, TASK_ROWS
from kithlex.sources.paths import literal
from kithlex.sources.scratch import materialize_with_metrics

SALT = "_salt"

# Spark does not create file splits smaller than this.
_SMALLEST_SPLIT_BYTES = 4 << 20

# Limit the number of scans per table to keep query planning fast.
_MOST_SCANS = 64

# Salts hash to arbitrary partitions, so a hot key gets several salts per task's worth of rows.
_SALTS_PER_TASK = 4

# Broadcast the hot key table up to this size (a few million keys). Larger tables use a shuffle join.
_HOT_KEY_BROADCAST_BYTES = 256 << 20

# Broadcast the most frequent join keys up to this size (about a million words).
_COMMON_KEY_BROADCAST_BYTES = 40 << 20


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input too small to use every core, ahead of a step that multiplies its rows.

    Larger inputs are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    is_small = size < cores * _SMALLEST_SPLIT_BYTES and len(df.inputFiles()) < cores
    return df.repartition(cores, *keys) if is_small else df


def partitions_for(df: DataFrame, row_count: int) -> int:
    """Return a partition count for ``row_count`` rows: at least one per core, capped at the shuffle partition count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(SHUFFLE_PARTITIONS.of(df), max(cores, row_count // HOT_KEY_ROWS.of(df)))


def tasks_for(df: DataFrame, row_count: float) -> int:
    """Return a task count that uses every core and fits each task's share of ``row_count`` narrow rows in memory."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        int(row_count // TASK_ROWS.of(df)),
    )


def read_in_tasks(table: DataFrame, tasks: int) -> DataFrame:
    """Read a materialized table of many small files with a parallelism of roughly ``tasks`` or more.

    Spark packs a scan's files into one task per core until the tasks get large, so this unions several scans.
    """
    spark = table.sparkSession
    files = [literal(unquote(file)) for file in sorted(table.inputFiles())]
    scans = min(
        math.ceil(tasks / spark.sparkContext.defaultParallelism),
        len(files),
        _MOST_SCANS,
    )
    if scans <= 1:
        return table
    return reduce(
        DataFrame.union,
        (
            spark.read.schema(table.schema).parquet(*files[i::scans])
            for i in range(scans)
        ),
    )


def fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Whether a known size is within ``spark.sql.autoBroadcastJoinThreshold`` in the session of ``frame``."""
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


@dataclass(frozen=True)
class HotKeys:
    """All keys with too many rows for one task, each with a salt count proportional to its row count."""

    table: DataFrame
    """Lookup table with columns ``(key, salts)``."""
    size_bytes: int

    def attach(self, rows: DataFrame, key: str, salts_col: str) -> DataFrame:
        """Add each key's salt count as ``salts_col``, which is null where ``key`` is not hot."""
        lookup = self.table.toDF(key, salts_col)
        can_broadcast = self.size_bytes <= _HOT_KEY_BROADCAST_BYTES
        return rows.join(
            broadcast(lookup) if can_broadcast else lookup, key, "left"
        ).select(*rows.columns, salts_col)


def hot_keys(key_counts: DataFrame, key: str, size: str) -> HotKeys | None:
    """Find the hot keys in a table of per-key row counts, or return ``None`` if there are none."""
    threshold = HOT_KEY_ROWS.of(key_counts)
    num_salts = least(
        ceil(col(size) / threshold * _SALTS_PER_TASK),
        lit(SHUFFLE_PARTITIONS.of(key_counts)),
    ).cast("int")
    table, metrics = materialize_with_metrics(
        key_counts.filter(col(size) > threshold).select(
            col(key).alias("key"), num_salts.alias("salts")
        ),
        size=F.sum(octet_length(col("key").cast("string")) + 32),
    )
    return HotKeys(table, metrics["size"]) if metrics["size"] else None


def union_hot_keys(first: HotKeys | None, second: HotKeys | None) -> HotKeys | None:
    """Union two sets of hot keys, keeping the larger salt count for keys in both."""
    if not (first and second):
        return first or second
    table = (
        first.table.union(second.table)
        .groupBy("key")
        .agg(F.max("salts").alias("salts"))
    )
    return HotKeys(table, first.size_bytes + second.size_bytes)


def materialize_sizes(
    key_counts: DataFrame, key: str, size: str
) -> tuple[DataFrame, HotKeys | None]:
    """Materialize a table of per-key row counts and return it with its :func:`hot_keys`."""
    table, metrics = materialize_with_metrics(key_counts, largest=F.max(size))
    has_hot_keys = (metrics["largest"] or 0) > HOT_KEY_ROWS.of(key_counts)
    return table, hot_keys(table, key, size) if has_hot_keys else None


def assign_salts(
    rows: DataFrame, key: str, hot: HotKeys, salt: str = SALT
) -> DataFrame:
    """Assign each hot-key row one of its key's salts by row hash. All other rows get salt 0."""
    return hot.attach(rows, key, salt).withColumn(
        salt, zeroifnull(pmod(F.hash(*rows.columns), salt))
    )


def replicate_across_salts(
    rows: DataFrame, key: str, hot: HotKeys, salt: str = SALT
) -> DataFrame:
    """Replicate each hot-key row across all of its key's salts. All other rows get salt 0."""
    return hot.attach(rows, key, salt).withColumn(
        salt, explode(sequence(lit(0), zeroifnull(col(salt) - 1)))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    hot_left: HotKeys | None,
    how: str = "inner",
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Equi-join, salting the ``hot_left`` values of the first join key to spread their left rows across tasks.

    Inner joins also accept ``hot_right`` for right-side skew. A value that is hot on both sides is salted on both.
    """
    if hot_right and how != "inner":
        raise ValueError("only an inner join can divide the rows of its right side")
    keys = [on] if isinstance(on, str) else list(on)
    salt_cols = []
    if hot_left:
        salt_cols.append(SALT)
        left = assign_salts(left, keys[0], hot_left)
        right = replicate_across_salts(right, keys[0], hot_left)
    if hot_right:
        salt_cols.append(salt := f"{SALT}_right")
        left = replicate_across_salts(left, keys[0], hot_right, salt)
        right = assign_salts(right, keys[0], hot_right, salt)
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def common_key_join(
    rows: DataFrame, key_counts: DataFrame, key: str, size: str, hot: HotKeys | None
) -> DataFrame:
    """Inner-join ``rows`` to a materialized table of unique keys whose ``size`` column holds their row counts.

    The most frequent keys are broadcast up to the size limit, and only rows with other keys are shuffled. When the
    keys are words, few rows need shuffling. ``rows`` is read twice.
    """
    estimated_bytes = F.sum(octet_length(col(key).cast("string")) + 32)
    buckets = sorted(
        key_counts.groupBy(floor(2 * log2(size)))
        .agg(F.min(size), estimated_bytes)
        .collect(),
        reverse=True,
    )
    num_broadcast = bisect_right(
        list(accumulate(bucket[2] or 0 for bucket in buckets)),
        _COMMON_KEY_BROADCAST_BYTES,
    )
    if num_broadcast == len(buckets):
        return rows.join(broadcast(key_counts), key)
    is_common = (
        col(size) >= buckets[num_broadcast - 1][1] if num_broadcast else lit(False)
    )
    common_keys = key_counts.filter(is_common)
    remaining = rows.join(broadcast(common_keys.select(key)), key, "left_anti")
    return rows.join(broadcast(common_keys), key).unionByName(
        salted_join(remaining, key_counts.filter(~is_common), key, hot)
    )


def frequent_keys(
    rows: DataFrame, key: str, row_count: int | None = None
) -> HotKeys | None:
    """Find the :func:`hot_keys` of a table that is cheap to rescan. A small enough ``row_count`` skips the scan."""
    if row_count is not None and row_count <= HOT_KEY_ROWS.of(rows):
        return None
    return hot_keys(rows.groupBy(key).count(), key, "count")


def with_group_size(
    rows: DataFrame, key: str, size: str, *aggregates: Column
) -> DataFrame:
    """Add the per-key row count as ``size``, along with any additional per-key ``aggregates``.

    Unlike a window function, this never needs a whole group in one task. ``rows`` is read twice.
    """
    key_counts, hot = materialize_sizes(
        rows.groupBy(key).agg(count("*").alias(size), *aggregates), key, size
    )
    return salted_join(rows, key_counts, key, hot)
