"""Ranks and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from kithlex.sources.scratch import materialize

RANGE = "_range"

Order = Sequence[Column | str]


def top_k(rows: DataFrame, groups: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. ``order`` must be a total order.

    Spark limits each group to ``k`` rows per partition before the shuffle, as long as ``k`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("bigint")
    )


def partition_by_range(rows: DataFrame, order: Order) -> DataFrame:
    """Split the rows into roughly equal range partitions and store the partition id in the ``RANGE`` column.

    Range boundaries are sampled, so the result is materialized to give every consumer the same partition ids.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(RANGE, spark_partition_id())
    )


def running_totals(
    rows: DataFrame, groups: Sequence[str], order: Order, **amounts: Column
) -> DataFrame:
    """Add an inclusive running total of each amount within each group. ``order`` must be a total order.

    Sums are computed within each range partition, then offset by the group's totals from the preceding partitions.
    """
    partitioned = partition_by_range(rows, [*groups, *order])
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group spans each partition boundary, so this has fewer rows than there are shuffle partitions.
    offsets = (
        partitioned.groupBy(*groups, RANGE)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *groups,
            RANGE,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ),
        )
        .dropna(how="all", subset=[f"_before_{name}" for name in amounts])
    )
    running_window = (
        Window.partitionBy(*groups, RANGE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (zeroifnull(f"_before_{name}") + F.sum(amount).over(running_window)).alias(name)
        for name, amount in amounts.items()
    ]
    return partitioned.join(broadcast(offsets), [*groups, RANGE], "left").select(
        *rows.columns, *totals
    )


def number_rows(
    rows: DataFrame, groups: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. ``order`` must be a total order, and group keys must not be null."""
    return running_totals(rows, groups, order, **{output_col: lit(1)})


def ascending_pairs(items: DataFrame, key: str) -> DataFrame:
    """Return every pair of items once, as the structs ``low`` and ``high`` in ``key`` order, for pairwise reports."""
    numbered = number_rows(items, [], [key], "position")
    low_items = numbered.select("position", struct(*items.columns).alias("low"))
    high_items = numbered.filter(col("position") > 1).select(
        explode(sequence(lit(1), col("position") - 1)).alias("position"),
        struct(*items.columns).alias("high"),
    )
    return low_items.join(high_items, "position").drop("position")
