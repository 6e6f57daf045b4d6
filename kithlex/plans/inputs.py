"""Readers for the two input tables used by most reports."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.operators.skew import repartition_if_small
from kithlex.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``text_lines`` table with enough partitions to tokenize it on every core."""
    return repartition_if_small(read_table(spark, data_dir, "text_lines"))


def friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed friend graph from the ``friend_lists`` table."""
    return read_table(spark, data_dir, "friend_lists")
