"""Helpers for measuring the size of shuffle files left on disk by the local Spark session."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import SparkSession

from tests.building import configured


def _get_shuffle_sizes(spark: SparkSession) -> Counter:
    bytes_by_shuffle_id = Counter()
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                bytes_by_shuffle_id[int(file.name.split("_")[1])] += file.stat().st_size
    return bytes_by_shuffle_id


@contextmanager
def shuffles_left(spark: SparkSession) -> Iterator[list[int]]:
    """Disable auto-broadcast joins. On exit, fill the yielded list with the byte size of each new shuffle still on disk."""
    existing_shuffles = _get_shuffle_sizes(spark)
    sizes = []
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield sizes
    sizes += [
        size
        for shuffle_id, size in _get_shuffle_sizes(spark).items()
        if shuffle_id not in existing_shuffles
    ]
