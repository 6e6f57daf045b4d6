"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64


def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the smallest hashes, adding the hash as ``key``.

    The sample depends only on row content. Selection runs on the hashes, so only sampled rows are shuffled.
    """
    keyed = df.withColumn("key", xxhash64(*df.columns))
    sampled_keys = keyed.select("key").distinct().orderBy("key").limit(sample_size)
    return keyed.join(broadcast(sampled_keys), "key").distinct()
