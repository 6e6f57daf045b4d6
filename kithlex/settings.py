"""Session settings for tuning partitioning and parallelism. None of them affects exact results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value of this setting in the Spark session of ``df``."""
        value = int(df.sparkSession.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Keys with more rows than this are treated as skewed and spread across tasks.
HOT_KEY_ROWS = Setting("spark.kithlex.hotKeyRows", 500_000)

# Target rows per task for in-memory sorts and aggregations. The number of tasks is not capped.
TASK_ROWS = Setting("spark.kithlex.taskRows", 1_000_000)

# Pair generation is split across tasks for friend lists with more ids than this.
LONG_LIST_SIZE = Setting("spark.kithlex.longListSize", 2_000)

# Cost of comparing one hub member with one profile, relative to counting one pair.
PROFILE_COST = Setting("spark.kithlex.profileCost", 30)

# Target rows per bucket. Stored tables are bucketed by key, and a batch reads only the buckets it touches.
BUCKET_ROWS = Setting("spark.kithlex.bucketRows", 500_000)

# Rows per block when processing long ordered sequences, such as the lines of one file.
BLOCK_ROWS = Setting("spark.kithlex.blockRows", 20_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
