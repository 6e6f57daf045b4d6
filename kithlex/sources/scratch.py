"""Materialize intermediate tables in the shared directory configured by ``spark.checkpoint.dir``.

A materialized table truncates lineage, survives executor loss and gives the planner accurate size statistics.
Results read these tables lazily, so cleanup is left to the directory's retention policy.
Only superseded iteration states are deleted immediately.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kithlex.sources.paths import SharedPath, literal

Measured = tuple[DataFrame, dict[str, Any]]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active releasing_shuffles contexts and the original config value to restore.
_releasing: dict[SparkSession, tuple[int, str]] = {}
_checkpoint_cleanup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="kithlex-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for this application under the checkpoint directory."""
    return f"{get_scratch_root(spark)}/kithlex-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(literal(path))


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table so downstream steps can reuse it without recomputation."""
    return write_table(frame, scratch_path(frame.sparkSession, "table"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query, for steps whose results are materialized.

    Otherwise shuffle files occupy executor disks until the driver's next garbage collection. Safe to use from
    multiple threads concurrently.
    """
    with _checkpoint_cleanup_lock:
        ref_count, original_value = _releasing.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        spark.conf.set(_SHUFFLE_CLEANUP, True)
        _releasing[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _checkpoint_cleanup_lock:
            ref_count, original_value = _releasing.pop(spark)
            if ref_count > 1:
                _releasing[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)


@contextmanager
def collecting_garbage(
    spark: SparkSession, every_seconds: float = 10.0
) -> Iterator[None]:
    """Trigger periodic GC in the driver JVM to free the shuffle files of iterative Spark ML algorithms."""
    stop_event = threading.Event()
    jvm_system = spark.sparkContext._jvm.System

    def run_periodic_gc() -> None:
        while not stop_event.wait(every_seconds):
            jvm_system.gc()

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint an iteration's state. Faster than :func:`materialize`, but gives the planner no size statistics."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def _save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    aggregates: dict[str, Column],
) -> Measured:
    if not aggregates:
        return save_fn(frame), {}
    observation = Observation()
    saved_df = save_fn(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return saved_df, observation.get


def materialize_with_metrics(frame: DataFrame, **aggregates: Column) -> Measured:
    """Like :func:`materialize`, also computing global aggregates in the same pass."""
    return _save_with_metrics(materialize, frame, aggregates)


def checkpoint_with_metrics(frame: DataFrame, **aggregates: Column) -> Measured:
    """Like :func:`checkpoint`, also computing global aggregates in the same pass."""
    return _save_with_metrics(checkpoint, frame, aggregates)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the row count."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=count("*"))
    return materialized_df, metrics["rows"]


def checkpoint_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`checkpoint`, also returning the row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(frame, rows=count("*"))
    return checkpointed_df, metrics["rows"]


def _get_checkpoint_path(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )


def discard(*checkpointed_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`checkpoint`. They must not be read afterwards."""
    for checkpointed_df in checkpointed_dfs:
        SharedPath(
            checkpointed_df.sparkSession, _get_checkpoint_path(checkpointed_df)
        ).remove()


class IterationCheckpointer:
    """Saves each iteration's state and deletes the previous one once the new one is written.

    A state must not be read after a later one has been saved.
    """

    def __init__(self) -> None:
        self._latest: SharedPath | None = None

    def checkpoint(self, frame: DataFrame, **aggregates: Column) -> Measured:
        """Save an iteration's state as :func:`checkpoint_with_metrics` does."""
        checkpointed_df, metrics = checkpoint_with_metrics(frame, **aggregates)
        self._supersede(frame.sparkSession, _get_checkpoint_path(checkpointed_df))
        return checkpointed_df, metrics

    def materialize(self, frame: DataFrame, **aggregates: Column) -> Measured:
        """Save an iteration's state as :func:`materialize_with_metrics` does."""
        path = scratch_path(frame.sparkSession, "state")
        result = _save_with_metrics(
            lambda observed_df: write_table(observed_df, path), frame, aggregates
        )
        self._supersede(frame.sparkSession, path)
        return result

    def _supersede(self, spark: SparkSession, path: str) -> None:
        if self._latest is not None:
            self._latest.remove()
        self._latest = SharedPath(spark, path)
