"""Run restartable streaming queries with exactly-once semantics.

Late data is never dropped, so no job sets a watermark and state grows with the number of distinct keys. State is
stored off-heap in RocksDB unless the session configures another state store provider.
"""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kithlex.sources.store import TableStore

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint a changelog per batch instead of a snapshot, and skip the per-write lookup for the row count metric.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()

MergeFunction = Callable[[TableStore, DataFrame], object]


def _start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer = writer.option("checkpointLocation", checkpoint_path)
    conf = stream.sparkSession.conf
    # A query copies the session config on start, so the defaults can be unset right afterwards.
    with _QUERY_START_LOCK:
        unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def merge_into_store(
    stream: DataFrame, path: str, merge_fn: MergeFunction, trigger_interval: str | None
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``merge_fn`` and commit its writes exactly once.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. If it is ``None``, the query
    processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(stream.sparkSession, path)
        batch_name = f"stream-{batch_id}"
        if store.has_batch(batch_name):
            # A replayed batch must still be fully consumed, or the query's state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        merge_fn(store, batch_df)
        store.commit(batch_name)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream, writer, f"{path}/_checkpoint", trigger_interval)


def append_to_files(
    stream: DataFrame, path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table at ``path``."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start_query(stream, writer, f"{path}/_checkpoint", trigger_interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
