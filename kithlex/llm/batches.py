"""Utilities for passing rows to NumPy code inside Spark tasks in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, greatest, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from kithlex.operators.ranking import running_totals
from kithlex.sources.scratch import materialize
from kithlex.sources.shipping import distribute_package

# Keep text chunks small enough that the arrays derived from them fit in the CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1024

Batches = Iterator[pa.RecordBatch]
Materializer = Callable[[DataFrame], DataFrame]


def iter_byte_chunks(
    values: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[list[bytes]]:
    """Yield string or binary values in order, in chunks of at most ``max_bytes``.

    A value larger than the limit gets its own chunk. Nulls are returned as empty bytes.
    """
    binary_values = values.cast(pa.large_binary()).fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(binary_values).to_numpy())
    start = 0
    while start < len(binary_values):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield binary_values[start:stop].to_pylist()
        start = stop


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield the chunks from :func:`iter_byte_chunks` decoded as text, replacing invalid UTF-8 with U+FFFD."""
    for chunk in iter_byte_chunks(texts, max_bytes):
        yield [text.decode(errors="replace") for text in chunk]


def parse_arrow_schema(ddl: str) -> pa.Schema:
    """Parse a DDL string into an Arrow schema. Requires a Spark session, so it cannot be called inside a task."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list[str]], Sequence],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which takes a list of texts and returns one ``return_type`` value per text."""
    distribute_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # The UDF is deterministic. Marking it nondeterministic prevents the optimizer from evaluating it a second time
    # for a filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Distribute this package to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of exactly ``batch_size`` rows. The last table may be smaller."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while table.num_rows >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        buffered_batches = table.to_batches()
    if any(batch.num_rows for batch in buffered_batches):
        yield pa.Table.from_batches(buffered_batches)


def broadcast_blocks(
    df: DataFrame, row_size: Column, block_size: int, prepare: Callable[[pa.Table], Any]
) -> Iterator[tuple[Broadcast, Materializer]]:
    """Split ``df`` into blocks and broadcast ``prepare(block)`` for each in turn. Always yields at least one block.

    The total ``row_size`` of a block may exceed ``block_size``, but by less than one row. Callers must pass any result
    derived from a broadcast to the materializer yielded with it. For every block except the last, this evaluates the
    result eagerly, so that no process holds two blocks at once.
    """
    sc = df.sparkSession.sparkContext
    last_block_id = (
        max((df.select(F.sum(row_size)).first()[0] or 0) - 1, 0) // block_size
    )
    if last_block_id:
        totals_df = running_totals(df, [], [xxhash64(*df.columns)], _end=row_size)
        df = materialize(
            totals_df.select(
                *df.columns, floor((col("_end") - 1) / block_size).alias("_block")
            )
        )
        df = df.withColumn("_block", greatest("_block", lit(0)))
        for block_id in range(last_block_id):
            block_broadcast = sc.broadcast(
                prepare(df.where(col("_block") == block_id).drop("_block").toArrow())
            )
            yield block_broadcast, materialize
            block_broadcast.destroy()
        df = df.where(col("_block") == last_block_id).drop("_block")
    yield sc.broadcast(prepare(df.toArrow())), lambda result_df: result_df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
