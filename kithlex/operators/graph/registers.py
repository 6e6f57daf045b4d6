"""Propagate HyperLogLog sketches over a large graph, using one register matrix per block of users.

In each hop, a user's sketch is sent once to every block that contains one of their friends. Payloads store similar
sketches next to each other, so overlapping neighbourhoods compress well. Each payload also carries the edges between
its source and target blocks, which the next hop follows in reverse.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    hll_sketch_agg,
    lit,
    pmod,
    row_number,
    substring,
)

from kithlex.operators.graph.network import MESSAGES_PER_ROW, Network
from kithlex.operators.parcels import (
    PAYLOAD_SCHEMA,
    Arrays,
    to_payload_batch,
    group_by_block,
    concat_arrays,
    opened,
    pack,
    positions_in_runs,
    take_rows,
)
from kithlex.operators.skew import salted_join, tasks_for
from kithlex.settings import HOT_KEY_ROWS, TASK_ROWS
from kithlex.sources.scratch import (
    IterationCheckpointer,
    materialize_with_metrics,
    releasing_shuffles,
)
from kithlex.sources.shipping import distribute_package

# Registers that count as one row against the per-task row limit when sizing blocks.
_REGISTERS_PER_ROW = 256

# Sizes in registers: a block's sketches are serialized and sent in chunks, and merged in slices that fit the CPU cache.
_CHUNK_REGISTERS = 1 << 25
_PIECE_REGISTERS = 1 << 19

_STATE = f"{PAYLOAD_SCHEMA}, others bigint"


def should_use_blocks(network: Network) -> bool:
    """Return whether the graph is symmetric, too large for one task, and each user's edges fit in one block."""
    if not network.is_symmetric or network.edge_count <= HOT_KEY_ROWS.of(network.edges):
        return False
    max_degree = MESSAGES_PER_ROW * TASK_ROWS.of(network.edges)
    return (
        not network.hubs
        or network.users.filter(col("friend_count") > max_degree).isEmpty()
    )


def estimate_cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate each row's distinct count with Ertl's estimator (2017), which needs no small-range correction."""
    width = registers.shape[1]
    zeros = width - np.count_nonzero(registers, axis=1)
    zero_ratio = zeros / width
    zero_term = zero_ratio + sum(
        zero_ratio ** (2**k) * 2 ** (k - 1) for k in range(1, width.bit_length() + 6)
    )
    nonzero_term = np.exp2(-np.arange(256.0))[registers].sum(axis=1) - zeros
    return np.rint(
        width**2
        / math.log(4)
        / (1 + 1.079 / width)
        / (width * zero_term + nonzero_term)
    ).astype(np.int64)


def _iter_row_slices(row_count: int, width: int) -> Iterator[slice]:
    step = max(_PIECE_REGISTERS // width, 1)
    return (slice(start, start + step) for start in range(0, row_count, step))


def _serialize_block(
    block: int, registers: np.ndarray, edges: Arrays
) -> Iterator[pa.RecordBatch]:
    """Serialize a block in chunks. ``edges`` run from position ``own`` to position ``theirs`` in block ``target``."""
    width = registers.shape[1]
    chunk_size = max(_CHUNK_REGISTERS // width, 1)
    for chunk_id, rows in group_by_block(edges["own"] // chunk_size):
        start = chunk_id * chunk_size
        chunk_edges = take_rows(edges, rows)
        sketches = registers[start : chunk_edges["own"].max() + 1]
        pair_count = sum(
            estimate_cardinality(sketches[s]).sum()
            for s in _iter_row_slices(len(sketches), width)
        ) - len(sketches)
        order = np.argsort(sketches.sum(axis=1, dtype=np.int32), kind="stable").astype(
            np.int32
        )
        chunk_edges["own"] = np.argsort(order).astype(np.int32)[
            chunk_edges["own"] - start
        ]
        payload = pack(
            registers=sketches[order], positions=order + start, **chunk_edges
        )
        yield to_payload_batch([(block, payload)]).append_column(
            "others", pa.array([pair_count], pa.int64())
        )


def _init_neighbour_sketches(
    shape: tuple[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a sketch of each user and their friends from a block's incoming edges."""
    edges = concat_arrays(
        {name: batch[name].to_numpy() for name in batch.column_names}
        for batch in filter(len, batches)
    )
    if edges:
        registers = np.zeros(shape, np.uint8)
        coupons = edges.pop("coupon").astype(np.uint32).byteswap()
        edges["own"] = np.unique(edges.pop("friend_id"), return_inverse=True)[1].astype(
            np.int32
        )
        np.maximum.at(
            registers,
            (edges["own"], coupons % shape[1]),
            (coupons >> 26).astype(np.uint8),
        )
        yield from _serialize_block(edges.pop("block")[0], registers, edges)


def _send_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, chunk in zip(batch["block"].to_numpy(), opened(batch)):
            for target, rows in group_by_block(chunk["target"]):
                rows = rows[np.argsort(chunk["own"][rows])]
                senders, counts = np.unique(chunk["own"][rows], return_counts=True)
                outgoing = {
                    name: chunk[name][senders] for name in ("registers", "positions")
                }
                yield to_payload_batch(
                    [
                        (
                            target,
                            pack(
                                origin=source[None],
                                counts=counts,
                                to=chunk["theirs"][rows],
                                **outgoing,
                            ),
                        )
                    ]
                )


def _merge(registers: np.ndarray, receivers: np.ndarray, sketches: np.ndarray) -> None:
    """Tree-reduce the sketches of each receiver, then merge them into ``registers``. ``receivers`` must be sorted."""
    offsets = positions_in_runs(receivers)
    for step in (1 << level for level in range(int(offsets.max()).bit_length())):
        right = np.flatnonzero(offsets % (2 * step) == step)
        sketches[right - step] = np.maximum(sketches[right - step], sketches[right])
    receivers = receivers[offsets == 0]
    registers[receivers] = np.maximum(registers[receivers], sketches[offsets == 0])


def _merge_sketches(
    shape: tuple[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a block's payloads incrementally, so only one is deserialized at a time."""
    registers, edges = np.zeros(shape, np.uint8), []
    for block, payload in chain.from_iterable(
        zip(batch["block"].to_pylist(), opened(batch)) for batch in batches
    ):
        order = np.argsort(payload["to"])
        receivers = payload["to"][order]
        senders = np.arange(len(payload["counts"])).repeat(payload["counts"])[order]
        for row_slice in _iter_row_slices(len(order), shape[1]):
            _merge(
                registers,
                receivers[row_slice],
                payload["registers"][senders[row_slice]],
            )
        targets = payload["origin"].repeat(len(order))
        edges.append(
            {
                "own": receivers,
                "theirs": payload["positions"][senders],
                "target": targets,
            }
        )
    if edges:
        yield from _serialize_block(block, registers, concat_arrays(edges))


def _assign_block_positions(users: DataFrame, block_count: int, bits: int) -> DataFrame:
    """Return each user's block (``target``), position within that block (``theirs``) and HLL ``coupon``.

    A single-id sketch ends with its coupon: a little-endian integer with the value above a 26-bit register address.
    """
    by_block = users.select(
        "user_id", pmod(F.hash("user_id"), lit(block_count)).alias("target")
    )
    grouped = by_block.repartitionById(block_count, "target").groupBy(
        "target", "user_id"
    )
    coupon = conv(F.hex(substring(hll_sketch_agg("user_id", bits), 9, 4)), 16, 10).cast(
        "bigint"
    )
    position = row_number().over(Window.partitionBy("target").orderBy("user_id")) - 1
    return grouped.agg(coupon.alias("coupon")).withColumn("theirs", position)


def pairs_within(network: Network, max_hops: int, bits: int) -> list[int]:
    """Estimate the number of ordered user pairs within 2, ..., ``max_hops`` hops. Requires a symmetric graph."""
    distribute_package(network.edges.sparkSession)
    edge_rows = (network.edge_count + network.user_count) / MESSAGES_PER_ROW
    block_count = tasks_for(
        network.edges, max(edge_rows, (network.user_count << bits) / _REGISTERS_PER_ROW)
    )
    checkpointer = IterationCheckpointer()
    pair_counts = []
    with releasing_shuffles(network.edges.sparkSession):
        positions, metrics = materialize_with_metrics(
            _assign_block_positions(network.users, block_count, bits),
            last=F.max("theirs"),
        )
        shape = metrics["last"] + 1, 1 << bits
        edges = salted_join(
            network.edges.union(network.loops()), positions, "user_id", network.hubs
        ).drop("user_id")
        edges = edges.withColumn("block", pmod(F.hash("friend_id"), lit(block_count)))
        state = edges.repartitionById(block_count, "block").mapInArrow(
            partial(_init_neighbour_sketches, shape), _STATE
        )
        for _ in range(1, max_hops):
            payloads = state.mapInArrow(_send_sketches, PAYLOAD_SCHEMA).repartitionById(
                block_count, "block"
            )
            merged = payloads.mapInArrow(partial(_merge_sketches, shape), _STATE)
            state, metrics = checkpointer.checkpoint(merged, pairs=F.sum("others"))
            pair_counts.append(metrics["pairs"])
    return pair_counts
