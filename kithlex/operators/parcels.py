"""Serialization of named NumPy arrays into compressed payloads, used to exchange data between blocks of users.

A shuffled row uses eight bytes per number regardless of its magnitude. A payload uses roughly only the bytes needed.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Arrays = dict[str, np.ndarray]

PAYLOAD_SCHEMA = "block int, parcel binary"

_CODEC = "zstd"


def pack(**arrays: np.ndarray) -> bytes:
    """Compress arrays into one payload, splitting each into byte planes: all first bytes, all second bytes, etc."""
    header, frames = [], []
    for name, values in arrays.items():
        planes = (
            np.ascontiguousarray(values)
            .reshape(-1)
            .view(np.uint8)
            .reshape(-1, values.itemsize)
            .T
        )
        frames.append(pa.compress(planes.tobytes(), _CODEC, asbytes=True))
        header.append(
            [name, values.dtype.str, values.shape, values.nbytes, len(frames[-1])]
        )
    return b"".join(
        [json.dumps(header, separators=(",", ":")).encode(), b"\n", *frames]
    )


def unpack(payload: bytes, *names: str) -> Arrays:
    """Deserialize a payload created by :func:`pack`. If ``names`` are given, decode only those arrays."""
    start, arrays = payload.index(b"\n") + 1, {}
    for name, dtype, shape, raw_size, frame_size in json.loads(payload[:start]):
        if name in names or not names:
            planes = np.frombuffer(
                pa.decompress(payload[start : start + frame_size], raw_size, _CODEC),
                np.uint8,
            )
            planes = planes.reshape(np.dtype(dtype).itemsize, -1)
            arrays[name] = (
                (np.stack(planes, axis=1) if len(planes) > 1 else planes)
                .ravel()
                .view(dtype)
                .reshape(shape)
            )
        start += frame_size
    return arrays


def take_rows(arrays: Arrays, index: np.ndarray | slice) -> Arrays:
    """Select the elements at ``index`` from every array."""
    return {name: values[index] for name, values in arrays.items()}


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal values. ``keys`` must be sorted."""
    index = np.arange(len(keys))
    return index - np.maximum.accumulate(np.where(keys != np.roll(keys, 1), index, 0))


def group_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct block ids, each paired with its indices in ascending order."""
    order = np.argsort(block_ids, kind="stable")
    starts = np.flatnonzero(positions_in_runs(block_ids[order]) == 0)
    return zip(block_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], lengths.cumsum()])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine a task's batches into chunks of about ``target_bytes``, for larger payloads than Spark's batches give."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            chunk = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


def to_payload_batch(payloads: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    """Convert ``(block_id, payload)`` pairs to a record batch matching ``PAYLOAD_SCHEMA``."""
    rows = [{"block": block_id, "parcel": payload} for block_id, payload in payloads]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"block": pa.int32(), "parcel": pa.binary()})
    )


def opened(rows: pa.Table | pa.RecordBatch, *names: str) -> Iterator[Arrays]:
    """Lazily unpack each payload in the ``parcel`` column."""
    return (unpack(payload.as_py(), *names) for payload in rows["parcel"])


def concat_arrays(payloads: Iterable[Arrays]) -> Arrays:
    """Concatenate arrays by name across unpacked payloads."""
    arrays_by_name = defaultdict(list)
    for payload in payloads:
        for name, values in payload.items():
            arrays_by_name[name].append(values)
    return {name: np.concatenate(values) for name, values in arrays_by_name.items()}
