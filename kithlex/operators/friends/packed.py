"""Aggregation of stripes that are shuffled as binary payloads of delta-encoded ids.

Stripe rows compress well only when a task receives the same list many times. In a packed payload, the size per id
does not depend on the number of tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lit, pmod, size, when

from kithlex.operators.parcels import (
    PAYLOAD_SCHEMA,
    Arrays,
    to_payload_batch,
    group_by_block,
    iter_chunks,
    concat_arrays,
    offsets,
    opened,
    pack,
    positions_in_runs,
    take_rows,
)
from kithlex.sources.shipping import distribute_package

_CHUNK_BYTES = 32 << 20

# A task decodes stripes in batches of whole users, with about this many ids per batch.
_MAX_EXPANDED_IDS = 1 << 18

# Two-bit stripe kinds: excluded ids, uncounted candidates and shared lists. _MARKED must sort first.
_MARKED, _NAMED, _SHARED = range(3)


def _pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def encode(stripes: pa.RecordBatch) -> bytes:
        lists = stripes["friends"]
        ids = lists.flatten().to_numpy()
        lengths = lists.value_lengths().to_numpy()
        deltas = np.diff(ids, prepend=0)
        starts = offsets(lengths)[:-1]
        deltas[starts] = ids[starts]
        return pack(
            users=stripes["user_id"].to_numpy(),
            kinds=stripes["kind"].to_numpy(),
            lengths=lengths,
            gaps=deltas,
        )

    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        yield to_payload_batch(
            (block, encode(chunk.take(rows)))
            for block, rows in group_by_block(chunk["block"].to_numpy())
        )


def _count_unmarked_pairs(
    stripes: Arrays, deltas: np.ndarray, top: int | None
) -> Arrays:
    """Count the shared lists of each unmarked pair, given all stripes of a batch of users.

    ``stripes["starts"]`` holds each stripe's offset into ``deltas``.
    """
    lengths = stripes["lengths"]
    bounds = offsets(lengths)
    prefix_sums = offsets(
        deltas[
            np.arange(bounds[-1]) + (stripes["starts"] - bounds[:-1]).repeat(lengths)
        ]
    )
    encoded = pa.array(
        prefix_sums[1:] - prefix_sums[bounds[:-1]].repeat(lengths)
    ).dictionary_encode()
    ids, id_codes = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    users, user_codes = np.unique(stripes["users"], return_inverse=True)
    keys = np.sort(
        (user_codes << 34 | stripes["kinds"]).repeat(lengths)
        | id_codes[encoded.indices] << 2
    )
    pair_starts = np.flatnonzero(np.diff(keys >> 2, prepend=-1))
    counts = np.add.reduceat(keys & 3 == _SHARED, pair_starts, dtype=np.int64)
    keys = keys[pair_starts]
    pairs = {
        "user_id": users[keys >> 34],
        "candidate_id": ids[keys >> 2 & 0xFFFFFFFF],
        "mutual_count": counts,
    }
    indices = np.flatnonzero(
        (keys & 3 != _MARKED) & (pairs["user_id"] != pairs["candidate_id"])
    )
    if top is not None:
        groups = keys[indices] >> 34
        indices = indices[
            np.argsort((groups << 34) - counts[indices], kind="stable")[
                positions_in_runs(groups) < top
            ]
        ]
    return take_rows(pairs, indices)


def _count_partition(
    top: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (stripes := concat_arrays(chain.from_iterable(map(opened, batches)))):
        return
    deltas, stripes["starts"] = stripes.pop("gaps"), offsets(stripes["lengths"])[:-1]
    stripes = take_rows(stripes, np.argsort(stripes["users"]))
    user_starts = np.arange(len(stripes["users"])) - positions_in_runs(stripes["users"])
    for _, rows in group_by_block(
        offsets(stripes["lengths"])[user_starts] // _MAX_EXPANDED_IDS
    ):
        yield pa.record_batch(
            _count_unmarked_pairs(take_rows(stripes, rows), deltas, top)
        )


def count_unmarked(stripes: DataFrame, tasks: int, top: int | None = None) -> DataFrame:
    """Return ``(user_id, candidate_id, mutual_count)`` for the unmarked pairs of stripes with ``copies`` <= 1.

    ``top`` limits the pairs per user, ranked by count and then id. Stripes are hash-partitioned by user into
    ``tasks`` partitions.
    """
    distribute_package(stripes.sparkSession)
    is_marker = col("marks") != 0
    ids = when(is_marker, array_compact("friends")).otherwise(col("friends"))
    rows = stripes.select(
        col("user_id").cast("bigint"),
        ids.cast("array<bigint>").alias("friends"),
        when(is_marker, _MARKED)
        .when(col("copies") == 0, _NAMED)
        .otherwise(_SHARED)
        .cast("tinyint")
        .alias("kind"),
        pmod(F.hash("user_id"), lit(tasks)).alias("block"),
    )
    payloads = rows.filter(
        col("user_id").isNotNull() & (size("friends") > 0)
    ).mapInArrow(_pack_by_block, PAYLOAD_SCHEMA)
    schema = "user_id bigint, candidate_id bigint, mutual_count bigint"
    return payloads.repartitionById(tasks, "block").mapInArrow(
        partial(_count_partition, top), schema
    )
