"""Vectorized message passing for large graphs, using arrays instead of one row per message.

Users are hash-partitioned into blocks, and each block stores its incoming links. In each step, a user's values are
sent once to each block that needs them, without any ids, and the links are not reshuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from kithlex.operators.friends.lists import EDGE
from kithlex.operators.graph.network import MESSAGES_PER_ROW, ROW_BYTES, routing
from kithlex.operators.skew import HotKeys, tasks_for
from kithlex.settings import HOT_KEY_ROWS
from kithlex.sources.scratch import releasing_shuffles
from kithlex.sources.shipping import distribute_package

Arrays = dict[str, np.ndarray]

# Computes new columns for a block's users from their current state and incoming messages. There is one message per
# link: the ``receiver`` index, the ``is_own`` self-loop flag, the link's other columns and the sender's columns.
Combine = Callable[[Arrays, Arrays], Arrays]

# Takes a DataFrame with one row per user, the names of the columns to send, a Combine and its output schema.
Gather = Callable[[DataFrame, Sequence[str], Combine, str], DataFrame]


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]), values)


def _array_fields_ddl(df: DataFrame) -> str:
    return "".join(f", {name} array<{dtype}>" for name, dtype in df.dtypes)


def _pack(links: pa.Table) -> pa.Table:
    """Pack a block's links into one row per ``origin`` block, with the sender ``ids`` and the links as indices."""
    origins = links["origin"].to_numpy()
    senders = links["user_id"].to_numpy()
    order = np.argsort(origins, kind="stable")
    unique_origins, sizes = np.unique(origins, return_counts=True)
    senders_by_origin = np.split(senders[order], sizes.cumsum()[:-1])
    ids, positions = zip(
        *(np.unique(group, return_inverse=True) for group in senders_by_origin)
    )
    _, receivers = np.unique(links["friend_id"].to_numpy(), return_inverse=True)
    columns = {
        "sender": np.concatenate(positions).astype(np.int32),
        "receiver": receivers[order].astype(np.int32),
    }
    for name in links.drop_columns([*EDGE, "block", "origin"]).column_names:
        columns[name] = links[name].to_numpy()[order]
    keys = {
        "block": np.full_like(unique_origins, links["block"][0].as_py()),
        "origin": unique_origins,
        "ids": list(ids),
    }
    return pa.table(
        keys | {name: _to_list_array(values, sizes) for name, values in columns.items()}
    )


def _send_messages(
    sent: Sequence[str], users: pa.Table, requests: pa.Table
) -> pa.Table:
    """Build one message batch per target block. Columns not in ``sent`` go only to the users' own block."""
    users = users.sort_by("user_id")
    requested_ids = _flatten(requests["ids"])
    ids = users["user_id"].to_numpy()
    lengths = _lengths(requests["ids"])
    positions = np.searchsorted(ids, requested_ids)
    if (positions == len(ids)).any() or (ids[positions] != requested_ids).any():
        raise ValueError("every user with a link needs a row")
    is_local = pc.equal(requests["block"], requests["target"]).to_numpy()
    batches = {"block": requests["target"], "origin": requests["block"]}
    for name in users.drop_columns(["user_id", "block"]).column_names:
        values = users[name].to_numpy()[positions]
        should_send = is_local | (name in sent)
        batches[name] = _to_list_array(
            values[should_send.repeat(lengths)], lengths * should_send
        )
    return pa.table(batches)


def _receive_messages(
    sent: Sequence[str], combine: Combine, parcels: pa.Table, links: pa.Table
) -> pa.Table:
    parcels, links = parcels.sort_by("origin").drop_columns(
        ["block", "origin"]
    ), links.sort_by("origin")
    is_local = pc.equal(links["block"], links["origin"]).to_numpy()
    lengths = _lengths(links["ids"])
    local_index = is_local.argmax()
    sizes = _lengths(links["sender"])
    state = {
        name: _flatten(parcels[name].slice(local_index, 1))
        for name in parcels.column_names
    }
    messages = {
        name: _flatten(links[name])
        for name in links.drop_columns(["block", "origin", "ids"]).column_names
    }
    messages["is_own"] = is_local.repeat(sizes) & (
        messages["sender"] == messages["receiver"]
    )
    senders = messages.pop("sender") + (lengths.cumsum() - lengths).repeat(sizes)
    messages |= {name: _flatten(parcels[name])[senders] for name in sent}
    return pa.table(
        {
            "user_id": _flatten(links["ids"].slice(local_index, 1)),
            **combine(state, messages),
        }
    )


@contextmanager
def gathering(links: DataFrame, link_count: int) -> Iterator[Gather]:
    """Yield a :data:`Gather` over ``(user_id, friend_id, ...)`` links, which must include a self-loop for every user.

    Nulls are not supported. The links are cached, and results must be materialized before the context exits.
    """
    distribute_package(links.sparkSession)
    block_count = tasks_for(links, link_count / MESSAGES_PER_ROW)
    origin, target = (pmod(F.hash(endpoint), lit(block_count)) for endpoint in EDGE)

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(block_count, "block")

    packed_schema = "block int, origin int, ids array<bigint>, sender array<int>, receiver array<int>"
    by_block = partition_by_block(
        links.withColumns({"block": target, "origin": origin})
    ).groupBy("block")
    inbound = partition_by_block(
        by_block.applyInArrow(
            _pack, packed_schema + _array_fields_ddl(links.drop(*EDGE))
        )
    )
    inbound = inbound.sortWithinPartitions("block").persist()
    outbound = partition_by_block(
        inbound.select("origin", "block", "ids").toDF("block", "target", "ids")
    )
    outbound = outbound.sortWithinPartitions("block").persist()

    def apply_cogrouped(
        df: DataFrame, cached_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = (
            partition_by_block(df)
            .groupBy("block")
            .cogroup(cached_df.toDF(*cached_df.columns).groupBy("block"))
        )
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)

    def gather(
        values: DataFrame, sent: Sequence[str], combine: Combine, schema: str
    ) -> DataFrame:
        batch_schema = "block int, origin int" + _array_fields_ddl(
            values.drop("user_id")
        )
        batches = apply_cogrouped(
            values.withColumn("block", origin),
            outbound,
            partial(_send_messages, sent),
            batch_schema,
        )
        return apply_cogrouped(
            batches,
            inbound,
            partial(_receive_messages, sent, combine),
            f"user_id bigint, {schema}",
        )

    try:
        with releasing_shuffles(links.sparkSession):
            yield gather
    finally:
        outbound.unpersist()
        inbound.unpersist()


@contextmanager
def stepping(
    links: DataFrame,
    link_count: int,
    user_count: int,
    hubs: HotKeys | None,
    by_rows: Callable,
    in_blocks: Callable,
) -> Iterator[Callable[..., DataFrame]]:
    """Yield the row-based or block-based step function, with its ``Send`` or :data:`Gather` argument bound.

    Blocks are not worth the overhead if the graph fits in one task, and would put all of a hub's links in one task.
    """
    if hubs or link_count <= HOT_KEY_ROWS.of(links):
        with routing(links, hubs, user_count * ROW_BYTES, link_count) as send:
            yield partial(by_rows, send)
    else:
        with gathering(links, link_count) as gather:
            yield partial(in_blocks, gather)


def sum_messages_by(
    messages: Arrays, keys: Sequence[str], *amounts: str
) -> list[np.ndarray]:
    """Group messages by receiver and ``keys``, returning the key arrays followed by the sums of ``amounts``."""
    keys = ["receiver", *keys]
    groups = pa.table({name: messages[name] for name in (*keys, *amounts)}).group_by(
        keys, use_threads=False
    )
    sums = groups.aggregate([(name, "sum") for name in amounts])
    return [
        sums[name].to_numpy()
        for name in (*keys, *(f"{amount}_sum" for amount in amounts))
    ]
