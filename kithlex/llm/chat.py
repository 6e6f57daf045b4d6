"""Convert chat event logs into training text with a loss mask.

A log has the columns ``conv_id``, ``seq`` (the event order), ``turn`` (the position of the message that the
event applies to), ``kind``, ``role`` and ``text``. It is partitioned by conversation, sorted by sequence, resolved
into final messages and rendered, all with a single shuffle. Very long conversations are processed and returned
in parts, so that no task or row has to hold an entire conversation.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. To prevent marker
injection, roles and texts are escaped: backslashes are doubled and a backslash is inserted between ``<`` and ``|``.
"""

import hashlib
import re
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    length,
    lit,
    make_valid_utf8,
    max_by,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from kithlex.llm.arrays import prefix_sums
from kithlex.llm.batches import Batches, parse_arrow_schema, map_batches, rows_to_batch
from kithlex.sources.scratch import materialize

# A delta appends to the text of its turn. Message, edit and regenerate events overwrite it.
MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1_024

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

_AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def partition_conversations(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Add or replace the ``part`` column, derived from ``turn``, and repartition by ``conv_id`` and ``part``.

    Downstream steps that preserve both columns need no further shuffle, up to and including rendering.
    """
    return df.withColumn("part", expr(f"turn div {turns_per_part}")).repartition(
        "conv_id", "part"
    )


def resolve_messages(events: DataFrame) -> DataFrame:
    """Return the final ``(conv_id, part, turn, role, text)`` of every message that is not deleted.

    Expects the output of :func:`partition_conversations`. The text is the latest non-delta event plus any later
    deltas, and the role is the latest non-null role. Null roles and texts become empty strings; a null ``conv_id``,
    ``turn`` or ``seq`` is a valid value that sorts first. Events are deduplicated, and those with a null or unknown
    kind are dropped. Ties on ``seq`` put deltas last, then sort by kind and text. Other columns are ignored.
    """
    message_keys = ["conv_id", "part", "turn"]
    is_delta = col("kind") == DELTA
    sort_key = struct("seq", is_delta.alias("is_delta"), "kind", "text", "role")
    later_events_window = (
        Window.partitionBy(*message_keys)
        .orderBy(sort_key.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.select(*message_keys, "seq", "kind", "role", "text")
        .filter(col("kind").isin(*KINDS))
        .distinct()
        .withColumn("stands", count_if(~is_delta).over(later_events_window) == 0)
        .groupBy(*message_keys)
        .agg(
            coalesce(
                max_by("role", when(col("role").isNotNull(), sort_key)), lit("")
            ).alias("role"),
            concat_ws(
                "", sort_array(collect_list(when(col("stands"), sort_key)))["text"]
            ).alias("text"),
            bool_or(col("stands") & (col("kind") == DELETE)).alias("deleted"),
        )
        .filter(~col("deleted"))
        .drop("deleted")
    )


def escape(text: Column) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Render the output of :func:`resolve_messages` as ``(conv_id, part, formatted, loss_spans)``.

    Concatenating the parts in order gives the full conversation. ``loss_spans`` holds the ``(start, end)`` offsets
    of each ``loss_role`` message text within ``formatted``, in code points and with exclusive ends.
    """
    escaped_text = escape(col("text"))
    # A newline terminates the role, so escape any newline inside it as \n.
    escaped_role = replace(escape(col("role")), lit("\n"), lit("\\n"))
    turn = struct(
        "turn",
        concat(
            lit(TURN_START), escaped_role, lit("\n"), escaped_text, lit(TURN_END)
        ).alias("rendered"),
        when(col("role") == loss_role, length(escaped_text)).alias("trained"),
    )

    def build_loss_span(text_length: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(
            text_length.isNotNull(),
            struct((end - text_length).alias("start"), end.alias("end")),
        )

    turn_ends = prefix_sums(
        transform("turns.rendered", lambda rendered: length(rendered))
    )
    return (
        messages.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumn("formatted", concat_ws("", "turns.rendered"))
        .withColumn(
            "loss_spans",
            array_compact(zip_with("turns.trained", turn_ends, build_loss_span)),
        )
        .drop("turns")
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Resolve and render an event log. Empty logs and conversations with no remaining messages produce no rows."""
    return render(resolve_messages(partition_conversations(events, turns_per_part)))


def _audit_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in _TURN_PATTERN.findall(part["formatted"]):
            turn_count += 1
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_formatted(parts: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Parse rendered conversations as a trainer would, and compute checksums to validate against the source.

    For each ``conv_id``, returns ``n_turns``; ``turns_sha256`` over each turn's role and text, each followed by a
    newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``.

    Single-part conversations are audited in their current partition. A digest cannot be split across tasks, so the
    parts of any other conversation are shuffled to one task, which holds one part at a time. The two cases are told
    apart using ``conv_id`` and ``part`` from ``events`` if provided, or otherwise from a second scan of ``parts``.
    """
    is_single_part = (
        (F.min("part") == F.max("part")) & (count("part") == count("*"))
    ).alias("is_whole")
    first_parts = (
        (parts if events is None else events)
        .groupBy("conv_id")
        .agg(F.min("part").alias("part"), is_single_part)
    )
    content = struct(
        "part", make_valid_utf8("formatted").alias("formatted"), "loss_spans"
    ).alias("content")
    flagged = (
        parts.join(first_parts, ["conv_id", "part"], "left")
        .select("conv_id", content, "is_whole")
        .fillna(False)
    )
    schema = parse_arrow_schema(_AUDIT_SCHEMA)

    def audit_batches(batches: Batches) -> Batches:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        conversations = groupby(rows, itemgetter("conv_id"))
        audits = (
            (conv_id, *_audit_conversation(map(itemgetter("content"), group)))
            for conv_id, group in conversations
        )
        while chunk := list(islice(audits, 4_096)):
            yield rows_to_batch(chunk, schema)

    def audit_or_pass_through(batches: Batches) -> Batches:
        for batch in batches:
            audited = pa.Table.from_batches(
                audit_batches(iter([batch.filter(batch["is_whole"])])), schema
            )
            deferred = (
                pa.table(batch).filter(~pc.field("is_whole")).drop_columns("is_whole")
            )
            yield from pa.concat_tables(
                [audited, deferred], promote_options="default"
            ).to_batches()

    first_pass = materialize(
        map_batches(
            flagged,
            audit_or_pass_through,
            f"{_AUDIT_SCHEMA}, content {dict(flagged.dtypes)['content']}",
        )
    )
    multipart_rows = (
        first_pass.filter("content IS NOT NULL")
        .select("conv_id", "content")
        .repartition("conv_id")
    )
    second_pass = map_batches(
        multipart_rows.sortWithinPartitions("conv_id", "content.part"),
        audit_batches,
        _AUDIT_SCHEMA,
    )
    return first_pass.filter("content IS NULL").drop("content").union(second_pass)
