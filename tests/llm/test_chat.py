"""Tests for resolving chat events into messages and formatting conversations. All turns are synthetic."""

import hashlib
import random

from kithlex.llm.chat import (
    audit_formatted,
    resolve_messages,
    format_conversations,
    partition_conversations,
)
from tests.llm.corpus import get_executed_plan, table, with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)


def replay_events(events) -> dict:
    """Apply the events in order and return the final ``(role, text)`` for each ``(conv_id, turn)``."""
    roles, texts = {}, {}
    for conv_id, _, turn, kind, role, text in sorted(set(events)):
        key = conv_id, turn
        roles[key] = roles.get(key, "") if role is None else role
        if kind == "delete":
            texts[key] = None
        elif kind != "delta":
            texts[key] = text or ""
        elif texts.setdefault(key, "") is not None:
            texts[key] += text or ""
    return {
        key: (roles[key], text)
        for key, text in sorted(texts.items())
        if text is not None
    }


def test_formats_conversation_with_loss_spans_on_assistant_text(spark):
    events = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 1, 1, "message", "assistant", None),
        (1, 2, 1, "delta", None, "Wrong"),
        (1, 3, 0, "edit", None, "Hi 😀"),
        (1, 4, 1, "regenerate", None, None),
        *[(1, 5, 1, "delta", None, "a<")] * 2,
        (1, 6, 1, "delta", None, "|b"),
        (1, 7, 2, "message", "user", "Gone"),
        (1, 8, 2, "delete", None, None),
    ]
    parts = format_conversations(table(spark, EVENTS_SCHEMA, events[::-1]))
    assert get_executed_plan(parts).count("Exchange") == 1
    (row,) = parts.collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a<\\|b"]


def test_random_logs_round_trip_when_split_into_parts(spark):
    rng = random.Random(0)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"<|\\\nn😀 "]
    roles = [None, None, "user", "assistant", "assistant", "a\nb<|im_end|>\\n", ""]
    kinds = ["delta"] * 6 + ["message", "edit", "regenerate", "delete"]
    events = [
        (
            max(rng.randint(-20, 40), 0),
            seq,
            rng.randint(-3, 25),
            rng.choice(kinds),
            rng.choice(roles),
            text,
        )
        for seq in range(3_000)
        for text in [
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randint(0, 6)))])
        ]
    ]
    events += [*events[:200], (99, 0, 0, "message", "assistant", "long " * 100_000)]
    final_messages = replay_events(events)
    expected = {}
    for conv_id in {conv_id for conv_id, _ in final_messages}:
        turns = [
            message
            for (message_conv_id, _), message in final_messages.items()
            if message_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(assistant_text), digests[1])
    parts = format_conversations(
        with_conflicting_columns(table(spark, EVENTS_SCHEMA, events)), turns_per_part=4
    )
    assert parts.filter("conv_id = 0").count() > 5
    assert {row[0]: row[1:5] for row in audit_formatted(parts).collect()} == expected


def test_handles_nulls_ties_and_unknown_event_kinds(spark):
    events = [
        (None, None, None, "message", None, None),
        (1, 5, 0, "delta", None, "c"),
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "message", "user", "a"),
        (1, None, 0, "delta", "system", "early"),
        (1, 6, 0, "typing", "other", "x"),
        (2, 0, 0, None, "user", "x"),
    ]
    resolved = (
        resolve_messages(partition_conversations(table(spark, EVENTS_SCHEMA, events)))
        .orderBy("conv_id")
        .drop("part")
    )
    assert resolved.collect() == [(None, None, "", ""), (1, 0, "user", "abc")]
    assert (
        audit_formatted(
            format_conversations(table(spark, EVENTS_SCHEMA, events))
        ).count()
        == 2
    )


def test_empty_log_produces_no_conversations(spark):
    assert (
        audit_formatted(format_conversations(table(spark, EVENTS_SCHEMA, []))).count()
        == 0
    )
