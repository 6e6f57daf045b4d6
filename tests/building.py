"""Test data builders. All text, ids and events are synthetic, including the malformed ones."""

import random
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kithlex import settings
from kithlex.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
MAX_ID = 2**63 - 1
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LONG_NAME = "\N{HIRAGANA LETTER A}" * 67

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is a table name or a DDL string."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def text(spark: SparkSession, lines: Sequence[str | None]) -> DataFrame:
    return frame(spark, "line string", [(line,) for line in lines])


def write_rows(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a job's part files in filename order."""
    contents = (
        part.read_bytes().decode("utf-8-sig")
        for part in sorted(output_dir.glob("part-*"))
    )
    return [line for content in contents for line in content.split("\n")[:-1]]


@contextmanager
def configured(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def low_thresholds(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower thresholds so small inputs exercise the code paths for hot keys, long lists, long files and large tables."""
    thresholds = {
        settings.HOT_KEY_ROWS: 6,
        settings.LONG_LIST_SIZE: 8,
        settings.PROFILE_COST: 1,
        settings.BUCKET_ROWS: 100,
        settings.BLOCK_ROWS: 3,
    }
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": -1}
    return configured(
        spark,
        no_broadcast | {setting.key: value for setting, value in thresholds.items()},
    )


def make_edge_case_lists(seed: int, users: int = 60) -> list[tuple]:
    """Generate friend lists: short lists sharing a hot key, overlapping hubs, and edge-case rows."""
    rng = random.Random(seed)
    ids = [*range(-3, users - 5), 2**40, MAX_ID]
    lists = [
        (user, rng.sample(ids, rng.randint(0, 5)) + [7] * (user % 3 == 0))
        for user in ids
    ]
    lists += [
        (rng.choice(ids), rng.sample(ids, rng.randint(10, users * 2 // 3)))
        for _ in range(7)
    ]
    lists += [
        lists[-1],
        lists[-1],
        lists[4],
        (5, [5, 6, None, 6]),
        (6, None),
        (6, []),
        (900, None),
        (901, [None]),
    ]
    lists += [
        (902, [902]),
        (903, [904]),
        (905, [906, 907]),
        (906, [907]),
        (907, [906]),
        (924, [1, 2, 924]),
    ]
    lists += [
        (910, [1, 2, 3, 4, 5]),
        (911, [5, 4, 3]),
        (911, [2, 1]),
        (912, [1, 2, 3, 4, 6]),
        (913, [1, 2, 3, 4, 5]),
    ]
    return lists


def make_edge_case_line(rng: random.Random) -> str | None:
    words = (
        ["a"] * 8
        + ["b"] * 4
        + ["A", "a,", "(c)", '"q"', "null", "10", "2", "Z", "--", BOM + "m", "v\vt"]
    )
    words += [
        "caf\xe9",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "n\xa0b",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
    ]
    words += ["\N{GRINNING FACE}", "l\N{LINE SEPARATOR}s", "new york"]
    if rng.random() < 0.25:
        return rng.choice([None, "", "  ", "\t", " a", "b  "])
    sampled = rng.choices(words, k=rng.choice([1, 1, 2, 4, 9]))
    return (
        "".join(
            word + rng.choice(["  ", "\t", "\f"] + [" "] * 6) for word in sampled[:-1]
        )
        + sampled[-1]
    )


def make_edge_case_messages(seed: int) -> list[tuple]:
    """Generate messages near hour boundaries and the lateness threshold, including duplicates."""
    rng = random.Random(seed)
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=2),
        -timedelta(1),
    ]
    messages = []
    for message_id in range(120):
        sent_at = START_TIME + timedelta(
            minutes=30 * rng.randrange(30), microseconds=-rng.randrange(2)
        )
        line = (
            make_edge_case_line(rng)
            if message_id % 9
            else f"novel{message_id % 4} a novel0"
        )
        messages.append(
            (
                message_id,
                None,
                line,
                sent_at if message_id % 13 else None,
                sent_at + rng.choice(delays),
            )
        )
    messages += rng.choices(messages, k=40)
    rng.shuffle(messages)
    return messages


def make_edge_case_events(seed: int) -> list[tuple]:
    """Generate events with a hot user pair, tied timestamps, exact 30-minute and 24-hour gaps, and invalid rows."""
    rng = random.Random(seed)
    event_types = ["add"] * 8 + ["remove"] * 4 + ["ADD", None]
    users = [-1, 0, 1, 2, 3, 7, 903, 904, 950]
    events = []
    for event_id in rng.sample(range(1000), 200):
        user, friend = (
            (1, 2)
            if rng.random() < 0.35
            else (rng.choice(users), rng.choice([*users, None]))
        )
        event_time = START_TIME + timedelta(
            days=rng.randrange(3),
            minutes=30 * rng.randrange(8),
            microseconds=rng.randrange(2),
        )
        events.append(
            (
                event_id,
                user,
                friend,
                rng.choice(event_types),
                event_time,
                START_TIME + timedelta(days=rng.randrange(5)),
            )
        )
    events += [
        (1000 + friend, 905, friend, "remove", START_TIME, START_TIME)
        for friend in (906, 907)
    ]
    for user, offset in ((960, timedelta(0)), (962, timedelta(microseconds=1))):
        adds = [
            (user, user + 1, timedelta(0)),
            (user, 0, timedelta(minutes=30) + offset),
        ]
        for i, (initiator, friend, delay) in enumerate(
            [*adds, (user + 1, user, timedelta(hours=24) + offset)]
        ):
            events.append(
                (
                    10 * user + i,
                    initiator,
                    friend,
                    "add",
                    START_TIME + delay,
                    START_TIME,
                )
            )
    events += rng.choices(events, k=40)
    rng.shuffle(events)
    return events


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(0)
    files = [
        ("big", "one", 70),
        ("big", "two", 9),
        ("a/b =%+\xe9", "one", 12),
        ("", "one", 5),
        ("007", "x", 3),
    ]
    lines = [
        (corpus, name, 2 * n + n % 2, make_edge_case_line(rng))
        for corpus, name, size in files
        for n in range(1, size)
    ]
    lines += [
        ("blank", "one", 1, " "),
        ("null", "one", 1, None),
        ("_marked", "one", 1, BOM + "only"),
    ]
    lines += [(LONG_NAME, "one", 1, "aab aab aab ab ab aaab ba abb abb abb abb aac")]
    adjacency = [
        f"{user}\t{','.join(map(str, ids))}"
        for user, ids in make_edge_case_lists(1)
        if ids is not None
    ]
    adjacency += [
        None,
        "",
        "\t",
        "user\tfriends",
        "+5\t007,-2,,\t",
        "5\t1,2\tx",
        "5\t1, 2",
        f"5\t{2**63}",
        "5",
        "5\t,",
    ]
    counts = [
        "a\t1",
        "a\t1",
        "a\t01",
        "(a,2)",
        "(,3)",
        "\t4",
        "(a,b,5)",
        "((x),6)",
        "t\tb\t7",
        "(t\tb,8)",
        "(a,\t9",
    ]
    counts += [
        "a\t2147483647",
        "a\t2147483648",
        "a\t-1",
        "a\t0",
        "a\t 1",
        "(a,1",
        "word\tcount",
    ]
    counts += ["", None, BOM + "\t1"]
    outcomes = ["accepted", "dismissed", "dismissed", "ignored", None]
    tables = {
        "text_lines": lines + lines[3:20],
        "text_feed": make_edge_case_messages(0),
        "documents": [
            (
                n,
                "".join(
                    (make_edge_case_line(rng) or "")
                    + rng.choice(["\n", "\r", "\r\n", ""])
                    for _ in range(n)
                ),
                source,
            )
            for n, source in enumerate(["x", "y", None] * 4)
        ]
        + [(99, None, "x")],
        "count_lines": [
            (run, line)
            for run in ("r1", "r 2", "", LONG_NAME)
            for line in counts
            if rng.random() < 0.9
        ],
        "word_lists": [
            ("stop", word) for word in ("A", "b", "b", None, "--", "CAF\xc9.")
        ]
        + [("watch", word) for word in ("a", "a", "Z", None, "absent")],
        "adjacency_text": [
            (f"part-{n % 2}", n + 1, line) for n, line in enumerate(adjacency)
        ],
        "friend_lists": make_edge_case_lists(0),
        "friend_events": make_edge_case_events(0),
        "suggestion_log": [
            (
                n,
                rng.choice([7, 999, *range(20)]),
                rng.choice([7] * 9 + [*range(20)]),
                START_TIME,
                rng.choice(outcomes),
            )
            for n in range(200)
        ]
        + [
            (
                n,
                1,
                2,
                START_TIME + timedelta(hours=24 + n % 5 / 2, microseconds=n % 2),
                None,
            )
            for n in range(200, 230)
        ],
        "watched_users": [
            (user,) for user in (7, 7, None, -1, 900, 904, 906, 999, MAX_ID)
        ],
    }
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
