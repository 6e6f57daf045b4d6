"""Tests for tokenizers and record parsers, using handwritten cases and exhaustively generated short strings."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col, struct

from kithlex.functions.records import parse_count
from kithlex.functions.tokens import (
    normalize_word,
    space_tokens,
    split_lines,
    whitespace_words,
)
from kithlex.operators.friends.lists import parse_adjacency
from tests.building import MAX_ID, text

SHORT_STRINGS = [
    "".join(chars)
    for size in range(5)
    for chars in product("a \t\n\r\f\v\xa0", repeat=size)
]


def apply_to_lines(spark, function, lines):
    return dict(text(spark, lines).select("line", function(col("line"))).collect())


def between_spaces(line):
    tokens = line.split(" ")
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


@pytest.mark.parametrize(
    ("function", "in_python"),
    [
        (
            whitespace_words,
            lambda line: [word for word in re.split("[ \t\n\r\f]", line) if word],
        ),
        (space_tokens, between_spaces),
        (
            split_lines,
            lambda content: [line.decode() for line in content.encode().splitlines()],
        ),
    ],
)
def test_splitting_matches_python_on_all_short_strings(spark, function, in_python):
    expected = {line: in_python(line) for line in SHORT_STRINGS} | {None: None}
    assert apply_to_lines(spark, function, list(expected)) == expected


def test_tokenizer_whitespace_edge_cases(spark):
    cases = {
        "a  b": (["a", "b"], ["a", "", "b"]),
        " a": (["a"], ["", "a"]),
        "a  ": (["a"], ["a"]),
        "": ([], [""]),
        "   ": ([], []),
        "a\tb": (["a", "b"], ["a\tb"]),
        "a\vb": (["a\vb"], ["a\vb"]),
    }
    assert (
        apply_to_lines(
            spark,
            lambda line: struct(whitespace_words(line), space_tokens(line)),
            list(cases),
        )
        == cases
    )


def test_normalize_word(spark):
    cases = {
        '"Hello,"': "hello",
        "it's": "it's",
        "CAFE\N{COMBINING ACUTE ACCENT}!": "caf\xe9",
        "ΟΔΟΣ": "οδος",
        "(42)": "42",
        "\N{DESERET CAPITAL LETTER LONG I}\N{GRINNING FACE}": "\N{DESERET SMALL LETTER LONG I}",
        "--": "",
        None: None,
    }
    assert apply_to_lines(spark, normalize_word, list(cases)) == cases


def test_parse_adjacency_lines(spark):
    long_list = list(range(50_000))
    accepted = {
        "5\t1,2": [1, 2],
        "5\t1,2,,\t\t": [1, 2],
        "+5\t007,-2,7": [7, -2, 7],
        f"{'0' * 30}5\t{MAX_ID},{-MAX_ID - 1}": [MAX_ID, -MAX_ID - 1],
        "5\t" + ",".join(map(str, long_list)): long_list,
    }
    skipped = ["5", "5\t", "5\t,,", "5\t1,2\tx", "5\tjunk\tx", "5\t\t1,2", "5\t1\t,"]
    # Intentionally malformed input.
    malformed = [
        None,
        "",
        "\t",
        "\t1",
        "user\tfriends",
        "abc",
        "5 1,2",
        " 5\t1",
        "5\t1, 2",
        "5\t1,,2",
        "5\t,1",
        "5\t+",
    ]
    malformed += [
        "5\t1-2",
        "5\t1.0",
        "5\t1e3",
        f"5\t{2**63}",
        f"{2**63}",
        "5\t\N{ARABIC-INDIC DIGIT ONE}",
        "x\t1\t2",
    ]
    expected = (
        {line: ("accepted", 5, friends) for line, friends in accepted.items()}
        | dict.fromkeys(skipped, ("skipped", 5, []))
        | dict.fromkeys(malformed, ("malformed", None, None))
    )
    parsed_df = parse_adjacency(text(spark, list(expected))).drop("reason")
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_parse_count_splits_at_last_separator(spark):
    valid = {
        "a\tb\t3": ("a\tb", 3),
        "(a,b,4)": ("a,b", 4),
        "(,5)": ("", 5),
        "(a,1)\t5000000000": ("(a,1)", 5 * 10**9),
    }
    invalid = ["a", "a\t", "a\t-1", "a\t+1", "a\t1 ", "(a,1", " (a,1)", None]
    parsed = apply_to_lines(
        spark, lambda line: struct(*parse_count(line)), [*valid, *invalid]
    )
    assert {
        line: fields for line, fields in parsed.items() if fields.word_count is not None
    } == valid
