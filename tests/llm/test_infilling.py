"""Test fill-in-the-middle against a list-based reference implementation, and test its round trip. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kithlex.llm import queries
from kithlex.llm.infilling import (
    UNITS,
    Infilling,
    fill_in_middle,
    find_split_points,
    restored,
)
from kithlex.llm.wavelet import WaveletMatrix
from tests.building import write_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    get_executed_plan,
    table,
    with_conflicting_columns,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}
INFILLING_EDGE_CASES = [
    "\n",
    "\n\n",
    "a\r\nb\rc d\n",
    "<\n<S\nS>\n<P\nM><",
    "has <M> inside\nit",
    "é😀\n" * 900_000,
]


def reference_infill(doc_id, text, rule):
    units = re.findall(UNIT_PATTERNS[rule.unit], text := text or "")
    digest = hashlib.sha256(
        f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in rule.sentinels)
        or draws[2] % 100 >= rule.rate
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:start], units[end:], units[start:end])]
    prefix, suffix, middle = map("".join, zip(rule.sentinels, parts))
    form, output = (
        ("spm", suffix + prefix)
        if draws[3] % 100 < rule.spm_rate
        else ("psm", prefix + suffix)
    )
    return doc_id, len(units), form, len(parts[0]), len(parts[2]), output + middle


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1_000])
def test_wavelet_rank_and_select_match_brute_force(size):
    symbols = np.random.default_rng(size).integers(8, size=size).astype(np.uint8)
    matrix = WaveletMatrix(symbols, bits=3)
    all_positions = np.arange(size + 1)
    for targets in ([0], [5], [7], [1, 2, 6]):
        match_positions = np.flatnonzero(np.isin(symbols, targets))
        assert np.array_equal(
            matrix.rank(targets, all_positions),
            np.searchsorted(match_positions, all_positions),
        )
        assert np.array_equal(
            matrix.select(targets, np.arange(len(match_positions) + 1)),
            [*match_positions, size],
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text("ab \n\t\ré😀", max_size=12), *[st.integers(0, 2**32 - 1)] * 2
        ),
        min_size=1,
    ),
    st.sampled_from(list(UNITS)),
)
def test_split_points_align_with_unit_boundaries(rows, unit):
    texts, *draws = zip(*rows)
    for (text, *row_draws), actual in zip(
        rows,
        zip(*find_split_points(list(map(str.encode, texts)), np.array(draws), unit)),
    ):
        units = re.findall(UNIT_PATTERNS[unit], text)
        start, end = sorted(draw % (len(units) + 1) for draw in row_draws)
        prefix = "".join(units[:start])
        middle = "".join(units[start:end])
        assert actual == (
            len(units),
            len(prefix.encode()),
            len(middle.encode()),
            len(prefix),
            len(middle),
        )


@pytest.mark.parametrize(
    "rule",
    [
        Infilling(),
        Infilling("word", 70, 20, 1),
        Infilling("character", sentinels=("«p»", "«s»", "«m»")),
    ],
)
def test_output_matches_reference_and_round_trips(spark, rule):
    rng = random.Random(0)
    random_texts = (
        "".join(rng.choices(["<", "P", "S", "M", ">", "\n", " ", "ß"], k=30))
        for _ in range(100)
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *INFILLING_EDGE_CASES, *random_texts], -3),
        (None, "no\nid\n"),
        (7, "x\ny"),
        (7, "x\ny"),
    ]
    source_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows)
    ).selectExpr("*", "'' AS cuts", "0 AS form", "'' AS n")
    infilled_df = fill_in_middle(source_df, rule)
    actual = infilled_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output"
    ).collect()
    assert actual == [reference_infill(*row, rule) for row in rows]
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert infilled_df.select(restored(col("output"), col("form"), rule)).collect() == [
        (t or "",) for _, t in rows
    ]
    assert infilled_df.columns[
        : len(source_df.columns)
    ] == source_df.columns and "Exchange" not in get_executed_plan(infilled_df)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<M>"), ("##", "<S>", "<M>"), ("ab", "bc", "d"), ("", "a", "b")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        Infilling(sentinels=sentinels)


def test_infilled_documents_query_matches_sql(spark, medium_dir, tmp_path):
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [
            *enumerate([*EDGE_CASE_TEXTS, *INFILLING_EDGE_CASES[:-1]], -2),
            (None, "a\nb"),
        ],
    )
    for data_dir in (medium_dir, str(tmp_path)):
        assert_matches_sql(
            queries.infilled_documents(spark, data_dir),
            queries.INFILLED_DOCUMENTS_SQL,
            data_dir,
        )
