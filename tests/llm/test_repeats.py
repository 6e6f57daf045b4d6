"""Compare suffix-tree deduplication with a brute-force lookup of all windows. All texts are synthetic."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from kithlex.llm import queries, repeats, suffix_trees
from kithlex.llm.repeats import remove_repeats
from kithlex.llm.suffix_trees import RepeatRule, SpacedWords, SuffixTree
from tests.building import configured, write_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, window_words):
    """Yield each row's ID, retained words and maximal removed spans as ``(start, end, source_id)``."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for offset in range(len(words) - window_words + 1):
            min_id_by_window.setdefault(
                tuple(words[offset : offset + window_words]), doc_id
            )
    for doc_id, words in tokenized:
        spans = []
        for offset in range(len(words) - window_words + 1 if doc_id is not None else 0):
            if (
                source_id := min_id_by_window[
                    tuple(words[offset : offset + window_words])
                ]
            ) < doc_id:
                start, _, min_source_id = (
                    spans.pop()
                    if spans and spans[-1][1] >= offset
                    else (offset, None, source_id)
                )
                spans.append(
                    (start, offset + window_words, min(min_source_id, source_id))
                )
        removed_positions = {
            position for start, end, _ in spans for position in range(start, end)
        }
        yield doc_id, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ], spans


def check(spark, rows, config):
    result = remove_repeats(table(spark, DOCUMENTS_SCHEMA, rows), config).collect()
    actual = [
        (row.doc_id, (row.text or "").encode().split(), list(map(tuple, row.removed)))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(rows, config.window_words), key=repr
    )
    assert any(row.removed for row in result)


def test_nodes_group_rows_by_common_prefix():
    rng = random.Random(0)
    rows = [rng.choices([1, 2, 256, 257], k=rng.randrange(6)) for _ in range(120)]
    tree = SuffixTree(np.array([row + [0] * (5 - len(row)) for row in rows], np.int32))
    lcp_lengths = np.array(
        [[len(os.path.commonprefix([a, b])) for b in rows] for a in rows]
    ) + 9 * np.eye(len(rows))
    for depth in range(6):
        assert np.array_equal(
            tree.nodes(depth)[:, None] == tree.nodes(depth), lcp_lengths >= depth
        )


@pytest.mark.parametrize("section", [5, 1 << 18])
def test_every_window_has_one_content_defined_anchor(monkeypatch, section):
    monkeypatch.setattr(suffix_trees, "SECTION_WINDOWS", section)
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "a-rather-long-word"], k=n)).encode()
        for n in (0, 6, 7, 900, 3, 400)
    ]
    words = SpacedWords(texts)
    offsets = {}
    covered = []
    for _, position, first, end, *_ in zip(*words.anchors(RepeatRule(7, 3))):
        for start in range(first, end - 6):
            assert (
                0
                <= offsets.setdefault(words.phrase(start, start + 7), position - start)
                == position - start
                <= 4
            )
            covered.append(start)
    assert sorted(covered) == [
        i
        for first, end in zip(words.bounds, words.bounds[1:])
        for i in range(first, end - 6)
    ]


@pytest.mark.parametrize(
    "rule",
    [
        RepeatRule(9, 3),
        RepeatRule(9, 3, group_bytes=60),
        RepeatRule(8, 8, group_bytes=500),
        RepeatRule(10, 1),
    ],
)
def test_small_vocabulary_texts_match_brute_force(spark, rule):
    rng = random.Random(2)
    rows = [
        (rng.randrange(-20, 20), " ".join(rng.choices("aab", k=rng.randrange(60))))
        for _ in range(50)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        check(spark, rows, rule)


def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    source = generate_prose(0, 400).split()
    rows = [
        (10, " ".join(source)),
        (None, " ".join(source)),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    for doc_id, size in enumerate([48, 49, 50, 51, 99, 100, 300] * 3):
        start = rng.randrange(len(source) - size)
        passage = rng.choice([" ", "\n", " \t\r\v\f"]).join(
            source[start : start + size]
        )
        rows.append(
            (
                doc_id,
                f"{generate_prose(doc_id + 1, rng.choice([0, 70]))} {passage} {generate_prose(doc_id + 50, 20)}",
            )
        )
    # These differ only in bytes that the word hash ignores, or in whitespace that is not a word delimiter.
    rows += [
        (200 + n, f"{'x' * 20}{mid}{'x' * 20} " * 60)
        for n, mid in enumerate(["a", "b", "\xa0", "\x85", "a"])
    ]
    rows += [
        rows[12],
        (300, f"{generate_prose(9, 70_000)} {' '.join(source[:50])}"),
        (301, "la " * 500),
        (302, "la " * 50),
    ]
    check(spark, rows, RepeatRule())


def test_passage_shared_by_all_documents_does_not_skew_groups(spark, monkeypatch):
    passage = generate_prose(0, 80)
    captured_dfs = []
    original_partition = repeats.partition_by_prefix
    monkeypatch.setattr(
        repeats,
        "partition_by_prefix",
        lambda *args: captured_dfs.extend(original_partition(*args)) or captured_dfs,
    )
    rows = [
        (
            n,
            f"{generate_prose(n + 1, 40 * (n % 3))} {passage} {generate_prose(-n - 500, 30)}",
        )
        for n in range(150)
    ]
    check(spark, rows, RepeatRule(group_bytes=5_000))
    infrequent_df, frequent_df = captured_dfs
    sizes_df = infrequent_df.groupBy("prefix").agg(
        F.sum(length("before") + length("after")).alias("size")
    )
    assert (
        sizes_df.agg(F.max("size")).first()[0] <= 5_000
        and frequent_df.count() >= 150 * 31
    )


def test_preserves_whitespace_of_retained_text_and_other_columns(spark):
    texts = ["a b c d", " x\n\na b\tc  y b c d\n", "a b c", None]
    input_df = with_conflicting_columns(make_documents(spark, texts)).selectExpr(
        "*", "1 AS removed", "2 AS version", "3 AS cut"
    )
    result_df = remove_repeats(input_df, RepeatRule(3, 2)).orderBy("doc_id")
    assert result_df.columns == input_df.columns and result_df.select(
        "version", "cut"
    ).distinct().collect() == [(2, 3)]
    assert result_df.select("text", "removed").collect() == [
        ("a b c d", []),
        (" x\n\ny ", [(1, 4, 0), (5, 8, 0)]),
        ("", [(0, 3, 0)]),
        (None, []),
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [generate_prose(1, 90), generate_prose(2, 90)]]
)
def test_texts_without_repeats_are_unchanged(spark, texts):
    assert sorted(remove_repeats(make_documents(spark, texts)).collect()) == [
        (*row, []) for row in enumerate(texts)
    ]


def test_report_matches_reference_sql(spark, medium_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f"\v{generate_prose(1, 60)} \n",
        f"{generate_prose(2, 9)}\x1c \f {generate_prose(1, 60)}",
    ]
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [*enumerate(texts), (None, texts[-1]), (9, texts[-1])],
    )
    for data_dir in (medium_dir, str(tmp_path)):
        assert_matches_sql(
            queries.deduplicated_passages(spark, data_dir),
            queries.DEDUPLICATED_PASSAGES_SQL,
            data_dir,
        )
