"""Tests for containment search, checked against a brute-force comparison of all item-document pairs."""

import random
import re
import unicodedata

import pytest

from kithlex.llm import queries
from kithlex.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
    find_short_items,
)
from tests.building import write_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"

# Synthetic questions in Chinese, Japanese and Thai.
UNSPACED_TEXTS = [
    "下列哪一项是光合作用的主要产物",
    "2つのサイコロを投げたときDNAの確率は",
    "เมืองหลวงของประเทศนี้ชื่ออะไร",
]


def is_unspaced(character):
    return unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA", "THAI")
    )


def brute_force_matches(texts, items, config):
    def tokenize(text):
        padding_map = {
            ord(character): f" {character} "
            for character in set(text or "")
            if is_unspaced(character)
        }
        return re.findall(r"[^\W_]+", (text or "").translate(padding_map).casefold())

    def make_shingles(tokens, width):
        return {
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        }

    doc_shingles = [
        {width: make_shingles(tokenize(text), width) for width in range(1, 6)}
        for text in texts
    ]
    matches = []
    for item_id, item in set(items):
        if (
            sum(0.5 if is_unspaced(word[0]) else 1 for word in tokenize(item))
            >= config.min_words
        ):
            width = min(5, len(tokenize(item)))
            item_shingles = make_shingles(tokenize(item), width)
            overlap_counts = [
                len(item_shingles & shingles_by_width[width])
                for shingles_by_width in doc_shingles
            ]
            matches += [
                (doc_id, item_id, count, count / len(item_shingles))
                for doc_id, count in enumerate(overlap_counts)
            ]
    return sorted(match for match in matches if match[3] >= config.threshold)


@pytest.mark.parametrize(
    "rule",
    [
        ContainmentConfig(),
        ContainmentConfig(threshold=0.4, min_words=1),
        ContainmentConfig(min_words=1, index_bytes=12_000),
    ],
)
def test_find_contamination_matches_brute_force(spark, rule):
    rng = random.Random(0)
    items = [
        (n, generate_prose(1_000 + n, size))
        for n, size in enumerate([2, 4, 5, 6, 9, 12, 19, 20, 37, 70, 400] * 2)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(120):
        words = rng.choice(items)[1].split()
        index = rng.randrange(len(words))
        injected_words = rng.choice(
            [
                words,
                words[: index + 1],
                [*words[:index], "other", *words[index + 1 :]],
                [*words[index:], "x", *words[:index]],
            ]
        )
        passage = rng.choice([" ", "\n", "!! "]).join(injected_words)
        texts.append(
            f"{generate_prose(seed, rng.choice([0, 30, 900]))} {rng.choice([passage, passage.upper()])} The end."
        )
    texts.append(f"{generate_prose(7, 60_000)} {items[4][1]}")
    items += [items[5], (50, None), (51, " ?! ")]
    matches = find_contamination(
        with_conflicting_columns(make_documents(spark, texts)),
        with_conflicting_columns(table(spark, ITEMS_SCHEMA, items)),
        rule,
    )
    expected = brute_force_matches(texts, items, rule)
    assert sorted(map(tuple, matches.collect())) == expected
    assert any(match[3] < 1 for match in expected)


def test_threshold_is_inclusive_and_shingles_do_not_span_documents(spark):
    item = table(spark, ITEMS_SCHEMA, [(None, "a b c d e f g h i")])
    texts = ["a b c d e f g h", "a b c d e f g", "a b c d", "e f g h i"]
    matches = find_contamination(make_documents(spark, texts).coalesce(1), item)
    assert list(map(tuple, matches.collect())) == [(0, None, 4, 0.8)]


def test_drops_rows_by_text_not_by_doc_id(spark):
    item = generate_prose(1, 20)
    documents = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, item), (1, "clean"), (None, item), (None, None), (None, None)],
        )
    )
    decontaminated = drop_contaminated(
        documents,
        table(spark, ITEMS_SCHEMA, [(0, item), (1, generate_prose(2, 20))]),
        ContainmentConfig(index_bytes=1_500),
    )
    assert decontaminated.columns == documents.columns
    assert sorted((row.text or "" for row in decontaminated.collect())) == [
        "",
        "",
        "clean",
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), table(spark, ITEMS_SCHEMA, [(0, "a b")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents(spark, ["a b"]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_finds_items_in_unspaced_scripts_within_longer_sentences(spark):
    items = [*enumerate(UNSPACED_TEXTS), (3, "光合作用的主要产物")]
    texts = [f"老师昨天问我们{item}请大家回答。" for item in UNSPACED_TEXTS]
    texts += [
        f"他说{UNSPACED_TEXTS[0][:-2]}吗",
        "植物通过光合作用的主要产物生长",
        "的是" * 300_000 + UNSPACED_TEXTS[0],
    ]
    matches = sorted(
        map(
            tuple,
            find_contamination(
                make_documents(spark, texts), table(spark, ITEMS_SCHEMA, items)
            ).collect(),
        )
    )
    assert matches == brute_force_matches(texts, items, ContainmentConfig())
    assert [match[:2] for match in matches] == [(0, 0), (1, 1), (2, 2), (3, 0), (5, 0)]


def test_reports_short_items_without_dropping_documents(spark, medium_dir, caplog):
    short_items = [
        (0, "A.", 1.0),
        (1, "None of the above", 4.0),
        (2, "主要产物是水", 3.0),
        (3, None, 0.0),
    ]
    items = table(
        spark,
        ITEMS_SCHEMA,
        [*(item[:2] for item in short_items * 2), (4, generate_prose(0, 5))],
    )
    documents = queries.read_corpus_table(spark, medium_dir, "documents")
    assert (
        drop_contaminated(documents, items).count() == documents.count()
        and "3 benchmark items" in caplog.text
    )
    assert sorted(find_short_items(items).collect()) == short_items


def test_contamination_report_matches_sql(spark, medium_dir, tmp_path):
    write_rows(
        tmp_path / "benchmark.parquet",
        ITEMS_SCHEMA,
        list(enumerate([*UNSPACED_TEXTS, "A.", "光合作用的主要"])),
    )
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [(0, f"A. 问{'和'.join(UNSPACED_TEXTS)}")],
    )
    for data_dir in (medium_dir, str(tmp_path)):
        report = queries.benchmark_contamination(spark, data_dir)
        assert_matches_sql(
            report,
            queries.BENCHMARK_CONTAMINATION_SQL,
            data_dir,
            ["documents", "benchmark"],
        )
