"""Tests for tokenization, document splitting and sequence packing."""

import random
import tracemalloc
import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithlex.llm import queries, sections, tokens
from kithlex.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from kithlex.llm.packing import tokenize_into_pieces, pack_documents, pack_pieces
from kithlex.llm.tokens import default_tokenizer_path, pack_ids, text_encoder
from tests.building import read_rows, write_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


@cache
def definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(default_tokenizer_path()).with_name(name)))


def reference_token_ids(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by dynamic programming over subsets, minimizing bin count and then last-bin load."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in prev_states
            )
        )
    return best[-1][0]


FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 '.,!7éßЖ語😀́",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "Word",
    "<|endoftext|>",
]


@settings(max_examples=1_500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=12),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert text_encoder(definition())(texts) == [
        pack_ids(reference_token_ids(text)) for text in texts
    ]


def test_word_splitting_preserves_token_ids_for_short_fragment_combinations():
    texts = [
        "".join(fragments) for fragments in product([*" \n\xa0'.7aé語", "'s"], repeat=4)
    ]
    texts += [f"a{chr(code)}. {chr(code)}b\n{chr(code)}" for code in range(0x600)]
    assert text_encoder(definition())(texts) == [
        pack_ids(reference_token_ids(text)) for text in texts
    ]


def test_word_cache_stays_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    encoder = tokens.WordEncoder(plain_tokenizer())
    for text in (generate_prose(0, 2_000), generate_prose(1, 2_000)):
        assert (
            encoder.encode([text]) == [pack_ids(reference_token_ids(text))]
            and len(encoder.words) == 50
        )


def test_special_tokens_can_be_encoded_as_plain_text():
    escaping_tokenizer = Tokenizer.from_str(definition())
    escaping_tokenizer.encode_special_tokens = True
    text = "a <|endoftext|> b"
    assert text_encoder(definition())([text]) == [pack_ids([64, 220, 50256, 275])]
    assert text_encoder(definition(), special_as_text=True)([text]) == [
        pack_ids(escaping_tokenizer.encode(text).ids)
    ]


def test_packed_pieces_query_preserves_special_token_ids(spark, tmp_path):
    texts = [
        template.replace("#", "<|endoftext|>")
        for template in (
            "#a",
            "a # b",
            "a\n#",
            "a ## b",
            f"{generate_prose(0, 9_000)} #",
        )
    ]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, list(enumerate(texts)))
    pieces = queries.packed_pieces(spark, str(tmp_path)).collect()
    ids_by_doc = [[*reference_token_ids(text), 0] for text in texts]
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc)) and all(
        50256 in ids for ids in ids_by_doc
    )
    assert all(
        row.ids_crc32
        == zlib.crc32(pack_ids(ids_by_doc[row.doc_id][row.start :][: row.length]))
        for row in pieces
    )


def test_long_text_is_tokenized_in_sections(monkeypatch):
    text = f"{generate_prose(5, 150)} \n\n" * 1_000
    encoder = tokens.WordEncoder(plain_tokenizer())
    monkeypatch.setattr(sections, "SECTION_CHARS", 10_000)
    encoder.encode(["first"])
    tracemalloc.start()
    try:
        encoded = encoder.encode([text])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert encoded == [pack_ids(reference_token_ids(text))] and peak_bytes < 2.5 * len(
        encoded[0]
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    expected = (
        plain_tokenizer("word_bpe_49k.json")
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert text_encoder(definition("word_bpe_49k.json"))(["Two  Words"]) == [
        pack_ids(expected)
    ]


def test_pack_bins_is_optimal_on_small_instances():
    rng, num_improved = random.Random(0), 0
    for _ in range(300):
        low, high = rng.choice([(1, 40), (8, 20), (6, 22), (10, 25)])
        sizes = [rng.randint(low, high) for _ in range(10)]
        bins = pack_bins(sizes, 40)
        assert (
            sorted(size for items in bins for size in items) == sorted(sizes)
            and max(map(sum, bins)) <= 40
        )
        assert (
            bin_count_lower_bound(sizes, 40)
            <= len(bins)
            == optimal_bin_count(sizes, 40)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 40))
    assert num_improved >= 5


def test_pack_bins_solves_best_fit_worst_case():
    sizes = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1_200
    assert (len(best_fit_decreasing(sizes, 100)), len(pack_bins(sizes, 100))) == (
        1_100,
        900,
    )


def test_zero_search_budget_falls_back_to_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert (
        pack_bins(sizes, 10, steps_per_item=0) == best_fit_decreasing(sizes, 10)
        and len(pack_bins(sizes, 10)) == 2
    )


def test_rejects_items_exceeding_capacity():
    with pytest.raises(ValueError):
        pack_bins([11], 10)


def test_splits_only_documents_exceeding_capacity(spark):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, [" a" * count for count in (3, 4, 7, 9)]), capacity=4
    )
    assert sorted(map(tuple, pieces_df.drop("ids").collect())) == [
        (0, 0, 0, 4),
        *[(1, 0, 0, 1), (1, 1, 1, 4)],
        *[(2, 0, 0, 4), (2, 1, 4, 4)],
        *[(3, 0, 0, 2), (3, 1, 2, 4), (3, 2, 6, 4)],
    ]


def test_packing_preserves_all_tokens_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_prose(1, 40))] * 3,
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        expected += [
            (doc_id, ids[max(end - 64, 0) : end]) for end in range(len(ids), 0, -64)
        ]
    actual = []
    for row in pack_documents(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), capacity=64
    ).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == sum(row.lengths) <= 64
        actual += zip(
            row.doc_ids,
            (piece.tolist() for piece in np.split(ids, np.cumsum(row.lengths)[:-1])),
        )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def assert_gapless(rows, capacity: int) -> int:
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_identical_rows_are_balanced_across_shards(spark):
    pieces_df = with_conflicting_columns(
        table(spark, "length bigint", [(3,)] * 600 + [(7,)] * 600)
    )
    rows = pack_pieces(pieces_df, capacity=10, shard_pieces=200).collect()
    assert len(rows) == 1_200 and {row.shard for row in rows} == {"extra"}
    assert assert_gapless(rows, 10) <= 612
    assert np.bincount([row.sequence_id % 6 for row in rows]).max() <= 210


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_documents(spark, [])).count() == 0


def test_packed_pieces_query_covers_all_tokens_in_nearly_full_sequences(
    spark, medium_dir
):
    ids_by_doc = {
        row[0]: [*reference_token_ids(row[1]), 0]
        for row in read_rows(medium_dir, "documents")
    }
    rows = queries.packed_pieces(spark, medium_dir).collect()
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == token_counts[row.doc_id]
        assert row.ids_crc32 == zlib.crc32(
            pack_ids(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        )
        token_counts[row.doc_id] += row.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert assert_gapless(rows, 2_048) <= sum(token_counts.values()) / 2_048 + 2
