"""Tests for personal data (PII) detection and redaction. All names, addresses and numbers are fictitious."""

import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithlex.llm import crf, queries, sections
from kithlex.llm.crf import LinearChainCRF, Chains, forward_backward, viterbi
from kithlex.llm.personal_data import (
    evaluate_tagger,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from kithlex.llm.personal_examples import default_examples, parse_marked
from kithlex.llm.personal_patterns import find_pattern_spans
from tests.building import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    span_digest,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

HELD_OUT = """\
The lease was signed by Mrs. {name Olive Trent} in person.
good morning, my name is {name Hugo Ferris} from the second floor
Only Prof. {name Castell} disagreed.
Dear {name Wilma Strand},
Heute hat Herr {name Niklas Fuchs} angerufen.
nous remercions Madame {name Odile Perrin} pour tout
Warm regards, {name Ada Quill}
Their flat is at {address 61 Harrow Lane} above the shop.
bring it to {address 8800 West Pine Avenue} tonight
leave a message at {phone (907) 555-0155} any time
the desk has {phone 808-555-0191} as well
it listed {id_number 000-31-4159} by mistake
She was born on {birth_date 30/06/1981} abroad.
we refunded {card 4000 2222 7777 1116} yesterday
puis {card 5100999900001234} encore
Please call {name Maria Gonzalez} at {phone 415-555-0199}.
According to {name Robert Ferreira}, the roof leaks.
I spoke with {name Jennifer Walsh} yesterday.
Would you tell {name Anselm Dubois} that we are late?
{name Thomas Becker} hat das Paket abgeholt.
The winner was {name Zoltan Imre}, by a wide margin.
Her number ({phone 773-555-0104}) has changed.
records: {id_number 000-27-1828}; {phone 310.555.0127}
Forward it to {email søren.k@example.dk}, please.
Patient: {name Gwen Talbot}, DOB {birth_date 1970-09-12}
He rents {address 77 Birch Road} for the summer.
We drove through South Dakota and New Mexico in 2019.
Call Of The Wild was on pages 210-233.
Green Valley Farm Shop opens at 9 on Sundays.
The report of 2022-10-04 counts 1,204 cases in 17 towns.
Version 4.18.2 is out. Read The Release Notes first.
""".splitlines()


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find email, IP, card and phone spans using naive reference regexes."""

    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(match):
        doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
        return (
            sum(
                doubled[digit] if i % 2 else digit
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(default_examples(spark))


FRAGMENTS = [
    *"@.-_+ (a0é",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "0007",
    "4000000000000002",
    "+1 555",
    "5550100",
]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 500_000} {'1' * 500_000}.2.3 {'0' * 9_000}1.2.3.4 @ x@y.z"
    assert [kind for kind, _, _ in find_pattern_spans(text)] == ["email", "ip"]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    starts = np.array([0, 3, 8, 10])
    lengths = np.array([2, 5, 1, 4])
    emissions = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    chains = Chains(starts, lengths)
    best_labels = np.zeros(14, int)
    marginals = np.zeros((14, 3))
    pair_marginals = np.zeros((3, 3))
    for tokens in map(np.arange, starts, starts + lengths):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        weights = np.exp(
            emissions[tokens, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_labels[tokens] = paths[weights.argmax()]
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += prob
            np.add.at(pair_marginals, (path[:-1], path[1:]), prob)
    assert np.array_equal(viterbi(emissions, transitions, chains), best_labels)
    actual_marginals, actual_pair_marginals = forward_backward(
        emissions, transitions, chains
    )
    assert np.allclose(actual_marginals, marginals[chains.tokens]) and np.allclose(
        actual_pair_marginals, pair_marginals
    )


def reference_viterbi(emissions, transitions):
    scores, backpointers = emissions[0], []
    for emission in emissions[1:]:
        backpointers.append((scores[:, None] + transitions).argmax(axis=0))
        scores = (scores[:, None] + transitions).max(axis=0) + emission
    path = [scores.argmax()]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("block", [1, 4, 128])
@pytest.mark.parametrize("stickiness", [0, 6, 1_000])
def test_blocked_viterbi_matches_reference_with_long_range_dependencies(
    monkeypatch, block, stickiness
):
    monkeypatch.setattr(crf, "BLOCK_TOKENS", block)
    rng = np.random.default_rng(block)
    starts = np.array([0, 700, 828, 830])
    lengths = np.array([700, 128, 1, 370])
    emissions = rng.normal(size=(1_200, 4))
    transitions = rng.normal(size=(4, 4)) / 9 + stickiness * np.eye(4)
    labels = viterbi(emissions, transitions, Chains(starts, lengths))
    for chain in map(slice, starts, starts + lengths):
        assert labels[chain].tolist() == reference_viterbi(
            emissions[chain], transitions
        )


def test_decoding_steps_for_long_line_are_bounded_by_block_size(tagger, monkeypatch):
    steps, original_method = [], crf.Trellis._arriving
    monkeypatch.setattr(
        crf.Trellis,
        "_arriving",
        lambda trellis, scores: steps.append(1) or original_method(trellis, scores),
    )
    assert [
        kind
        for kind, _, _ in tagger.tag([f"{generate_prose(0, 50_000)} ask Dr. Lind"])[0]
    ] == ["name"]
    assert len(steps) < 2 * crf.BLOCK_TOKENS


def test_scores_propagate_across_section_boundaries(tagger, monkeypatch):
    # This CRF penalizes label changes so heavily that tokens at the end of a line determine its first labels.
    rng = np.random.default_rng(1)
    is_allowed = tagger.model.transitions > -1_000
    transitions = np.where(
        is_allowed, 25 * np.diag(np.arange(len(is_allowed)) % 2 == 0) - 25.0, -1e4
    )
    sticky_tagger = replace(
        tagger,
        model=LinearChainCRF(
            rng.normal(size=tagger.model.weights.shape) / 3, transitions
        ),
    )
    text = " ".join(
        rng.choice(
            ["word", "Word", "12", ",", "\n"], 3_000, p=[0.3, 0.3, 0.2, 0.198, 0.002]
        )
    )
    full_text_spans = sticky_tagger.tag([text])
    monkeypatch.setattr(sections, "SECTION_CHARS", 90)
    monkeypatch.setattr(sections, "MARGIN_CHARS", 40)
    assert (
        sticky_tagger.tag([text]) == full_text_spans
        and max(end - start for _, start, end in full_text_spans[0]) > 500
    )


def test_precision_and_recall_by_kind(spark, tagger):
    held_out_df = table(
        spark, LABELLED_SCHEMA, [*map(parse_marked, HELD_OUT), (None, None)]
    )
    metrics = {row.kind: row for row in evaluate_tagger(held_out_df, tagger).collect()}
    assert sum(row.labelled for row in metrics.values()) == "".join(HELD_OUT).count("{")
    assert all(
        metrics[kind].precision >= 0.9 and metrics[kind].recall >= 0.85
        for kind in ("name", "phone", "address")
    )
    assert tagger.tag(["Please call Maria Gonzalez at 415-555-0199."]) == [
        [("name", 12, 26), ("phone", 30, 42)]
    ]


def test_held_out_sentences_are_tagged(tagger):
    texts, expected_spans = zip(*map(parse_marked, HELD_OUT))
    actual_spans = tagger.tag(texts)
    assert sum(
        actual == expected for actual, expected in zip(actual_spans, expected_spans)
    ) >= 0.85 * len(texts)
    assert not any(
        actual for actual, expected in zip(actual_spans, expected_spans) if not expected
    )


def test_ignores_invalid_card_numbers_and_ip_addresses(tagger):
    texts = [
        "paid 4000000000000003 today",
        "from 300.51.100.23 today",
        "paid 4000000000000002 10.0.0.7 today",
    ]
    assert tagger.find(texts) == [
        [],
        [],
        [("ip", 22, 30, "pattern"), ("card", 5, 21, "model")],
    ]
    assert tagger.find(["Edingan.lek " * 40]) == [[]]


def test_tagging_is_independent_of_batching(tagger):
    texts = ["My name is", "Ann Lee", *(parse_marked(line)[0] for line in HELD_OUT)]
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]


def test_detection_scans_full_text_and_returns_code_point_offsets(spark, tagger):
    long_text = f"😀 {generate_prose(0, 30_000)} ask Dr. Lind or a@b.cd"
    spans = collect_by_id(
        find_personal_data(
            with_conflicting_columns(
                make_documents(spark, [long_text, *EDGE_CASE_TEXTS])
            ),
            tagger,
        ),
        "spans",
    )
    assert [
        (span.kind, long_text[span.start : span.end], span.found_by)
        for span in spans.pop(0)
    ] == [
        ("email", "a@b.cd", "pattern"),
        ("name", "Lind", "model"),
    ]
    assert list(spans.values()) == [[]] * len(EDGE_CASE_TEXTS)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, tagger):
    texts = [
        "see 10.0.0.1@mail.example now",
        "Dear Ann Lee, hello",
        None,
        "",
        generate_prose(1, 500),
    ]
    expected = ["see [EMAIL] now", "Dear [NAME], hello", *texts[2:]]
    assert collect_by_id(
        redact_personal_data(make_documents(spark, texts), tagger), "text"
    ) == dict(enumerate(expected))
    assert redact_personal_data(make_documents(spark, []), tagger).count() == 0


def test_learns_new_entity_kind_from_custom_training_data(spark):
    rows = [
        (f"{word} ZZ-{n}7 {word}", [("badge", len(word) + 1, len(word) + 6)])
        for n, word in enumerate("abcdef")
    ]
    edge_case_rows = [
        (None, None),
        ("", [("badge", 0, 9)]),
        ("plain words 12", None),
        ("more", [None, (None, 0, 1)]),
        rows[0],
    ]
    assert fit_tagger(table(spark, LABELLED_SCHEMA, rows + edge_case_rows)).tag(
        ["with QQ-99 here"]
    ) == [[("badge", 5, 10)]]


def test_untrained_tagger_returns_only_pattern_matches(spark):
    assert fit_tagger(table(spark, LABELLED_SCHEMA, [])).find(
        ["Mr. Lee a@b.cd", ""]
    ) == [[("email", 8, 14, "pattern")], []]


def test_personal_data_spans_query_includes_all_pattern_spans_without_false_positives(
    spark, medium_dir
):
    texts = {row[0]: row[1] for row in read_rows(medium_dir, "documents")}
    rows = queries.personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = reference_spans(texts[row.doc_id])
        actual_spans = {
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        }
        assert (
            row.base_sha256 == span_digest(expected_spans)
            and set(expected_spans) <= actual_spans
        )
        # The sample has only these four kinds, so any extra span must be one the regexes missed due to an adjacent number.
        assert all(
            reference_spans(texts[row.doc_id][start:end])
            for _, start, end in actual_spans
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        )
