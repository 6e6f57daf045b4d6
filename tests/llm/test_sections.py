"""Check that splitting long texts into sections does not change results. All texts and personal data are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from kithlex.llm import sections
from kithlex.llm.decontamination import BenchmarkIndex, ContainmentConfig
from kithlex.llm.language import ngram_features
from kithlex.llm.personal_data import fit_tagger
from kithlex.llm.personal_examples import default_examples
from kithlex.llm.quality import term_counts
from kithlex.llm.simhash import fingerprint
from tests.llm.corpus import generate_prose

ITEMS = [
    generate_prose(1, 60),
    generate_prose(2, 12),
    "Straße İ ka",
    "absent from every text that is searched",
]
LETTER = "Dear Mr. John Miller, call 555-867-5309 or write to 12 Oak Street or ann@example.com."
KERNELS = ["fingerprints", "terms", "ngrams", "contamination", "personal_data"]


@pytest.fixture(scope="module")
def kernels(spark):
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(ITEMS)), "text": ITEMS}), ContainmentConfig()
    )
    return {
        "fingerprints": lambda texts: [
            fingerprint(text, width) for text in texts for width in (1, 3)
        ],
        "terms": term_counts,
        "ngrams": ngram_features,
        "contamination": lambda texts: list(map(sorted, index.search(texts))),
        "personal_data": fit_tagger(default_examples(spark)).find,
    }


@pytest.fixture(scope="module")
def texts():
    rng, words = random.Random(0), ITEMS[0].split()
    fragments = [
        *ITEMS[1:3],
        LETTER,
        *" \n\t \x1c\x00😀",
        "  ",
        " ka",
        " ka ",
        "x" * 90,
        " " * 90,
    ]
    split_item_text = " ".join([*words[:30], generate_prose(3, 80), *words[30:]])
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(12)
    )
    return [
        split_item_text,
        f"{LETTER} {generate_prose(4, 20)} " * 6,
        "",
        " " * 300,
        f"two{' ' * 300}words",
        *random_texts,
    ]


def test_fixture_texts_contain_contamination_and_personal_data(kernels, texts):
    assert [
        item_id
        for item_id, _, containment in kernels["contamination"](texts)[0]
        if containment < 1
    ] == [0]
    assert {detector for *_, detector in kernels["personal_data"](texts)[1]} == {
        "pattern",
        "model",
    }


@pytest.mark.parametrize("name", KERNELS)
@pytest.mark.parametrize("size", [7, 100])
def test_results_are_independent_of_section_size(
    kernels, texts, monkeypatch, name, size
):
    expected = kernels[name](texts)
    monkeypatch.setattr(sections, "SECTION_CHARS", size)
    monkeypatch.setattr(sections, "MARGIN_CHARS", 500)
    np.testing.assert_equal(kernels[name](texts), expected)


@pytest.mark.parametrize("name", KERNELS)
def test_peak_memory_scales_with_section_size_not_text_length(
    kernels, monkeypatch, name
):
    text = f"{generate_prose(5, 150)}\n" * 1_000 + f"{LETTER} {ITEMS[1]}"
    monkeypatch.setattr(sections, "SECTION_CHARS", 10_000)
    monkeypatch.setattr(sections, "MARGIN_CHARS", 500)
    kernels[name]([LETTER])
    tracemalloc.start()
    try:
        kernels[name]([text])
        assert tracemalloc.get_traced_memory()[1] < 4 * len(text)
    finally:
        tracemalloc.stop()
