"""Tests for language identification. The languages are synthetic, even where they use real language codes."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from kithlex.llm import queries
from kithlex.llm.language import (
    OneVsOneClassifier,
    fit_languages,
    fit_svm,
    identify_languages,
    ngram_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# The first three languages differ by a single syllable.
SYLLABLES = {
    "es": "ma ri lo sa te nu ción",
    "pt": "ma ri lo sa te nu ção",
    "it": "ma ri lo sa te nu zzi",
    "ru": "да ко ми ра ту",
    "xx": "quo wex yip gub",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(25)
    ]
    edge_case_rows = [
        (None, "es"),
        ("1 2 3", "zz"),
        (generate_prose(1, 20), None),
        *[rows[0]] * 200,
    ]
    return fit_languages(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows + edge_case_rows)),
        per_side=20,
    )


def test_trains_language_svms_only_within_families(model):
    assert model.families.rivals == ["Romance", "Slavic", "xx"]
    assert [
        (classifier.rivals, classifier.weights.shape[1])
        for classifier in model.languages
    ] == [
        (["es", "it", "pt"], 3),
        (["ru"], 0),
        (["xx"], 0),
    ]


def test_distinguishes_closely_related_languages(spark, model):
    texts = [
        generate_prose(seed, 30, syllables)
        for syllables in SYLLABLES.values()
        for seed in range(100, 110)
    ]
    predictions = collect_by_id(
        identify_languages(make_documents(spark, texts), model), "lang_pred"
    )
    assert [predictions[doc_id] for doc_id in range(50)] == [
        lang for lang in SYLLABLES for _ in range(10)
    ]


def reference_prediction(text, model):
    """Return the expected language and score by looping over characters and class pairs."""

    def predict_class(classifier):
        pairwise_probs = {label: [] for label in classifier.rivals}
        for (first, second), weights in zip(
            combinations(classifier.rivals, 2), classifier.weights.T
        ):
            margin = max(-1.0, min(1.0, weights @ np.sqrt(counts / counts.sum())))
            pairwise_probs[first].append((1 + margin) / 2)
            pairwise_probs[second].append((1 - margin) / 2)
        scores = {
            label: (sum(prob > 0.5 for prob in probs), min(probs, default=1))
            for label, probs in pairwise_probs.items()
        }
        return (best := max(scores, key=scores.get)), scores[best][1]

    counts = np.zeros(4_096)
    codes = [0, *(ord(c.lower()[0]) * c.isalpha() for c in text or ""), 0]
    for prev_code, current_code, next_code in zip(codes, codes[1:], codes[2:]):
        hash_state = 0
        for code in (current_code, next_code, prev_code) if current_code else ():
            hash_state = (hash_state ^ hash_state >> 15 ^ code) * 0x9E3779B1 % 2**32
            counts[hash_state >> 20] += 1
    if not counts.any():
        return "und", 0.0
    family, family_prob = predict_class(model.families)
    language, language_prob = predict_class(
        model.languages[model.families.rivals.index(family)]
    )
    return language, pytest.approx(family_prob * language_prob, abs=1e-5)


def test_predictions_match_reference(spark, model):
    pairs = enumerate(combinations(SYLLABLES.values(), 2))
    texts = [
        f"{generate_prose(seed, num_words, first)} {generate_prose(seed, 4, second)}"
        for seed, (first, second) in pairs
        for num_words in (0, 3, 9)
    ]
    predictions_df = identify_languages(
        make_documents(spark, texts := [*texts, *texts[:2], *EDGE_CASE_TEXTS]), model
    ).orderBy("doc_id")
    assert [row[2:] for row in predictions_df.collect()] == [
        reference_prediction(text, model) for text in texts
    ]


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            [
                f"{generate_prose(1, 500, SYLLABLES['es'])} {generate_prose(2, 40_000, SYLLABLES['ru'])}"
            ]
        )[0][0]
        == "ru"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = (
        identify_languages(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert all(0 <= row.score <= 1 and row.found == "extra" for row in rows)


def test_features_are_independent_of_other_texts_in_batch():
    assert np.array_equal(
        ngram_features(["ab", "Cd é", "f"])[1], ngram_features(["cD, É"])[0]
    )


def test_svm_solver_minimizes_primal_objective():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], 50)
    features = (rng.standard_normal((100, 5)) / 3 + labels[:, None] / 6).astype(
        np.float32
    )
    weights = fit_svm(features, labels)
    gradient = (
        weights
        - 2 * (labels * np.maximum(1 - labels * (features @ weights), 0)) @ features
    )
    assert np.abs(gradient).max() < 0.1


def test_vote_tie_is_broken_by_smallest_losing_margin():
    predictions, probs = OneVsOneClassifier("abc", np.array([[0.8, -0.6, 0.2]])).decide(
        np.ones((1, 1))
    )
    assert (predictions[0], probs[0]) == (2, pytest.approx(0.4))


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_languages(table(spark, LABELLED_SCHEMA, []))
    assert collect_by_id(
        identify_languages(make_documents(spark, ["words"]), untrained_model),
        "lang_pred",
    ) == {0: "und"}
    assert identify_languages(make_documents(spark, []), untrained_model).count() == 0


def test_held_out_accuracy_meets_target(spark, medium_dir):
    ground_truth_df = queries.read_corpus_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    count, accuracy = held_out_df.select(
        F.count("*"), avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()
    assert count > 200 and accuracy >= 0.98
