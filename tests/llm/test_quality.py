"""Tests for k-nearest-neighbour quality scoring. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, when

from kithlex.llm import queries
from kithlex.llm.characters import hash_slices, combine_hashes, l2_normalize_rows
from kithlex.llm.quality import (
    QualityModel,
    fit_quality,
    filter_by_quality,
    top_singular_vectors,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def junk(seed: int, words: int = 40) -> str:
    return "!! ".join(generate_prose(seed, words).upper().split())


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_prose(seed, 40) for seed in range(20)),
        *map(junk, range(20, 40)),
        None,
        "",
    ]
    labels = [
        *((doc_id, int(doc_id < 20)) for doc_id in range(42)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (99, 1),
    ]
    return fit_quality(
        with_conflicting_columns(make_documents(spark, texts)),
        table(spark, LABELS_SCHEMA, labels),
    )


def test_drops_invalid_and_duplicate_labels(model):
    assert sorted(model.labels) == [0] * 20 + [1] * 20


def test_blocked_search_finds_exact_neighbours():
    rng = np.random.default_rng(1)
    examples, vectors = (
        l2_normalize_rows(rng.standard_normal((num_rows, 8), np.float32))
        for num_rows in (9_000, 30)
    )
    labels = rng.integers(2, size=9_000, dtype=np.int32)
    cosines, neighbour_labels = QualityModel(None, None, examples, labels, 5).nearest(
        vectors
    )
    similarities = vectors @ examples.T
    top_indices = np.argsort(similarities)[:, -5:]
    assert np.allclose(
        np.sort(cosines), np.take_along_axis(similarities, top_indices, 1), atol=1e-6
    )
    assert np.array_equal(
        np.take_along_axis(neighbour_labels, np.argsort(cosines), 1),
        labels[top_indices],
    )


def reference_vector(text, model):
    """Compute a text's latent vector word by word, reusing only the library's two hash functions."""

    def get_char_shape(character):
        letter = "X" if character.isupper() else "x"
        return ord(
            letter if character.isalpha() else "0" if character.isdigit() else character
        )

    feature_counts = np.zeros((2, 1_024))
    words = text.split()
    for word, prev_word in zip(words, [None, *words]):
        feature_counts[
            0, hash_slices(np.array([*map(ord, word)]), [0], [len(word)])[0] % 1_024
        ] += 1
        boundary_shapes = map(get_char_shape, (word[0], word[-2:][0], word[-1]))
        feature_counts[
            1,
            combine_hashes(np.array([word == prev_word], np.uint64), *boundary_shapes)[
                0
            ]
            % 1_024,
        ] += 1
    weighted = np.sqrt(feature_counts) * model.rarity.reshape(2, -1)
    latent = (
        np.concatenate([group / np.linalg.norm(group) for group in weighted])
        @ model.directions
    )
    return latent / np.linalg.norm(latent)


def test_scores_match_weighted_knn_reference(spark):
    texts = [
        f"{generate_prose(seed, 30)} la la 42 {junk(seed, seed % 9)}"
        for seed in range(60)
    ]
    labels = np.random.default_rng(0).integers(2, size=40)
    model = fit_quality(
        make_documents(spark, texts),
        table(spark, LABELS_SCHEMA, list(enumerate(labels))),
        dimensions=12,
    )
    vectors = np.array([reference_vector(text, model) for text in texts])
    expected = {}
    for doc_id, cosines in enumerate(vectors @ vectors[:40].T):
        top_indices = np.argsort(cosines)[-7:]
        expected[doc_id] = np.average(labels[top_indices], weights=cosines[top_indices])
    assert collect_by_id(
        score_quality(make_documents(spark, texts), model), "score"
    ) == pytest.approx(expected, abs=1e-5)
    assert len({round(score, 4) for score in expected.values()}) > 40


@pytest.mark.parametrize("labels", [[0, 0, 1], [1, 0, 0]])
def test_similarity_ties_prefer_positive_label(labels):
    identical_vectors = np.ones((3, 1), np.float32)
    assert QualityModel(
        None, None, identical_vectors, np.array(labels, np.int32), 1
    ).nearest(identical_vectors[:1])[1] == [[1]]


def test_top_singular_vectors_match_exact_svd():
    rng = np.random.default_rng(2)
    matrix = (rng.standard_normal((200, 60)) * 0.7 ** np.arange(60)).astype(np.float32)
    overlap = np.linalg.svd(matrix)[2][:4] @ top_singular_vectors(matrix, 4)
    assert np.allclose(np.abs(overlap), np.eye(4), atol=1e-3)


def test_scoring_uses_full_text(spark, model):
    texts = [
        generate_prose(50, 300),
        junk(51),
        f"{generate_prose(52, 300)} {junk(53, 30_000)}",
        f"{junk(54)} {generate_prose(55, 30_000)}",
    ]
    scored_df = score_quality(make_documents(spark, texts), model)
    assert [
        score >= 0.5 for _, score in sorted(collect_by_id(scored_df, "score").items())
    ] == [True, False, False, True]


def test_edge_case_texts_get_valid_scores_and_blank_texts_score_zero(spark, model):
    scores = collect_by_id(
        score_quality(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS)), model
        ),
        "score",
    )
    assert [scores[doc_id] for doc_id in range(3)] == [0, 0, 0]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_filter_leaves_rows_unchanged_and_evaluates_udf_once(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(spark, [generate_prose(60, 50), junk(61), None])
    )
    filtered_df = filter_by_quality(docs_df.union(docs_df), model)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.collect() == docs_df.filter("doc_id = 0").collect() * 2


def test_untrained_model_rejects_only_blank_texts(spark):
    untrained_model = fit_quality(
        make_documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert collect_by_id(
        score_quality(make_documents(spark, ["some words", ""]), untrained_model),
        "score",
    ) == {0: 0.5, 1: 0.0}
    assert score_quality(make_documents(spark, []), untrained_model).count() == 0


def test_held_out_recall_meets_target_for_each_class(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.document_quality(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = queries.read_corpus_table(spark, small_dir, "labels")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_corpus_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_model, flipped_model = (
        queries.labelled_quality_model(spark, data_dir)
        for data_dir in (small_dir, str(tmp_path))
    )
    assert np.array_equal(
        original_model.labels, flipped_model.labels
    ) and np.array_equal(original_model.examples, flipped_model.examples)
