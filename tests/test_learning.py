"""Evaluate the ML models on held-out data and on synthetic data with known structure."""

import random

import numpy as np
import pytest
from kithlex.operators.learning import acceptance
from kithlex.operators.learning.files import cluster_by_word_use, learn_topics
from tests.building import START_TIME, frame, make_edge_case_lists, read_rows
from tests.comparing import rows

POINTS_SCHEMA = "id bigint, vector array<double>, wanted int, offered boolean"


@pytest.fixture(scope="module")
def searched_factors():
    """Return a list in which ``large_report`` captures the vector table searched by the factor model."""
    return []


def area_under_curve(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return (np.sign(differences).mean() + 1) / 2


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.usefixtures("everything_is_big")
def test_edge_case_suggestions_are_scored_regardless_of_outcome(
    spark, odd_dir, tmp_path
):
    pairs = [(7, 7), (12345, 54321), (1, 7)]
    scoring_rows = [
        (-1, *pair, START_TIME, outcome)
        for pair in pairs
        for outcome in ("accepted", "dismissed", None)
    ]
    log_df = frame(
        spark, "suggestion_log", read_rows(odd_dir, "suggestion_log") + scoring_rows
    )
    features_df = acceptance.graph_features(
        log_df, frame(spark, "friend_lists", make_edge_case_lists(0))
    )
    acceptance.train_acceptance(features_df.filter("suggestion_id >= 0"), str(tmp_path))
    predictions = rows(
        acceptance.score_acceptance(
            features_df.filter("suggestion_id < 0"), str(tmp_path)
        )
    )
    assert len(predictions) == len(scoring_rows) and len(set(predictions)) == len(pairs)
    assert all(0 < row[3] < 1 for row in predictions)


def brute_force_top_ten_candidates(points, friends_by_user):
    """Return all candidate IDs and each user's top ten (user, candidate) pairs, excluding self and existing friends."""
    ids, candidate_vectors = map(
        np.array, zip(*((point.id, point.vector) for point in points if point.offered))
    )
    top_pairs = set()
    for user in (point for point in points if not point.offered):
        scores = np.where(
            np.isin(ids, [user.id, *friends_by_user[user.id]]),
            -np.inf,
            candidate_vectors @ user.vector,
        )
        top_pairs.update(
            (user.id, candidate_id)
            for candidate_id in ids[np.argpartition(scores, -10)[-10:]].tolist()
        )
    return ids, top_pairs


def test_separates_topics_that_differ_only_in_low_document_frequency_words(spark):
    rng = random.Random(0)
    common_words = [f"common{i}" for i in range(21_000)]
    lines = [
        (
            topic,
            str(i),
            1,
            " ".join(
                common_words[:50]
                + [f"{topic}{n}" for n in rng.sample(range(300), 200)] * 50
            ),
        )
        for topic in "xy"
        for i in range(3)
    ]

    def with_background_files(num_shards):
        """Add each common word to four more files, so its document frequency exceeds that of any topic word."""
        background = [
            ("c", str(i), 1, " ".join(common_words[i % num_shards :: num_shards]))
            for i in range(4 * num_shards)
        ]
        return frame(spark, "text_lines", lines + background)

    clusters = {
        (topic, cluster)
        for topic, _, _, cluster in rows(
            cluster_by_word_use(with_background_files(1), 3)
        )
    }
    assert len(clusters) == len({cluster for _, cluster in clusters}) == 3
    main_topics = rows(
        learn_topics(with_background_files(300)).filter(
            "topic_share > 0.3 AND corpus <> 'c'"
        )
    )
    assert {
        (topic, word[0]) for topic, *_, words in main_topics for word in words.split()
    } == {("x", "x"), ("y", "y")}
