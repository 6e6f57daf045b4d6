"""Exercise the large-text code paths on small inputs. All test data is synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from kithlex.operators import skew
from kithlex.operators.learning.files import cluster_by_word_use
from kithlex.operators.learning.word_vectors import embed_words
from kithlex.operators.words import positions, statistics
from kithlex.settings import BLOCK_ROWS, HOT_KEY_ROWS, TASK_ROWS
from kithlex.sources.scratch import write_table
from tests.building import configured, frame
from tests.comparing import assert_rows_equal
from tests.measuring import shuffles_left


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with configured(spark, {BLOCK_ROWS.key: 20, TASK_ROWS.key: 1_000}):
        yield


@pytest.fixture(scope="module")
def lines():
    """Return rows for 100 short files and one multi-block file, with Zipf-distributed word frequencies."""
    rng = random.Random(0)
    words = [f"w{rank}" for rank in range(1, 1_001)]
    weights = [1 / rank for rank in range(1, 1_001)]
    return [
        (
            "books",
            f"{file_no}.txt",
            line_no,
            " ".join(rng.choices(words, weights, k=30)),
        )
        for file_no in range(101)
        for line_no in range(10 if file_no else 50)
    ]


def count_words_by_file(lines):
    return Counter(
        (corpus, name, word) for corpus, name, _, line in lines for word in line.split()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 4_000, 1 << 20])
def test_index_is_independent_of_broadcast_threshold(
    spark, monkeypatch, lines, broadcast_bytes
):
    monkeypatch.setattr(skew, "_COMMON_KEY_BROADCAST_BYTES", broadcast_bytes)
    occurrences = defaultdict(list)
    for corpus, name, line_no, line in lines:
        for word in line.split():
            occurrences[word, corpus, name].append(line_no)
    doc_freq = Counter(word for word, _, _ in occurrences)
    expected = [
        (
            *key,
            len(line_nos),
            ",".join(map(str, sorted(set(line_nos)))),
            doc_freq[key[0]],
        )
        for key, line_nos in occurrences.items()
    ]
    index_df = positions.postings(frame(spark, "text_lines", lines + lines[::7]))
    assert_rows_equal(positions.postings_by_file(index_df), expected)


def test_postings_are_shuffled_once(spark, lines):
    with shuffles_left(spark) as shuffle_sizes, configured(
        spark, {TASK_ROWS.key: TASK_ROWS.default}
    ):
        index_df = positions.postings(frame(spark, "text_lines", lines))
        entry_count = len(index_df.collect())
    assert sum(size > 15 * entry_count for size in shuffle_sizes) == 1


def test_embedding_shuffles_word_pairs_at_most_twice(spark, lines):
    tokenized_lines = [line.split() for *_, line in lines]
    pairs = {
        frozenset(pair)
        for words in tokenized_lines
        for offset in (1, 2)
        for pair in zip(words, words[offset:])
    }
    with shuffles_left(spark) as shuffle_sizes, configured(
        spark, {TASK_ROWS.key: TASK_ROWS.default}
    ):
        embeddings_df = embed_words(
            frame(spark, "text_lines", lines), min_count=1, size=2, steps=1
        )
    assert embeddings_df.count() == len(
        {word for words in tokenized_lines for word in words}
    )
    assert sum(size > 10 * len(pairs) for size in shuffle_sizes) <= 2


def max_partition_size(df):
    return max(
        Counter(
            partition_id
            for partition_id, *_ in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize(
    "sizes, hot_rows", [((2, 3), 500_000), ((2, 3), 250), ((5, 3), 250), ((2,), 250)]
)
def test_ngram_partition_count_scales_with_input_size(spark, lines, sizes, hot_rows):
    words_by_file = defaultdict(list)
    for _, name, _, line in lines:
        words_by_file[name] += line.split()
    expected = Counter(
        (" ".join(words[i : i + n]), n)
        for words in words_by_file.values()
        for n in sizes
        for i in range(len(words) - n + 1)
    )
    with configured(spark, {HOT_KEY_ROWS.key: hot_rows}):
        counts_df = positions.count_ngrams(
            frame(spark, "text_lines", lines + lines[::7]), sizes
        )
    assert_rows_equal(counts_df, [(*key, count) for key, count in expected.items()])
    assert max_partition_size(counts_df) < len(expected) / 9


def test_short_file_word_counts_stay_in_small_partitions(spark, lines):
    expected = count_words_by_file(lines)
    counts_df = positions.count_by_file(frame(spark, "text_lines", lines + lines[::7]))
    assert_rows_equal(counts_df, [(*key, count) for key, count in expected.items()])
    assert max_partition_size(counts_df) < len(expected) / 8


def test_keyword_extraction_does_not_shuffle_word_counts(spark, lines):
    counts = count_words_by_file(lines + lines[::7])
    scores = defaultdict(list)
    doc_freq = Counter(word for _, _, word in counts)
    for (_, name, word), count in counts.items():
        scores[name].append((-round(count * math.log(101 / doc_freq[word]), 9), word))
    with shuffles_left(spark) as shuffle_sizes, configured(
        spark, {TASK_ROWS.key: TASK_ROWS.default}
    ):
        keywords_df = statistics.keywords_by_file(
            frame(spark, "text_lines", lines + lines[::7]), 1
        )
        actual = {row.file_name: row.word for row in keywords_df.collect()}
    assert actual == {name: min(word_scores)[1] for name, word_scores in scores.items()}
    assert max(shuffle_sizes) < 10 * len(counts)


def test_saved_table_can_be_read_into_more_partitions_than_cores(spark, tmp_path):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    saved_df = write_table(
        spark.range(0, 10 * num_tasks, numPartitions=num_tasks),
        f"{tmp_path}/odd [name] 100%",
    )
    partitioned_df = skew.read_in_tasks(saved_df, num_tasks)
    assert (
        sorted(partitioned_df.collect()) == sorted(saved_df.collect())
        and max_partition_size(partitioned_df) <= 20
    )


def test_clustering_many_files_uses_more_partitions_than_cores(spark, lines):
    num_cores = spark.sparkContext.defaultParallelism
    with configured(
        spark, {TASK_ROWS.key: len(count_words_by_file(lines)) // (16 * num_cores)}
    ):
        clustered_df = cluster_by_word_use(
            frame(spark, "text_lines", lines + lines[:1]), clusters=2, iterations=1
        )
    actual = clustered_df.select(spark_partition_id(), "word_total").collect()
    assert sorted(total for _, total in actual) == [300] * 100 + [1_530]
    assert len({partition_id for partition_id, _ in actual}) > num_cores
