"""Check word sketch estimates against exact counts."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kithlex.operators.words.sketches import frequent_words
from kithlex.plans import vocabulary
from tests.building import read_rows
from tests.comparing import rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def count_words_by_corpus(data_dir):
    counts = defaultdict(Counter)
    for corpus, _, _, line in read_rows(data_dir, "text_lines"):
        counts[corpus].update(re.findall("[^ \t\f]+", line or ""))
    return counts


def count_all_words(data_dir):
    return sum(count_words_by_corpus(data_dir).values(), Counter())


def test_vocabulary_size(spark, data_dir):
    exact = {
        ("corpus", corpus): counts
        for corpus, counts in count_words_by_corpus(data_dir).items()
    }
    exact["all", ""] = count_all_words(data_dir)
    expected = [
        (*key, exact[key].total(), pytest.approx(len(exact[key]), rel=0.05, abs=3))
        for key in sorted(exact)
    ]
    assert rows(vocabulary.approx_vocabulary_size(spark, data_dir)) == expected


def test_frequent_words(spark, data_dir):
    counts = count_all_words(data_dir)
    total = counts.total()
    actual = rows(vocabulary.approx_frequent_words(spark, data_dir))
    assert {word for word, count in counts.items() if count >= 0.001 * total} <= {
        row[0] for row in actual
    }
    for word, estimate, word_total in actual:
        assert counts[word] >= 0.0008 * total and word_total == total
        assert abs(estimate - counts[word]) <= 0.0002 * total


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    word_col = (
        when(id_col % 100 == 0, "at-the-limit")
        .when(id_col % 200 == 1, "too-rare")
        .otherwise(F.hex(id_col))
    )
    result_df = frequent_words(
        spark.range(200_000).select(word_col.alias("line")), share=0.01, error=0.002
    )
    assert rows(result_df) == [("at-the-limit", pytest.approx(2_000, abs=400), 200_000)]


def test_word_lookup(spark, data_dir):
    counts = count_all_words(data_dir)
    actual = rows(vocabulary.approx_word_lookup(spark, data_dir))
    watchlist = {
        word for name, word in read_rows(data_dir, "word_lists") if name == "watch"
    } - {None}
    assert [(word, total) for word, _, total in actual] == [
        (word, counts.total()) for word in sorted(watchlist)
    ]
    errors = [estimate - counts[word] for word, estimate, _ in actual]
    assert min(errors) >= 0
    assert sum(error <= 0.0001 * counts.total() for error in errors) >= 0.95 * len(
        errors
    )
