"""Word co-occurrences and collocations within a line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode_outer,
    stack,
)

from kithlex.functions.tokens import whitespace_words
from kithlex.operators.ranking import top_k
from kithlex.operators.skew import materialize_sizes, salted_join
from kithlex.sources.scratch import materialize_with_metrics


def word_pairs(lines: DataFrame, window_size: int) -> DataFrame:
    """Return ``(first_word, second_word)``, pairing each word with the next ``window_size`` words in its line."""
    return (
        lines.select(whitespace_words(col("line")).alias("words"))
        # posexplode_outer avoids an inferred non-empty filter, which would make Spark split every line again.
        .select("words", posexplode_outer("words").alias("index", "first_word")).select(
            "first_word",
            explode(F.slice("words", col("index") + 2, window_size)).alias(
                "second_word"
            ),
        )
    )


def co_occurrences(lines: DataFrame, window_size: int = 2) -> DataFrame:
    """Return symmetric ``(word, related_word, pair_count)`` rows for different words at most ``window_size`` apart."""
    word_cols = ("first_word", "second_word")
    return (
        word_pairs(lines, window_size)
        .filter(col("first_word") != col("second_word"))
        .groupBy(least(*word_cols).alias("low"), greatest(*word_cols).alias("high"))
        .agg(count("*").alias("pair_count"))
        .select(
            stack(lit(2), "low", "high", "high", "low").alias("word", "related_word"),
            "pair_count",
        )
    )


def top_co_occurrences(
    lines: DataFrame, k: int = 10, window_size: int = 2
) -> DataFrame:
    """Return each word's ``k`` most frequent :func:`co_occurrences` with their rank."""
    return top_k(
        co_occurrences(lines, window_size),
        ["word"],
        [desc("pair_count"), "related_word"],
        k,
    )


def _exact_product(left: Column, right: Column) -> Column:
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def find_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams seen at least ``min_count`` times and more often than expected by chance, with their ``pmi``."""
    pair_count = col("pair_count")
    pairs, metrics = materialize_with_metrics(
        word_pairs(lines, 1)
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("pair_count")),
        total=F.sum(pair_count),
    )
    frequent_pairs = pairs.filter(pair_count >= min_count)
    for word_col in ("first_word", "second_word"):
        word_stats = pairs.groupBy(word_col).agg(
            F.sum(pair_count).alias(f"{word_col}_total"),
            count_if(pair_count >= min_count).alias("partners"),
        )
        totals, hot = materialize_sizes(
            word_stats.filter(col("partners") > 0), word_col, "partners"
        )
        frequent_pairs = salted_join(
            frequent_pairs, totals.drop("partners"), word_col, hot
        )

    observed = _exact_product(pair_count, lit(metrics["total"]))
    expected = _exact_product(col("first_word_total"), col("second_word_total"))
    pmi = log2(observed.cast("double") / expected.cast("double"))
    return frequent_pairs.filter(observed > expected).select(
        "first_word", "second_word", pair_count, pmi.alias("pmi")
    )
