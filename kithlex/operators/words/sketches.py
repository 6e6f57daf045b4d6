"""Bounded-size sketches that approximate a frequency table without shuffling the full vocabulary."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from kithlex.functions.tokens import whitespace_words
from kithlex.operators.words.counts import tokenize
from kithlex.sources.scratch import materialize_with_metrics

# 2^14 registers give a standard error of 0.8%.
VOCABULARY_SKETCH_BITS = 14

# Each sketch row overestimates a count by more than N/10,000 with probability at most 10,000/width, or 15%.
COUNT_SKETCH_ROWS = 5
COUNT_SKETCH_WIDTH = 1 << 16

# A frequent-items sketch tracking m items has a count error below this factor times N/m, even for omitted items.
_FREQUENT_ITEMS_ERROR = 5.25


def vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each corpus's distinct words, as ``(corpus, word_total, sketch)`` rows."""
    word = explode_outer(whitespace_words(col("line"))).alias("word")
    return (
        lines.select("corpus", word)
        .groupBy("corpus")
        .agg(
            count("word").alias("word_total"),
            hll_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts per corpus and overall from the output of :func:`vocabulary_sketches`."""
    per_corpus = sketches.select(
        lit("corpus").alias("grain"), "corpus", "word_total", "sketch"
    )
    overall = sketches.select(
        lit("all"), lit(""), F.sum("word_total"), hll_union_agg("sketch")
    )
    estimate = hll_sketch_estimate("sketch").alias("distinct_estimate")
    return (
        per_corpus.union(overall)
        .select("grain", "corpus", "word_total", estimate)
        .fillna(0)
    )


def frequent_words(
    lines: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return ``(word, count_estimate, word_total)`` for heavy hitters that make up at least ``share`` of the text.

    Estimates are accurate to within ``error * word_total``. Every word at or above ``share`` is reported, and none
    below ``share - 2 * error``. Each partition emits only its approximate top-k words; an omitted word's count in
    that partition is within the error bound.
    """
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    merged, metrics = materialize_with_metrics(
        tokenize(lines)
        .groupBy(spark_partition_id().alias("task"))
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k(word, {max_tracked}, {max_tracked})").alias("leaders"),
        )
        .select("words", posexplode_outer("leaders").alias("place", "leader"))
        .groupBy(col("leader.item").alias("word"))
        .agg(
            F.sum("leader.count").alias("count_estimate"),
            # Take each partition's word total from its first row only, to avoid double counting.
            F.sum(when(zeroifnull("place") == 0, col("words"))).alias("words"),
        ),
        total=F.sum("words"),
    )
    word_total = metrics["total"] or 0
    heavy_hitters = merged.filter(col("count_estimate") >= (share - error) * word_total)
    return heavy_hitters.select(
        "word", "count_estimate", lit(word_total).cast("bigint").alias("word_total")
    )


def _explode_sketch_cells(word: Column) -> Column:
    """Hash the word to a cell in each row of the count-min sketch and emit one output row per cell."""
    cells = (
        pmod(xxhash64(lit(row), word), lit(COUNT_SKETCH_WIDTH))
        + row * COUNT_SKETCH_WIDTH
        for row in range(COUNT_SKETCH_ROWS)
    )
    return explode(array(*cells)).alias("cell")


def count_sketch(lines: DataFrame) -> DataFrame:
    """Build a count-min sketch of all words as ``(cell, total)`` rows. Sketches can be merged by summing per cell."""
    return (
        tokenize(lines)
        .select(_explode_sketch_cells(col("word")))
        .groupBy("cell")
        .agg(count("*").alias("total"))
    )


def estimate_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``(word, count_estimate, word_total)`` from a :func:`count_sketch`. Counts are never underestimated."""
    first_row = sketch.filter(col("cell") < COUNT_SKETCH_WIDTH)
    return (
        words.select("word", _explode_sketch_cells(col("word")))
        # The sketch has a fixed number of cells, so it is safe to broadcast.
        .join(broadcast(sketch), "cell", "left")
        .groupBy("word")
        .agg(F.min(zeroifnull("total")).alias("count_estimate"))
        .withColumn("word_total", first_row.select(zeroifnull(F.sum("total"))).scalar())
    )
