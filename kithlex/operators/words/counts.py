"""Word frequencies. Every operator here reads text from the ``line`` column and ignores null lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    count_distinct,
    explode,
    posexplode,
    when,
    zeroifnull,
)

from kithlex.functions.records import parse_count
from kithlex.functions.tokens import (
    Tokenizer,
    normalize_word,
    space_tokens,
    whitespace_words,
)

# The largest count that a program with signed 32-bit counters can write.
MAX_32_BIT_COUNT = 2_147_483_647


def tokenize(
    lines: DataFrame, by: Sequence[str] = (), tokenizer: Tokenizer = whitespace_words
) -> DataFrame:
    """Return one ``(*by, word)`` row per word occurrence."""
    return lines.select(*by, explode(tokenizer(col("line"))).alias("word"))


def count_words(
    lines: DataFrame, by: Sequence[str] = (), tokenizer: Tokenizer = whitespace_words
) -> DataFrame:
    """Return ``(*by, word, word_count)``. Map-side aggregation keeps frequent words from causing skew."""
    return (
        tokenize(lines, by, tokenizer)
        .groupBy(*by, "word")
        .agg(count("*").alias("word_count"))
    )


def count_with_both_tokenizers(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, word, whitespace_count, space_count)``, with 0 where a tokenizer does not produce the word.

    The text is split only once, on spaces. Whitespace counts are derived by splitting the distinct tokens further.
    """
    token_and_parts = concat(array("word"), whitespace_words(col("word")))
    is_token = col("position") == 0
    return (
        count_words(lines, by, space_tokens)
        .select(
            *by, "word_count", posexplode(token_and_parts).alias("position", "word")
        )
        .groupBy(*by, "word")
        .agg(
            F.sum(when(is_token, 0).otherwise(col("word_count"))).alias(
                "whitespace_count"
            ),
            F.sum(when(is_token, col("word_count")).otherwise(0)).alias("space_count"),
        )
    )


def count_normalized_words(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(word, word_count, form_count)``, ignoring case, accent encoding and surrounding punctuation.

    Tokens are counted first, so each distinct form is normalized once.
    """
    normalized_word = normalize_word(col("word")).alias("word")
    return (
        count_words(lines)
        # Dropping empty words with a filter would make Spark normalize every token twice.
        .select(
            explode(array_remove(array(normalized_word), "")).alias("word"),
            "word_count",
        )
        .groupBy("word")
        .agg(F.sum("word_count").alias("word_count"), count("*").alias("form_count"))
        .join(stop_words.select(normalized_word), "word", "left_anti")
    )


def check_count_lines(lines: DataFrame, max_count: int = MAX_32_BIT_COUNT) -> DataFrame:
    """Parse and validate lines from count files, adding ``word``, ``word_count`` and ``valid``."""
    parsed = lines.select("*", *parse_count(col("line")))
    return parsed.withColumn("valid", zeroifnull("word_count").between(1, max_count))


def merge_runs(checked_lines: DataFrame) -> DataFrame:
    """Aggregate valid count lines from all runs, identified by ``run_name``, into ``(word, word_count, run_count)``.

    A run should write each word once, so identical lines within a run are deduplicated.
    """
    return (
        checked_lines.filter("valid")
        .select("run_name", "line", "word", "word_count")
        .distinct()
        .groupBy("word")
        .agg(
            F.sum("word_count").alias("word_count"),
            count_distinct("run_name").alias("run_count"),
        )
    )
