"""Find words at edit distance 1 from a more frequent word, without pairwise comparison.

A *pattern* is a word with one wildcard, which either replaces a character or is inserted. Two words are one insertion,
deletion or substitution apart if and only if they share a pattern. The number of words per pattern is bounded by the
alphabet size, and running counts within a pattern give each word's number of more frequent candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    count_if,
    desc,
    lag,
    length,
    lit,
    posexplode,
    split,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from kithlex.operators.ranking import number_rows
from kithlex.operators.skew import frequent_keys, partitions_for, salted_join
from kithlex.sources.scratch import materialize_with_count, materialize_with_metrics


def _edit_patterns(words: DataFrame) -> DataFrame:
    """Generate one row per word and pattern, with hashes of the substrings ``before`` and ``after`` the wildcard.

    Rolling hashes keep the cost linear in the word length. Each is the XOR of the hashes of every character paired
    with its offset from the corresponding end of the word, which an edit at the wildcard does not change.

    Deleting any character in a run of identical ones gives the same word, so only the first is flagged ``deletes``.
    """
    character = col("character")
    position = col("place")
    word_length = col("size")
    # A trailing null sentinel represents the wildcard at the end of the word.
    exploded_chars = posexplode(array_append(split("word", ""), None)).alias(
        "place", "character"
    )
    characters = words.withColumn("size", length("word")).select(
        "number", "word_count", "size", exploded_chars
    )
    char_hashes = {
        "head": xxhash64(character, position),
        "tail": xxhash64(character, word_length - position),
    }
    word_window = Window.partitionBy("number").orderBy("place")
    running_window, full_window = (
        word_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    rolling_columns = {
        "before": bit_xor("head").over(running_window).bitwiseXOR(col("head")),
        "beyond": bit_xor("tail")
        .over(running_window)
        .bitwiseXOR(bit_xor("tail").over(full_window)),
        "starts_run": ~lag(character).over(word_window).eqNullSafe(character),
    }
    insertion = [col("beyond").bitwiseXOR(col("tail")), lit(False), lit(False)]
    wildcards = stack(lit(2), *insertion, "beyond", lit(True), "starts_run").alias(
        "after", "fills", "deletes"
    )
    patterns = (
        characters.withColumns(char_hashes)
        .withColumns(rolling_columns)
        .select("*", wildcards)
        .filter("NOT fills OR place < size")
    )
    return patterns.select(
        "number", "word_count", "before", "after", "fills", "deletes"
    )


def suggest_spellings(counts: DataFrame) -> DataFrame:
    """Return ``(word, word_count, suggested_word, suggested_count, alternative_count)`` from a frequency table.

    A word's alternatives are the strictly more frequent words at edit distance 1, measured in code points. The most
    frequent one is suggested, with ties broken by UTF-8 byte order. Words without an alternative are omitted.
    """
    ranked = number_rows(counts, [], [desc("word_count"), "word"], "number")
    words, metrics = materialize_with_metrics(
        ranked, characters=zeroifnull(F.sum(length("word")))
    )
    more_frequent_window = Window.partitionBy("before", "after").orderBy(
        desc("word_count")
    )
    more_frequent_window = more_frequent_window.rangeBetween(
        Window.unboundedPreceding, -1
    )

    def count_more_frequent(condition: Column) -> Column:
        return count_if(condition).over(more_frequent_window)

    is_substitution = col("fills")
    is_deletion = col("deletes")
    deletion_count = when(is_deletion, count_more_frequent(~is_substitution)).otherwise(
        0
    )
    alternative_count = when(
        is_substitution, count_more_frequent(is_substitution) + deletion_count
    ).otherwise(count_more_frequent(is_deletion))
    matches, match_count = materialize_with_count(
        _edit_patterns(
            words.repartition(partitions_for(words, metrics["characters"]), "number")
        )
        .select(
            "number",
            alternative_count.alias("alternatives"),
            F.min("number").over(more_frequent_window).alias("best"),
        )
        .dropna(subset="best")
        .groupBy("number")
        .agg(
            F.min("best").alias("best"),
            F.sum("alternatives").alias("alternative_count"),
        )
    )
    suggestions = words.select("number", "word", "word_count").toDF(
        "best", "suggested_word", "suggested_count"
    )
    joined = salted_join(
        matches, suggestions, "best", frequent_keys(matches, "best", match_count)
    ).join(words, "number")
    return joined.select(
        "word", "word_count", "suggested_word", "suggested_count", "alternative_count"
    )
