"""Rankings, profiles and comparisons built on frequency tables. Words are sorted in UTF-8 byte order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    length,
    lit,
    ln,
    regr_slope,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from kithlex.operators.ranking import (
    ascending_pairs,
    number_rows,
    running_totals,
    top_k,
)
from kithlex.operators.skew import read_in_tasks, tasks_for
from kithlex.operators.words.counts import count_words
from kithlex.operators.words.positions import FILE, count_by_file, with_file_count
from kithlex.settings import BLOCK_ROWS, SHUFFLE_PARTITIONS
from kithlex.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def index_vocabulary(counts: DataFrame) -> DataFrame:
    """Return ``(word, word_id, word_count)`` with sequential 1-based IDs assigned in word order."""
    return number_rows(counts, [], ["word"], "word_id").select(
        "word", "word_id", "word_count"
    )


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add each word's frequency ``rank`` and the ``cumulative_share`` of all occurrences through that rank."""
    counts, metrics = materialize_with_metrics(counts, total=F.sum("word_count"))
    sort_keys = [desc("word_count"), "word"]
    ranked = running_totals(
        counts, [], sort_keys, rank=lit(1), covered=col("word_count")
    )
    share = col("covered") / lit(metrics["total"])
    return ranked.select("word", "word_count", "rank", share.alias("cumulative_share"))


def top_words(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Return each corpus's ``k`` most frequent words not in ``stop_words``, with their share of all its words."""
    counts = materialize(count_words(lines, ["corpus"]))
    totals = counts.groupBy("corpus").agg(F.sum("word_count").alias("total"))
    top_counts = top_k(
        counts.join(stop_words, "word", "left_anti"),
        ["corpus"],
        [desc("word_count"), "word"],
        k,
    )
    share = col("word_count") / col("total")
    return top_counts.join(totals, "corpus").select(
        "corpus", "word", "word_count", "rank", share.alias("word_share")
    )


def _zipf_slopes(histogram: DataFrame) -> DataFrame:
    """Fit each corpus's slope of log count on log rank, given its number of ``words`` at each ``word_count``.

    Words with equal counts have consecutive ranks, so ranks are generated as ranges without sorting the vocabulary.
    """
    block_size = BLOCK_ROWS.of(histogram)
    last_rank = col("last_rank")
    start_rank = col("start")
    return (
        histogram.withColumn(
            "last_rank",
            F.sum("words").over(
                Window.partitionBy("corpus").orderBy(desc("word_count"))
            ),
        )
        .withColumn(
            "start",
            explode(sequence(last_rank - col("words") + 1, last_rank, lit(block_size))),
        )
        .repartition(SHUFFLE_PARTITIONS.of(histogram), "corpus", "start")
        .withColumn(
            "rank",
            explode(
                sequence(start_rank, least(start_rank + block_size - 1, last_rank))
            ),
        )
        .groupBy("corpus")
        .agg(regr_slope(ln("word_count"), ln("rank")).alias("zipf_slope"))
    )


def profile_corpora(lines: DataFrame) -> DataFrame:
    """Compute each corpus's size, vocabulary richness and rank-frequency (Zipf) slope."""
    histogram = materialize(
        count_words(lines, ["corpus"])
        .groupBy("corpus", "word_count")
        .agg(count("*").alias("words"), F.sum(length("word")).alias("letters"))
    )
    word_count = col("word_count")
    word_total = F.sum(word_count * col("words"))
    vocabulary_stats = histogram.groupBy("corpus").agg(
        word_total.alias("word_total"),
        F.sum("words").alias("distinct_words"),
        F.sum(when(word_count == 1, col("words"))).alias("single_words"),
        (F.sum(word_count * col("letters")) / word_total).alias("mean_word_length"),
    )
    return (
        lines.groupBy("corpus")
        .agg(
            count_distinct("file_name").alias("file_count"),
            count("line").alias("line_count"),
        )
        .join(vocabulary_stats, "corpus", "left")
        .join(_zipf_slopes(histogram), "corpus", "left")
        .fillna(0, ["word_total", "distinct_words", "single_words"])
    )


def keywords_by_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each file's top ``k`` words, ranked by TF-IDF ``score``."""
    counts, row_count = materialize_with_count(count_by_file(lines, count_repeats=True))
    file_total = counts.select(*FILE).distinct().count()
    score = col("word_count") * ln(lit(file_total) / col("file_count"))
    # Size the read tasks by row count, since they also sort their rows for the per-file top-k.
    scored = with_file_count(
        read_in_tasks(counts, tasks_for(counts, row_count))
    ).select(
        *FILE,
        "word",
        "word_count",
        score.alias("score"),
        F.round(score, 9).alias("rounded"),
    )
    return top_k(scored, FILE, [desc("rounded"), "word"], k).drop("rounded")


def compare_corpora(lines: DataFrame) -> DataFrame:
    """Compute the shared word count, Jaccard index and cosine similarity for each pair of corpora that have words."""
    counts = materialize(count_words(lines, ["corpus"]))
    weight = col("word_count").cast("double")
    left, right = (
        counts.select(
            "word",
            col("corpus").alias(f"corpus_{side}"),
            weight.alias(f"weight_{side}"),
        )
        for side in "ab"
    )
    # Each word has at most one row per corpus, so frequent words do not skew the join.
    overlaps = (
        left.join(right, "word")
        .filter(col("corpus_a") < col("corpus_b"))
        .groupBy("corpus_a", "corpus_b")
        .agg(
            count("*").alias("shared"),
            F.sum(col("weight_a") * col("weight_b")).alias("dot"),
        )
    )
    corpus_stats = counts.groupBy("corpus").agg(
        count("*").alias("words"), F.sum(weight * weight).alias("square")
    )
    shared_count = zeroifnull("shared")
    cosine = zeroifnull("dot") / sqrt(col("low.square") * col("high.square"))
    return (
        ascending_pairs(corpus_stats, "corpus")
        .withColumns({"corpus_a": col("low.corpus"), "corpus_b": col("high.corpus")})
        .join(overlaps, ["corpus_a", "corpus_b"], "left")
        .select(
            "corpus_a",
            "corpus_b",
            shared_count.alias("shared_words"),
            (
                shared_count / (col("low.words") + col("high.words") - shared_count)
            ).alias("jaccard"),
            least(cosine, lit(1.0)).alias("cosine"),
        )
    )
