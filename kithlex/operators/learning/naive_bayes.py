"""Classify messages by corpus using multinomial naive Bayes with add-one smoothing.

The model is stored as two tables rather than an in-memory matrix, so the vocabulary can be of any size. A word that
never occurs in a corpus contributes only that corpus's smoothing cost, so it needs no row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    ln,
    log1p,
    rint,
    sequence,
    struct,
)

from kithlex.operators.ranking import number_rows
from kithlex.operators.skew import frequent_keys, partitions_for, salted_join
from kithlex.operators.words.counts import count_words
from kithlex.sources.scratch import materialize_with_count, write_table


def train_corpus_model(lines: DataFrame, model_path: str) -> None:
    """Train a model and write its ``classes`` and ``words`` tables.

    Each class has a log ``prior`` and a ``cost`` subtracted for every in-vocabulary token of a message. Each word has
    ``evidence``: its smoothed log count in each class where it occurs.
    """
    counts, count_rows = materialize_with_count(count_words(lines, ["corpus"]))
    vocab_size, total_tokens = counts.select(
        count_distinct("word"), F.sum("word_count")
    ).first()
    class_tokens = F.sum("word_count")
    classes = counts.groupBy("corpus").agg(
        ln(class_tokens / lit(total_tokens)).alias("prior"),
        ln(class_tokens + vocab_size).alias("cost"),
    )
    classes = write_table(
        number_rows(classes, [], ["corpus"], "class_no"), f"{model_path}/classes"
    )
    class_word_counts = salted_join(
        counts, classes, "corpus", frequent_keys(counts, "corpus", count_rows)
    )
    evidence = collect_list(
        struct("class_no", log1p("word_count").alias("weight"))
    ).alias("evidence")
    write_table(class_word_counts.groupBy("word").agg(evidence), f"{model_path}/words")


def _class_sort_key(evidence: Column) -> Column:
    """Build a key that sorts the best class first: by descending score rounded to six decimals, then by name."""
    score = col("prior") - col("length") * col("cost") + evidence
    return struct((-rint(score * 1e6)).alias("level"), "corpus", score.alias("score"))


def classify_messages(messages: DataFrame, model_path: str) -> DataFrame:
    """Return ``(message_id, predicted_corpus, log_score)`` for each distinct message in ``(message_id, line)``.

    Each message is scored against the classes that contain any of its words. The only other possible winner is the
    best class with zero evidence, which depends only on message length and is computed once per length.
    """
    classes, model = (
        messages.sparkSession.read.parquet(f"{model_path}/{name}")
        for name in ("classes", "words")
    )
    class_count = classes.count()
    messages = messages.select("message_id", "line").distinct()
    words, word_rows = materialize_with_count(count_words(messages, ["message_id"]))
    known_words = salted_join(
        words, model, "word", frequent_keys(words, "word", word_rows)
    )
    lengths, message_count = materialize_with_count(
        known_words.select("message_id", "word_count")
        .union(messages.select("message_id", lit(0)))
        .groupBy("message_id")
        .agg(F.sum("word_count").alias("length"))
    )

    with_evidence = (
        known_words.repartition(
            partitions_for(words, word_rows * class_count), "message_id"
        )
        .select("message_id", "word_count", inline("evidence"))
        .groupBy("message_id", "class_no")
        .agg(F.sum(col("word_count") * col("weight")).alias("evidence"))
        .join(lengths, "message_id")
        .join(classes, "class_no")
        .groupBy("message_id")
        .agg(F.min(_class_sort_key(col("evidence"))).alias("supported"))
    )
    without_evidence = (
        lengths.select("length")
        .distinct()
        .withColumn("class_no", explode(sequence(lit(1), lit(max(class_count, 1)))))
        .join(classes, "class_no")
        .groupBy("length")
        .agg(F.min(_class_sort_key(lit(0.0))).alias("unsupported"))
    )
    best_class = least("supported", "unsupported")
    return (
        salted_join(
            lengths,
            without_evidence,
            "length",
            frequent_keys(lengths, "length", message_count),
            "left",
        )
        .join(with_evidence, "message_id", "left")
        .select(
            "message_id",
            best_class["corpus"].alias("predicted_corpus"),
            best_class["score"].alias("log_score"),
        )
    )
