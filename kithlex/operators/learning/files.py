"""Clustering and topic modelling of text files, trained on the full word counts of every file.

Feature hashing maps words to a fixed number of terms, so model size stays bounded as the vocabulary grows.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lit,
    ln,
    log1p,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from kithlex.operators.learning.topics import fit_topics
from kithlex.operators.ranking import top_k
from kithlex.operators.skew import (
    frequent_keys,
    partitions_for,
    read_in_tasks,
    salted_join,
    tasks_for,
)
from kithlex.operators.words.positions import FILE, count_by_file, with_file_count
from kithlex.settings import HOT_KEY_ROWS, TASK_ROWS
from kithlex.sources.scratch import materialize, materialize_with_count, scratch_path

# Rare words say little about file similarity. A word's weight is halved at this document frequency.
_FEW_FILES = 4

# Vector entries are smaller than rows, so this many count as one row against the per-task row limit.
_CELLS_PER_ROW = 8


@dataclass(frozen=True)
class _BagsOfWords:
    counts: DataFrame
    """``(corpus, file_name, word, word_count, term)``, with term indices from 1 to ``term_count``."""
    count_rows: int
    term_count: int

    @classmethod
    def of(cls, lines: DataFrame, bucket_count: int) -> "_BagsOfWords":
        """Hash words into ``bucket_count`` buckets and assign a term index to each non-empty bucket."""
        bucket = pmod(F.hash("word"), lit(bucket_count))
        counts, count_rows = materialize_with_count(
            count_by_file(lines, count_repeats=True)
        )
        counts = counts.withColumn("slot", bucket)
        occupied = (
            counts.select("slot")
            .distinct()
            .select(posexplode(sort_array(collect_list("slot"))))
        )
        terms, term_count = materialize_with_count(
            occupied.toDF("term", "slot").withColumn("term", col("term") + 1)
        )
        return cls(
            counts.join(broadcast(terms), "slot").drop("slot"), count_rows, term_count
        )

    def vectors(self, term_freq: Column) -> DataFrame:
        """Return ``(corpus, file_name, word_total, features)``, where ``features`` is a sparse TF-IDF vector.

        ``term_freq`` is weighted by inverse document frequency so that words common to all files do not dominate.

        Element 0 is a small constant that prevents zero vectors. Vectors are written in Spark ML's storage layout
        and read back as ``VectorUDT``, so they never pass through Python. Weights are summed as decimals, so
        identical files get identical vectors regardless of row order.
        """
        file_count, max_distinct_words = (
            self.counts.groupBy(*FILE)
            .count()
            .select(count("*"), F.max("count"))
            .first()
        )
        doc_freq = col("file_count")
        task_rows = TASK_ROWS.of(self.counts)
        weight = (
            term_freq
            * ln((file_count + 1) / doc_freq)
            * doc_freq
            / (doc_freq + _FEW_FILES)
        )
        entry = struct("term", "weight")
        features = struct(
            lit(0).cast("tinyint").alias("type"),
            lit(self.term_count + 1).alias("size"),
            array_prepend("cells.term", 0).alias("indices"),
            array_prepend(col("cells.weight").cast("array<double>"), 1e-6).alias(
                "values"
            ),
        )
        counts = with_file_count(self.counts).drop("word")
        if (max_distinct_words or 0) <= task_rows:
            # Every file fits in a task, so both aggregations can share one shuffle.
            counts = counts.repartition(tasks_for(counts, self.count_rows), *FILE)
        tasks = self.count_rows // (_CELLS_PER_ROW * task_rows)
        files = (
            counts.groupBy(*FILE, "term")
            .agg(
                F.sum("word_count").alias("word_count"),
                F.sum(weight.cast("decimal(28, 9)")).alias("weight"),
            )
            .groupBy(*FILE)
            .agg(
                F.sum("word_count").alias("word_total"),
                sort_array(collect_list(entry)).alias("cells"),
            )
            .select(*FILE, "word_total", features.alias("features"))
            # Partition and sort by content so file names do not affect random sampling.
            .repartition(
                max(partitions_for(counts, self.count_rows), tasks), "features"
            )
            .sortWithinPartitions(xxhash64("features"))
        )
        path = scratch_path(files.sparkSession, "vectors")
        files.write.parquet(path)
        schema = files.drop("features").schema.add("features", VectorUDT())
        return read_in_tasks(
            files.sparkSession.read.schema(schema).parquet(path), tasks
        )


def cluster_by_word_use(
    lines: DataFrame,
    clusters: int = 10,
    max_terms: int = 1 << 17,
    iterations: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Return ``(corpus, file_name, word_total, cluster_id)`` per file with words, using spherical k-means on TF-IDF."""
    bags = _BagsOfWords.of(lines, max_terms)
    files = bags.vectors(log1p("word_count"))
    if bags.count_rows:
        files = (
            KMeans(k=clusters, distanceMeasure="cosine", maxIter=iterations, seed=seed)
            .fit(files)
            .transform(files)
        )
    cluster = col("prediction") if bags.count_rows else lit(0)
    return files.select(*FILE, "word_total", cluster.cast("bigint").alias("cluster_id"))


def _top_topic_words(
    bags: _BagsOfWords, top_terms: DataFrame, doc_topics: DataFrame, top_n: int
) -> DataFrame:
    """Return ``(topic_id, topic_words)``, resolving hash collisions to the word most used in the topic's files."""
    term_ranks = top_terms.select(
        col("topic").alias("topic_id"), posexplode("termIndices").alias("place", "term")
    )
    counts = bags.counts.join(broadcast(term_ranks), "term")
    join_keys = list(reversed(FILE))
    counts = salted_join(
        counts,
        doc_topics,
        join_keys,
        frequent_keys(counts, join_keys[0], bags.count_rows),
    )
    weighted_count = F.sum(col("word_count") * col("mix")[col("topic_id")]).alias(
        "mass"
    )
    word_weights = counts.groupBy("topic_id", "place", "word").agg(weighted_count)
    top_words = top_k(word_weights, ["topic_id", "place"], [desc("mass"), "word"], 1)
    sorted_words = sort_array(collect_list(struct("place", "word"))).getField("word")
    return top_words.groupBy("topic_id").agg(
        array_join(F.slice(sorted_words, 1, top_n), " ").alias("topic_words")
    )


def learn_topics(
    lines: DataFrame,
    topics: int = 10,
    top_n: int = 10,
    max_terms: int = 1 << 16,
    iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``(corpus, file_name, topic_id, topic_share, topic_words)`` using latent Dirichlet allocation.

    Every iteration trains on all files. Each file with words gets one row per topic, and its shares sum to 1.
    ``topic_words`` holds the topic's ``top_n`` words, space-separated in descending order of probability.
    """
    bags = _BagsOfWords.of(lines, max_terms)
    files = bags.vectors(col("word_count"))
    if not bags.count_rows:
        defaults = {
            "topic_id": lit(0).cast("bigint"),
            "topic_share": lit(0.0),
            "topic_words": lit(""),
        }
        return files.select(*FILE).withColumns(defaults)

    lda = LDA(
        k=topics, maxIter=iterations, subsamplingRate=1.0, learningOffset=1.0, seed=seed
    )
    # Batching files is not worth the overhead when they all fit in one task.
    if bags.count_rows <= HOT_KEY_ROWS.of(files):
        model = lda.fit(files)
        doc_topics = materialize(
            model.transform(files).select(
                *FILE, vector_to_array("topicDistribution").alias("mix")
            )
        )
        top_terms = model.describeTopics(top_n + 1)
    else:
        weights, doc_topics = fit_topics(files, lda)
        top_indices = (-weights).argsort(axis=1, kind="stable")[:, : top_n + 1].tolist()
        top_terms = files.sparkSession.createDataFrame(
            enumerate(top_indices), "topic int, termIndices array<int>"
        )
    topic_words = _top_topic_words(bags, top_terms, doc_topics, top_n)
    return (
        doc_topics.select(*FILE, posexplode("mix").alias("topic_id", "topic_share"))
        .join(broadcast(topic_words), "topic_id", "left")
        .select(*FILE, col("topic_id").cast("bigint"), "topic_share", "topic_words")
        .fillna({"topic_words": ""})
    )
