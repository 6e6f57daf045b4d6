"""Word embeddings learned from co-occurrence counts.

The positive pointwise mutual information (PPMI) matrix of nearby words is factorized by randomized subspace
iteration. It stays distributed throughout; only a Gram matrix of the embedding dimension is collected to the driver.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    ln,
    octet_length,
    pandas_udf,
    posexplode,
    sort_array,
    stack,
    struct,
    zeroifnull,
)

from kithlex.functions.vectors import (
    random_vector,
    sum_vectors,
    unit_length,
    vector_bytes,
)
from kithlex.operators.graph.network import ROW_BYTES, routing
from kithlex.operators.learning.neighbours import RECALL, best_matches
from kithlex.operators.ranking import top_k
from kithlex.operators.skew import HotKeys, common_key_join, materialize_sizes
from kithlex.operators.words.association import co_occurrences
from kithlex.operators.words.counts import count_words
from kithlex.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)


def _association_matrix(
    lines: DataFrame, vocab: DataFrame
) -> tuple[DataFrame, HotKeys | None, int]:
    """Return the ``(word, related_word, weight)`` matrix over ``vocab``, its hot keys and a row count upper bound.

    The matrix is symmetric, so only the upper triangle is materialized and joined.
    """
    word_cols = ["word", "related_word"]
    pairs, metrics = materialize_with_metrics(
        co_occurrences(lines).where(col("word") < col("related_word")),
        total=2 * F.sum("pair_count"),
        rows=2 * count("*"),
    )
    occurrences = pairs.select(explode(array(*word_cols)).alias("word"), "pair_count")
    word_stats = occurrences.groupBy("word").agg(
        F.sum("pair_count").alias("mass"), count("*").alias("partners")
    )
    marginals, hot = materialize_sizes(
        word_stats.join(vocab, "word", "left_semi"), "word", "partners"
    )
    for word_col in word_cols:
        renamed = marginals.toDF(word_col, f"{word_col}_mass", "partners")
        pairs = common_key_join(pairs, renamed, word_col, "partners", hot).drop(
            "partners"
        )
    pmi = ln(
        col("pair_count")
        / col("word_mass")
        / col("related_word_mass")
        * lit(metrics["total"])
    )
    # Discount rare pairs, since a pair seen once or twice can have a high PMI by chance.
    weight = pmi * col("pair_count") / (col("pair_count") + 2)
    upper = pairs.where(pmi > 0).select(*word_cols, weight.alias("weight"))
    return (
        upper.select(
            stack(lit(2), *word_cols, *reversed(word_cols)).alias(*word_cols), "weight"
        ),
        hot,
        metrics["rows"],
    )


def _orthonormalize(vectors: DataFrame, size: int) -> DataFrame:
    """Whiten the coordinates, preserving their span, so they do not all converge to the same direction."""
    coordinates = vectors.select("vector", posexplode("vector").alias("index", "value"))
    gram = np.zeros((size, size))
    for index, row in (
        coordinates.groupBy("index").agg(sum_vectors("vector", size, "value")).collect()
    ):
        gram[index] = row
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_nonzero = eigvals > 1e-10 * eigvals.max()
    whitening = (
        eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero]) @ eigvecs[:, is_nonzero].T
    )

    @pandas_udf("array<double>")
    def whiten(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(batch) @ whitening))

    return vectors.withColumn("vector", whiten("vector"))


def embed_words(
    lines: DataFrame, min_count: int = 10, size: int = 32, steps: int = 3
) -> DataFrame:
    """Return ``(word, word_count, embedding)`` with a unit vector for each word seen at least ``min_count`` times."""
    vocab, metrics = materialize_with_metrics(
        count_words(lines).where(col("word_count") >= min_count),
        words=count("*"),
        word_bytes=zeroifnull(F.sum(octet_length("word"))),
    )
    matrix, hot, edge_count = _association_matrix(lines, vocab)
    # Add low-weight self-loops so that isolated words still keep a vector.
    edges = matrix.union(vocab.select("word", "word", lit(1e-3))).toDF(
        "user_id", "friend_id", "weight"
    )
    vectors = vocab.select("word", random_vector(col("word"), size)).toDF(
        "user_id", "vector"
    )
    checkpointer = IterationCheckpointer()
    state_bytes = metrics["word_bytes"] + metrics["words"] * (
        ROW_BYTES + vector_bytes(size)
    )
    with routing(edges, hot, state_bytes, edge_count) as send:
        for step in range(steps):
            basis = _orthonormalize(vectors, size) if step else vectors
            vectors, _ = checkpointer.checkpoint(
                send(basis)
                .groupBy("user_id")
                .agg(sum_vectors("vector", size, "weight"))
            )
    return vocab.join(
        vectors.select("user_id", unit_length("vector")).toDF("word", "embedding"),
        "word",
    )


def with_nearest_words(
    embeddings: DataFrame, k: int = 10, recall: float = RECALL
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest words by cosine similarity, space-separated and nearest first.

    The search is approximate and targets the given ``recall``. A recall of 1 makes it exact.
    """
    embeddings = materialize(embeddings)
    points = embeddings.select("word", "embedding", lit(k), lit(True)).toDF(
        "id", "vector", "wanted", "offered"
    )
    sorted_matches = sort_array(collect_list(struct("rank", "match_id"))).getField(
        "match_id"
    )
    neighbours = (
        top_k(best_matches(points, k, recall), ["id"], [desc("score"), "match_id"], k)
        .groupBy(col("id").alias("word"))
        .agg(array_join(sorted_matches, " ").alias("neighbours"))
    )
    return embeddings.join(neighbours, "word", "left").fillna({"neighbours": ""})
