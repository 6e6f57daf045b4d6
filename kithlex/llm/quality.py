"""Score text quality by weighted k-nearest-neighbour voting over latent semantic analysis (LSA) embeddings."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from kithlex.llm.batches import make_text_udf, unique_column_name
from kithlex.llm.characters import (
    SPACE,
    Characters,
    count_matrix,
    hash_slices,
    combine_hashes,
    find_runs,
    shape_table,
    l2_normalize_rows,
)
from kithlex.llm.sampling import sample_by_hash
from kithlex.llm.sections import count_by_sections
from kithlex.operators.skew import repartition_if_small

# Half of the terms are hashed words, which capture content. The rest are hashed word shapes, which capture style.
_TERMS_PER_TYPE = 1024
NUM_TERMS = 2 * _TERMS_PER_TYPE

QUALITY_THRESHOLD = 0.5

# Number of labelled vectors per block in the similarity search.
_EXAMPLES_PER_BLOCK = 4096


def term_counts(texts: list[str]) -> np.ndarray:
    """Return a row of ``NUM_TERMS`` counts for each text, computed over all its whitespace-delimited words.

    Each word contributes two terms: the word itself, and a shape feature that encodes the shapes of its first
    character and last two characters and whether it repeats the previous word.
    """
    return count_by_sections(_count_terms, texts)


def _count_terms(texts: list[str]) -> np.ndarray:
    characters = Characters.of(texts)
    starts, ends = find_runs(characters.kinds != SPACE)
    text_indices = characters.owners(starts)
    word_hashes = hash_slices(characters.codes, starts, ends)
    is_repeat = np.zeros(len(word_hashes), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    edge_positions = (starts, np.maximum(ends - 2, starts), ends - 1)
    shape_hashes = combine_hashes(
        is_repeat,
        *(shape_table()[characters.codes[positions]] for positions in edge_positions),
    )
    matrix_shape = (len(texts), _TERMS_PER_TYPE)
    buckets = (
        hashes.view(np.int64) & (_TERMS_PER_TYPE - 1)
        for hashes in (word_hashes, shape_hashes)
    )
    return np.hstack(
        [count_matrix(text_indices, columns, matrix_shape) for columns in buckets],
        dtype=np.float32,
    )


def _sparse_counts(texts: list[str]) -> list[bytes]:
    """Serialize each text's nonzero term counts as int32 values: the term indices, followed by their counts."""
    return [
        np.append(np.flatnonzero(row), row[row > 0]).astype(np.int32).tobytes()
        for row in term_counts(texts)
    ]


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply square-root TF-IDF, normalizing word and shape features separately so they carry equal weight."""
    feature_groups = (np.sqrt(counts) * idf).reshape(-1, _TERMS_PER_TYPE)
    return l2_normalize_rows(feature_groups).reshape(counts.shape)


def top_singular_vectors(
    matrix: np.ndarray, num_components: int, num_iterations: int = 4
) -> np.ndarray:
    """Return the top ``num_components`` right singular vectors as columns, using randomized subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], num_components + 16), np.float32
    )
    for _ in range(num_iterations):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (
        basis
        @ vt[singular_values > 1e-4 * singular_values.max(initial=0)][:num_components].T
    )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: labelled unit vectors, plus the IDF weights and LSA projection used to embed new texts."""

    rarity: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return l2_normalize_rows(_apply_tf_idf(counts, self.rarity) @ self.directions)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cosine similarities and labels of each vector's nearest neighbours, clipping negatives to zero."""
        # Non-negative floats sort in the same order as their bit patterns. Packing the label into the lowest bit lets
        # one top-k selection return both similarity and label, and breaks ties toward label 1 in any example order.
        top_k = np.zeros((len(vectors), self.neighbours), np.int32)
        for start in range(0, len(self.examples), _EXAMPLES_PER_BLOCK):
            block = slice(start, start + _EXAMPLES_PER_BLOCK)
            packed = (vectors @ self.examples[block].T).view(
                np.int32
            ) & ~1 | self.labels[block]
            top_k = np.partition(np.hstack([top_k, packed]), -self.neighbours)[
                :, -self.neighbours :
            ]
        return (top_k & ~1).view(np.float32), top_k & 1

    def score(self, texts: list[str]) -> np.ndarray:
        counts = term_counts(texts)
        similarities, labels = self.nearest(self.embed(counts))
        weights = similarities.astype(np.float64)
        total_weight = weights.sum(axis=1)
        fallback_scores = np.full(
            len(texts), self.labels.mean() if len(self.labels) else QUALITY_THRESHOLD
        )
        scores = np.divide(
            (weights * labels).sum(axis=1),
            total_weight,
            out=fallback_scores,
            where=total_weight > 0,
        )
        return np.where(counts.any(axis=1), scores, 0.0)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_192,
    dimensions: int = 64,
    num_neighbours: int = 7,
) -> QualityModel:
    """Fit a quality model on ``(doc_id, text)`` and ``(doc_id, label)`` rows, where 1 is high quality and 0 is low.

    Training uses the ``max_examples`` labelled documents with the smallest ID hashes, which bounds both the training
    cost and the size of the broadcast model. Other label values, null IDs and blank texts are ignored, and examples
    are deduplicated on text and label.
    """
    texts_df = documents.select("doc_id", "text")
    valid_labels_df = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    sampled_labels_df = sample_by_hash(
        valid_labels_df.join(texts_df, "doc_id", "left_semi"), max_examples
    )
    examples_df = (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .select("text", "label")
        .distinct()
    )
    counts_udf = make_text_udf(texts_df.sparkSession, _sparse_counts, "binary")
    counts_df = examples_df.select(
        xxhash64("text", "label").alias("key"),
        "label",
        counts_udf("text").alias("counts"),
    )
    rows = sorted(row for row in counts_df.collect() if row.counts)

    counts = np.zeros((len(rows), NUM_TERMS), np.float32)
    for dense_row, row in zip(counts, rows):
        term_indices, values = np.frombuffer(row.counts, np.int32).reshape(2, -1)
        dense_row[term_indices] = values
    example_labels = np.array([row.label for row in rows], np.int32)
    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tf_idf = _apply_tf_idf(counts, idf)
    components = top_singular_vectors(tf_idf, dimensions)
    return QualityModel(
        idf,
        components,
        l2_normalize_rows(tf_idf @ components),
        example_labels,
        num_neighbours,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the similarity-weighted fraction of high-quality neighbours of ``text``.

    Every text is compared with every example, without a shuffle. Null or blank texts score 0. A text with no similar
    example falls back to the mean training label, or 0.5 if the model has no examples. Similarity ties favour
    high-quality examples. Duplicate rows get identical scores, and an empty input produces an empty output.
    Very long texts are counted in sections, but a run without ASCII whitespace is never split.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: broadcast_model.value.score(texts),
        "double",
    )
    return repartition_if_small(documents).withColumn(output_col, score_udf("text"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged; see :func:`score_quality`."""
    score_col = unique_column_name(documents, "score")
    return (
        score_quality(documents, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )
