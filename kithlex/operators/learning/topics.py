"""Latent Dirichlet allocation for large corpora, using variational Bayes (Hoffman, Blei and Bach, 2010).

Initialization, priors and learning rates match Spark ML's online optimizer when each iteration uses the full corpus.
Inferring per-document topic mixtures dominates the runtime, so each task vectorizes inference over many documents and
accelerates the fixed-point iteration by extrapolation (SQUAREM; Varadhan and Roland, 2008).
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType, StructType

from kithlex.operators.parcels import (
    PAYLOAD_SCHEMA,
    Arrays,
    to_payload_batch,
    group_by_block,
    iter_chunks,
    offsets,
    opened,
    pack,
)
from kithlex.sources.scratch import materialize, releasing_shuffles
from kithlex.sources.shipping import distribute_package

_CHUNK_BYTES = 16 << 20

# Documents of similar length are processed in groups of about this many terms.
_GROUP_TERMS = 1 << 16

# Per-task partial sums are merged in blocks of this many terms.
_RANGE_TERMS = 1 << 14

# A mixture has converged once its mean absolute change per update is within the tolerance or a few rounding errors.
_TOLERANCE, _ROUNDING_ERRORS = 1e-3, 16

# After this many extrapolations, fall back to plain double-precision updates, which are guaranteed to converge.
_MAX_EXTRAPOLATIONS = 100

_MAX_STEP_LENGTH = 256

# Products of smaller factors could underflow in single precision.
_MIN_LOG = -40


def _digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 4
    inv_square = 1 / (shifted * shifted)
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return series - 1 / x - 1 / (x + 1) - 1 / (x + 2) - 1 / (x + 3)


def _trigamma(x: np.ndarray) -> np.ndarray:
    inverse = 1 / (x + 6)
    return (
        inverse
        + inverse**2 / 2
        + inverse**3 / 6
        - inverse**5 / 30
        + sum((x + i) ** -2.0 for i in range(6))
    )


def _expected_logs(concentrations: np.ndarray) -> np.ndarray:
    return _digamma(concentrations) - _digamma(
        concentrations.sum(axis=-1, keepdims=True)
    )


def _normalized_exp(
    logs: np.ndarray, dtype: type | np.dtype = np.float32
) -> np.ndarray:
    """Exponentiate and scale each row to a maximum of 1. Only the ratios affect a word's topic assignment."""
    return np.exp(np.maximum(logs - logs.max(axis=-1, keepdims=True), _MIN_LOG)).astype(
        dtype, order="C"
    )


def _update_mixtures(
    terms: np.ndarray, weights: np.ndarray, prior: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    topic_factors = _normalized_exp(_digamma(mixtures), terms.dtype)
    scaled_weights = weights / (topic_factors[:, None] @ terms)[:, 0]
    return prior + topic_factors * (terms @ scaled_weights[:, :, None])[:, :, 0]


def _infer_mixtures(
    terms: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer each document's topic weights. ``terms`` holds the factors, indexed by (document, topic, term)."""
    mixtures = _update_mixtures(terms, weights, prior, np.ones(terms.shape[:2]))
    result, rows = np.empty_like(mixtures), np.arange(len(mixtures))
    is_active, max_step = np.ones(len(rows), bool), np.full((len(rows), 1), 4.0)
    for iteration in count():
        first = _update_mixtures(terms, weights, prior, mixtures)
        second = _update_mixtures(terms, weights, prior, first)
        tolerance = np.maximum(
            _TOLERANCE,
            _ROUNDING_ERRORS * np.finfo(terms.dtype).eps * second.mean(axis=1),
        )
        result[rows[is_active]] = second[is_active]
        is_active &= np.abs(second - first).mean(axis=1) > tolerance
        if not is_active.any():
            return result
        if iteration < _MAX_EXTRAPOLATIONS:
            delta = first - mixtures
            curvature = second - 2 * first + mixtures
            step = np.linalg.norm(delta, axis=1) / (
                np.linalg.norm(curvature, axis=1) + 1e-15
            )
            step = np.clip(step[:, None], 1, max_step)
            max_step = np.where(
                step == max_step, np.minimum(2 * max_step, _MAX_STEP_LENGTH), max_step
            )
            extrapolated = np.maximum(
                mixtures + 2 * step * delta + step**2 * curvature,
                np.maximum(second / 4, prior),
            )
            mixtures = _update_mixtures(terms, weights, prior, extrapolated)
        else:
            mixtures, terms = second, terms.astype(np.float64, copy=False)
        if is_active.mean() < 0.7:
            terms, weights, mixtures, rows, max_step, is_active = (
                values[is_active]
                for values in (terms, weights, mixtures, rows, max_step, is_active)
            )


def _infer_document_groups(
    chunk: Arrays, term_factors: np.ndarray, prior: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, term ids, term factors, zero-padded weights and mixtures for each group of documents."""
    lengths = chunk["lengths"]
    starts = offsets(chunk["lengths"])
    for _, bucket_rows in group_by_block((4 * np.log1p(lengths)).astype(int)):
        positions = np.arange(lengths[bucket_rows].max())
        group_size = max(_GROUP_TERMS // len(positions), 1)
        for rows in np.split(
            bucket_rows, range(group_size, len(bucket_rows), group_size)
        ):
            is_term = positions < lengths[rows, None]
            flat_indices = (starts[rows, None] + positions) * is_term
            term_ids = chunk["ids"][flat_indices]
            weights = chunk["weights"][flat_indices] * is_term
            terms = np.ascontiguousarray(
                term_factors.take(term_ids, axis=0).transpose(0, 2, 1)
            )
            yield rows, term_ids, terms, weights, _infer_mixtures(terms, weights, prior)


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        term_ids = chunk["indices"]
        weights = chunk["values"].flatten().to_numpy().astype(np.float32)
        payload = pack(
            lengths=term_ids.value_lengths().to_numpy(),
            ids=term_ids.flatten().to_numpy(),
            weights=weights,
        )
        yield pa.record_batch(
            {
                "keys": pa.ListArray.from_arrays([0, len(chunk)], chunk["key"]),
                "parcel": [payload],
            }
        )


def _sums(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's per-topic sums of term weights and expected log proportions, and its document count."""
    term_factors, prior = model.value
    sums = np.zeros((len(prior), len(term_factors) + 2))
    for chunk in (chunk for batch in batches for chunk in opened(batch)):
        for rows, term_ids, terms, weights, mixtures in _infer_document_groups(
            chunk, term_factors, prior
        ):
            expected_logs = _expected_logs(mixtures)
            term_ids = term_ids.ravel().astype(np.intp)
            topic_factors = _normalized_exp(expected_logs)
            scaled_weights = (weights / (topic_factors[:, None] @ terms)[:, 0]).astype(
                np.float64
            )
            for topic_sums, factor in zip(sums, topic_factors.T):
                np.add.at(
                    topic_sums, term_ids, (scaled_weights * factor[:, None]).ravel()
                )
            sums[:, -2] += expected_logs.sum(axis=0)
            sums[:, -1] += len(rows)
    sums[:, :-2] *= term_factors.T
    blocks = np.split(
        sums.astype(np.float32),
        range(_RANGE_TERMS, sums.shape[1], _RANGE_TERMS),
        axis=1,
    )
    yield to_payload_batch(
        (block_id, pack(sums=block)) for block_id, block in enumerate(blocks)
    )


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    total = sum(part["sums"].astype(np.float64) for part in opened(parts))
    return pa.table(to_payload_batch([(parts["block"][0].as_py(), pack(sums=total))]))


def _infer_topic_shares(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    term_factors, prior = model.value
    for batch in batches:
        for keys, chunk in zip(batch["keys"], opened(batch)):
            shares = np.empty((len(keys), len(prior)))
            for rows, *_, mixtures in _infer_document_groups(
                chunk, term_factors, prior
            ):
                shares[rows] = mixtures / mixtures.sum(axis=1, keepdims=True)
            document_shares = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * len(prior), shares.ravel()
            )
            yield pa.record_batch({"key": keys.values, "mix": document_shares})


def _update_prior(
    prior: np.ndarray, mean_logs: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood mixture prior, provided the result stays positive."""
    gradient = mean_logs - _expected_logs(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated if (updated > 0).all() else prior


def fit_topics(documents: DataFrame, lda: LDA) -> tuple[np.ndarray, DataFrame]:
    """Fit LDA and return the topic-term weights and the documents, with ``mix`` replacing the sparse ``features``.

    ``lda`` supplies the number of topics and iterations, the learning rate schedule and the seed.
    """
    spark = documents.sparkSession
    key_schema = documents.drop("features").schema
    distribute_package(spark)
    features = unwrap_udt("features")
    rows = documents.select(
        struct(*key_schema.names), features["indices"], features["values"]
    ).toDF("key", "indices", "values")
    chunks = materialize(
        rows.mapInArrow(
            _pack_documents,
            StructType().add("keys", ArrayType(key_schema)).add("parcel", "binary"),
        )
    )
    topics = lda.fit(documents.limit(1), {lda.maxIter: 0}).topicsMatrix().toArray().T
    prior = np.full(len(topics), 1 / len(topics))

    def broadcast_model() -> Broadcast:
        return spark.sparkContext.broadcast(
            (_normalized_exp(_expected_logs(topics).T), prior)
        )

    with releasing_shuffles(spark):
        for iteration in range(1, lda.getMaxIter() + 1):
            model, learning_rate = (
                broadcast_model(),
                (lda.getLearningOffset() + iteration) ** -lda.getLearningDecay(),
            )
            partial_sums = chunks.select("parcel").mapInArrow(
                partial(_sums, model), PAYLOAD_SCHEMA
            )
            blocks = (
                partial_sums.groupBy("block")
                .applyInArrow(_merge_partial_sums, PAYLOAD_SCHEMA)
                .toArrow()
                .sort_by("block")
            )
            model.destroy()
            sums = np.hstack([block["sums"] for block in opened(blocks)])
            topics = (1 - learning_rate) * topics + learning_rate * (
                sums[:, :-2] + 1 / len(topics)
            )
            prior = _update_prior(prior, sums[:, -2] / sums[:, -1], learning_rate)
    schema = StructType().add("key", key_schema).add("mix", ArrayType(DoubleType()))
    return topics, materialize(
        chunks.mapInArrow(
            partial(_infer_topic_shares, broadcast_model()), schema
        ).select("key.*", "mix")
    )
