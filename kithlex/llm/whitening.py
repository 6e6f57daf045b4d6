"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The covariance matrix is never materialized. Each pass multiplies it by a tall-skinny block, with each task centering
its own rows, so task and driver memory is O(dimensions * block width) regardless of row count. The blocks come from
Chebyshev-filtered subspace iteration; see :mod:`kithlex.llm.chebyshev`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length

from kithlex.llm.batches import Batches, parse_arrow_schema, map_batches, rows_to_batch
from kithlex.llm.chebyshev import Product, leading_eigenpairs
from kithlex.llm.matrices import (
    finite_rows,
    concat_bytes,
    max_vector_size,
    to_list_array,
)
from kithlex.sources.paths import literal
from kithlex.sources.scratch import materialize_with_metrics
from kithlex.sources.shipping import distribute_package

# Variances below this fraction of the largest are rounding noise, which whitening would amplify.
_LEAST_VARIANCE = 1e-12

# Approximate number of elements multiplied at a time, chosen to fit in the CPU cache.
_SLICE_ENTRIES = 1 << 14

# Approximate elements per binary block stored between passes. Spark transfers binary much faster than arrays.
_BLOCK_ENTRIES = 128
_BLOCKS = "rows int, size int, entry_bytes int, entries binary"

# Approximate minimum input per task, since task startup costs as much as multiplying several megabytes.
_LEAST_TASK_BYTES = 16 << 20

# Maximum number of partial sums to aggregate on the driver. Larger results are aggregated with a shuffle.
_COLLECTED_CELLS = 1 << 18

_MODEL = "component int, vector array<double>, variance double, explained double, residual double, passes int"


def _pack_vector_blocks(vectors: DataFrame) -> DataFrame:
    """Pack the finite vectors of a single-column DataFrame into binary blocks, using float32 where lossless."""
    schema = parse_arrow_schema(_BLOCKS)

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            matrix, _ = finite_rows(batch[0], size := max_vector_size(batch[0]))
            with np.errstate(over="ignore"):
                matrix = (
                    downcast
                    if np.array_equal(downcast := matrix.astype("<f4"), matrix)
                    else matrix
                )
            offsets = np.append(
                np.arange(0, len(matrix), -(-_BLOCK_ENTRIES // size)), len(matrix)
            ).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets * size * matrix.itemsize),
                pa.py_buffer(matrix.tobytes()),
            ]
            row_counts, entries = np.diff(offsets), pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, buffers
            )
            layout_columns = (
                np.full_like(row_counts, value) for value in (size, matrix.itemsize)
            )
            yield pa.record_batch([row_counts, *layout_columns, entries], schema)

    return map_batches(vectors, pack, _BLOCKS)


def _iter_matrices(batches: Batches, padded_size: int) -> Iterator[np.ndarray]:
    """Unpack binary blocks and yield the vectors in chunks, zero-padded to ``padded_size`` columns."""
    step = max(_SLICE_ENTRIES // padded_size, 256)
    for batch in batches:
        layout_keys = 16 * batch["size"].to_numpy() + batch["entry_bytes"].to_numpy()
        for size, entry_bytes in zip(*np.divmod(np.unique(layout_keys), 16)):
            entries = concat_bytes(
                batch["entries"].filter(layout_keys == 16 * size + entry_bytes)
            )
            matrix = np.frombuffer(entries, f"<f{entry_bytes}").reshape(-1, size)
            for chunk in (
                matrix[start : start + step].astype(float)
                for start in range(0, len(matrix), step)
            ):
                yield (
                    chunk
                    if size == padded_size
                    else np.pad(chunk, [(0, 0), (0, padded_size - size)])
                )


class Covariance:
    """Population covariance of the finite vectors in a column, which are materialized once and reused across passes."""

    def __init__(self, rows: DataFrame, column: str) -> None:
        metric_exprs = {
            "count": F.sum("rows"),
            "size": F.max("size"),
            "bytes": F.sum(length("entries")),
        }
        blocks, metrics = materialize_with_metrics(
            _pack_vector_blocks(rows.select(column)), **metric_exprs
        )
        self._most_tasks = (metrics["bytes"] or 0) // _LEAST_TASK_BYTES + 1
        self._blocks = blocks.coalesce(self._most_tasks)
        self.count = metrics["count"] or 0
        self.size = metrics["size"] or 1
        self.mean = self._average(lambda matrix: matrix.sum(axis=0), (self.size,))

    def times(self, block: np.ndarray) -> np.ndarray:
        """Return ``covariance @ block`` in one pass, centering rows first to avoid precision loss from a large mean."""
        mean = self.mean

        def partial_product(matrix: np.ndarray) -> np.ndarray:
            centered = matrix - mean
            return centered.T @ (centered @ block)

        return self._average(partial_product, block.shape)

    def trace(self) -> float:
        mean = self.mean
        return float(
            self._average(
                lambda matrix: np.square(matrix - mean).sum(axis=0), mean.shape
            ).sum()
        )

    def _average(
        self, sum_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``sum_fn`` over all batches and divide by the row count. Each task pre-aggregates its partition."""
        size = self.size

        def sum_partition(batches: Batches) -> Batches:
            sums = sum(map(sum_fn, _iter_matrices(batches, size)), np.zeros(shape))
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

        cells = map_batches(self._blocks, sum_partition, "cell bigint, value double")
        if self._most_tasks * math.prod(shape) > _COLLECTED_CELLS:
            cells = cells.groupBy("cell").sum("value")
        indices, values = (column.to_numpy() for column in cells.toArrow().columns)
        return np.bincount(indices, values, math.prod(shape)).reshape(shape) / max(
            self.count, 1
        )


@dataclass(frozen=True)
class Whitening:
    mean: np.ndarray
    components: np.ndarray
    """Unit eigenvectors as columns, by descending variance. The largest-magnitude element of each is positive."""
    variances: np.ndarray
    explained: np.ndarray
    """Explained variance ratio of each component."""
    residual: float
    """Upper bound on the error of any variance."""
    passes: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with one row per component, numbered from 1, and the mean as component 0."""
        records = [
            (self.mean, None, None),
            *zip(self.components.T, self.variances, self.explained),
        ]
        rows = [
            (index, *record, self.residual, self.passes)
            for index, record in enumerate(records)
        ]
        spark.createDataFrame(
            pa.table(rows_to_batch(rows, parse_arrow_schema(_MODEL)))
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model losslessly, so new vectors and queries are projected into the same space."""
        mean_row, *rows = sorted(
            spark.read.schema(_MODEL).parquet(literal(path)).collect()
        )
        components = np.reshape(
            [row.vector for row in rows], (len(rows), len(mean_row.vector))
        ).T
        variances, explained = (
            np.array([row[name] for row in rows]) for name in ("variance", "explained")
        )
        return cls(
            np.array(mean_row.vector),
            components,
            variances,
            explained,
            mean_row.residual,
            mean_row.passes,
        )


def fit_whitening(
    embeddings: DataFrame, components: int, column: str = "embedding"
) -> Whitening:
    """Fit the mean and up to ``components`` leading principal components on all vectors, in double precision.

    Vectors that are null or contain a null or non-finite element are ignored. Shorter vectors are zero-padded, and
    rows are not deduplicated. Zero-variance directions are dropped, so input that is empty or has few distinct vectors
    yields fewer components or none. Components with equal variance are an arbitrary orthonormal basis of their space.
    """
    if components < 1:
        raise ValueError(f"components must be positive, not {components}")
    covariance = Covariance(embeddings, column)
    trace = covariance.trace()
    # Even identical vectors differ from their computed mean by its rounding error.
    if trace <= np.square(np.spacing(covariance.mean) * 16).sum():
        return Whitening(
            covariance.mean,
            np.zeros((covariance.size, 0)),
            np.zeros(0),
            np.zeros(0),
            0.0,
            0,
        )
    eigen = leading_eigenpairs(covariance.times, covariance.size, components)
    is_significant = eigen.values > _LEAST_VARIANCE * eigen.values[0]
    axes = eigen.vectors[:, is_significant]
    variances = eigen.values[is_significant]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    return Whitening(
        covariance.mean,
        axes * signs,
        variances,
        variances / trace,
        eigen.residuals.max(),
        eigen.passes,
    )


def _transform_vectors(
    rows: DataFrame, column: str, output: str, size: int, transform: Product
) -> DataFrame:
    """Apply ``transform`` to the finite vectors, batched as matrices with ``size`` columns. Others map to null."""
    distribute_package(rows.sparkSession)

    def transform_batch(vectors: pa.Array) -> pa.Array:
        matrix, is_valid = finite_rows(vectors, size)
        return to_list_array(transform(matrix)).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    return rows.withColumn(output, arrow_udf(transform_batch, "array<double>")(column))


def whiten(
    embeddings: DataFrame,
    model: Whitening,
    column: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add or replace the ``output`` column with each vector's projection onto the components, scaled to unit variance.

    The output is null if the vector is null or contains a null or non-finite element. Vectors are zero-padded or
    truncated to the model's dimension. Rows are transformed independently, without a shuffle; empty input stays empty.
    """
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)
    return _transform_vectors(
        embeddings,
        column,
        output,
        len(mean),
        lambda matrix: (matrix - mean) @ projection,
    )


def unwhiten(
    whitened: DataFrame,
    model: Whitening,
    column: str = "whitened",
    output: str = "restored",
) -> DataFrame:
    """Add or replace the ``output`` column with the inverse transform of :func:`whiten`.

    Anything outside the span of the components is lost. Invalid or wrong-length vectors are handled as in ``whiten``.
    """
    mean = model.mean
    axes = (model.components * np.sqrt(model.variances)).T
    return _transform_vectors(
        whitened, column, output, len(axes), lambda matrix: matrix @ axes + mean
    )


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute element of ``covariance - identity`` over all rows, or 0 if there are no vectors."""
    covariance = Covariance(whitened.filter(F.size(column) > 0), column)
    identity = np.eye(covariance.size)
    return (
        float(np.abs(covariance.times(identity) - identity).max())
        if covariance.count
        else 0.0
    )
