"""Conversions between Arrow vector columns and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains

ArrowValues = pa.Array | pa.ChunkedArray


def is_finite(vector: Column | str) -> Column:
    """Check that an array of doubles is non-null and all finite. Unlike higher-order functions, supports codegen."""
    # array_contains returns null if the value is absent and the array contains a null.
    has_pos_inf, has_neg_inf, has_nan = (
        array_contains(vector, value) for value in (math.inf, -math.inf, math.nan)
    )
    return (has_pos_inf | has_neg_inf | has_nan).eqNullSafe(False)


def to_matrix(vectors: ArrowValues, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dim`` columns. Null elements become NaN."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
    )
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def max_vector_size(vectors: ArrowValues) -> int:
    """Return the largest vector dimension, with a minimum of 1."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def finite_rows(vectors: ArrowValues, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-null, all-finite vectors as a matrix (see :func:`to_matrix`) and the mask that selects them."""
    matrix = to_matrix(vectors, max(max_vector_size(vectors), dim))
    valid_mask = np.isfinite(matrix).all(axis=1) & vectors.is_valid().to_numpy(
        zero_copy_only=False
    )
    return matrix[valid_mask, :dim], valid_mask


def concat_bytes(values: ArrowValues) -> pa.Buffer:
    """Concatenate binary values into a single buffer."""
    values = pa.chunked_array(values).combine_chunks().cast(pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[
        0
    ].as_buffer()


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to bytes, as float32 when lossless. Spark transfers binary much faster than arrays."""
    with np.errstate(over="ignore"):
        float32 = matrix.astype("<f4")
    is_exact = (float32 == matrix).all(axis=1)
    return pa.array(
        [
            (float32 if exact else matrix)[row].tobytes()
            for row, exact in enumerate(is_exact)
        ],
        pa.binary(),
    )


def unpack_rows(packed: ArrowValues, dim: int) -> np.ndarray:
    """Deserialize the output of :func:`pack_rows` into a matrix with ``dim`` columns."""
    is_float32 = pc.binary_length(packed).to_numpy() == 4 * dim
    matrix = np.empty((len(packed), dim))
    for mask, dtype in ((is_float32, "<f4"), (~is_float32, "<f8")):
        matrix[mask] = np.frombuffer(concat_bytes(packed.filter(mask)), dtype).reshape(
            -1, dim
        )
    return matrix
