"""Fixed-point quantization of embeddings, for exact sums and distances."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    floor,
    greatest,
    lit,
    posexplode_outer,
)

from kithlex.llm.matrices import is_finite, to_list_array, to_matrix
from kithlex.sources.shipping import distribute_package


class FixedPoint:
    """Rows with a finite ``embedding``, with each component c quantized to ``floor(steps * c) + origin`` in ``x``.

    Missing components are treated as zero. Vectors with a scaled component that exceeds 53 bits are also dropped.
    """

    def __init__(self, embeddings: DataFrame, steps: int, origin: int) -> None:
        max_abs = greatest(array_max("embedding"), -array_min("embedding"), lit(0.0))
        valid_df = embeddings.filter(
            is_finite("embedding") & (steps * max_abs < 2.0**53)
        )
        components_df = valid_df.select(posexplode_outer("embedding")).fillna(0)
        stats = sorted(
            components_df.groupBy("pos")
            .agg(F.count("*"), F.sum(floor(steps * col("col"))))
            .collect()
        )
        self.count = stats[0][1] if stats else 0
        num_dims = len(stats)
        self._sums = [total + origin * self.count for _, _, total in stats]

        def quantize(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                np.floor(steps * to_matrix(vectors, num_dims)).astype(np.int64) + origin
            )

        distribute_package(embeddings.sparkSession)
        self.rows = valid_df.withColumn(
            "x", arrow_udf(quantize, "array<bigint>")("embedding")
        )

    def deviation(self) -> Column:
        """Return the squared distance of ``x`` from the mean, scaled by ``count ** 2``, or null on 64-bit overflow."""
        count, (quotients, remainders) = (
            self.count,
            np.array([divmod(total, self.count) for total in self._sums] or [(0, 0)]).T,
        )

        def compute_deviation(vectors: pa.Array) -> pa.Array:
            offsets = vectors.flatten().to_numpy().reshape(len(vectors), -1) - quotients
            deviations = np.square(count * offsets - remainders).sum(axis=1)
            # An overflowed sum is either negative or far out of range when recomputed in floating point.
            overflowed = (deviations < 0) | (
                np.square(count * offsets.astype(float) - remainders).sum(axis=1)
                > 1.5 * 2.0**63
            )
            return pa.array(deviations, mask=overflowed)

        return arrow_udf(compute_deviation, "bigint")("x").alias("deviation")
