"""Row-level expressions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan: O(n log n), versus O(n^2) for repeated appends."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            sums, lambda total, index: total + zeroifnull(get(sums, index - stride))
        )

    def scan(values: Column) -> Column:
        max_level = floor(log2(greatest(size(values), lit(1))))
        return aggregate(sequence(lit(0), max_level), values, scan_step)

    return let(numbers, scan)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as ``kind:start:end,...``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
