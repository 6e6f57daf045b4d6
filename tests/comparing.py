"""Helpers for comparing Spark results with DuckDB query results and plain Python values."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kithlex.plans.catalog import REPORTS
from kithlex.sources.scratch import checkpoint
from kithlex.sources.tables import SCHEMAS


def run_reports(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Callable[[str], DataFrame]:
    """Run reports concurrently, since a single report leaves most cores idle on small tables.

    Returns a function that looks up a report's result by name, or raises that report's exception.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda n: checkpoint(REPORTS[n](spark, data_dir)), name)
            for name in names
        }
    return lambda name: futures[name].result()


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, ignoring row order and with a float tolerance."""
    actual, expected = df.toArrow(), run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col.cast(actual_col.type)):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next(f"got {a}, expected {e}" for a, e in pairs if a[name] != e[name])
            )


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` is non-empty and has the expected rows in any order. Floats are rounded to 8 decimals."""

    def round_floats(row: Iterable) -> tuple:
        return tuple(
            round(value, 8) if isinstance(value, float) else value for value in row
        )

    actual = Counter(round_floats(row.values()) for row in df.toArrow().to_pylist())
    assert actual and actual == Counter(map(round_floats, expected))
