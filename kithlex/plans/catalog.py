"""Registry of reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithlex.plans import (
    adjacency,
    graph,
    learning,
    recommendations,
    streams,
    text,
    vocabulary,
    word_jobs,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (
        word_jobs,
        text,
        vocabulary,
        adjacency,
        recommendations,
        streams,
        graph,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def report_sql(name: str) -> str | None:
    """Return the report's equivalent DuckDB query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(REPORTS[name]), f"{name.upper()}_SQL", None)
