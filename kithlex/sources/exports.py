"""Export table rows, unchanged, as input for file-based or batch jobs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    regexp_replace,
    sha1,
    timestamp_micros,
    unix_micros,
    when,
)

from kithlex.sources.paths import SharedPath
from kithlex.sources.scratch import scratch_path
from kithlex.sources.text import NAME_TABLE, write_lines, write_partitioned_lines

# Matches names that are valid on any file system, in any locale, and that readers do not treat as hidden.
_PLAIN_NAME = r"\A[A-Za-z0-9][A-Za-z0-9 ._-]{0,119}(?<![ .])\z"
_DIGEST_SEPARATOR = "~"


def export_lines(lines: DataFrame) -> str:
    """Write the ``line`` column as text files to a scratch directory and return its path."""
    path = scratch_path(lines.sparkSession, "text")
    write_lines(lines, path)
    return path


def export_named_lines(lines: DataFrame, name_col: str) -> str:
    """Like :func:`export_lines`, but partitioned into one directory per value of ``name_col``.

    Each directory is named after its value. Values that are too long or contain unsafe characters are sanitized
    and suffixed with a hash, and the original value is recorded in ``NAME_TABLE``.
    """
    path = scratch_path(lines.sparkSession, "text")
    is_safe_name = col(name_col).rlike(_PLAIN_NAME)
    hashed_name = concat_ws(
        _DIGEST_SEPARATOR,
        left(regexp_replace(name_col, "[^A-Za-z0-9]", ""), lit(60)),
        sha1(name_col),
    )
    write_partitioned_lines(
        lines.select(
            when(is_safe_name, col(name_col)).otherwise(hashed_name).alias("name"),
            "line",
        ),
        path,
    )
    if any(
        _DIGEST_SEPARATOR in dir_name
        for dir_name in SharedPath(lines.sparkSession, path).child_names()
    ):
        name_mapping = (
            lines.select(name_col)
            .distinct()
            .filter(~is_safe_name)
            .select(hashed_name, name_col)
            .toDF("name", "true_name")
        )
        name_mapping.write.parquet(f"{path}/{NAME_TABLE}")
    return path


def arrival_batches(df: DataFrame, num_batches: int) -> Iterator[tuple[str, DataFrame]]:
    """Split ``df`` into ``num_batches`` named batches covering equal ``received_at`` intervals."""
    received_micros = unix_micros("received_at")
    min_micros, max_micros = (
        bound or 0
        for bound in df.select(F.min(received_micros), F.max(received_micros)).first()
    )
    interval = (max_micros - min_micros) // num_batches + 1
    for start in range(min_micros, min_micros + num_batches * interval, interval):
        lower_bound, upper_bound = (
            timestamp_micros(lit(bound)) for bound in (start, start + interval - 1)
        )
        yield f"received-{start}", df.filter(
            col("received_at").between(lower_bound, upper_bound)
        )
