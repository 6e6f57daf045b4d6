"""Read, write and commit the text output of jobs: frequency tables and per-user id lists."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from kithlex.functions.records import (
    parse_count,
    parse_id,
    format_tab_record,
    format_tuple_record,
)
from kithlex.sources.paths import SharedPath, literal
from kithlex.sources.text import read_lines, write_lines

_STAGING, _REPLACED = "staging", "replaced"


def write_tab_records(df: DataFrame, key_col: str, value_col: str, path: str) -> None:
    """Write ``key<TAB>value`` lines to a new directory, globally sorted by ``key_col`` in file name order."""
    write_lines(
        df.orderBy(key_col).select(
            format_tab_record(col(key_col), col(value_col)).alias("line")
        ),
        path,
    )


def write_tuple_records(df: DataFrame, key_col: str, value_col: str, path: str) -> None:
    """Write unsorted ``(key,value)`` lines to a new directory."""
    write_lines(
        df.select(format_tuple_record(col(key_col), col(value_col)).alias("line")), path
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(word, word_count)`` rows from a directory of count files in tab-separated or tuple format."""
    return read_lines(spark, literal(path)).select(*parse_count(col("line")))


def read_id_lists(
    spark: SparkSession, paths: Sequence[str], value_col: str
) -> DataFrame:
    """Read ``user<TAB>ids`` files or directories into ``user_id`` and ``value_col`` (comma-separated ids)."""
    user_field, ids_field = (
        split_part("line", lit("\t"), lit(position)) for position in (1, 2)
    )
    return read_lines(spark, *map(literal, paths)).select(
        parse_id(user_field).alias("user_id"), ids_field.alias(value_col)
    )


def require_output_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if SharedPath(spark, path).exists():
        raise FileExistsError(f"the output {path} already exists")


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Fail if the output path contains any input, or would be read as input by the next run."""
    output = SharedPath(spark, output_path)
    for source in SharedPath(spark, input_path).matches():
        if output.contains(source) or source.contains(output):
            raise ValueError(f"the output {output} overlaps the input {source}")


def _find_uncommitted_output(target: SharedPath) -> SharedPath | None:
    """Find the staging directory of a run interrupted between backing up the old output and committing the new one.

    The backup shares the staging directory's run id and is created only after the write succeeds, so a partial
    write never has a matching backup.
    """
    run_ids = (
        set()
        if target.exists()
        else target.sibling_marks(_STAGING) & target.sibling_marks(_REPLACED)
    )
    return target.hidden_sibling(_STAGING, min(run_ids)) if run_ids else None


def current_output(spark: SparkSession, path: str) -> SharedPath:
    """Locate the latest complete output of :func:`replace_output`, even after an interrupted commit. Moves no files."""
    target = SharedPath(spark, path)
    return _find_uncommitted_output(target) or target


def replace_output(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str | None:
    """Write to a staging directory with ``write_fn``, then rename it to ``path`` on success.

    The previous output stays readable until the swap. It is never deleted, but kept as a hidden sibling,
    ``_<name>.replaced-<id>``, whose path is returned. If a run is interrupted mid-swap, :func:`current_output`
    finds its output, and the next run finishes the commit first. Concurrent runs are not supported.
    """
    target = SharedPath(spark, path)
    run_id = uuid.uuid4().hex
    if uncommitted_dir := _find_uncommitted_output(target):
        uncommitted_dir.rename(target)
    staging_dir = target.hidden_sibling(_STAGING, run_id)
    write_fn(str(staging_dir))
    backup_dir = target.hidden_sibling(_REPLACED, run_id) if target.exists() else None
    if backup_dir:
        target.rename(backup_dir)
    staging_dir.rename(target)
    return str(backup_dir) if backup_dir else None
