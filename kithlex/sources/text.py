"""Read and write lines of UTF-8 text.

LF, CR and CRLF are all line terminators. Files and directories whose names start with ``_`` or ``.`` are skipped,
one leading byte order mark (BOM) is stripped from each file, and invalid bytes are replaced with U+FFFD.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    spark_partition_id,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from kithlex.functions.tokens import BYTE_ORDER_MARK
from kithlex.settings import SHUFFLE_PARTITIONS
from kithlex.sources.paths import SharedPath, literal
from kithlex.sources.scratch import materialize

# Optional ``(name, true_name)`` lookup table under an input root, for names that are not valid directory names.
NAME_TABLE = "_names/table"

_FILE_URI = "_metadata.file_path"

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_BITS = (1 << 33) - 1


def _scan_text_files(
    spark: SparkSession, paths: list[str], *metadata_cols: Column
) -> DataFrame:
    raw_lines = spark.read.option("recursiveFileLookup", True).text(paths)
    return raw_lines.select(*metadata_cols, make_valid_utf8("value").alias("line"))


def decode_uri(uri: Column | str) -> Column:
    """Percent-decode a URI or URI component, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files, directories or globs as ``(file_path, line)`` rows."""
    return _scan_text_files(
        spark, list(paths), decode_uri(_FILE_URI).alias("file_path")
    )


def read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, directory or glob with ``file_name``, a null ``line_no`` and input split positions."""
    return _scan_text_files(
        spark,
        [path],
        decode_uri(_FILE_URI).alias("file_name"),
        lit(None).cast("bigint").alias("line_no"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().bitwiseAND(_POSITION_BITS).alias("read_order"),
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Populate ``line_no`` in the materialized, unfiltered output of :func:`read_lines_with_positions`.

    A line's number is its position within its split plus the row count of preceding splits, so lines need no sorting.
    """
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("size"), F.min("read_order").alias("first"))
        .select(
            "file_name",
            "split",
            (zeroifnull(F.sum("size").over(preceding_splits)) - col("first") + 1).alias(
                "shift"
            ),
        )
    )
    line_no = coalesce("line_no", col("read_order") + col("shift"))
    numbered_lines = lines.join(
        split_offsets, ["file_name", "split"], "left"
    ).withColumn("line_no", line_no)
    return numbered_lines.drop("split", "read_order", "shift")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(file_name, line_no, line)`` rows."""
    return assign_line_numbers(materialize(read_lines_with_positions(spark, path)))


def read_named_inputs(
    spark: SparkSession, root: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Read the files and directories directly under ``root``, or only ``names``, as ``(name, line)`` rows."""
    root_dir = SharedPath(spark, root)
    if not root_dir.exists():
        raise FileNotFoundError(f"{root_dir} does not exist")
    names = root_dir.child_names() if names is None else names
    paths = [literal(f"{root_dir}/{name}") for name in names]
    encoded_name = substring_index(
        substring_index(_FILE_URI, "/", str(root_dir / "entry").count("/") + 1), "/", -1
    )
    return _scan_text_files(spark, paths, decode_uri(encoded_name).alias("name"))


def restore_original_names(df: DataFrame, root: str) -> DataFrame:
    """Map each sanitized ``name`` back to its original value using the ``NAME_TABLE`` under ``root``, if present."""
    mapping_path = SharedPath(df.sparkSession, f"{root}/{NAME_TABLE}")
    if not mapping_path.exists():
        return df
    joined_df = df.join(
        df.sparkSession.read.parquet(literal(str(mapping_path))), "name", "left"
    )
    return joined_df.withColumn("name", coalesce("true_name", "name")).select(
        *df.columns
    )


def _escape_leading_bom() -> Column:
    """Prepend an extra BOM to a partition's first ``line`` if it starts with one, since readers strip the first BOM."""
    is_first_row = monotonically_increasing_id().bitwiseAND(_POSITION_BITS) == 0
    needs_escape = is_first_row & col("line").startswith(BYTE_ORDER_MARK)
    return (
        when(needs_escape, concat(lit(BYTE_ORDER_MARK), "line"))
        .otherwise(col("line"))
        .alias("line")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write non-null ``line`` values to a new directory, preserving row order across files sorted by name."""
    lines.dropna(subset="line").select(_escape_leading_bom()).write.text(path)


def _list_partition_dirs(root: SharedPath) -> dict[str, str]:
    """Map each partition value to its ``name=...`` directory under ``root``."""
    return {
        unquote(dir_name.removeprefix("name=")): dir_name
        for dir_name in root.child_names()
    }


def _run_in_parallel(action: Callable[[str], None], names: Iterable[str]) -> None:
    """Apply ``action`` to each name in a thread pool, since directory operations are I/O-bound."""
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(action, names))


def write_partitioned_lines(lines: DataFrame, root: str) -> None:
    """Write unsorted ``(name, line)`` rows to new ``<root>/<name>`` directories, shuffling only BOM-prefixed lines."""
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    observation = Observation()
    observed_lines = lines.select("name", "line").observe(
        observation, count_if(has_bom).alias("marked")
    )
    observed_lines.filter(~has_bom).write.partitionBy("name").text(root)
    if observation.get["marked"]:
        # Write BOM-prefixed lines to one file per name and task, with an extra leading BOM for readers to strip.
        file_content = concat(
            lit(BYTE_ORDER_MARK), concat_ws("\n", collect_list("line"))
        )
        bom_lines = lines.filter(has_bom).withColumn("task", spark_partition_id())
        bom_files = (
            bom_lines.repartition(SHUFFLE_PARTITIONS.of(lines), "name", "task")
            .groupBy("name", "task")
            .agg(file_content)
        )
        bom_files.drop("task").write.mode("append").option(
            "maxRecordsPerFile", 1
        ).partitionBy("name").text(root)
    root_dir = SharedPath(lines.sparkSession, root)
    partition_dirs = _list_partition_dirs(root_dir)
    _run_in_parallel(
        lambda name: (root_dir / partition_dirs[name]).rename(root_dir / name),
        partition_dirs,
    )


def write_named_outputs(
    lines: DataFrame, root: str, order: str, names: Iterable[str] = ()
) -> None:
    """Write and commit ``(name, line)`` rows to one ``<root>/<name>`` directory per name.

    Lines are sorted by the ``order`` column, whose value must be a prefix of the line. Each of ``names`` gets a
    directory even if it has no lines. Directories are staged and moved into place only once fully written. An
    existing incomplete target is kept under a hidden name; an existing complete target raises an error.
    """
    root_dir = SharedPath(lines.sparkSession, root)
    staging_dir = (root_dir / "outputs").hidden_sibling("staging")
    sort_key = col(order)
    observation = Observation()
    predicates = {
        "marked": sort_key.startswith(BYTE_ORDER_MARK),
        "earlier": sort_key < BYTE_ORDER_MARK,
    }
    name_metrics = (
        collect_set(when(predicate, col("name"))).alias(label)
        for label, predicate in predicates.items()
    )
    sorted_lines = (
        lines.dropna(subset="line")
        .repartitionByRange("name", order)
        .observe(observation, *name_metrics)
    )
    sorted_lines = sorted_lines.sortWithinPartitions("name", order)
    sorted_lines.select("name", _escape_leading_bom()).write.partitionBy("name").text(
        str(staging_dir)
    )

    partition_dirs = _list_partition_dirs(staging_dir)
    # Rewrite outputs whose first line starts with a BOM: they may have begun mid-task, leaving the BOM unescaped.
    for index, name in enumerate(
        set(observation.get["marked"]) - set(observation.get["earlier"])
        if partition_dirs
        else ()
    ):
        partition_dirs[name] = f"guarded-{index}"
        write_lines(
            lines.filter(col("name") == name).orderBy(order),
            str(staging_dir / partition_dirs[name]),
        )

    def commit_output(name: str) -> None:
        source = staging_dir / partition_dirs.get(name, f"empty/{name}")
        target = root_dir / name
        source.mark_complete()
        if target.exists() and not target.is_complete():
            target.rename(target.hidden_sibling("incomplete"))
        source.rename(target)

    _run_in_parallel(commit_output, {*names, *partition_dirs})
    staging_dir.remove()
