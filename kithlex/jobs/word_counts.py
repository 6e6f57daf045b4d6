"""Jobs that build word frequency tables from text files.

An output directory is complete once it contains ``_SUCCESS``. A failed job raises and never writes that marker.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithlex.functions.records import parse_count, format_tab_record
from kithlex.functions.tokens import space_tokens
from kithlex.operators.words.counts import (
    MAX_32_BIT_COUNT,
    check_count_lines,
    count_words,
    merge_runs,
)
from kithlex.sources.paths import SharedPath
from kithlex.sources.results import (
    read_counts,
    require_disjoint_paths,
    require_output_absent,
    write_tab_records,
    write_tuple_records,
)
from kithlex.sources.scratch import write_table
from kithlex.sources.text import (
    read_lines,
    read_named_inputs,
    restore_original_names,
    write_named_outputs,
)


def count_whitespace_words(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count whitespace-delimited words and write sorted ``word<TAB>count`` lines to a new directory."""
    require_output_absent(spark, output_path)
    write_tab_records(
        count_words(read_lines(spark, input_path)), "word", "word_count", output_path
    )
    return read_counts(spark, output_path)


def count_space_tokens(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count tokens delimited by single spaces and write ``(word,count)`` lines to a new directory."""
    require_output_absent(spark, output_path)
    counts_df = count_words(read_lines(spark, input_path), tokenizer=space_tokens)
    write_tuple_records(counts_df, "word", "word_count", output_path)
    return read_counts(spark, output_path)


def count_each_corpus(
    spark: SparkSession, input_root: str, output_root: str
) -> DataFrame:
    """Count words per file or directory under the input root, writing each to an output directory of the same name.

    All corpora are processed in a single pass. Those with complete output are skipped, so a rerun
    resumes an interrupted job.
    """
    require_disjoint_paths(spark, input_root, output_root)
    output_dir = SharedPath(spark, output_root)
    corpora = SharedPath(spark, input_root).child_names()
    pending_corpora = [
        name for name in corpora if not (output_dir / name).is_complete()
    ]
    if pending_corpora or not output_dir.exists():
        counts_df = count_words(
            read_named_inputs(spark, input_root, pending_corpora), ["name"]
        )
        records_df = counts_df.withColumn(
            "line", format_tab_record(col("word"), col("word_count"))
        )
        write_named_outputs(records_df, output_root, "word", pending_corpora)
    output_df = restore_original_names(
        read_named_inputs(spark, output_root, corpora), input_root
    )
    return output_df.select(col("name").alias("corpus"), *parse_count(col("line")))


def sum_count_files(
    spark: SparkSession,
    input_root: str,
    output_path: str,
    max_count: int = MAX_32_BIT_COUNT,
    unreadable: DataFrame | None = None,
) -> DataFrame:
    """Merge the count files from previous runs (one directory per run) into the table ``<output>/counts``.

    Lines that match neither count format, or have a count outside 1 to ``max_count``, are written to
    ``<output>/quarantine``. ``unreadable`` contains the ``run_name`` of lines lost upstream of the input files;
    each of its rows is quarantined with a null ``line``.
    """
    require_output_absent(spark, output_path)
    validated_df = check_count_lines(read_named_inputs(spark, input_root), max_count)
    invalid_df = restore_original_names(
        validated_df.filter("NOT valid").select("name", "line"), input_root
    ).toDF("run_name", "line")
    if unreadable is not None:
        invalid_df = invalid_df.unionByName(
            unreadable.select("run_name"), allowMissingColumns=True
        )
    write_table(invalid_df, f"{output_path}/quarantine")
    return write_table(
        merge_runs(validated_df.withColumnRenamed("name", "run_name")),
        f"{output_path}/counts",
    )
