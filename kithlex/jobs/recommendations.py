"""Jobs that write friend recommendations as text and look them up by user."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kithlex.jobs.adjacency import validate_adjacency_lines
from kithlex.operators.friends.lists import MALFORMED, accepted_lists
from kithlex.operators.friends.recommend import DEFAULT_K, recommend
from kithlex.sources.id_index import (
    find_files_for_ids,
    find_files_for_user_table,
    write_index,
)
from kithlex.sources.results import (
    current_output,
    read_id_lists,
    replace_output,
    require_disjoint_paths,
    write_tab_records,
)
from kithlex.sources.scratch import checkpoint, materialize
from kithlex.sources.text import assign_line_numbers, read_lines_with_positions

QUARANTINE_DIR = "_quarantine"


@dataclass(frozen=True)
class RecommendationRun:
    """The outputs of a recommendation run."""

    recommendations: DataFrame
    """``(user_id, recommendations)``, as read back from the output."""
    report: DataFrame
    """Summary of all input lines: ``(file_name, reason, status, line_count, first_line_no)``."""
    rejected_lines: int
    replaced_path: str | None
    """Backup path of the previous run's output, if any."""


def write_recommendation_lists(
    friend_lists_df: DataFrame, path: str, k: int = DEFAULT_K
) -> None:
    """Write the recommendations for a table of friend lists to a new directory, sorted by user id."""
    # Sorting reads its input twice, first to sample the keys. Checkpoint to avoid recomputing the expensive counts.
    write_tab_records(
        checkpoint(recommend(friend_lists_df, k)), "user_id", "recommendations", path
    )


def _write_run_outputs(
    friend_lists_df: DataFrame,
    parsed_df: DataFrame,
    rejected_count: int,
    output_path: str,
    k: int,
    indexed: bool,
) -> RecommendationRun:
    """Write the recommendations for ``friend_lists_df`` and quarantine the malformed lines in ``parsed_df``."""
    malformed_df = parsed_df.filter(col("status") == MALFORMED).select(
        "file_name", "line_no", "line", "reason"
    )

    def write_outputs(path: str) -> None:
        write_recommendation_lists(friend_lists_df, path, k)
        if indexed:
            write_index(friend_lists_df.sparkSession, path)
        (malformed_df if rejected_count else malformed_df.limit(0)).write.parquet(
            f"{path}/{QUARANTINE_DIR}/lines"
        )

    replaced_path = replace_output(
        friend_lists_df.sparkSession, output_path, write_outputs
    )
    agg_exprs = [
        count("*").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
    ]
    report_df = parsed_df.groupBy("file_name", "reason", "status").agg(*agg_exprs)
    return RecommendationRun(
        read_recommendations(friend_lists_df.sparkSession, output_path),
        report_df,
        rejected_count,
        replaced_path,
    )


def recommend_from_lines(
    lines_df: DataFrame,
    output_path: str,
    k: int = DEFAULT_K,
    strict: bool = False,
    indexed: bool = False,
) -> RecommendationRun:
    """Write each user's top ``k`` non-friends as ``user<TAB>ids``, given ``(file_name, line_no, line)`` rows.

    The output is sorted by user id and replaces any previous output. Malformed lines are written to
    ``<output>/_quarantine/lines`` with their file, line number and reason, or fail the job in strict mode. If
    ``indexed`` is set, the output is published together with an index that :func:`look_up` uses for file pruning.
    """
    parsed_df, rejected_count = validate_adjacency_lines(lines_df, strict)
    return _write_run_outputs(
        accepted_lists(parsed_df), parsed_df, rejected_count, output_path, k, indexed
    )


def recommend_from_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = DEFAULT_K,
    strict: bool = False,
    unreadable: DataFrame | None = None,
    indexed: bool = False,
) -> RecommendationRun:
    """Write recommendations as in :func:`recommend_from_lines`, reading from a text file, directory or glob.

    ``unreadable`` contains the ``(file_name, line_no)`` of lines that were lost upstream of the input files. They
    are treated as malformed.
    """
    require_disjoint_paths(spark, input_path, output_path)
    lines_df = read_lines_with_positions(spark, input_path)
    if unreadable is not None:
        lines_df = lines_df.unionByName(
            unreadable.select("file_name", "line_no"), allowMissingColumns=True
        )
    parsed_df, rejected_count = validate_adjacency_lines(lines_df, strict)
    return _write_run_outputs(
        accepted_lists(parsed_df),
        assign_line_numbers(parsed_df),
        rejected_count,
        output_path,
        k,
        indexed,
    )


def read_recommendations(spark: SparkSession, result_path: str) -> DataFrame:
    """Read ``(user_id, recommendations)`` from result files. An empty list is returned as an empty string."""
    return read_id_lists(
        spark, [str(current_output(spark, result_path))], "recommendations"
    )


def look_up(
    spark: SparkSession, result_path: str, user_ids: Sequence[int]
) -> DataFrame:
    """Return the recommendations for the given users, matching ids exactly.

    If the results are indexed, only files that may contain these users are read. Otherwise all files are scanned.
    """
    files = find_files_for_ids(spark, result_path, user_ids)
    return read_id_lists(spark, files, "recommendations").filter(
        col("user_id").isin(*user_ids)
    )


def look_up_users(users_df: DataFrame, result_path: str) -> DataFrame:
    """Like :func:`look_up`, but take ``user_id`` values from a DataFrame of any size, such as a mailing list.

    Null and unknown ids return no rows, input ids are deduplicated, and other columns are ignored.
    """
    user_ids_df = materialize(
        users_df.select(col("user_id").cast("bigint")).dropna().distinct()
    )
    recommendations_df = read_id_lists(
        users_df.sparkSession,
        find_files_for_user_table(user_ids_df, result_path),
        "recommendations",
    )
    return recommendations_df.join(user_ids_df, "user_id", "left_semi")
