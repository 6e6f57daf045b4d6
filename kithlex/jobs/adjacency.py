"""Jobs that import and export a friend graph as adjacency list text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from kithlex.functions.records import join_ids
from kithlex.operators.friends.lists import (
    MALFORMED,
    accepted_lists,
    confirmed_lists,
    parse_adjacency,
)
from kithlex.operators.skew import repartition_if_small
from kithlex.sources.paths import SharedPath
from kithlex.sources.results import (
    read_id_lists,
    require_output_absent,
    write_tab_records,
)
from kithlex.sources.scratch import materialize_with_metrics


class MalformedInputError(ValueError):
    """Raised in strict mode when a line is not a valid adjacency record."""


def validate_adjacency_lines(
    lines_df: DataFrame, strict: bool
) -> tuple[DataFrame, int]:
    """Parse and materialize adjacency lines, returning the parsed rows and the number of malformed lines.

    Only malformed rows retain their raw text. In strict mode, any malformed line raises :class:`MalformedInputError`.
    """
    is_malformed = col("status") == MALFORMED
    parsed_df, metrics = materialize_with_metrics(
        parse_adjacency(repartition_if_small(lines_df)).withColumn(
            "line", when(is_malformed, col("line"))
        ),
        malformed=count_if(is_malformed),
    )
    if strict and metrics["malformed"]:
        example = (
            parsed_df.filter(is_malformed)
            .select("file_name", "line", "reason")
            .first()
            .asDict()
        )
        raise MalformedInputError(
            f"{metrics['malformed']} malformed lines, such as {example}"
        )
    return parsed_df, metrics["malformed"]


def load_graph(
    lines_df: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Load ``(file_name, line_no, line)`` rows into the tables ``<output>/lists`` and ``<output>/quarantine``.

    Returns every row with its ``status``, ``user_id`` and ``friends``.
    """
    require_output_absent(lines_df.sparkSession, output_path)
    parsed_df, _ = validate_adjacency_lines(lines_df, strict)
    parsed_df.filter(col("status") == MALFORMED).select(
        *lines_df.columns
    ).write.parquet(f"{output_path}/quarantine")
    accepted_lists(parsed_df).write.parquet(f"{output_path}/lists")
    SharedPath(lines_df.sparkSession, output_path).mark_complete()
    return parsed_df.drop("line", "reason")


def export_mutual_friendships(
    friend_lists_df: DataFrame, output_path: str
) -> DataFrame:
    """Write reciprocal friendships as ``user<TAB>friends`` lines, sorted by user id."""
    require_output_absent(friend_lists_df.sparkSession, output_path)
    confirmed_df = confirmed_lists(friend_lists_df).withColumn(
        "friends", join_ids(col("friends"))
    )
    write_tab_records(confirmed_df, "user_id", "friends", output_path)
    return read_id_lists(friend_lists_df.sparkSession, [output_path], "friends")
