"""User erasure: copy tables with the given users removed and produce an audit report."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    xxhash64,
)

from kithlex.operators.skew import fits_broadcast, frequent_keys, salted_join
from kithlex.sources.paths import SharedPath
from kithlex.sources.results import require_output_absent
from kithlex.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    write_table,
)

# Drop a row if any of these columns contains an erased id. In ``friends`` arrays, only matching entries are removed.
ID_COLUMNS = {
    "friend_lists": ["user_id"],
    "friend_events": ["user_id", "friend_id"],
    "suggestion_log": ["user_id", "candidate_id"],
}

_ID_BYTES = 16


class ErasureError(RuntimeError):
    """Raised when an output table still references an erased user."""


class _Eraser:
    def __init__(self, users: DataFrame) -> None:
        self.ids, id_count = materialize_with_count(
            users.select("user_id").dropna().distinct()
        )
        self._are_few = fits_broadcast(users, id_count * _ID_BYTES)

    def clean(self, table_name: str, df: DataFrame) -> DataFrame:
        filtered_df = df
        for column in ID_COLUMNS[table_name]:
            filtered_df = self._compared(filtered_df, column, "left_anti")
        return (
            self._without_entries(filtered_df)
            if "friends" in df.columns
            else filtered_df
        ).select(*df.columns)

    def _compared(self, df: DataFrame, join_key: str, how: str) -> DataFrame:
        if self._are_few:
            return df.join(broadcast(self.ids.toDF(join_key)), join_key, how)
        return salted_join(
            df, self.ids.toDF(join_key), join_key, frequent_keys(df, join_key), how
        )

    def _without_entries(self, friend_lists_df: DataFrame) -> DataFrame:
        # Hash collisions are harmless: colliding lists only share ids that must be erased anyway.
        keyed_df = friend_lists_df.withColumn("_list", xxhash64("user_id", "friends"))
        matched_df = self._compared(
            keyed_df.select("_list", explode("friends").alias("entry")),
            "entry",
            "left_semi",
        )
        erased_ids_df = matched_df.groupBy("_list").agg(
            collect_set("entry").alias("_gone")
        )
        remaining_friends = F.filter(
            "friends",
            lambda friend_id: ~array_contains("_gone", friend_id).eqNullSafe(True),
        )
        return keyed_df.join(erased_ids_df, "_list", "left").withColumn(
            "friends", remaining_friends
        )


def _extract_user_references(
    table_name: str, df: DataFrame, is_copy: bool
) -> DataFrame:
    """Explode each input row into one row per distinct user id it references."""
    ids = array(*ID_COLUMNS[table_name])
    if "friends" in df.columns:
        ids = concat(ids, coalesce("friends", array()))
    references_df = df.select(
        lit(table_name), explode(array_distinct(ids)), lit(is_copy)
    )
    return references_df.toDF("table_name", "user_id", "is_copy").dropna()


def erase_from_tables(
    tables: Mapping[str, DataFrame], users: DataFrame, output_path: str
) -> DataFrame:
    """Write each table to ``<output>/<name>.parquet`` with ``users`` removed and all other data unchanged.

    Returns an audit row ``(table_name, user_id, erased, rows_before, rows_after)`` for every id a table references.
    The copies are read back for the audit, and the output is marked complete only if none references an erased id.
    """
    require_output_absent(users.sparkSession, output_path)
    eraser, reference_dfs = _Eraser(users), []
    for table_name, df in tables.items():
        cleaned_df = write_table(
            eraser.clean(table_name, df), f"{output_path}/{table_name}.parquet"
        )
        reference_dfs += [
            _extract_user_references(table_name, df, is_copy=False),
            _extract_user_references(table_name, cleaned_df, is_copy=True),
        ]
    audit_df, metrics = materialize_with_metrics(
        reduce(DataFrame.union, reference_dfs)
        .groupBy("table_name", "user_id")
        .agg(
            count_if(~col("is_copy")).alias("rows_before"),
            count_if("is_copy").alias("rows_after"),
        )
        .join(eraser.ids.withColumn("erased", lit(True)), "user_id", "left")
        .select(
            "table_name",
            "user_id",
            col("erased").isNotNull().alias("erased"),
            "rows_before",
            "rows_after",
        ),
        traces=count_if(col("erased") & (col("rows_after") > 0)),
    )
    if metrics["traces"]:
        raise ErasureError(f"the copies in {output_path} still name erased users")
    SharedPath(users.sparkSession, output_path).mark_complete()
    return audit_df
