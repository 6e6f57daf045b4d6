"""Exact top-k candidates for members of long lists, without exploding each member's longest list.

A candidate that shares only that list with a user ranks below every smaller, non-excluded id in it. Each user
therefore needs only a prefix of the list, plus a membership lookup for the candidates from their other lists.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from kithlex.operators.friends.stripes import (
    BROADCAST_IDS,
    ListWeight,
    Workload,
    explode_members,
    stripe_columns,
)
from kithlex.settings import LONG_LIST_SIZE
from kithlex.sources.scratch import materialize


@dataclass(frozen=True)
class LongestLists:
    """The long lists of a table that fit within the broadcast limit, selected in descending order of size."""

    lists: DataFrame
    """``(list_id, friends)``."""
    members: DataFrame
    """``(user_id, longest_id, longest_size, quota)``: each member's longest list and the required prefix length."""
    others: DataFrame
    """The remaining lists, for which all pairs are generated."""

    @classmethod
    def find(
        cls, sets: DataFrame, workload: Workload, exclusions: DataFrame, k: int
    ) -> "LongestLists | None":
        if not workload.pairs_in_long_lists:
            return None
        size = F.size("friends")
        budget = BROADCAST_IDS
        min_size = None
        size_counts = sets.filter(size > LONG_LIST_SIZE.of(sets)).groupBy(size).count()
        for length, count in sorted(size_counts.collect(), reverse=True):
            if (budget := budget - length * count) >= 0:
                min_size = length
        if min_size is None:
            return None
        # Non-deterministic ids are safe: they only need to be unique, and later steps read the materialized result.
        list_id = monotonically_increasing_id().alias("list_id")
        lists = materialize(sets.filter(size >= min_size).select(list_id, "friends"))
        entry = struct(size.alias("longest_size"), col("list_id").alias("longest_id"))
        memberships = lists.select(entry.alias("entry"), "friends").select(
            "entry", explode("friends").alias("user_id")
        )
        excluded = exclusions.join(
            broadcast(memberships.select("user_id")), "user_id", "left_semi"
        )
        members = (
            memberships.unionByName(
                excluded.select("user_id", size.alias("excluded")),
                allowMissingColumns=True,
            )
            .groupBy("user_id")
            # Use k + 1 because the list also contains the user's own id.
            .agg(
                F.max("entry").alias("entry"),
                (zeroifnull(F.sum("excluded")) + k + 1).alias("quota"),
            )
            .select(
                "user_id",
                "entry.*",
                least("quota", "entry.longest_size").cast("int").alias("quota"),
            )
        )
        return cls(lists, materialize(members), sets.filter(size < min_size))

    def of_outsiders(self, stripes: DataFrame) -> DataFrame:
        """Return the stripes of users who are not members of any of these lists."""
        return stripes.join(
            broadcast(self.members.select("user_id")), "user_id", "left_anti"
        )

    def of_members(self, stripes: DataFrame, workload: Workload) -> DataFrame:
        """Return the members' rows of ``stripes``, plus the stripes built from these lists.

        Each member's longest list is truncated to its prefix and does not contribute to the counts.
        """
        is_longest = col("list_id") == col("longest_id")
        ids = when(is_longest, F.slice("friends", 1, col("quota"))).otherwise(
            col("friends")
        )
        long_list_stripes = (
            explode_members(self.lists, workload)
            .join(
                broadcast(self.members.withColumnRenamed("user_id", "member_id")),
                "member_id",
            )
            .select(*stripe_columns("member_id", ids, (~is_longest).cast("int")))
        )
        return stripes.join(
            broadcast(self.members.select("user_id")), "user_id", "left_semi"
        ).union(long_list_stripes)

    def add_longest(
        self, totals: DataFrame, list_weight: ListWeight | None
    ) -> DataFrame:
        """Add the contribution of each member's longest list to the totals of the candidates it contains."""
        lookup = self.lists.select("list_id", explode("friends"), lit(1)).toDF(
            "longest_id", "candidate_id", "held"
        )
        updates = {"mutual_count": col("mutual_count") + zeroifnull("held")}
        if list_weight:
            updates["weight"] = col("weight") + zeroifnull("held") * list_weight(
                col("longest_size")
            )
        return (
            totals.join(broadcast(self.members), "user_id")
            .join(broadcast(lookup), ["longest_id", "candidate_id"], "left")
            .withColumns(updates)
            .select(*totals.columns)
        )
