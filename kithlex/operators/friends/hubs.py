"""Exact top-k candidates from very long lists (hubs), without enumerating all member pairs.

A user's *signature* is the array of hubs that contain them, sorted by descending size. The hubs' contribution
to any pair is the overlap of two short signatures. This covers every pair that also shares a regular list.
Of the pairs that share only hubs, few can reach the top k:

Within a hub, a member's *profile* is the prefix of their signature ending at that hub. If it is the last hub two
users share, their score equals the overlap of their profiles; otherwise the overlap is a lower bound. So among
members with the same profile overlap with a user, only those with the smallest ids matter: k of them, plus one
for the user and one for each id the user excludes. These become candidates and are scored exactly. The cost
is O(members * profiles), so a list is treated as a hub only if it has far fewer profiles than members.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from kithlex.operators.friends.stripes import PAIR, ListWeight, Workload
from kithlex.operators.ranking import number_rows, top_k
from kithlex.operators.skew import HotKeys, frequent_keys, salted_join
from kithlex.settings import (
    BLOCK_ROWS,
    LONG_LIST_SIZE,
    PROFILE_COST,
    SHUFFLE_PARTITIONS,
)
from kithlex.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate cost multiplier for the remaining pairs when hubs are used, since each needs two signature lookups.
LOOKUP_COST = 4

# Maximum signature length, since each is a single array. Lists that would exceed it are treated as regular lists.
LONGEST_SIGNATURE = 256

# Number of profiles that each task compares against the members of their hub.
_PROFILES_PER_TASK = 64


@dataclass(frozen=True)
class Hubs:
    """Friend lists split into hubs (long lists that are cheaper to process by profile) and regular lists."""

    signatures: DataFrame
    """``(user_id, signature)`` for every hub member. Each signature element is ``(minus_size, hub, *amounts)``."""
    others: DataFrame
    """``(friends, copies)`` for all non-hub lists."""
    amounts: dict[str, str]
    """Names and SQL types of the pair totals that hubs contribute to: ``mutual_count`` and optionally ``weight``."""

    @classmethod
    def find(
        cls, friend_sets: DataFrame, workload: Workload, list_weight: ListWeight | None
    ) -> "Hubs | None":
        """Find the hubs in ``friend_sets``, or return ``None`` if counting all pairs is estimated to be faster."""
        if (
            LOOKUP_COST * (workload.pairs - workload.pairs_in_long_lists)
            >= workload.pairs
        ):
            return None
        size, copies = F.size("friends"), col("copies")
        is_long = size > LONG_LIST_SIZE.of(friend_sets)
        deduplicated = (
            friend_sets.filter(is_long)
            .groupBy("friends")
            .agg(count("*").alias("copies"))
        )
        long_lists = materialize(
            deduplicated.withColumn("hub", monotonically_increasing_id())
        )

        amounts = {"mutual_count": copies} | (
            {"weight": copies * list_weight(size)} if list_weight else {}
        )
        entry = struct(
            (-size).alias("minus_size"),
            "hub",
            *(amount.alias(name) for name, amount in amounts.items()),
        )
        members = long_lists.withColumn("entry", entry).select(
            "entry", explode("friends").alias("user_id")
        )
        profile_hash = bit_xor(xxhash64("entry.hub")).over(
            Window.partitionBy("user_id").orderBy("entry")
        )
        members = top_k(members, ["user_id"], ["entry"], LONGEST_SIGNATURE).withColumn(
            "profile", profile_hash
        )

        # Count profiles as if all long lists were hubs. This is an upper bound: dropping hubs can only merge profiles.
        hub_size = -col("entry.minus_size").cast("double")
        cost = col("cost")
        pairs = col("pairs")
        selected_hubs, metrics = materialize_with_metrics(
            members.groupBy("entry")
            .agg(
                count("*").alias("members"),
                approx_count_distinct("profile").alias("profiles"),
            )
            .withColumn(
                "cost", PROFILE_COST.of(friend_sets) * hub_size * col("profiles")
            )
            .withColumn("pairs", col("entry.mutual_count") * hub_size * hub_size)
            .filter((col("members") == hub_size) & (cost < LOOKUP_COST * pairs)),
            saved=zeroifnull(F.sum(LOOKUP_COST * pairs - cost)),
        )
        if LOOKUP_COST * workload.pairs - metrics["saved"] >= workload.pairs:
            return None
        hot_keys = frequent_keys(members, "entry", workload.entries)
        signatures = salted_join(
            members, selected_hubs.select("entry"), "entry", hot_keys
        ).groupBy("user_id")
        short_lists = friend_sets.filter(~is_long).select(
            "friends", lit(1).alias("copies")
        )
        return cls(
            signatures=materialize(
                signatures.agg(sort_array(collect_list("entry")).alias("signature"))
            ),
            others=short_lists.union(
                long_lists.join(
                    selected_hubs.select("entry.hub"), "hub", "left_anti"
                ).drop("hub")
            ),
            amounts={
                name: "double" if name == "weight" else "bigint" for name in amounts
            },
        )

    def nominations(self, exclusions: DataFrame, k: int) -> DataFrame:
        """Return ``(user_id, candidate_id)`` for every candidate who could reach the top k through hubs alone."""
        memberships, membership_count = materialize_with_count(
            self._seats(exclusions, k)
        )
        # Each profile's members are split into blocks, and its top candidates are replicated to every block.
        candidates = self._leaders(
            memberships, frequent_keys(memberships, "hub", membership_count)
        )
        candidates = candidates.withColumn(
            "block", explode(sequence(lit(0), "last_block"))
        )
        return (
            memberships.select(
                "user_id",
                "hub",
                "profile",
                "block",
                explode(sequence(lit(1), "quota")).alias("turn"),
            )
            .join(candidates, ["hub", "profile", "block", "turn"])
            .select(*PAIR)
        )

    def add_overlaps(self, totals: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
        """Add the hub contributions to pair totals computed from the non-hub lists."""
        joined = totals
        for id_col in PAIR:
            joined = salted_join(
                joined,
                self.signatures.toDF(id_col, f"{id_col}_hubs"),
                id_col,
                hot_keys,
                "left",
            )
        overlaps = self._overlaps("user_id_hubs", "candidate_id_hubs")
        updated_totals = {
            name: col(name) + zeroifnull(amount) for name, amount in overlaps.items()
        }
        return joined.withColumns(updated_totals).select(*totals.columns)

    def _overlaps(self, left_col: str, right_col: str) -> dict[str, Column]:
        """Build expressions that sum each amount over the intersection of two hub array columns."""
        shared_hubs = array_intersect(left_col, right_col)
        return {
            name: aggregate(
                shared_hubs[name],
                lit(0).cast(data_type),
                lambda acc, amount: acc + amount,
            )
            for name, data_type in self.amounts.items()
        }

    def _seats(self, exclusions: DataFrame, k: int) -> DataFrame:
        """Return one row per hub membership: its profile, row number within it (``place``) and candidate ``quota``."""
        exclusion_counts = exclusions.groupBy("user_id").agg(
            F.sum(F.size("friends")).alias("excluded")
        )
        memberships = (
            self.signatures.join(exclusion_counts, "user_id", "left")
            .select("*", posexplode("signature").alias("index", "entry"))
            .select(
                "user_id",
                "entry.hub",
                F.slice("signature", 1, col("index") + 1).alias("profile"),
                least(zeroifnull("excluded") + k + 1, -col("entry.minus_size"))
                .cast("int")
                .alias("quota"),
            )
        )
        numbered = number_rows(memberships, ["hub", "profile"], ["user_id"], "place")
        return numbered.withColumn(
            "block", expr(f"place div {BLOCK_ROWS.of(memberships)}")
        )

    def _leaders(self, memberships: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
        """Return the hub members with the smallest ids for each profile and overlap, with their rank in ``turn``."""
        limits = [F.max("quota").alias("quota"), F.max("block").alias("last_block")]
        numbered = number_rows(
            memberships.groupBy("hub", "profile").agg(*limits),
            ["hub"],
            ["profile"],
            "task",
        )
        profiles = materialize(
            numbered.withColumn("task", expr(f"(task - 1) div {_PROFILES_PER_TASK}"))
        )
        tasks = profiles.groupBy("hub", "task").agg(F.max("quota").alias("deepest"))
        members = memberships.select("hub", "place", "user_id", "profile").toDF(
            "hub", "place", "candidate_id", "theirs"
        )
        overlap_window = Window.partitionBy("hub", "task", "profile", *self.amounts)
        return (
            salted_join(members, tasks, "hub", hot_keys)
            .filter(col("place") <= col("deepest"))
            .repartition(SHUFFLE_PARTITIONS.of(memberships), "hub", "task")
            .join(profiles.hint("shuffle_hash"), ["hub", "task"])
            .filter(col("place") <= col("quota"))
            .withColumns(self._overlaps("profile", "theirs"))
            .withColumn(
                "turn", row_number().over(overlap_window.orderBy("candidate_id"))
            )
            .filter(col("turn") <= col("quota"))
            .select("hub", "profile", "last_block", "turn", "candidate_id")
        )
