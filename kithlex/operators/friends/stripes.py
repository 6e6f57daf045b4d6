"""Co-occurrence counts (the lists that two users share) without shuffling a row for every pair.

A *stripe* ``(user_id, friends, copies, marks)`` is a whole list keyed by one user. Stripes are shuffled by
user before they are exploded, so pairs exist only inside the task that aggregates them. A stripe with
``copies`` adds that many shared lists to the count of each of its ids. A marker stripe, with ``marks`` set,
flags its ids instead, which applies exclusions without a join.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from kithlex.operators.friends.packed import count_unmarked
from kithlex.operators.skew import (
    HotKeys,
    hot_keys,
    salted_join,
    repartition_if_small,
    tasks_for,
)
from kithlex.settings import (
    BLOCK_ROWS,
    HOT_KEY_ROWS,
    LONG_LIST_SIZE,
    SHUFFLE_PARTITIONS,
)
from kithlex.sources.scratch import materialize_with_count

PAIR = ["user_id", "candidate_id"]

# Bit flags for ``marks``: the user already lists the candidate, or the caller has flagged the pair.
LISTED, FLAGGED = 1, 2

# Maximum number of ids to broadcast. Broadcasting lets stripes be filtered before the shuffle.
BROADCAST_IDS = 2_000_000

# An id in a stripe is smaller than a row, so this many ids count as one row when sizing tasks.
_IDS_PER_ROW = 8

# Maps the size of a shared list to its contribution to a pair's ``weight``. Must be non-negative.
ListWeight = Callable[[Column], Column]


@dataclass(frozen=True)
class Workload:
    """Size statistics for a table of lists, used to choose the pair-counting strategy."""

    entries: int
    pairs: float
    pairs_in_long_lists: float

    @classmethod
    def of(cls, sets: DataFrame) -> "Workload":
        size = F.size("friends")
        metrics = (
            size,
            F.pow(size, 2),
            when(size > LONG_LIST_SIZE.of(sets), F.pow(size, 2)),
        )
        return cls(
            *sets.select(*(zeroifnull(F.sum(metric)) for metric in metrics)).first()
        )

    def tasks(self, sets: DataFrame) -> int | None:
        """Return the task count for the stripes of short lists, or ``None`` if the default parallelism is enough."""
        tasks = tasks_for(sets, (self.pairs - self.pairs_in_long_lists) / _IDS_PER_ROW)
        return (
            tasks if tasks > sets.sparkSession.sparkContext.defaultParallelism else None
        )


def explode_members(sets: DataFrame, workload: Workload) -> DataFrame:
    """Explode ``friends`` into one row per ``member_id``, keeping the original columns.

    Long lists are first split into slices of members and repartitioned, so no single task explodes a whole list.
    """
    size = F.size("friends")
    limit = LONG_LIST_SIZE.of(sets)
    if not workload.pairs_in_long_lists:
        return repartition_if_small(sets).withColumn("member_id", explode("friends"))
    short_list_rows = repartition_if_small(sets.filter(size <= limit)).withColumn(
        "member_id", explode("friends")
    )
    slice_size = ceil(lit(limit * limit) / size).cast("int")
    long_list_rows = (
        sets.filter(size > limit)
        .withColumn("start", explode(sequence(lit(1), size, slice_size)))
        .repartition(SHUFFLE_PARTITIONS.of(sets))
        .withColumn("member_id", explode(F.slice("friends", "start", slice_size)))
    )
    return short_list_rows.union(long_list_rows.drop("start"))


def stripe_columns(
    user_col: str, ids: Column | str, copies: Column | int = 0, marks: int = 0
) -> list[Column]:
    """Return the column expressions for a ``(user_id, friends, copies, marks)`` stripe."""
    return [
        col(user_col).alias("user_id"),
        (col(ids) if isinstance(ids, str) else ids).alias("friends"),
        lit(copies).cast("bigint").alias("copies"),
        lit(marks).alias("marks"),
    ]


def build_marker_stripes(sets: DataFrame, flagged: DataFrame | None) -> DataFrame:
    """Build the stripes that mark each owner's existing friends and any ``flagged`` pairs."""
    listed = sets.select(*stripe_columns("user_id", "friends", marks=LISTED))
    if flagged is None:
        return listed
    pairs = flagged.select(*PAIR).distinct()
    return listed.union(
        pairs.select(*stripe_columns("user_id", array("candidate_id"), marks=FLAGGED))
    )


def find_hot_users(
    sets: DataFrame, workload: Workload, flagged: DataFrame | None = None
) -> HotKeys | None:
    """Find the users whose stripes contain too many ids for a single task."""
    if flagged is None and workload.entries <= HOT_KEY_ROWS.of(sets):
        return None
    stripe_keys = explode(array_append("friends", col("user_id")))
    loads = sets.select(stripe_keys.alias("user_id"), F.size("friends").alias("load"))
    if flagged is not None:
        loads = loads.union(flagged.select("user_id", lit(1)))
    return hot_keys(
        loads.groupBy("user_id").agg(F.sum("load").alias("load")), "user_id", "load"
    )


def _explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode each stripe into one row per ``candidate_id``."""
    return stripes.withColumn("candidate_id", explode("friends")).drop("friends")


def _explode_stripes_for_top_k(stripes: DataFrame, k: int) -> DataFrame:
    """Explode single-copy stripes like :func:`_explode_stripes`, pruning ids that cannot be in the top ``k``.

    Most ids occur only once per user, and such an id is outranked by any ``k`` smaller unmarked ids. Sorting
    each user's ids identifies them before any pair is aggregated or ranked. The caller must ensure that no
    user has more than ``HOT_KEY_ROWS`` ids.
    """
    is_marker = col("marks") != 0
    position = col("position")
    candidate = col("candidate_id")
    is_marked = position >= F.size("pool")
    is_repeated = (get("pool", position - 1) == candidate) | (
        get("pool", position + 1) == candidate
    )
    return (
        stripes.groupBy("user_id")
        .agg(
            sort_array(flatten(collect_list(when(~is_marker, col("friends"))))).alias(
                "pool"
            ),
            flatten(collect_list(when(is_marker, col("friends")))).alias("marked"),
            bit_or("marks").alias("marks"),
        )
        # Keep k + 1 ids because the pool also contains the user's own id.
        .withColumn("cutoff", get(array_except("pool", "marked"), k))
        .select(
            "*", posexplode(concat("pool", "marked")).alias("position", "candidate_id")
        )
        .filter(
            is_marked | is_repeated | coalesce(candidate <= col("cutoff"), lit(True))
        )
        .select(
            *PAIR,
            (~is_marked).cast("bigint"),
            when(is_marked, col("marks")).otherwise(0),
        )
        .toDF(*PAIR, "copies", "marks")
    )


def tally(
    stripes: DataFrame,
    hot_users: HotKeys | None,
    users: DataFrame | None = None,
    *,
    list_weight: ListWeight | None = None,
    top: int | None = None,
    tasks: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Aggregate stripes into ``(user_id, candidate_id, mutual_count, marks)``, optionally only for ``users``.

    To avoid skew, the stripes of ``hot_users`` are exploded map-side and their partial sums are shuffled by pair.
    ``list_weight`` adds a ``weight`` column. If every stripe has at most one copy, ``top`` allows pruning pairs
    outside each user's best ``top`` unmarked pairs by count and id. By default the number of ``tasks`` is left to
    Spark, which bases it on the size of the stripes before they are exploded.

    Unweighted stripes with at most one copy can use the ``packed`` shuffle, which may omit marked pairs.
    """
    agg_exprs = [F.sum("copies").alias("mutual_count"), bit_or("marks").alias("marks")]
    if list_weight is not None:
        size = F.size("friends")
        stripes = stripes.withColumn(
            "weight", when(size > 1, col("copies") * list_weight(size)).otherwise(0.0)
        )
        agg_exprs.append(F.sum("weight").alias("weight"))

    targets = None
    if users is not None:
        targets, target_count = materialize_with_count(users.select("user_id"))
        if target_count <= BROADCAST_IDS:
            stripes, targets = (
                stripes.join(broadcast(targets), "user_id", "left_semi"),
                None,
            )
        else:
            # Use the same partition count on both sides so that the join reuses the shuffle of the stripes.
            tasks = tasks or SHUFFLE_PARTITIONS.of(stripes)
    hot_parts = []
    if hot_users:
        labelled = hot_users.attach(stripes, "user_id", "salts")
        is_hot = col("salts").isNotNull()
        hot = labelled.filter(is_hot)
        stripes = labelled.filter(~is_hot).drop("salts")
        hot_parts.append(
            _explode_stripes(
                hot
                if targets is None
                else salted_join(hot, targets, "user_id", hot_users, "left_semi")
            )
        )

    def partition_by_user(df: DataFrame) -> DataFrame:
        df = df.repartition(tasks, "user_id") if tasks else df.repartition("user_id")
        if targets is None:
            return df
        return df.join(
            targets.repartition(tasks, "user_id").distinct().hint("shuffle_hash"),
            "user_id",
        )

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        return (
            df.filter(col("user_id") != col("candidate_id"))
            .groupBy(*PAIR)
            .agg(*agg_exprs)
        )

    if packed:
        cold_totals = count_unmarked(stripes, tasks or tasks_for(stripes, 0), top)
        cold_totals = (
            cold_totals
            if top is None and targets is None
            else partition_by_user(cold_totals)
        ).withColumn("marks", lit(0))
    else:
        cold_totals = aggregate_pairs(
            _explode_stripes(partition_by_user(stripes))
            if top is None
            else _explode_stripes_for_top_k(partition_by_user(stripes), top)
        )
    return reduce(DataFrame.union, [*map(aggregate_pairs, hot_parts), cold_totals])


def unlisted_pairs(
    source_lists: DataFrame, sets: DataFrame, excluded: DataFrame
) -> tuple[DataFrame, HotKeys | None]:
    """Return ``(user_id, candidate_id, mutual_count)`` for ``source_lists``, and the result of :func:`find_hot_users`.

    Each list's ``copies`` must be 0 or 1. Omits the ``excluded`` pairs and those where either user lists the other
    in ``sets``.
    """
    workload = Workload.of(source_lists)
    flagged = sets.select(explode("friends"), "user_id").union(excluded).toDF(*PAIR)
    hot_users = find_hot_users(source_lists, workload, flagged)
    stripes = (
        explode_members(source_lists, workload)
        .select(*stripe_columns("member_id", "friends", col("copies")))
        .union(build_marker_stripes(sets, None))
        .union(
            flagged.select(
                *stripe_columns("user_id", array("candidate_id"), marks=FLAGGED)
            )
        )
    )
    id_count = workload.pairs + 2 * workload.entries + 1
    tasks = min(
        tasks_for(sets, id_count / _IDS_PER_ROW),
        math.ceil(id_count / BLOCK_ROWS.of(sets)),
    )
    return (
        tally(stripes, hot_users, tasks=tasks, packed=True)
        .filter(col("marks") == 0)
        .drop("marks"),
        hot_users,
    )
