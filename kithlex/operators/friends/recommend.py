"""Friend recommendations from shared lists.

A user's candidates are the other ids that share a list with them and are in no list they own. Ties always
go to the smaller id, and never make a list longer than ``k``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    ln,
    monotonically_increasing_id,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kithlex.functions.records import join_ids
from kithlex.operators.friends.hubs import Hubs
from kithlex.operators.friends.lists import (
    all_users,
    normalize_lists,
    entries,
    listed_counts,
)
from kithlex.operators.friends.longest import LongestLists
from kithlex.operators.friends.mutual import (
    all_candidates,
    candidates_among,
    explain_pairs,
)
from kithlex.operators.friends.stripes import (
    BROADCAST_IDS,
    PAIR,
    ListWeight,
    Workload,
    find_hot_users,
    build_marker_stripes,
    explode_members,
    stripe_columns,
    tally,
)
from kithlex.operators.ranking import number_rows, top_k
from kithlex.operators.skew import (
    HotKeys,
    union_hot_keys,
    frequent_keys,
    salted_join,
    repartition_if_small,
)
from kithlex.settings import HOT_KEY_ROWS
from kithlex.sources.scratch import materialize, materialize_with_count

DEFAULT_K = 10


def generate_candidates(
    lists: DataFrame,
    k: int,
    *,
    users: DataFrame | None = None,
    withheld: DataFrame | None = None,
    list_weight: ListWeight | None = None,
    cut: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> tuple[DataFrame, HotKeys | None]:
    """Candidates with exact totals, among them each user's best ``k``; and the ids with very many rows.

    This holds for any score that rises with ``mutual_count`` or, given ``list_weight``, with ``weight``,
    and that prefers the smaller id when those are equal. ``cut`` is applied to parts that each hold all rows of their
    users, so that it can rank them without another shuffle.
    """
    sets = normalize_lists(lists)
    workload = Workload.of(sets)
    busiest = find_hot_users(sets, workload, withheld)
    exclusions = build_marker_stripes(sets, withheld)
    hubs = Hubs.find(sets, workload, list_weight)

    def shared(counted: DataFrame, copies: Column | int) -> DataFrame:
        return explode_members(counted, workload).select(
            *stripe_columns("member_id", "friends", copies)
        )

    def unmarked_totals(stripes: DataFrame, top: int | None = None) -> DataFrame:
        tasks = workload.tasks(sets)
        packed = top is not None and workload.entries > HOT_KEY_ROWS.of(sets)
        totals = tally(
            stripes,
            busiest,
            users,
            list_weight=list_weight,
            top=top,
            tasks=tasks,
            packed=packed,
        )
        return totals.filter(col("marks") == 0).drop("marks")

    if hubs is None:
        top = None if list_weight else k
        longest = LongestLists.find(sets, workload, exclusions, k)
        if longest is None:
            return cut(unmarked_totals(shared(sets, 1).union(exclusions), top)), busiest
        stripes = shared(longest.others, 1).union(exclusions)
        of_members = longest.add_longest(
            unmarked_totals(longest.of_members(stripes, workload)), list_weight
        )
        return (
            cut(unmarked_totals(longest.of_outsiders(stripes), top)).union(
                cut(of_members)
            ),
            busiest,
        )

    nominations, size = materialize_with_count(hubs.nominations(exclusions, k))
    hot = union_hot_keys(busiest, frequent_keys(nominations, "candidate_id", size))
    nominated = nominations.select(*stripe_columns("user_id", array("candidate_id")))
    totals = unmarked_totals(
        shared(hubs.others, col("copies")).union(nominated).union(exclusions)
    )
    return cut(hubs.add_overlaps(totals, hot)), hot


def _mutual_count_order() -> list[Column]:
    return [desc("mutual_count"), asc("candidate_id")]


def top_candidates(
    lists: DataFrame,
    k: int = DEFAULT_K,
    *,
    users: DataFrame | None = None,
    withheld: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, candidate_id, mutual_count, rank)``: the ``k`` candidates with the most mutual friends.

    ``users`` limits who is served. The ``withheld`` pairs are left out before the cut.
    """
    cut = partial(top_k, groups=["user_id"], order=_mutual_count_order(), k=k)
    return generate_candidates(lists, k, users=users, withheld=withheld, cut=cut)[0]


def rank_pairs(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Like :func:`top_candidates`, but among the given distinct pairs and without a cut."""
    return number_rows(
        materialize(candidates_among(pairs, lists)),
        ["user_id"],
        _mutual_count_order(),
        "rank",
    )


def top_candidates_with_explanations(lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """:func:`top_candidates` with ``via_ids``, the owners of the lists behind each recommendation."""
    explained = explain_pairs(
        top_candidates(lists, k).drop("mutual_count"), lists, few_per_user=True
    )
    return explained.select(*PAIR, "mutual_count", "rank", "via_ids")


def _remap_ids(lists: DataFrame, numbers: DataFrame) -> DataFrame:
    """The non-empty lists with every id replaced by its number in ``(user_id, number)``."""
    # The list ids need only be distinct: one task writes all rows of a list, and later steps read what it wrote.
    mentions, mention_count = materialize_with_count(
        normalize_lists(lists)
        .filter(F.size("friends") > 0)
        .withColumn("list_id", monotonically_increasing_id())
        .select(
            "list_id",
            posexplode(array_prepend("friends", col("user_id"))).alias(
                "place", "user_id"
            ),
        )
    )
    is_owner = col("place") == 0
    number = col("number")
    return (
        salted_join(
            repartition_if_small(mentions),
            numbers,
            "user_id",
            frequent_keys(mentions, "user_id", mention_count),
        )
        .groupBy("list_id")
        .agg(F.max(when(is_owner, number)), collect_list(when(~is_owner, number)))
        .drop("list_id")
        .toDF("user_id", "friends")
    )


def top_by_jaccard(lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rank by ``score``: the lists that hold both users, as a share of those that hold either.

    At equal counts the less listed candidate scores higher. Numbering users in that order turns this into the
    usual preference for the smaller id, so all shortcuts of :func:`contenders` apply.
    """
    users = materialize(
        number_rows(all_users(lists), [], ["times_listed", "user_id"], "number")
    )
    counted, hot = generate_candidates(
        materialize(_remap_ids(lists, users.select("user_id", "number"))), k
    )
    counted = counted.withColumnsRenamed({end: f"{end}_number" for end in PAIR})
    for end in PAIR:
        counted = salted_join(
            counted,
            users.toDF(end, f"{end}_lists", f"{end}_number"),
            f"{end}_number",
            hot,
            "left",
        )
    either = col("user_id_lists") + col("candidate_id_lists") - col("mutual_count")
    scored = counted.select(
        *PAIR, "mutual_count", (col("mutual_count") / either).alias("score")
    )
    return top_k(scored, ["user_id"], [desc("score"), "candidate_id"], k)


def top_by_adamic_adar(lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rank by ``score``: the sum of ``1 / ln(size)`` over the shared lists."""

    def cut(totals: DataFrame) -> DataFrame:
        # Comparing at nine decimals keeps the order of addition from deciding ties.
        scored = totals.withColumnRenamed("weight", "score").withColumn(
            "level", rint(col("score") * 1e9)
        )
        return top_k(scored, ["user_id"], [desc("level"), "candidate_id"], k).drop(
            "level"
        )

    return generate_candidates(
        lists, k, list_weight=lambda size: 1 / ln(size), cut=cut
    )[0]


def popular_fallback_candidates(
    ranked: DataFrame, users: DataFrame, lists: DataFrame, k: int
) -> DataFrame:
    """``(user_id, candidate_id, rank)`` for the places up to ``k`` that ``ranked`` leaves open for ``users``.

    They go to the most listed ids other than the user, their friends and those ranked for them already.
    """
    listed_users = all_users(lists).filter(col("times_listed") > 0)
    charts = number_rows(listed_users, [], [desc("times_listed"), "user_id"], "place")
    short, short_count = materialize_with_count(
        users.join(ranked.groupBy("user_id").count(), "user_id", "left")
        .select("user_id", zeroifnull("count").alias("filled"))
        .filter(col("filled") < k)
    )
    # Only the rows of users with an open place are shuffled from here on.
    short_ids = (
        broadcast(short.select("user_id"))
        if short_count <= BROADCAST_IDS
        else short.select("user_id")
    )
    ranked, lists = (
        rows.join(short_ids, "user_id", "left_semi") for rows in (ranked, lists)
    )
    # Every place that a user passes over is themself, a friend or already ranked, so this many suffice.
    places = explode(sequence(lit(1), zeroifnull("listed") + k + 1))
    requests, request_count = materialize_with_count(
        short.join(listed_counts(lists), "user_id", "left").select(
            "user_id", "filled", places.alias("place")
        )
    )
    charts = charts.select("place", col("user_id").alias("candidate_id"))
    offers = (
        salted_join(
            requests, charts, "place", frequent_keys(requests, "place", request_count)
        )
        .filter(col("user_id") != col("candidate_id"))
        .join(ranked.select(*PAIR).union(entries(lists)).distinct(), PAIR, "left_anti")
    )
    rank = col("rank") + col("filled")
    return (
        top_k(offers, ["user_id"], ["place"], k)
        .filter(rank <= k)
        .select(*PAIR, rank.alias("rank"))
    )


def top_with_fallback(lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``k`` suggestions for every owner: their candidates, then the most listed users, told by ``basis``."""
    owners = lists.select("user_id").distinct()
    mutual = materialize(top_candidates(lists, k, users=owners))
    popular = popular_fallback_candidates(mutual, owners, lists, k).select(
        "*", lit(0), lit("popular")
    )
    return mutual.select(
        *PAIR, "rank", "mutual_count", lit("mutual").alias("basis")
    ).union(popular)


def format_recommendations(
    ranked: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """``(user_id, recommendations)``: each user's ranked candidates, comma-joined.

    Each of ``users``, which may repeat, gets a row even if it holds the empty string.
    """
    rows = ranked.select("user_id", struct("rank", "candidate_id").alias("item"))
    if users is not None:
        rows = rows.unionByName(users.select("user_id"), allowMissingColumns=True)
    in_order = sort_array(collect_list("item")).getField("candidate_id")
    return rows.groupBy("user_id").agg(join_ids(in_order).alias("recommendations"))


def served_users(lists: DataFrame) -> DataFrame:
    """The users who get a row of recommendations: they own a non-empty list or share one with someone."""
    size = F.size("friends")
    ids = when(size > 1, array_append("friends", col("user_id"))).when(
        size == 1, array("user_id")
    )
    return normalize_lists(lists).select(explode(ids).alias("user_id")).distinct()


def recommend(lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``(user_id, recommendations)`` for all :func:`served_users`; empty for those without candidates."""
    return format_recommendations(top_candidates(lists, k), served_users(lists))


def recommend_for(users: DataFrame, lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Recommendations for the given distinct users only, with ``candidate_count`` and ``in_graph``.

    Only the lists that hold one of them are opened.
    """
    candidates = materialize(all_candidates(lists, users))
    counts = candidates.groupBy("user_id").agg(count("*").alias("candidate_count"))
    mentions = lists.select("user_id").union(entries(lists).select("friend_id"))
    known = (
        mentions.join(users, "user_id", "left_semi")
        .distinct()
        .withColumn("in_graph", lit(True))
    )
    return (
        format_recommendations(
            top_k(candidates, ["user_id"], _mutual_count_order(), k), users
        )
        .join(counts, "user_id", "left")
        .join(known, "user_id", "left")
        .fillna({"candidate_count": 0, "in_graph": False})
    )


def unserved_users(lists: DataFrame) -> DataFrame:
    """``(user_id, friend_count, reason)`` for the owners and entries who have no candidate.

    Whoever is in a list with more others than they have friends must have a candidate, so pairs are counted
    only for the few users of whom that is not true.
    """
    friendships = entries(lists).filter(col("user_id") != col("friend_id")).distinct()
    mentions = (
        normalize_lists(lists)
        .select(
            explode("friends").alias("user_id"),
            F.size("friends").alias("longest"),
            lit(0).alias("n"),
        )
        .union(friendships.select("user_id", lit(0), lit(1)))
        .union(lists.select("user_id", lit(0), lit(0)))
    )
    longest = col("longest")
    doubtful = materialize(
        mentions.groupBy("user_id")
        .agg(F.max(longest).alias("longest"), F.sum("n").alias("friend_count"))
        .filter(longest <= col("friend_count") + 1)
    )
    candidates, _ = generate_candidates(lists, 1, users=doubtful.filter(longest > 1))
    reason = (
        when(longest == 0, "unlisted")
        .when(longest == 1, "listed_alone")
        .otherwise("knows_all")
    )
    return doubtful.join(
        candidates.select("user_id").distinct(), "user_id", "left_anti"
    ).select("user_id", "friend_count", reason.alias("reason"))
