"""Friend recommendation queries, their intermediate stages and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithlex.jobs.recommendations import (
    RecommendationRun,
    look_up,
    look_up_users,
    recommend_from_lines,
    recommend_from_text,
    write_recommendation_lists,
)
from kithlex.operators.friends import evaluation, mutual, recommend
from kithlex.operators.friends.approximate import approximate_top_candidates
from kithlex.operators.friends.history import features_as_of
from kithlex.operators.friends.matching import introduce
from kithlex.operators.friends.similarity import similar_owners
from kithlex.operators.friends.stripes import PAIR
from kithlex.plans.inputs import friend_lists
from kithlex.plans.sql_views import (
    CANDIDATES,
    ENTRIES,
    SERVED_LISTS,
    TEXT_LISTS,
    candidate_views,
)
from kithlex.sources.exports import export_lines
from kithlex.sources.results import replace_output
from kithlex.sources.scratch import scratch_path, write_table
from kithlex.sources.tables import read_table, read_watched_users
from kithlex.sources.text import read_lines

# The users whose results are inspected after a run.
SPOT_CHECK_USERS = (924, 8941, 8942, 9019, 9020, 9021, 9022, 9990, 9992, 9993)


def _run_on_text(
    spark: SparkSession, data_dir: str, output_path: str, indexed: bool = False
) -> RecommendationRun:
    lines = read_table(spark, data_dir, "adjacency_text")
    null_lines = lines.filter(col("line").isNull())
    return recommend_from_text(
        spark, export_lines(lines), output_path, unreadable=null_lines, indexed=indexed
    )


def _suggested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, candidate) pairs in the suggestion log, excluding self-pairs."""
    suggestion_log = read_table(spark, data_dir, "suggestion_log")
    return (
        suggestion_log.filter(col("user_id") != col("candidate_id"))
        .select(*PAIR)
        .distinct()
    )


def recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's top 10 non-friends by mutual friend count, computed from the adjacency text."""
    return _run_on_text(
        spark, data_dir, scratch_path(spark, "recommendations")
    ).recommendations


RECOMMEND_FRIENDS_SQL = (
    f"WITH {TEXT_LISTS}, {candidate_views('text_lists')} {SERVED_LISTS}"
)


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender on the full adjacency text and look up the spot-check users in its indexed output."""
    output_path = scratch_path(spark, "recommendations")
    _run_on_text(spark, data_dir, output_path, indexed=True)
    return look_up(spark, output_path, SPOT_CHECK_USERS)


LOOKUP_USERS_SQL = f"FROM ({RECOMMEND_FRIENDS_SQL}) WHERE user_id IN {SPOT_CHECK_USERS}"


def lookup_watched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender on the full adjacency text and look up ``watched_users`` in its indexed output."""
    output_path = scratch_path(spark, "recommendations")
    _run_on_text(spark, data_dir, output_path, indexed=True)
    return look_up_users(read_table(spark, data_dir, "watched_users"), output_path)


LOOKUP_WATCHED_USERS_SQL = f"FROM ({RECOMMEND_FRIENDS_SQL}) WHERE user_id IN (SELECT user_id FROM watched_users)"


def recommendation_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender and count accepted, skipped and malformed lines by input file and reason."""
    lines = read_table(spark, data_dir, "adjacency_text")
    return recommend_from_lines(lines, scratch_path(spark, "recommendations")).report


_IS_ID = (
    "(regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL)"
)

RECOMMENDATION_RUN_REPORT_SQL = f"""
SELECT file_name, reason,
       CASE WHEN reason = 'ok' THEN 'accepted'
            WHEN reason IN ('extra_fields', 'no_friends') THEN 'skipped' ELSE 'malformed' END AS status,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM (
    SELECT file_name, line_no, CASE
        WHEN line IS NULL THEN 'null_line'
        WHEN parts = [''] THEN 'blank'
        WHEN NOT {_IS_ID.format("parts[1]")} THEN 'bad_owner'
        WHEN len(parts) > 2 THEN 'extra_fields'
        WHEN coalesce(rtrim(parts[2], ','), '') = '' THEN 'no_friends'
        WHEN list_contains([{_IS_ID.format("x")} FOR x IN string_split(rtrim(parts[2], ','), ',')], false)
            THEN 'bad_entry'
        ELSE 'ok' END AS reason
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM adjacency_text)
)
GROUP BY file_name, reason
"""

_SUGGESTED = "SEMI JOIN suggestion_log USING (user_id, candidate_id)"


def shared_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each suggested pair, return one row per friend list containing both users, with the list's owner."""
    return mutual.pairs_by_list(
        _suggested_pairs(spark, data_dir), friend_lists(spark, data_dir)
    )


SHARED_FRIEND_PAIRS_SQL = (
    f"WITH {CANDIDATES} SELECT user_id, candidate_id, via_id FROM pairs {_SUGGESTED}"
)


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends for every user pair that has at least one."""
    return mutual.count_mutual_friends(friend_lists(spark, data_dir))


MUTUAL_FRIEND_COUNTS_SQL = f"WITH {CANDIDATES} FROM mutual"


def exclude_existing_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggested pairs with a mutual friend, excluding candidates already in the user's friend list."""
    return mutual.candidates_among(
        _suggested_pairs(spark, data_dir), friend_lists(spark, data_dir)
    )


EXCLUDE_EXISTING_FRIENDS_SQL = f"WITH {CANDIDATES} SELECT user_id, candidate_id, mutual_count FROM ranked {_SUGGESTED}"


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's suggested non-friends by mutual friend count, excluding those with no mutual friends."""
    return recommend.rank_pairs(
        _suggested_pairs(spark, data_dir), friend_lists(spark, data_dir)
    )


RANK_CANDIDATES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank
FROM ({EXCLUDE_EXISTING_FRIENDS_SQL})
"""

_VIA_IDS = "coalesce(array_to_string(list_sort(list_distinct(list(via_id))), ','), '') AS via_ids"


def top_k_candidates(
    spark: SparkSession, data_dir: str, k: int = recommend.DEFAULT_K
) -> DataFrame:
    """Return each user's top ``k`` candidates as ranked rows, with their mutual friend IDs."""
    return recommend.top_candidates_with_explanations(friend_lists(spark, data_dir), k)


TOP_K_CANDIDATES_SQL = f"""
WITH {CANDIDATES}
SELECT ranked.*, {_VIA_IDS} FROM ranked JOIN pairs USING (user_id, candidate_id) WHERE rank <= 10 GROUP BY ALL
"""


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 as comma-separated IDs, omitting users without candidates."""
    return recommend.format_recommendations(
        recommend.top_candidates(friend_lists(spark, data_dir))
    )


RECOMMENDATION_LISTS_SQL = f"WITH {CANDIDATES} FROM joined"


def keep_users_without_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 as comma-separated IDs, or an empty string if they have friends but no candidates."""
    return recommend.recommend(friend_lists(spark, data_dir))


KEEP_USERS_WITHOUT_CANDIDATES_SQL = f"WITH {CANDIDATES} {SERVED_LISTS}"


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recommendations in ``user<TAB>ids`` format and read back the raw lines."""
    path = scratch_path(spark, "recommendations")
    replace_output(
        spark,
        path,
        lambda staging: write_recommendation_lists(
            friend_lists(spark, data_dir), staging
        ),
    )
    return read_lines(spark, path).select("line")


WRITE_RECOMMENDATIONS_SQL = f"""
SELECT user_id || chr(9) || recommendations AS line FROM ({KEEP_USERS_WITHOUT_CANDIDATES_SQL})
"""


def users_without_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have no mutual-friend candidates, with a reason code."""
    return recommend.unserved_users(friend_lists(spark, data_dir))


USERS_WITHOUT_CANDIDATES_SQL = f"""
WITH {CANDIDATES}, {ENTRIES}
SELECT user_id,
       (SELECT count(DISTINCT id) FROM members WHERE owner_id = user_id AND id <> owner_id) AS friend_count,
       CASE (SELECT coalesce(max(size), 0) FROM members WHERE id = user_id)
           WHEN 0 THEN 'unlisted' WHEN 1 THEN 'listed_alone' ELSE 'knows_all' END AS reason
FROM users ANTI JOIN ranked USING (user_id)
"""


def recommend_watched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations on demand for the watched users only."""
    return recommend.recommend_for(
        read_watched_users(spark, data_dir), friend_lists(spark, data_dir)
    )


RECOMMEND_WATCHED_USERS_SQL = f"""
WITH {CANDIDATES}, {ENTRIES}
SELECT user_id, coalesce(recommendations, '') AS recommendations, coalesce(n, 0) AS candidate_count,
       user_id IN (FROM users) AS in_graph
FROM (SELECT DISTINCT user_id FROM watched_users WHERE user_id IS NOT NULL)
LEFT JOIN joined USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM ranked GROUP BY user_id) USING (user_id)
"""


def mutual_friends_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friend count and IDs for every pair in the suggestion log."""
    return mutual.explain_pairs(
        _suggested_pairs(spark, data_dir), friend_lists(spark, data_dir)
    )


MUTUAL_FRIENDS_FOR_PAIRS_SQL = f"""
WITH {CANDIDATES}
SELECT user_id, candidate_id, count(via_id) AS mutual_count, {_VIA_IDS}
FROM (SELECT DISTINCT user_id, candidate_id FROM suggestion_log WHERE user_id <> candidate_id)
LEFT JOIN pairs USING (user_id, candidate_id) GROUP BY ALL
"""


def recommend_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 candidates by Jaccard similarity, so very popular users do not dominate."""
    return recommend.top_by_jaccard(friend_lists(spark, data_dir))


RECOMMEND_JACCARD_SQL = f"""
WITH {CANDIDATES}, listed AS (SELECT id, count(*) AS n FROM members GROUP BY id)
SELECT user_id, candidate_id, mutual_count, mutual_count / (a.n + b.n - mutual_count) AS score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id) AS rank
FROM mutual JOIN listed a ON a.id = user_id JOIN listed b ON b.id = candidate_id
WHERE NOT already_listed QUALIFY rank <= 10
"""


def recommend_adamic_adar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 candidates by Adamic-Adar score, which down-weights high-degree mutual friends."""
    return recommend.top_by_adamic_adar(friend_lists(spark, data_dir))


RECOMMEND_ADAMIC_ADAR_SQL = f"""
WITH {CANDIDATES}
SELECT user_id, candidate_id, mutual_count, score,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, candidate_id) AS rank
FROM mutual
JOIN (SELECT user_id, candidate_id, sum(1 / ln(size)) AS score FROM pairs GROUP BY ALL) USING (user_id, candidate_id)
WHERE NOT already_listed QUALIFY rank <= 10
"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidates for every account, padding short lists with the highest in-degree users."""
    return recommend.top_with_fallback(friend_lists(spark, data_dir))


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {CANDIDATES},
popular AS (
    SELECT user_id, id AS candidate_id, n
    FROM (SELECT user_id FROM friend_lists EXCEPT SELECT user_id FROM ranked WHERE rank = 10)
    JOIN (SELECT id, count(*) AS n FROM members GROUP BY id) ON id <> user_id
),
offers AS (
    SELECT user_id, candidate_id, mutual_count, 0 AS n FROM ranked SEMI JOIN friend_lists USING (user_id)
    UNION ALL
    SELECT user_id, candidate_id, 0, n FROM popular
    ANTI JOIN ranked USING (user_id, candidate_id) ANTI JOIN members ON owner_id = user_id AND id = candidate_id
)
SELECT user_id, candidate_id,
       row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, n DESC, candidate_id) AS rank,
       mutual_count, if(mutual_count > 0, 'mutual', 'popular') AS basis
FROM offers QUALIFY rank <= 10
"""


def recommend_without_dismissed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 candidates after excluding those the user previously dismissed."""
    dismissed = read_table(spark, data_dir, "suggestion_log").filter(
        col("outcome") == "dismissed"
    )
    return recommend.top_candidates(friend_lists(spark, data_dir), withheld=dismissed)


RECOMMEND_WITHOUT_DISMISSED_SQL = f"""
WITH {CANDIDATES}
SELECT user_id, candidate_id, mutual_count,
       row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank
FROM mutual ANTI JOIN (FROM suggestion_log WHERE outcome = 'dismissed') USING (user_id, candidate_id)
WHERE NOT already_listed QUALIFY rank <= 10
"""


def approx_recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 10 candidates, avoiding a cost quadratic in friend list size.

    The result achieves at least 95% of the mutual friend counts of the exact top 10.
    """
    return approximate_top_candidates(friend_lists(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose friend lists have a Jaccard similarity of at least 0.5, such as duplicate accounts."""
    return similar_owners(friend_lists(spark, data_dir))


APPROX_SIMILAR_USERS_SQL = f"""
WITH {ENTRIES}, sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM entries QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_friends,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each user is recommended, overall and reciprocally, including users with no exposure."""
    return evaluation.compute_exposure(friend_lists(spark, data_dir))


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {CANDIDATES}, {ENTRIES}, shown AS (FROM ranked WHERE rank <= 10)
SELECT u.user_id, (SELECT count(*) FROM members WHERE id = u.user_id) AS times_listed,
       count(s.rank) AS times_recommended, count(*) FILTER (s.rank = 1) AS times_first,
       count(back.rank) AS times_reciprocal
FROM users u
LEFT JOIN shown s ON s.candidate_id = u.user_id
LEFT JOIN shown back ON back.user_id = s.candidate_id AND back.candidate_id = s.user_id
GROUP BY u.user_id
"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and hit rate at k = 1 to 10 against subsequent friend adds."""
    return evaluation.backtest(
        friend_lists(spark, data_dir), read_table(spark, data_dir, "friend_events")
    )


RECOMMENDATION_BACKTEST_SQL = f"""
WITH {CANDIDATES}, {ENTRIES},
added AS (
    SELECT user_id, friend_id FROM friend_events WHERE kind = 'add' AND user_id <> friend_id EXCEPT FROM entries
),
judged AS (
    SELECT user_id, rank, EXISTS (FROM added a WHERE a.user_id = r.user_id AND friend_id = candidate_id) AS hit
    FROM ranked r SEMI JOIN added USING (user_id)
)
SELECT k, count(rank) AS shown, count(*) FILTER (hit) AS hits, hits / nullif(shown, 0) AS precision_at_k,
       hits / nullif((SELECT count(*) FROM added), 0) AS recall_at_k,
       count(DISTINCT user_id) FILTER (hit) / nullif((SELECT count(DISTINCT user_id) FROM added), 0) AS hit_rate
FROM range(1, 11) AS lengths(k) LEFT JOIN judged ON rank <= k GROUP BY k
"""


def closure_rate_by_mutual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triadic closure rate (the fraction of candidates added as friends) by mutual friend count."""
    return evaluation.closure_rates(
        friend_lists(spark, data_dir), read_table(spark, data_dir, "friend_events")
    )


CLOSURE_RATE_BY_MUTUAL_COUNT_SQL = f"""
WITH {CANDIDATES}
SELECT mutual_count, count(*) AS pair_count, count(kind) AS added_count, added_count / pair_count AS closure_rate
FROM ranked
LEFT JOIN (SELECT DISTINCT user_id, friend_id AS candidate_id, kind FROM friend_events WHERE kind = 'add')
USING (user_id, candidate_id)
GROUP BY mutual_count
"""


def attribute_friend_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each friend add to the pair's latest prior suggestion, to distinguish suggested from organic adds."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("friend_events", "suggestion_log")
    )
    return evaluation.attribute_adds(*tables)


ATTRIBUTE_FRIEND_ADDS_SQL = """
SELECT event_id, a.user_id, friend_id, last(s.suggestion_id ORDER BY shown_at, s.suggestion_id) AS suggestion_id,
       (epoch_us(event_time) - epoch_us(max(shown_at))) // 1000000 AS delay_seconds, count(shown_at) AS showing_count
FROM (SELECT DISTINCT * FROM friend_events WHERE kind = 'add' AND user_id <> friend_id) a
LEFT JOIN suggestion_log s ON s.user_id = a.user_id AND candidate_id = friend_id AND shown_at <= event_time
GROUP BY event_id, a.user_id, friend_id, event_time
"""


def suggestion_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return point-in-time graph features for each shown suggestion, with no leakage from later events."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("suggestion_log", "friend_lists", "friend_events")
    )
    return write_table(features_as_of(*tables), scratch_path(spark, "features"))


SUGGESTION_FEATURES_AS_OF_SQL = f"""
WITH {ENTRIES},
steps(owner_id, friend_id, since, event_id, listed) AS (
    SELECT user_id, friend_id, event_time, event_id, kind = 'add' FROM friend_events
    WHERE friend_id IS NOT NULL AND kind IN ('add', 'remove')
    UNION SELECT user_id, friend_id, '-infinity'::TIMESTAMPTZ, 0, true FROM entries
),
spells AS MATERIALIZED (
    SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY owner_id, friend_id ORDER BY since, event_id) AS until
    FROM steps QUALIFY listed
)
SELECT suggestion_id, user_id, candidate_id,
       (SELECT count(*) FROM spells WHERE owner_id = user_id AND since < shown_at AND shown_at <= until)
           AS friend_count,
       (SELECT count(*) FROM spells WHERE friend_id = candidate_id AND since < shown_at AND shown_at <= until)
           AS times_listed,
       if(user_id = candidate_id, NULL, (
           SELECT count(*) FROM spells a JOIN spells b USING (owner_id)
           WHERE a.friend_id = user_id AND b.friend_id = candidate_id
               AND greatest(a.since, b.since) < shown_at AND shown_at <= least(a.until, b.until)
       )) AS mutual_count,
       EXISTS (
           FROM spells WHERE owner_id = user_id AND friend_id = candidate_id AND since < shown_at AND shown_at <= until
       ) AS already_listed
FROM suggestion_log
"""


def match_introductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return up to 10 reciprocal introductions per user, matching the highest-scoring pairs first."""
    return write_table(
        introduce(friend_lists(spark, data_dir)), scratch_path(spark, "introductions")
    )
