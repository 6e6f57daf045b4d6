"""Common table expressions (CTEs) shared by the reports' DuckDB queries."""

# Tokenize a line on runs of whitespace and on single spaces, respectively.
WORDS_OF_LINE = (
    r"list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda w: w <> '')"
)
TOKENS_OF_LINE = "CASE WHEN line = '' OR rtrim(line, ' ') <> '' THEN string_split(rtrim(line, ' '), ' ') END"

WORDS = f"words AS (SELECT corpus, file_name, unnest({WORDS_OF_LINE}) AS word FROM text_lines)"

COUNTS = (
    f"{WORDS}, counts AS (SELECT word, count(*) AS word_count FROM words GROUP BY word)"
)

CORPUS_COUNTS = f"{WORDS}, counts AS (SELECT corpus, word, count(*) AS word_count FROM words GROUP BY ALL)"

POSITIONS = f"""
split AS (
    SELECT corpus, file_name, line_no, {WORDS_OF_LINE} AS words FROM (SELECT DISTINCT * FROM text_lines)
),
positions AS (
    SELECT corpus, file_name, line_no, word_no,
           row_number() OVER (PARTITION BY corpus, file_name ORDER BY line_no, word_no) AS file_word_no, word
    FROM (
        SELECT corpus, file_name, line_no, unnest(range(1, len(words) + 1)) AS word_no, unnest(words) AS word
        FROM split
    )
)"""

FEED_WORDS = f"""
feed_words AS (
    SELECT message_id, sent_at, received_at, unnest({WORDS_OF_LINE}) AS word
    FROM (SELECT DISTINCT * FROM text_feed)
)"""

# Friend lists parsed from the valid lines of the adjacency text.
TEXT_LISTS = r"""
text_lists AS (
    SELECT ids[1] AS user_id, ids[2:] AS friends
    FROM (
        SELECT list_transform(regexp_extract_all(line, '[+-]?[0-9]+'), lambda x: try_cast(x AS BIGINT)) AS ids
        FROM adjacency_text
        WHERE regexp_full_match(line, '[+-]?[0-9]+\t[+-]?[0-9]+(,[+-]?[0-9]+)*,*\t*')
    )
    WHERE list_count(ids) = len(ids)
)"""


def candidate_views(table_name: str) -> str:
    """Build the ``members``, ``pairs``, ``mutual``, ``ranked`` and ``joined`` CTEs over a table of friend lists."""
    return f"""
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS list_no, user_id, coalesce(list_distinct(friends), []) AS ids FROM {table_name}
),
members AS (SELECT list_no, user_id AS owner_id, len(ids) AS size, unnest(ids) AS id FROM sets),
pairs AS (
    SELECT a.id AS user_id, b.id AS candidate_id, a.owner_id AS via_id, a.size
    FROM members a JOIN members b ON a.list_no = b.list_no AND a.id <> b.id
),
mutual AS (
    SELECT *, EXISTS (FROM members WHERE owner_id = user_id AND id = candidate_id) AS already_listed
    FROM (SELECT user_id, candidate_id, count(*) AS mutual_count FROM pairs GROUP BY ALL)
),
ranked AS (
    SELECT user_id, candidate_id, mutual_count,
           row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank
    FROM mutual WHERE NOT already_listed
),
joined AS (
    SELECT user_id, string_agg(candidate_id, ',' ORDER BY rank) AS recommendations
    FROM ranked WHERE rank <= 10 GROUP BY user_id
)"""


CANDIDATES = candidate_views("friend_lists")

# Must follow the candidate CTEs. Returns one row per user who has a non-empty friend list or appears in one
# alongside another user.
SERVED_LISTS = """
SELECT user_id, coalesce(recommendations, '') AS recommendations
FROM (SELECT owner_id AS user_id FROM members UNION SELECT id FROM members WHERE size > 1)
LEFT JOIN joined USING (user_id)"""

ENTRIES = """
entries AS (
    SELECT DISTINCT * FROM (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists)
    WHERE friend_id IS NOT NULL
),
users AS (SELECT user_id FROM friend_lists UNION SELECT friend_id FROM entries)"""

FINAL_ENTRIES = f"""{ENTRIES},
valid AS (SELECT DISTINCT * FROM friend_events WHERE friend_id IS NOT NULL AND kind IN ('add', 'remove')),
decided AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, friend_id ORDER BY event_time DESC, event_id DESC) = 1
),
states AS (
    SELECT user_id, friend_id, entries.user_id IS NOT NULL AS initial, coalesce(kind = 'add', true) AS listed,
           event_time
    FROM entries FULL JOIN decided USING (user_id, friend_id)
)"""

FRIENDSHIPS = f"""{ENTRIES},
edges AS MATERIALIZED (
    SELECT * FROM (FROM entries UNION SELECT friend_id, user_id FROM entries) WHERE user_id <> friend_id
),
degrees AS MATERIALIZED (
    SELECT user_id, count(friend_id) AS friend_count FROM users LEFT JOIN edges USING (user_id) GROUP BY ALL
)"""

COMMON_FRIENDS = f"""{FRIENDSHIPS},
common AS MATERIALIZED (
    SELECT user_id, friend_id, coalesce(n, 0) AS common_friends
    FROM edges LEFT JOIN (
        SELECT e.user_id, e.friend_id, count(*) AS n
        FROM edges e
        JOIN edges a ON a.user_id = e.user_id
        JOIN edges b ON b.user_id = e.friend_id AND b.friend_id = a.friend_id
        GROUP BY ALL
    ) USING (user_id, friend_id)
)"""
