"""Reports on the vocabulary of the stored texts."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.jobs.search import index_files, search
from kithlex.operators.words import association, sketches, spelling, statistics
from kithlex.operators.words.counts import count_normalized_words, count_words
from kithlex.plans.inputs import text_lines
from kithlex.plans.sql_views import CORPUS_COUNTS, COUNTS, WORDS, WORDS_OF_LINE
from kithlex.sources.scratch import scratch_path, write_table
from kithlex.sources.tables import read_table, read_word_list


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all word counts, sorted by word in ascending UTF-8 byte order."""
    return count_words(text_lines(spark, data_dir)).orderBy("word")


ORDER_BY_KEY_SQL = f"WITH {COUNTS} FROM counts ORDER BY word"


def vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the distinct words in sorted order."""
    return statistics.index_vocabulary(count_words(text_lines(spark, data_dir)))


VOCABULARY_INDEX_SQL = f"""
WITH {COUNTS} SELECT word, row_number() OVER (ORDER BY word) AS word_id, word_count FROM counts
"""


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute their cumulative share of all occurrences."""
    return statistics.rank_by_frequency(count_words(text_lines(spark, data_dir)))


WORD_FREQUENCY_RANKS_SQL = f"""
WITH {COUNTS}
SELECT word, word_count, row_number() OVER ranking AS rank,
       sum(word_count) OVER ranking / sum(word_count) OVER () AS cumulative_share
FROM counts WINDOW ranking AS (ORDER BY word_count DESC, word)
"""


def top_words_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words in each corpus, excluding stop words."""
    return statistics.top_words(
        text_lines(spark, data_dir), read_word_list(spark, data_dir, "stop")
    )


TOP_WORDS_BY_CORPUS_SQL = f"""
WITH {CORPUS_COUNTS}
SELECT corpus, word, word_count,
       row_number() OVER (PARTITION BY corpus ORDER BY word_count DESC, word) AS rank, word_share
FROM (SELECT *, word_count / sum(word_count) OVER (PARTITION BY corpus) AS word_share FROM counts)
ANTI JOIN (FROM word_lists WHERE list_name = 'stop') USING (word)
QUALIFY rank <= 10
"""


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each corpus's size, vocabulary richness and Zipf (rank-frequency) slope."""
    return statistics.profile_corpora(text_lines(spark, data_dir))


CORPUS_PROFILE_SQL = f"""
WITH {CORPUS_COUNTS}
SELECT corpus, file_count, line_count, coalesce(sum(word_count), 0)::BIGINT AS word_total,
       count(word) AS distinct_words, count(*) FILTER (word_count = 1) AS single_words,
       sum(word_count * length(word)) / sum(word_count) AS mean_word_length,
       CASE WHEN count(word) > 1 THEN regr_slope(ln(word_count), ln(rank)) END AS zipf_slope
FROM (SELECT corpus, count(DISTINCT file_name) AS file_count, count(line) AS line_count FROM text_lines GROUP BY 1)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY word_count DESC) AS rank FROM counts)
USING (corpus)
GROUP BY corpus, file_count, line_count
"""


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after lowercasing, stripping leading and trailing punctuation, and removing stop words."""
    return count_normalized_words(
        text_lines(spark, data_dir), read_word_list(spark, data_dir, "stop")
    )


_NORMAL_FORM = r"regexp_replace(nfc_normalize(lower(word)), '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g')"

NORMALIZED_WORD_COUNT_SQL = f"""
WITH {COUNTS}
SELECT word, sum(word_count)::BIGINT AS word_count, count(*) AS form_count
FROM (SELECT {_NORMAL_FORM} AS word, word_count FROM counts)
ANTI JOIN (SELECT {_NORMAL_FORM} AS word FROM word_lists WHERE list_name = 'stop') USING (word)
WHERE word <> '' GROUP BY word
"""


def _pairs_sql(distance: int) -> str:
    return f"""
    SELECT unnest(words[:len(words) - {distance}]) AS first_word, unnest(words[{distance + 1}:]) AS second_word
    FROM (SELECT {WORDS_OF_LINE} AS words FROM text_lines) WHERE len(words) > {distance}"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams with positive pointwise mutual information (PMI)."""
    return association.find_collocations(text_lines(spark, data_dir))


COLLOCATIONS_SQL = f"""
SELECT first_word, second_word, pair_count, log2(seen / by_chance) AS pmi
FROM (
    SELECT *, pair_count * sum(pair_count) OVER () AS seen,
           sum(pair_count) OVER (PARTITION BY first_word)
               * sum(pair_count) OVER (PARTITION BY second_word) AS by_chance
    FROM (SELECT *, count(*) AS pair_count FROM ({_pairs_sql(1)}) GROUP BY ALL)
)
WHERE pair_count >= 5 AND seen > by_chance
"""


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top 10 co-occurring words within a distance of two tokens."""
    return association.top_co_occurrences(text_lines(spark, data_dir))


RELATED_WORDS_SQL = f"""
WITH near AS ({_pairs_sql(1)} UNION ALL {_pairs_sql(2)})
SELECT word, related_word, count(*) AS pair_count,
       row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, related_word) AS rank
FROM (FROM near UNION ALL SELECT second_word, first_word FROM near) AS both_ways(word, related_word)
WHERE word <> related_word GROUP BY word, related_word QUALIFY rank <= 10
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top 10 keywords by TF-IDF."""
    return statistics.keywords_by_file(read_table(spark, data_dir, "text_lines"))


FILE_KEYWORDS_SQL = f"""
WITH {WORDS}, files AS (SELECT count(DISTINCT (corpus, file_name)) FROM words)
SELECT *, row_number() OVER (PARTITION BY corpus, file_name ORDER BY round(score, 9) DESC, word) AS rank
FROM (
    SELECT corpus, file_name, word, count(*) AS word_count,
           count(*) * ln((FROM files) / count(*) OVER (PARTITION BY word)) AS score
    FROM words GROUP BY corpus, file_name, word
)
QUALIFY rank <= 10
"""


def corpus_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Jaccard and cosine similarity between corpora from their word counts."""
    return statistics.compare_corpora(text_lines(spark, data_dir))


CORPUS_SIMILARITY_SQL = f"""
WITH {CORPUS_COUNTS},
sizes AS (SELECT corpus, count(*) AS size, sqrt(sum(word_count * word_count)) AS norm FROM counts GROUP BY 1),
shared AS (
    SELECT a.corpus AS low, b.corpus AS high, count(*) AS n, sum(a.word_count * b.word_count) AS dot
    FROM counts a JOIN counts b USING (word) GROUP BY ALL
)
SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, coalesce(n, 0) AS shared_words,
       shared_words / (a.size + b.size - shared_words) AS jaccard, coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM sizes a JOIN sizes b ON a.corpus < b.corpus LEFT JOIN shared ON low = a.corpus AND high = b.corpus
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per corpus and overall, using one stored sketch per corpus."""
    sketch_df = write_table(
        sketches.vocabulary_sketches(text_lines(spark, data_dir)),
        scratch_path(spark, "sketch"),
    )
    return sketches.estimate_vocabulary(sketch_df)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: words that account for at least 0.1% of all occurrences."""
    return sketches.frequent_words(text_lines(spark, data_dir))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the watched words from a stored sketch of all words."""
    sketch_df = write_table(
        sketches.count_sketch(text_lines(spark, data_dir)),
        scratch_path(spark, "sketch"),
    )
    return sketches.estimate_counts(sketch_df, read_word_list(spark, data_dir, "watch"))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings (words at edit distance 1 from more frequent ones) and suggest the most frequent."""
    return spelling.suggest_spellings(count_words(text_lines(spark, data_dir)))


SPELLING_SUGGESTIONS_SQL = f"""
WITH {COUNTS},
cuts AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM counts)
),
edits(word, other) AS (
    SELECT a.word, b.word FROM cuts a JOIN cuts b USING (place, rest)
    UNION SELECT word, rest FROM cuts UNION SELECT rest, word FROM cuts
)
SELECT a.word, a.word_count, first(b.word ORDER BY b.word_count DESC, b.word) AS suggested_word,
       max(b.word_count) AS suggested_count, count(*) AS alternative_count
FROM edits JOIN counts a USING (word) JOIN counts b ON b.word = other AND b.word_count > a.word_count
GROUP BY a.word, a.word_count
"""


def search_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank files containing a watched word by BM25, using a stored index of per-file word counts."""
    index_path = scratch_path(spark, "index")
    index_files(read_table(spark, data_dir, "text_lines"), index_path)
    return search(read_word_list(spark, data_dir, "watch"), index_path)


SEARCH_FILES_SQL = f"""
WITH words AS (SELECT corpus, file_name, unnest({WORDS_OF_LINE}) AS word FROM (SELECT DISTINCT * FROM text_lines)),
files AS (
    SELECT corpus, file_name, count(*) AS size, count(*) OVER () AS file_count, avg(count(*)) OVER () AS mean_size
    FROM words GROUP BY corpus, file_name
),
matches AS (
    SELECT corpus, file_name, count(*) AS n, count(*) OVER (PARTITION BY word) AS holders
    FROM words SEMI JOIN (FROM word_lists WHERE list_name = 'watch') USING (word) GROUP BY corpus, file_name, word
)
SELECT corpus, file_name, count(*) AS matched_terms,
       sum(ln(1 + (file_count - holders + 0.5) / (holders + 0.5))
           * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score,
       row_number() OVER (ORDER BY round(score, 9) DESC, corpus, file_name) AS rank
FROM matches JOIN files USING (corpus, file_name) GROUP BY corpus, file_name
"""
