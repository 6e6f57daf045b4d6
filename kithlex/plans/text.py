"""Reports on raw files, tokenization and word positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from kithlex.functions.tokens import space_tokens, split_lines
from kithlex.operators.skew import repartition_if_small
from kithlex.operators.words import positions, raw_files
from kithlex.operators.words.counts import count_with_both_tokenizers, tokenize
from kithlex.plans.inputs import text_lines
from kithlex.plans.sql_views import POSITIONS, TOKENS_OF_LINE, WORDS_OF_LINE
from kithlex.sources.scratch import scratch_path, write_table
from kithlex.sources.tables import read_table, read_word_list


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every non-hidden raw file into lines, regardless of line ending style."""
    return raw_files.file_lines(read_table(spark, data_dir, "text_files"))


def audit_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw files for encoding errors, byte order marks, mixed line endings and unterminated last lines."""
    return raw_files.audit_files(read_table(spark, data_dir, "text_files"))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines on whitespace and return one row per token, with its corpus."""
    return tokenize(text_lines(spark, data_dir), ["corpus"])


TOKENIZE_WHITESPACE_SQL = (
    f"SELECT corpus, unnest({WORDS_OF_LINE}) AS word FROM text_lines"
)


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines on single spaces and return one row per token, with its corpus."""
    return tokenize(text_lines(spark, data_dir), ["corpus"], space_tokens)


TOKENIZE_SPACE_SQL = f"SELECT corpus, unnest({TOKENS_OF_LINE}) AS word FROM text_lines"


def _both_counts_sql(table_name: str, group_cols: str = "") -> str:
    return f"""
SELECT {group_cols} word, count(*) FILTER (NOT spaced) AS whitespace_count, count(*) FILTER (spaced) AS space_count
FROM (
    SELECT {group_cols} false AS spaced, unnest({WORDS_OF_LINE}) AS word FROM {table_name}
    UNION ALL SELECT {group_cols} true, unnest({TOKENS_OF_LINE}) FROM {table_name}
)
GROUP BY ALL"""


def tokenizer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose counts differ between the whitespace and single-space tokenizers."""
    counts = count_with_both_tokenizers(text_lines(spark, data_dir))
    return counts.filter(col("whitespace_count") != col("space_count"))


TOKENIZER_DISAGREEMENT_SQL = (
    f"FROM ({_both_counts_sql('text_lines')}) WHERE whitespace_count <> space_count"
)


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per source in a table of multi-line documents, using both tokenizers."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    lines = documents.select("source", explode(split_lines(col("text"))).alias("line"))
    return count_with_both_tokenizers(lines, ["source"])


WORD_COUNT_DOCUMENTS_SQL = rf"""
WITH lines AS (
    SELECT source, unnest(CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END) AS line
    FROM (SELECT source, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM documents)
)
{_both_counts_sql("lines", "source,")}
"""


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word occurrence with its position in its line and in its file."""
    return positions.word_positions(read_table(spark, data_dir, "text_lines"))


TOKEN_POSITIONS_SQL = f"WITH {POSITIONS} FROM positions"


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams and trigrams, including those that span line breaks."""
    return positions.count_ngrams(read_table(spark, data_dir, "text_lines"))


NGRAM_COUNTS_SQL = f"""
WITH {POSITIONS},
phrases AS (
    SELECT word || ' ' || lead(word, 1) OVER reading AS two, two || ' ' || lead(word, 2) OVER reading AS three
    FROM positions WINDOW reading AS (PARTITION BY corpus, file_name ORDER BY file_word_no)
)
SELECT ngram, gram_size::BIGINT AS gram_size, count(*) AS ngram_count
FROM (SELECT two AS ngram, 2 AS gram_size FROM phrases UNION ALL SELECT three, 3 FROM phrases)
WHERE ngram IS NOT NULL GROUP BY ALL
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index sorted by word and return the files and lines containing each word."""
    index = positions.postings(read_table(spark, data_dir, "text_lines"))
    return positions.postings_by_file(write_table(index, scratch_path(spark, "index")))


INVERTED_INDEX_SQL = f"""
WITH {POSITIONS}
SELECT word, corpus, file_name, count(*) AS word_count,
       array_to_string(list_sort(list_distinct(list(line_no))), ',') AS line_nos,
       count(*) OVER (PARTITION BY word) AS file_count
FROM positions GROUP BY word, corpus, file_name
"""


def keyword_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a watched word, with up to five words of context on each side."""
    lines = read_table(spark, data_dir, "text_lines")
    return positions.concordance(lines, read_word_list(spark, data_dir, "watch"))


KEYWORD_IN_CONTEXT_SQL = f"""
WITH {POSITIONS}
SELECT corpus, file_name, line_no, word_no, word,
       concat_ws(' ', {", ".join(f"lag(word, {n}) OVER reading" for n in range(5, 0, -1))}) AS before_text,
       concat_ws(' ', {", ".join(f"lead(word, {n}) OVER reading" for n in range(1, 6))}) AS after_text
FROM positions
WINDOW reading AS (PARTITION BY corpus, file_name ORDER BY file_word_no)
QUALIFY word IN (SELECT word FROM word_lists WHERE list_name = 'watch')
"""
