"""End-to-end runs of the word-count jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithlex.functions.tokens import space_tokens
from kithlex.jobs import stored_counts, word_counts
from kithlex.operators.skew import repartition_if_small
from kithlex.operators.words.counts import count_words
from kithlex.plans.inputs import text_lines
from kithlex.plans.sql_views import (
    CORPUS_COUNTS,
    COUNTS,
    FEED_WORDS,
    TOKENS_OF_LINE,
    WORDS,
)
from kithlex.sources.exports import arrival_batches, export_lines, export_named_lines
from kithlex.sources.results import write_tab_records, write_tuple_records
from kithlex.sources.scratch import scratch_path
from kithlex.sources.tables import read_table
from kithlex.sources.text import read_lines


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whitespace-delimited words and read back the job's sorted output."""
    input_path = export_lines(read_table(spark, data_dir, "text_lines"))
    return word_counts.count_whitespace_words(
        spark, input_path, scratch_path(spark, "counts")
    )


WORD_COUNT_SQL = f"WITH {COUNTS} FROM counts"


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens split on single spaces and read back the job's output."""
    input_path = export_lines(read_table(spark, data_dir, "text_lines"))
    return word_counts.count_space_tokens(
        spark, input_path, scratch_path(spark, "counts")
    )


WORD_COUNT_SPACE_SQL = f"""
SELECT word, count(*) AS word_count FROM (SELECT unnest({TOKENS_OF_LINE}) AS word FROM text_lines) GROUP BY word
"""


def word_count_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per corpus and read back the job's output directories."""
    input_root = export_named_lines(
        repartition_if_small(read_table(spark, data_dir, "text_lines"), "corpus"),
        "corpus",
    )
    return word_counts.count_each_corpus(
        spark, input_root, scratch_path(spark, "counts")
    )


WORD_COUNT_BY_CORPUS_SQL = f"WITH {CORPUS_COUNTS} FROM counts"


def sum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count files from all previous runs into one frequency table."""
    lines = read_table(spark, data_dir, "count_lines")
    input_root = export_named_lines(lines, "run_name")
    output_path = scratch_path(spark, "counts")
    return word_counts.sum_count_files(
        spark, input_root, output_path, unreadable=lines.filter(col("line").isNull())
    )


SUM_COUNTS_SQL = r"""
WITH records AS (
    SELECT run_name,
           CASE WHEN line LIKE '(%)' THEN string_split(line[2:-2], ',') ELSE string_split(line, chr(9)) END AS parts,
           CASE WHEN line LIKE '(%)' THEN ',' ELSE chr(9) END AS separator
    FROM (SELECT DISTINCT * FROM count_lines)
)
SELECT list_reduce(parts[:-2], lambda a, b: a || separator || b) AS word,
       sum(try_cast(parts[-1] AS BIGINT))::BIGINT AS word_count, count(DISTINCT run_name) AS run_count
FROM records
WHERE len(parts) > 1 AND regexp_full_match(parts[-1], '[0-9]+') AND try_cast(parts[-1] AS INTEGER) > 0
GROUP BY word
"""


def upsert_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the initial word counts, upsert the feed in two batches and return the updated counts."""
    path = scratch_path(spark, "counts")
    stored_counts.create_counts(text_lines(spark, data_dir), path)
    for batch_name, messages in arrival_batches(
        read_table(spark, data_dir, "text_feed"), 2
    ):
        stored_counts.merge_messages(messages, path, batch_name)
    return stored_counts.read_stored_counts(spark, path)


UPSERT_WORD_COUNTS_SQL = f"""
WITH {WORDS}, {FEED_WORDS}
SELECT word, count(*) AS word_count, count(*) FILTER (added) AS added_count, bool_and(added) AS is_new
FROM (SELECT word, false AS added FROM words UNION ALL SELECT word, true FROM feed_words)
GROUP BY word
"""


def write_counts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts as ``word<TAB>count`` and return the raw output lines."""
    path = scratch_path(spark, "counts")
    write_tab_records(
        count_words(text_lines(spark, data_dir)), "word", "word_count", path
    )
    return read_lines(spark, path).select("line")


WRITE_COUNTS_TSV_SQL = (
    f"SELECT word || chr(9) || word_count AS line FROM ({WORD_COUNT_SQL})"
)


def write_counts_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token counts as ``(word,count)`` and return the raw output lines."""
    path = scratch_path(spark, "counts")
    counts = count_words(text_lines(spark, data_dir), tokenizer=space_tokens)
    write_tuple_records(counts, "word", "word_count", path)
    return read_lines(spark, path).select("line")


WRITE_COUNTS_TUPLES_SQL = f"SELECT '(' || word || ',' || word_count || ')' AS line FROM ({WORD_COUNT_SPACE_SQL})"
