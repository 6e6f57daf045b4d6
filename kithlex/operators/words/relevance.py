"""Rank files against query terms using Okapi BM25 (Robertson and Zaragoza, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, ln

from kithlex.operators.ranking import number_rows
from kithlex.operators.skew import with_group_size
from kithlex.operators.words.positions import FILE
from kithlex.sources.scratch import materialize


def rank_by_bm25(
    matches: DataFrame, files: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return ``(corpus, file_name, matched_terms, score, rank)`` for every file matching a term, with no top-k limit.

    ``matches`` has one row per matching file and term, with the ``word``, its ``word_count`` in the file and the file's
    ``word_total``. ``files`` has the ``word_total`` of every file; files without words are ignored. ``k1`` controls
    term frequency saturation and ``b`` controls length normalization. Ties are broken by corpus and file name.
    """
    file_count, avg_doc_length = (
        files.filter(col("word_total") > 0)
        .select(count("*"), avg("word_total"))
        .first()
    )
    term_freq = col("word_count")
    doc_freq = col("holders")
    idf = ln(1 + (file_count - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - b + b * col("word_total") / lit(avg_doc_length)
    term_score = idf * (k1 + 1) * term_freq / (term_freq + k1 * length_norm)
    scores = materialize(
        with_group_size(materialize(matches), "word", "holders")
        .groupBy(*FILE)
        .agg(count("*").alias("matched_terms"), F.sum(term_score).alias("score"))
    )
    # Round to nine decimals so that floating-point summation order does not affect tie-breaking.
    return number_rows(scores, [], [F.round("score", 9).desc(), *FILE], "rank")
