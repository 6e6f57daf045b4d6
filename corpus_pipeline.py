"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the table directory. All stages except the
last preserve their input columns. See the operator docstrings for how nulls, empty texts and duplicate rows are
handled. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length, nullif

from kithlex.llm.batches import unique_column_name
from kithlex.llm.decontamination import drop_contaminated
from kithlex.llm.packing import tokenize_into_pieces, pack_pieces
from kithlex.llm.personal_data import fit_tagger, redact_personal_data
from kithlex.llm.personal_examples import default_examples
from kithlex.llm.quality import filter_by_quality
from kithlex.llm.queries import labelled_quality_model, read_corpus_table
from kithlex.llm.simhash import drop_near_duplicates
from kithlex.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose nearest labelled neighbours are mostly high quality. Null and blank texts are dropped."""
    return filter_by_quality(docs, labelled_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each cluster linked by Hamming distance <= 3."""
    return drop_near_duplicates(docs, max_distance=3, shingle_words=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item of five or more words. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and update ``n_chars`` if present. Other columns are unchanged."""
    original_length_col = unique_column_name(docs, "before")
    text_length = length("text").cast("bigint")
    redacted_df = redact_personal_data(
        docs.withColumn(original_length_col, text_length),
        fit_tagger(default_examples(spark)),
    )
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn(
            "n_chars", coalesce(nullif(text_length, original_length_col), "n_chars")
        )
    return redacted_df.drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a 2,048-token sequence.

    A null text yields a single separator. Use :func:`kithlex.llm.packing.assemble_sequences` for one row per sequence.
    """
    return pack_pieces(tokenize_into_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
