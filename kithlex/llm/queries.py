"""Report queries that run the corpus operators on a directory of tables. Each takes ``(spark, data_dir)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    trim,
    when,
)

from kithlex.llm.arrays import format_spans
from kithlex.llm.decontamination import UNSPACED_RANGES, find_contamination
from kithlex.llm.fixed_point import FixedPoint
from kithlex.llm.infilling import fill_in_middle, restored
from kithlex.llm.language import fit_languages, identify_languages
from kithlex.llm.neighbours import nearest_neighbours
from kithlex.llm.packing import tokenize_into_pieces, pack_pieces
from kithlex.llm.personal_data import BY_PATTERN, find_personal_data, fit_tagger
from kithlex.llm.personal_examples import default_examples
from kithlex.llm.personal_patterns import PATTERN_KINDS
from kithlex.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality,
    score_quality,
)
from kithlex.llm.repeats import remove_repeats
from kithlex.llm.secret_scan import (
    PATTERNS,
    RANDOM_KIND,
    find_secrets,
    fit_randomness,
    samples_from_corpus,
)
from kithlex.llm.simhash import near_duplicate_groups
from kithlex.llm.whitening import fit_whitening, identity_error, whiten
from kithlex.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document's id hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _span_report(
    spans_df: DataFrame, pattern_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report per-kind counts and a digest of the pattern-matched spans, plus the list of all spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain at least 80% of the item's five-word shingles."""
    return find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, regexp_extract_all(
        regexp_replace(replace(lower(text), 'ß', 'ss'), '[{UNSPACED_RANGES}]', ' \0 ', 'g'), '[\p{{L}}\p{{Nd}}]+') AS w
    FROM texts
), shingles AS (
    SELECT DISTINCT side, id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS shingle
    FROM words
    WHERE side = 'document' OR len(w) - len([x FOR x IN w IF regexp_matches(x, '[{UNSPACED_RANGES}]')]) / 2 >= 5
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
)
SELECT id AS doc_id, item_id, count(*)::INTEGER AS shared_shingles, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE side = 'document'
GROUP BY id, item_id, size
HAVING count(*) / size >= 0.8
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours, by inner product, of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def labelled_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents, holding out a third of them for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_quality(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(documents, labelled_quality_model(spark, data_dir))
    return scored.select("doc_id", _in_fold(1, 3).alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all detected spans."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = find_personal_data(documents, fit_tagger(default_examples(spark)))
    return _span_report(
        findings,
        F.filter("spans", lambda span: span.found_by == BY_PATTERN),
        PATTERN_KINDS,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all detected spans."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = find_secrets(documents, fit_randomness(samples_from_corpus(documents)))
    return _span_report(
        findings,
        F.filter("spans", lambda span: span.kind != RANDOM_KIND),
        list(PATTERNS),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, replacing token ids with a checksum."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the three quarters that are not ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_languages(documents.filter(~col("held_out")))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining words.

    A word is removed if it lies in a 50-word window that also occurs in a document with a smaller id.
    """
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    removed_count = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    space_count = octet_length("kept") - octet_length(replace("kept", lit(" ")))
    word_count = (
        col("n_removed") + when(col("kept") == "", 0).otherwise(space_count + 1)
    ).alias("n_words")
    with_counts = deduplicated.select(
        "doc_id", normalized_text.alias("kept"), removed_count.alias("n_removed")
    )
    return with_counts.select(
        "doc_id", word_count, "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


DEDUPLICATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
), placed AS (
    SELECT row, doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(place + 49 <= size, md5(string_agg(word, ' ') OVER following), NULL) AS opened
    FROM placed WINDOW following AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, coalesce(opened IS NOT NULL AND min(doc_id) OVER (PARTITION BY opened) < doc_id, false) AS repeated
    FROM windows
), kept AS (
    SELECT row, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS words
    FROM (FROM judged QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row ORDER BY place ROWS 49 PRECEDING))
    GROUP BY row
)
SELECT doc_id, len(texts.words) AS n_words, n_words - coalesce(size, 0) AS n_removed,
    sha256(coalesce(kept.words, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row)
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight whitened components of each finite embedding, one row per component.

    Embeddings are first quantized to fixed point, with step 1/1024 and origin 100,000. ``deviation`` is the quantized
    vector's exact squared distance from the mean, times the square of the vector count ``n``. It is null on 64-bit
    overflow, which starts to occur at a few million vectors.
    """
    quantized = FixedPoint(
        read_corpus_table(spark, data_dir, "embeddings"), steps=1_024, origin=100_000
    )
    model = fit_whitening(quantized.rows, 8, "x")
    whitened = materialize(
        whiten(quantized.rows, model, "x").select(
            "vec_id", quantized.deviation(), "whitened"
        )
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(quantized.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("axis")]
        .alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle and report each document's split lengths and digests of its output and restored text."""
    transformed = fill_in_middle(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    texts = {"output": col("output"), "restored": restored(col("output"), col("form"))}
    digests = (sha2(text, 256).alias(f"{name}_sha256") for name, text in texts.items())
    return transformed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


INFILLED_DOCUMENTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256(concat('7:', doc_id)), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(lines[1:low], ''), '') AS head,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
             WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
