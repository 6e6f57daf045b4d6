"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kithlex.llm.batches import parse_arrow_schema, rows_to_batch

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key _key row shard found score spans fingerprint group first bucket label rank part token item_id".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "😀 𝒜 é́ İ ß",
    "12 34",
    "y" * 300_000,
]


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_batches([rows_to_batch(rows, parse_arrow_schema(schema))])
    )


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at zero."""
    return table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that is missing from ``df``."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def generate_prose(
    seed: int,
    num_words: int,
    syllables: str = "ka lo mi ren tu sa vor ne di pal os wen",
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def span_digest(spans: Sequence[tuple[str, int, int]]) -> str:
    return hashlib.sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
    ).hexdigest()


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, tables: Sequence[str] = ("documents",)
) -> None:
    """Assert that ``df`` is non-empty and has the same columns and rows as a DuckDB query over ``tables``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert (
            Counter(map(tuple, df.collect()))
            == Counter(expected.fetchall())
            != Counter()
        )
