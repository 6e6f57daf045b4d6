"""A persistent inverted index of per-file word counts, with index-only search.

The ``counts`` table is bucketed by word, so a search reads only the buckets for its terms. The ``files`` table stores
each file's length and the latest batch that indexed it. Only counts from that batch are valid, so a file can be
replaced or removed without looking up its old words. Searches filter out stale counts until compaction removes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kithlex.operators.skew import frequent_keys, salted_join
from kithlex.operators.words.positions import FILE, count_by_file
from kithlex.operators.words.relevance import rank_by_bm25
from kithlex.sources.store import FIRST_BATCH, TableStore


def index_files(lines_df: DataFrame, path: str, batch_id: str = FIRST_BATCH) -> None:
    """Create or update the index from complete files, given as ``(corpus, file_name, line_no, line)`` rows.

    Files that are already indexed are replaced. Duplicate rows are counted once, and reapplying a batch is a no-op.
    """
    store = TableStore(lines_df.sparkSession, path)
    if store.has_batch(batch_id):
        return
    batch_col = lit(batch_id).alias("batch")
    counts_df = store.append(
        "counts", count_by_file(lines_df).select("word", *FILE, "word_count", batch_col)
    )
    file_counts_df = counts_df.select(*FILE, "word_count").union(
        lines_df.select(*FILE, lit(0))
    )
    store.upsert(
        "files",
        file_counts_df.groupBy(*FILE).agg(
            F.sum("word_count").alias("word_total"), batch_col
        ),
        FILE[::-1],
    )
    store.commit(batch_id)


def remove_files(files_df: DataFrame, path: str, batch_id: str) -> None:
    """Remove the given ``(corpus, file_name)`` entries from future search results and ranking statistics.

    Unknown, null and duplicate names are ignored. A later batch can reindex a removed file.
    """
    store = TableStore(files_df.sparkSession, path)
    if store.has_batch(batch_id):
        return
    store.upsert(
        "files",
        store.read("files").limit(0),
        FILE[::-1],
        cleared=files_df.select(*FILE).dropna().distinct(),
    )
    store.commit(batch_id)


def compact_index(spark: SparkSession, path: str, batch_id: str) -> None:
    """Drop stale counts and rewrite the rest as one segment, so that a search reads a single bucket per term."""
    store = TableStore(spark, path)
    if store.has_batch(batch_id):
        return
    counts_df = store.read("counts")
    join_keys = [*FILE[::-1], "batch"]
    current_counts_df = salted_join(
        counts_df,
        store.read("files"),
        join_keys,
        frequent_keys(counts_df, "file_name"),
        "left_semi",
    )
    store.replace("counts", current_counts_df.select(*counts_df.columns))
    store.commit(batch_id)


def search(terms_df: DataFrame, path: str) -> DataFrame:
    """Return the indexed files containing an exact match for any ``word`` in ``terms_df``, ranked by BM25.

    Null and duplicate terms are ignored.
    """
    store = TableStore(terms_df.sparkSession, path)
    files_df = store.read("files")
    return rank_by_bm25(
        store.look_up("counts", terms_df).join(files_df, [*FILE, "batch"]), files_df
    )
