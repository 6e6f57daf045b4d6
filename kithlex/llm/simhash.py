"""Group near-duplicate documents by linking SimHash fingerprints within a small Hamming distance.

Fingerprints are deduplicated first, then bucketed by their Golay keys, and distances are verified within each
bucket. A bucket emits only a spanning forest rather than all of its edges, and skewed buckets are split into tiles
that go to different tasks. The resulting groups are identical to those of an all-pairs comparison.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_digest

from kithlex.llm.batches import Batches, map_batches, make_text_udf, unique_column_name
from kithlex.llm.golay import MAX_DISTANCE, fuzzy_keys
from kithlex.llm.sections import split_sections
from kithlex.operators.friends.lists import EDGE
from kithlex.operators.graph.components import connected_groups
from kithlex.operators.skew import (
    frequent_keys,
    materialize_sizes,
    salted_join,
    repartition_if_small,
)
from kithlex.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SHINGLE_WORDS = 3
SEED = 42

# A bucket with about this many fingerprints is compared by one task; a larger one is split into blocks of this size.
BLOCK_SIZE = 4_096

# Fingerprints sampled per block to estimate bucket sizes. The estimates only affect tiling.
_SAMPLED_PER_BLOCK = 32

# Maximum number of 16-byte ids of documents to drop that are broadcast. Larger sets use a shuffle join.
_MAX_BROADCAST_IDS = 2_000_000


def _count_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return, for each bit, the number of shingle hashes with it set minus the number with it unset."""
    shingles = zip(*(words[offset:] for offset in range(shingle_words)))
    hashes = np.frombuffer(
        b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    return 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated as
    one shingle, and a text with no words has fingerprint zero.
    """
    votes, word_count, overlap_words = 0, 0, []
    for section in split_sections(text):
        words = overlap_words + section.encode().lower().split()
        votes += _count_bit_votes(words, shingle_words)
        word_count += len(words) - len(overlap_words)
        overlap_words = words[max(len(words) - shingle_words + 1, 0) :]
    if word_count < shingle_words:
        votes = _count_bit_votes(overlap_words, word_count)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _fingerprint_column(spark: SparkSession, shingle_words: int) -> Column:
    return make_text_udf(
        spark,
        lambda texts: [fingerprint(text, shingle_words) for text in texts],
        "bigint",
    )("text")


def _explode_bucket_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one ``(bucket, fingerprint)`` row per Golay key."""

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, row_indices = fuzzy_keys(values)
            yield pa.record_batch({"bucket": keys, "fingerprint": values[row_indices]})

    return map_batches(
        fingerprints.select("fingerprint"),
        add_keys,
        "bucket bigint, fingerprint bigint",
    )


def tiled_buckets(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Return ``(bucket, fingerprint)`` for distinct fingerprints, with no bucket much larger than two blocks.

    Members of a skewed bucket are hashed into blocks, and each pair of blocks becomes its own bucket.
    """
    stride = max(block_size // _SAMPLED_PER_BLOCK, 1)
    sampled = fingerprints.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
    block_count = ceil(count("*") * stride / block_size).alias("blocks")
    skewed_buckets, skewed_count = materialize_with_count(
        _explode_bucket_keys(sampled)
        .groupBy("bucket")
        .agg(block_count)
        .filter("blocks > 2")
    )
    members = _explode_bucket_keys(repartition_if_small(fingerprints))
    if not skewed_count:
        return members
    block = pmod(xxhash64("bucket", "fingerprint"), "blocks")
    other_block = col("other")
    return (
        members.join(skewed_buckets, "bucket", "left")
        .withColumn("other", explode_outer(sequence(lit(0), col("blocks") - 1)))
        .filter(other_block.isNull() | (other_block != block))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("bucket"),
            "fingerprint",
        )
    )


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place, keeping the union-find forest ``roots`` fully path-compressed."""
    while len(left):
        low = np.minimum(roots[left], roots[right])
        high = np.maximum(roots[left], roots[right])
        np.minimum.at(roots, high, low)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
        is_disjoint = roots[left] != roots[right]
        left = left[is_disjoint]
        right = right[is_disjoint]


def spanning_links(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning forest edges for fingerprint pairs within ``max_distance`` bits in runs of equal ``buckets``."""
    rows = np.flatnonzero(buckets[:-1] == buckets[1:])
    candidate_rows = np.union1d(rows, rows + 1)
    buckets = np.append(buckets[candidate_rows], ~buckets[candidate_rows[-1:]])
    bits = fingerprints[candidate_rows].view(np.uint64)
    nodes, node_indices = np.unique(fingerprints[candidate_rows], return_inverse=True)
    roots = np.arange(len(nodes))
    rows, offset = np.arange(len(candidate_rows)), 1
    while len(rows := rows[buckets[rows] == buckets[rows + offset]]):
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        left = node_indices[matched_rows]
        right = node_indices[matched_rows + offset]
        is_disjoint = roots[left] != roots[right]
        _merge(roots, left[is_disjoint], right[is_disjoint])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _rebatch_by_bucket(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into ``[buckets, fingerprints]`` arrays without splitting a bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if buffer.shape[1] >= 1 << 18:
            complete_buckets, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete_buckets
    yield buffer


def fingerprint_groups(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group distinct fingerprints into connected components and return ``(fingerprint, group)``, omitting singletons."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )

    def find_edges(batches: Batches) -> Batches:
        for buckets, values in _rebatch_by_bucket(batches):
            leaves, roots = spanning_links(buckets, values, max_distance)
            yield pa.record_batch(
                [np.append(leaves, roots), np.append(roots, leaves)], names=EDGE
            )

    sorted_buckets = (
        tiled_buckets(fingerprints, block_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges = map_batches(
        sorted_buckets, find_edges, ", ".join(f"{endpoint} bigint" for endpoint in EDGE)
    )
    return connected_groups(*materialize_with_count(edges.distinct())).toDF(
        "fingerprint", "group"
    )


def near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, is_first)`` for every ``(doc_id, text)`` row.

    ``component_id`` is the minimum ``doc_id`` reachable over edges of at most ``max_distance`` bits, and is null only
    if all those ids are null. ``is_first`` marks the row with that id or, on a tie, the rows with the smallest
    fingerprint. Null and blank texts have fingerprint zero and are matched like any other. Other columns are ignored.
    Empty input gives empty output. Very long texts are processed in sections, but a single word is never split.
    """
    fingerprint_expr = _fingerprint_column(documents.sparkSession, shingle_words).alias(
        "fingerprint"
    )
    fingerprinted = materialize(
        repartition_if_small(documents.select("doc_id", "text")).select(
            "doc_id", fingerprint_expr
        )
    )
    distinct_fingerprints, hot_keys = materialize_sizes(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        ),
        "fingerprint",
        "copies",
    )
    # Drop singletons (fingerprints with one document and no near match) so they add no cost from here on.
    grouped, grouped_count = materialize_with_count(
        distinct_fingerprints.join(
            fingerprint_groups(distinct_fingerprints, max_distance, block_size),
            "fingerprint",
            "left",
        )
        .filter(col("group").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint", "doc_id", coalesce("group", "fingerprint").alias("group")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("is_null"), "doc_id", "fingerprint")
    representatives = grouped.groupBy("group").agg(F.min(sort_key).alias("first"))
    representative_lookup = salted_join(
        grouped,
        representatives,
        "group",
        frequent_keys(grouped, "group", grouped_count),
    ).select("fingerprint", "first")
    representative = coalesce("first", sort_key)
    return salted_join(
        fingerprinted, representative_lookup, "fingerprint", hot_keys, "left"
    ).select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id``, unchanged, from each of the :func:`near_duplicate_groups`.

    Null ids sort last. Ties between rows that share an id and a fingerprint go to the row whose JSON sorts first.
    Empty input gives empty output.
    """
    groups = materialize(near_duplicate_groups(documents, max_distance, shingle_words))
    # Wrap the id in a struct to make the join key null-safe.
    key_col = unique_column_name(documents, "key")
    null_safe_id = struct("doc_id")
    is_tied = col("wins") & (col("rows") > 1)
    dropped_or_tied, metrics = materialize_with_metrics(
        groups.groupBy(null_safe_id.alias(key_col))
        .agg(count("*").alias("rows"), bool_or("is_first").alias("wins"))
        .filter(~col("wins") | is_tied),
        ids=count("*"),
        ties=count_if(is_tied),
    )
    excluded_ids = (
        broadcast(dropped_or_tied.select(key_col))
        if metrics["ids"] <= _MAX_BROADCAST_IDS
        else dropped_or_tied.select(key_col)
    )
    keyed = documents.withColumn(key_col, null_safe_id)
    deduplicated = keyed.join(excluded_ids, key_col, "left_anti").drop(key_col)
    if not metrics["ties"]:
        return deduplicated

    # An id shared by several rows does not identify the representative, so break the tie by fingerprint.
    fingerprint_expr = _fingerprint_column(documents.sparkSession, shingle_words).alias(
        "fingerprint"
    )
    tied_rows = keyed.join(
        dropped_or_tied.filter(is_tied).select(key_col), key_col, "left_semi"
    ).drop(key_col)
    representatives = (
        groups.filter("is_first")
        .select(null_safe_id.alias("id"), "fingerprint")
        .distinct()
    )
    return deduplicated.union(
        tied_rows.select(
            null_safe_id.alias("id"), fingerprint_expr, struct("*").alias("row")
        )
        .groupBy("id", "fingerprint")
        .agg(min_by("row", to_json("row")).alias("row"))
        .join(representatives, ["id", "fingerprint"], "left_semi")
        .select("row.*")
    )
