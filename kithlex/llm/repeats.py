"""Deduplicate passages across documents using a prefix-partitioned suffix tree.

1. Every word window has an anchored suffix; see :mod:`kithlex.llm.suffix_trees`. A suffix whose leading words occur in
   no other row cannot share a deep node. These are pruned by counting hashes, so most suffix text is never shuffled.
2. The remaining suffixes are partitioned by variable-length prefix: a prefix with too much text for one task is
   extended. A prefix that is still skewed at full window length is itself a deep node and needs no subtree.
3. Each task builds the subtrees for its prefixes from the actual words and extracts repeats from their deep nodes.
4. Overlapping repeated spans are merged per document and removed.

Hashes are only used to select and prune suffixes. Every removed passage has been compared word by word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from kithlex.llm.batches import (
    CHUNK_BYTES,
    Batches,
    parse_arrow_schema,
    iter_byte_chunks,
    map_batches,
    rows_to_batch,
    unique_column_name,
)
from kithlex.llm.suffix_trees import RepeatRule, SpacedWords, find_repeats_in_subtrees
from kithlex.operators.skew import repartition_if_small
from kithlex.settings import SHUFFLE_PARTITIONS
from kithlex.sources.scratch import materialize_with_metrics, releasing_shuffles

# The version is a hash of the text, which distinguishes rows that share an id.
_ROW = ["doc_id", "version"]
_ANCHORS = "doc_id bigint, version int, number int, total int, hash bigint"
_SUFFIXES = "doc_id bigint, version int, place int, before binary, after binary"
_SPAN = "start int, end int, source_id bigint"

# Prefixes are also extended until each group is a fraction of a shuffle partition. This is the floor for that target.
_SMALLEST_GROUP_BYTES = 16 << 10

# Broadcast threshold for the skewed prefixes of one length. Larger sets use a shuffle join.
_BROADCAST_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20


def _iter_word_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, SpacedWords]]:
    for batch in batches:
        offset = 0
        for texts in iter_byte_chunks(batch["text"], CHUNK_BYTES):
            yield batch.slice(offset, len(texts)), SpacedWords(texts)
            offset += len(texts)


def _find_unshared_anchors(texts: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return ``(doc_id, version, total, lone)``: a row's distinct anchor count and the anchors unique to that row."""
    schema = parse_arrow_schema(_ANCHORS)

    def extract_anchors(batches: Batches) -> Batches:
        for rows, words in _iter_word_chunks(batches):
            anchors = words.anchors(rule)
            is_new = (
                np.diff(anchors.owners, prepend=-1)
                | np.diff(anchors.numbers, prepend=-1)
            ) != 0
            row_indices = anchors.owners[is_new]
            anchor_columns = [
                anchors.numbers[is_new],
                np.bincount(row_indices)[row_indices],
                anchors.hashes[is_new].view(np.int64),
            ]
            yield pa.record_batch(
                [*rows.select(_ROW).take(row_indices).columns, *anchor_columns], schema
            )

    location_aggs = [F.min(name).alias(name) for name in (*_ROW, "number", "total")]
    hash_counts = (
        map_batches(repartition_if_small(texts), extract_anchors, _ANCHORS)
        .groupBy("hash")
        .agg(count("*").alias("rows"), *location_aggs)
    )
    return (
        hash_counts.filter("rows = 1")
        .groupBy(*_ROW, "total")
        .agg(collect_list("number").alias("lone"))
    )


def _find_shared_suffixes(texts: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return the anchored suffixes whose leading words occur in another row, with the text of their windows."""
    schema = parse_arrow_schema(_SUFFIXES)

    def extract_suffixes(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for rows, words in _iter_word_chunks(batches):
            keys = list(zip(*(rows[name].to_pylist() for name in _ROW)))
            unshared_anchors = [
                set(anchor_ids or ()) for anchor_ids in rows["lone"].to_pylist()
            ]
            bounds = words.bounds.tolist()
            for row_index, position, start, end, _, anchor_id in zip(
                *map(np.ndarray.tolist, words.anchors(rule))
            ):
                if anchor_id not in unshared_anchors[row_index]:
                    before = words.phrase(start, position)
                    after = words.phrase(position, end)
                    buffer.append(
                        (*keys[row_index], position - bounds[row_index], before, after)
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(before) + len(after)
                    ) >= _BATCH_BYTES:
                        yield rows_to_batch(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield rows_to_batch(buffer, schema)

    candidates = texts.join(_find_unshared_anchors(texts, rule), _ROW, "left").filter(
        "lone IS NULL OR size(lone) < total"
    )
    return map_batches(candidates, extract_suffixes, _SUFFIXES)


def _suffix_bytes() -> Column:
    return F.sum(octet_length("before") + octet_length("after"))


def _find_skewed_prefixes(suffixes: DataFrame, limit: int) -> DataFrame | None:
    """Return each ``prefix`` whose group exceeds ``limit`` bytes, with its minimum id as ``source_id``, or None."""
    prefix_sizes = suffixes.groupBy("prefix").agg(
        _suffix_bytes().alias("bytes"), F.min("doc_id").alias("source_id")
    )
    skewed_prefixes, metrics = materialize_with_metrics(
        prefix_sizes.filter(col("bytes") > limit).drop("bytes"),
        size=F.sum(octet_length("prefix") + 32),
    )
    if not metrics["size"]:
        return None
    return (
        broadcast(skewed_prefixes)
        if metrics["size"] <= _BROADCAST_BYTES
        else skewed_prefixes
    )


def _explode_windows(suffixes: DataFrame, rule: RepeatRule) -> DataFrame:
    """Explode each suffix into one suffix per window, starting at that window and using all of it as the prefix."""
    before, after = (
        array_remove(split(col(side).cast("string"), " "), "")
        for side in ("before", "after")
    )
    tokenized = suffixes.select(
        *_ROW, col("place") - F.size(before), concat(before, after)
    )
    offset = explode(sequence(lit(0), F.size("words") - rule.window_words))
    window = concat_ws(" ", F.slice("words", col("offset") + 1, rule.window_words))
    windows = (
        tokenized.toDF(*_ROW, "first", "words")
        .withColumn("offset", offset)
        .withColumn("prefix", window)
    )
    columns = {
        "place": col("first") + col("offset"),
        "before": lit(b""),
        "after": col("prefix").cast("binary"),
    }
    return windows.withColumns(columns).drop("first", "words", "offset")


def partition_by_prefix(
    suffixes: DataFrame, rule: RepeatRule, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the suffixes keyed by ``prefix`` into groups of at most ``limit`` bytes, and any that do not fit.

    Skewed prefixes double in length until their groups fit. The windows of a suffix share only its anchor words, so
    beyond that length each window is partitioned separately. The second DataFrame holds the windows that are still too
    frequent, each with the minimum id of the documents containing it as ``source_id``. It is None if all fit.
    """
    is_skewed = col("source_id").isNotNull()
    prefix_length = 0
    prefixed = suffixes.withColumns({"prefix": lit(""), "source_id": col("doc_id")})
    while prefix_length < rule.anchor_words:
        prefix_length = min(max(2 * prefix_length, 1), rule.anchor_words)
        extended_prefix = substring_index(
            col("after").cast("string"), " ", prefix_length
        )
        prefixed = prefixed.withColumn(
            "prefix", when(is_skewed, extended_prefix).otherwise(col("prefix"))
        )
        if (
            skewed_prefixes := _find_skewed_prefixes(prefixed.filter(is_skewed), limit)
        ) is None:
            return prefixed.drop("source_id"), None
        prefixed = prefixed.drop("source_id").join(skewed_prefixes, "prefix", "left")
    unskewed = prefixed.filter(~is_skewed).drop("source_id")
    windows = _explode_windows(prefixed.filter(is_skewed), rule)
    if (skewed_prefixes := _find_skewed_prefixes(windows, limit)) is None:
        return unskewed.unionByName(windows), None
    windows = windows.join(skewed_prefixes, "prefix", "left")
    return unskewed.unionByName(
        windows.filter(~is_skewed).drop("source_id")
    ), windows.filter(is_skewed)


def _rebatch_by_group(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``group`` into tables of about ``size`` bytes without splitting a group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch["group"].to_numpy()
        split_index = int(np.searchsorted(groups, groups[-1]))
        if split_index and sum(part.nbytes for part in (*buffer, batch)) >= size:
            yield pa.Table.from_batches([*buffer, batch.slice(0, split_index)])
            buffer, batch = [], batch.slice(split_index)
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_repeated_spans(texts: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return ``(doc_id, version, start, end, source_id)`` for word spans seen in earlier documents. They may overlap."""
    with releasing_shuffles(texts.sparkSession):
        suffixes, metrics = materialize_with_metrics(
            _find_shared_suffixes(texts, rule), size=zeroifnull(_suffix_bytes())
        )
    target_group_bytes = max(
        metrics["size"] // (2 * SHUFFLE_PARTITIONS.of(texts)), _SMALLEST_GROUP_BYTES
    )
    unskewed, frequent_windows = partition_by_prefix(
        suffixes, rule, min(rule.group_bytes, target_group_bytes)
    )

    def search_subtrees(batches: Batches) -> Batches:
        for leaves in _rebatch_by_group(batches, min(rule.group_bytes, _BATCH_BYTES)):
            yield find_repeats_in_subtrees(leaves, rule)

    grouped = unskewed.withColumn("group", xxhash64("prefix")).drop("prefix")
    output_schema = f"doc_id bigint, version int, {_SPAN}"
    spans = map_batches(
        grouped.repartition("group").sortWithinPartitions("group"),
        search_subtrees,
        output_schema,
    )
    if frequent_windows is None:
        return spans
    end = col("place") + rule.window_words
    return spans.union(
        frequent_windows.filter("source_id < doc_id").select(
            *_ROW, "place", end, "source_id"
        )
    )


def _remove_spans(
    text: bytes, spans: pa.StructArray
) -> tuple[bytes, list[tuple[int, int, int]]]:
    """Remove sorted word spans and their trailing whitespace. Return the remaining text and the merged spans."""
    starts, ends, source_ids = (field.to_numpy() for field in spans.flatten())
    run_starts = np.flatnonzero(
        starts > np.append(-1, np.maximum.accumulate(ends)[:-1])
    )
    starts = starts[run_starts]
    ends = np.maximum.reduceat(ends, run_starts)
    source_ids = np.minimum.reduceat(source_ids, run_starts)
    offsets = np.append(SpacedWords([text]).starts, len(text))
    retained_slices = map(slice, [0, *offsets[ends]], [*offsets[starts], len(text)])
    return b"".join(text[part] for part in retained_slices), list(
        zip(starts.tolist(), ends.tolist(), source_ids.tolist())
    )


def remove_repeats(
    documents: DataFrame, rule: RepeatRule = RepeatRule(), output: str = "removed"
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs under a smaller ``doc_id``, keeping all rows.

    Words are split on ASCII whitespace and compared exactly; windows are matched against the original input. Each word
    is removed with its trailing whitespace. The ``output`` column is added or replaced. It lists ``(start, end,
    source_id)`` for each maximal removed span: its word offsets in the input, and the minimum id of the documents
    containing any of its windows.

    Null texts and texts shorter than a window are unchanged. Repeats within one id are kept, so duplicate rows give
    identical results, and rows that share an id are each evaluated on their own text. Rows with a null id are neither
    deduplicated nor used as a source. Invalid UTF-8 is treated as U+FFFD. Other columns are preserved, and empty input
    gives empty output. A task needs memory of about ten times the size of its longest text.
    """
    row_key = [
        col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("version"),
    ]
    text = make_valid_utf8("text").cast("binary")
    texts = documents.dropna(subset=["doc_id", "text"]).select(
        *row_key, text.alias("text")
    )
    sorted_spans = sort_array(collect_set(struct("start", "end", "source_id")))
    doc_id_col, version_col, spans_col, result_col = (
        unique_column_name(documents, name) for name in (*_ROW, "spans", "cut")
    )
    repeated_spans = (
        _find_repeated_spans(texts, rule)
        .groupBy(*_ROW)
        .agg(sorted_spans)
        .toDF(doc_id_col, version_col, spans_col)
    )
    output_schema = f"text binary, removed array<struct<{_SPAN}>>"
    arrow_type = pa.struct(parse_arrow_schema(output_schema))

    def remove_batch_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(contents, span_lists)
        results = [
            (
                _remove_spans(content.as_py(), spans.values)
                if spans.is_valid
                else (None, [])
            )
            for content, spans in pairs
        ]
        return pa.array(results, arrow_type)

    joined = documents.join(
        repeated_spans,
        (row_key[0] == col(doc_id_col)) & (row_key[1] == col(version_col)),
        "left",
    )
    deduplicated = joined.withColumn(
        result_col,
        arrow_udf(remove_batch_spans, output_schema)(
            when(col(spans_col).isNotNull(), text), spans_col
        ),
    )
    output_columns = {
        "text": coalesce(col(result_col)["text"].cast("string"), "text"),
        output: col(result_col)["removed"],
    }
    return deduplicated.withColumns(output_columns).drop(
        *({doc_id_col, version_col, spans_col, result_col} - {output})
    )
