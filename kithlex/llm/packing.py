"""Pack tokenized documents into fixed-length training sequences, splitting only documents that are too long."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from kithlex.llm.batches import (
    Batches,
    parse_arrow_schema,
    map_batches,
    rows_to_batch,
    iter_text_chunks,
    unique_column_name,
)
from kithlex.llm.bin_completion import DEFAULT_STEPS_PER_ITEM, pack_bins
from kithlex.llm.tokens import ID_BYTES, default_tokenizer_path, pack_ids, text_encoder
from kithlex.operators.skew import repartition_if_small
from kithlex.settings import SHUFFLE_PARTITIONS
from kithlex.sources.scratch import materialize_with_count
from kithlex.sources.shipping import distribute_package

SEQUENCE_LENGTH = 2_048

# Target number of pieces per shard. Each shard can add one partially filled sequence.
SHARD_PIECES = 16_384

# Bytes of text tokenized at once. Larger chunks have a lower proportion of distinct words.
_CHUNK_BYTES = 6 << 20

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    separator_id: int = 0,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into ``(doc_id, piece, start, length, ids)``; other columns are ignored.

    ``separator_id`` is appended to each document, so null or empty text produces one token. Only documents longer
    than ``capacity`` are split: the first piece holds the remainder and all others are full. ``start`` is the piece's
    token offset in the document. Null document ids are preserved and duplicate rows are not removed. Empty input
    produces empty output. Special token strings are encoded as special tokens unless ``special_as_text`` is set.

    The tokenizer file is broadcast, so executors do not need access to it. Plain byte-level tokenizers process very
    long texts in chunks, split before whitespace that follows an ASCII character; others process the whole text.
    """
    tokenizer_definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )
    separator = pack_ids([separator_id])
    schema = parse_arrow_schema(_PIECES_SCHEMA)

    def tokenize_and_split(batches: Batches) -> Batches:
        encode = text_encoder(tokenizer_broadcast.value, special_as_text)
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                pieces = []
                for encoded_text, doc_id in zip(encode(texts), doc_ids):
                    ids = encoded_text + separator
                    for piece, end in enumerate(
                        reversed(range(len(ids) // ID_BYTES, 0, -capacity))
                    ):
                        start = max(end - capacity, 0)
                        pieces.append(
                            (
                                doc_id,
                                piece,
                                start,
                                end - start,
                                ids[start * ID_BYTES : end * ID_BYTES],
                            )
                        )
                yield rows_to_batch(pieces, schema)

    return map_batches(
        repartition_if_small(documents.select("doc_id", "text")),
        tokenize_and_split,
        _PIECES_SCHEMA,
    )


def assign_to_sequences(
    lengths: np.ndarray, capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces by length and return each piece's sequence index and offset within that sequence."""
    bins = pack_bins(lengths.tolist(), capacity, steps_per_piece)
    counts = np.array([len(items) for items in bins])
    slot_lengths = np.concatenate(bins)
    starts = np.cumsum(slot_lengths) - slot_lengths
    sequence_indices = np.repeat(np.arange(len(bins)), counts)
    offsets = starts - starts[np.cumsum(counts) - counts][sequence_indices]
    # Pieces of equal length are interchangeable, so assign the n-th shortest piece to the n-th shortest slot.
    slot_indices = np.empty(len(lengths), np.intp)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return sequence_indices[slot_indices], offsets[slot_indices]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = SHARD_PIECES,
    steps_per_piece: int = DEFAULT_STEPS_PER_ITEM,
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns. ``length`` must be between 1 and ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Rows are distributed round-robin across equal-sized shards,
    regardless of content, so each shard has a similar length distribution. Each shard is packed by bin completion
    with a search budget of ``steps_per_piece``. The placement of equal-length pieces depends on row order. Only row
    ids and lengths are sent to the packing tasks; the assignments are then joined back to the other columns.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    shard_col = unique_column_name(pieces, "shard")
    # Materialize the row ids so that shard assignment is stable across task retries.
    indexed, num_pieces = materialize_with_count(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    num_shards = max(-(-num_pieces // shard_pieces), 1)
    # The high bits of a row id hold its partition id. Hash them to pick each partition's starting shard.
    round_robin_index = pmod(
        xxhash64(shiftright(row_id_col, 33)), lit(num_shards)
    ) + col(row_id_col)

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(row_id_col)
        sequence_indices, offsets = assign_to_sequences(
            rows["length"].to_numpy(), capacity, steps_per_piece
        )
        sequence_ids = sequence_indices * num_shards + rows[shard_col][0].as_py()
        return pa.table(
            {
                row_id_col: rows[row_id_col],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    distribute_package(pieces.sparkSession)
    assignments = (
        indexed.select(
            row_id_col,
            "length",
            pmod(round_robin_index, lit(num_shards)).cast("int").alias(shard_col),
        )
        .repartitionById(min(num_shards, SHUFFLE_PARTITIONS.of(pieces)), shard_col)
        .groupBy(shard_col)
        .applyInArrow(
            pack_shard, f"`{row_id_col}` bigint, sequence_id bigint, offset bigint"
        )
    )
    # Use a shuffle hash join to avoid sorting the wide rows.
    return indexed.join(assignments.hint("shuffle_hash"), row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``(sequence_id, doc_ids, lengths, ids)``. ``lengths`` marks attention boundaries."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    columns = {
        "doc_ids": col("pieces.doc_id"),
        "lengths": col("pieces.length"),
        "ids": ids,
    }
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(columns)
        .drop("pieces")
    )


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    separator_id: int = 0,
) -> DataFrame:
    """Pack all documents into training sequences of at most ``capacity`` tokens; see :func:`assemble_sequences`."""
    pieces = tokenize_into_pieces(documents, capacity, tokenizer_path, separator_id)
    return assemble_sequences(pack_pieces(pieces, capacity))
