"""Derive metadata and plain-text records from WARC response records.

Records are stored in the binary column ``record``. Nothing here shuffles, and derived record ids are deterministic
functions of their sources, so a retried task writes the same bytes.

Payloads are decompressed and converted in chunks, so a task needs a few times the size of its source record and of one
derived record, regardless of the decompressed size. A block too large for one record spans continuation records.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, raise_error, when
from pyspark.sql.types import StructType

from kithlex.llm.batches import (
    Batches,
    parse_arrow_schema,
    iter_byte_chunks,
    map_batches,
    rows_to_batch,
)
from kithlex.llm.html_text import parse_page
from kithlex.llm.spool import Spool, iter_segments
from kithlex.llm.warc_records import (
    BLANK_LINE,
    Headers,
    Record,
    Response,
    WarcParseError,
    is_digest_mismatch,
    digest,
    split_records,
)
from kithlex.operators.skew import repartition_if_small
from kithlex.sources.paths import SharedPath, literal
from kithlex.sources.shipping import distribute_package
from kithlex.sources.text import decode_uri

METADATA = "metadata"
CONVERSION = "conversion"
CONTINUATION = "continuation"

# Maximum block size of a single derived record.
SEGMENT_BYTES = 128 << 20

_CONTENT_TYPES = {METADATA: "application/json", CONVERSION: "text/plain; charset=utf-8"}
_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_START = b"WARC/"


class DerivedRecord(NamedTuple):
    """A derived record and the fields used to join and validate record tables."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    concurrent_to: str | None = None
    target_uri: str | None = None
    source_payload_digest: str | None = None
    block_digest: str | None = None
    segment_origin: str | None = None
    """For a continuation record, the id of the first segment."""
    problem: str | None = None
    record: bytes | None = None


_DERIVED_SCHEMA = ", ".join(
    f"{name} {'binary' if name == 'record' else 'string'}"
    for name in DerivedRecord._fields
)


def _extract_response_content(
    source: Record,
) -> tuple[dict, dict[str, Iterable[bytes]]]:
    """Return a response's metadata and the block chunks for each derived record type."""
    headers, outline, blocks = source.headers, (), {}
    errors = (
        ["the block digest is wrong"]
        if is_digest_mismatch(headers.get("WARC-Block-Digest"), source.block)
        else []
    )
    meta = {
        "WARC-Headers": headers.fields,
        "Block-Digest": headers.get("WARC-Block-Digest") or digest(source.block),
    }
    try:
        response = Response.parse(source.block)
        declared = headers.get("WARC-Payload-Digest")
        meta["Payload-Digest"] = declared or digest(response.payload)
        meta["HTTP"] = {
            "Status-Line": response.status_line,
            "Headers": response.headers.fields,
        }
        if is_digest_mismatch(declared, response.payload) and is_digest_mismatch(
            declared, response.entity()
        ):
            errors.append("the payload digest is wrong")
        if response.media_type in ("text/html", "application/xhtml+xml"):
            page = parse_page(response.text_pieces())
            outline, blocks[CONVERSION] = (
                chain([b', "HTML": '], page.outline()),
                page.text(),
            )
        elif response.media_type == "text/plain":
            blocks[CONVERSION] = Spool(response.text_pieces())
    except WarcParseError as error:
        errors.append(str(error))
    meta["Problems"] = errors
    return meta, {
        METADATA: chain(
            [json.dumps(meta, ensure_ascii=False).encode()[:-1]], outline, [b"}"]
        ),
        **blocks,
    }


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _segment_record(
    fields: dict[str, str | None], chunks: Iterable[bytes], segment_bytes: int
) -> Iterator[Record]:
    """Yield a record for the given fields and block, plus continuations if the block exceeds ``segment_bytes``."""
    origin_id = fields["WARC-Record-ID"]
    total_bytes = 0
    for segment_number, (block, is_last) in enumerate(
        iter_segments(chunks, segment_bytes), 1
    ):
        total_bytes += len(block)
        if segment_number > 1:
            fields = {
                "WARC-Type": CONTINUATION,
                "WARC-Record-ID": _record_id(f"{origin_id} {segment_number}"),
                **{name: fields[name] for name in ("WARC-Date", "WARC-Target-URI")},
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": str(total_bytes) if is_last else None,
            }
        segment_fields = {
            "WARC-Segment-Number": (
                None if is_last and segment_number == 1 else str(segment_number)
            ),
            "WARC-Block-Digest": digest(block),
            "Content-Length": str(len(block)),
        }
        yield Record(Headers((fields | segment_fields).items()), block)


def derive_records(
    raw: bytes, segment_bytes: int = SEGMENT_BYTES
) -> Iterator[DerivedRecord]:
    """Yield the records derived from one raw record; see :func:`build_derivatives`."""
    try:
        source = Record.parse(raw)
    except WarcParseError as error:
        yield DerivedRecord(problem=str(error))
        return
    if source.headers.get("WARC-Type", "").lower() != "response":
        return
    source_id, uri, date = map(
        source.headers.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    meta, blocks = _extract_response_content(source)
    ids = {
        warc_type: _record_id(
            f"{warc_type} {source_id} {uri} {date} {meta['Block-Digest']}"
        )
        for warc_type in blocks
    }
    payload_digest = meta.get("Payload-Digest")
    problem = "; ".join(meta["Problems"]) or None
    for warc_type, chunks in blocks.items():
        sibling_id = ids.get(CONVERSION if warc_type == METADATA else METADATA)
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": sibling_id if warc_type == METADATA else None,
            "WARC-Source-Block-Digest": meta["Block-Digest"],
            "WARC-Source-Payload-Digest": payload_digest,
            "Content-Type": _CONTENT_TYPES[warc_type],
        }
        for record in _segment_record(fields, chunks, segment_bytes):
            identity = map(record.headers.get, ("WARC-Type", "WARC-Record-ID"))
            segment = map(
                record.headers.get, ("WARC-Block-Digest", "WARC-Segment-Origin-ID")
            )
            yield DerivedRecord(
                *identity,
                source_id,
                sibling_id,
                uri,
                payload_digest,
                *segment,
                problem,
                record.to_bytes(),
            )


def _batch_derived_records(
    derived: Iterable[tuple[int, DerivedRecord]],
) -> Iterator[tuple[list[int], list[DerivedRecord]]]:
    """Yield source row indices and derived rows in batches of about ``_BATCH_BYTES``."""
    source_indices, rows, batch_bytes = [], [], 0
    for source_index, row in derived:
        source_indices.append(source_index)
        rows.append(row)
        if (batch_bytes := batch_bytes + len(row.record or b"")) >= _BATCH_BYTES:
            yield source_indices, rows
            source_indices, rows, batch_bytes = [], [], 0
    if rows:
        yield source_indices, rows


def build_derivatives(
    records: DataFrame, carry: Sequence[str] = (), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a ``metadata`` record for every response, and a ``conversion`` record for HTML and plain-text responses.

    Both reference the response and preserve its URI, date and digests. The metadata is JSON containing all WARC and
    HTTP headers in order, plus a page's title, meta tags and links. The output has the ``carry`` passthrough columns,
    excluding name collisions, followed by the :class:`DerivedRecord` columns.

    Other record types are skipped. A null or unparseable record produces one row with only ``problem`` set. Digest
    mismatches and undecodable payloads are reported in the ``problem`` column of any rows that can still be derived.
    Records are not deduplicated, and empty input produces no rows. A block larger than ``segment_bytes`` is split
    into numbered segments, all but the first being ``continuation`` records; nothing is truncated.
    """
    carry_cols = [name for name in carry if name.lower() not in DerivedRecord._fields]
    schema = parse_arrow_schema(_DERIVED_SCHEMA)

    def derive_batches(batches: Batches) -> Batches:
        for batch in batches:
            raw_records = chain.from_iterable(
                iter_byte_chunks(batch["record"], _BATCH_BYTES)
            )
            derived = (
                (i, row)
                for i, raw in enumerate(raw_records)
                for row in derive_records(raw, segment_bytes)
            )
            for source_indices, rows in _batch_derived_records(derived):
                arrays = [batch[name].take(source_indices) for name in carry_cols]
                yield pa.record_batch(
                    arrays + rows_to_batch(rows, schema).columns,
                    names=carry_cols + schema.names,
                )

    output_schema = StructType(
        [*records.select(*carry_cols).schema, *StructType.fromDDL(_DERIVED_SCHEMA)]
    )
    return map_batches(
        repartition_if_small(records.select(*carry_cols, "record")),
        derive_batches,
        output_schema,
    )


def _split_files(
    chunks_df: DataFrame, record_reader: Callable[[Iterator[bytes]], Iterator[bytes]]
) -> DataFrame:
    """Split files into ``(file_path, record)`` rows. The ``content`` chunks of each ``path`` must be consecutive."""
    output_schema = "file_path string, record binary"
    schema = parse_arrow_schema(output_schema)

    def split_batches(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        for path, file_rows in groupby(input_rows, itemgetter("path")):
            for raw in record_reader(map(itemgetter("content"), file_rows)):
                rows.append((path, raw))
                if (batch_bytes := batch_bytes + len(raw)) >= _BATCH_BYTES:
                    yield rows_to_batch(rows, schema)
                    rows, batch_bytes = [], 0
        yield rows_to_batch(rows, schema)

    return map_batches(
        chunks_df.select("path", "content"), split_batches, output_schema
    )


def _iter_in_memory_records(contents: Iterator[bytes]) -> Iterator[bytes]:
    for content in contents:
        stream = io.BytesIO(content)
        try:
            yield from split_records(
                gzip.GzipFile(fileobj=stream)
                if content.startswith(_GZIP_MAGIC)
                else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield b""


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as ``(file_path, record)``. A task loads one file, of up to 2 GB, at a time.

    If a gzip stream is corrupt, an empty record replaces the rest of that file. For files too large to fit in
    memory, see :func:`stream_warc`.
    """
    return _split_files(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path),
        _iter_in_memory_records,
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on ``_RECORD_START``."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._rest = memoryview(next(chunks))
        self._following = (_RECORD_START + chunk for chunk in chunks)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._following, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def stream_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the same rows as :func:`read_warc` from gzipped files of any size, buffering one record batch per task.

    Spark decompresses the files, so a file that is not named ``*.gz`` or has a corrupt gzip stream fails the job.
    """
    # The separator can also occur inside a payload, so reassemble the chunks and split by Content-Length.
    raw_df = spark.read.text(
        path, lineSep=_RECORD_START.decode(), recursiveFileLookup=True
    )
    name = decode_uri("_metadata.file_path")
    gz_path = when(name.endswith(".gz"), name).otherwise(
        raise_error(concat(name, lit(" is not named *.gz")))
    )
    chunks_df = raw_df.select(
        gz_path.alias("path"), col("value").cast("binary").alias("content")
    )
    return _split_files(
        chunks_df,
        lambda chunks: split_records(io.BufferedReader(_ReassembledStream(chunks))),
    )


def _gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, ensuring the output ends in a zero byte.

    That byte is the high byte of the length field or, from 16 MB upward, the last byte of an appended empty member.
    """
    member = gzip.compress(record + BLANK_LINE, compresslevel=6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _members_without_last_byte(records: pa.Array) -> pa.Array:
    return pa.array(
        [_gzip_member(record.as_py())[:-1] for record in records], pa.binary()
    )


def write_warc(
    records: DataFrame, path: str, compress: bool = True, rename: bool = True
) -> None:
    """Write the non-null values of ``record`` as WARC files to a new directory, partitioned by ``warc_type``.

    With ``compress``, each record is a gzip member, as the standard recommends, so a reader can seek to any
    record's offset. Spark names the files ``part-*.txt``; ``rename`` changes the suffix to ``.warc.gz`` or ``.warc``.
    Disable it on object stores that implement rename as a copy.
    """
    # The text writer passes bytes through unchanged but requires a separator, so use each record's trailing bytes.
    content = col("record")
    line_sep = BLANK_LINE.decode()
    if compress:
        distribute_package(records.sparkSession)
        content = arrow_udf(_members_without_last_byte, "binary")(content)
        line_sep = "\0"
    output_df = records.dropna(subset="record").select(
        "warc_type", content.cast("string").alias("record")
    )
    output_df.write.partitionBy("warc_type").text(
        path, compression="none", lineSep=line_sep
    )
    if rename:
        spark = records.sparkSession
        suffix = ".warc.gz" if compress else ".warc"
        for file in SharedPath(
            spark, f"{literal(path)}/warc_type=*/part-*.txt"
        ).matches():
            file.rename(SharedPath(spark, str(file).removesuffix(".txt") + suffix))
