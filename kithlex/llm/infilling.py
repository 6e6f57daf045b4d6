"""The fill-in-the-middle transformation (Bavarian et al., 2022): split a text in three and move the middle to the end.

Split points fall on unit boundaries, where a unit is a line, word or character. The bytes of a chunk of texts are
mapped to four classes and stored in a wavelet matrix. Rank queries count the boundaries in each text, binary search
finds both split points, and further rank queries convert byte offsets to code point offsets, so units are never
materialized. The UDF returns only these counts and sizes. All random choices derive from a hash of the document id,
so the output is deterministic across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    octet_length,
    sha2,
    split_part,
    substring,
    when,
)

from kithlex.llm.batches import iter_byte_chunks, unique_column_name
from kithlex.llm.wavelet import WaveletMatrix
from kithlex.sources.shipping import distribute_package

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Byte classes. A continuation byte is any byte of a UTF-8 character after the first.
OTHER, WORD_START, LINE_FEED, CONTINUATION = range(4)
_CHARACTER_STARTS = (OTHER, WORD_START, LINE_FEED)

# For each unit type, the byte classes that mark a boundary and the byte offset from the marker to the boundary.
UNITS = {
    "line": ((LINE_FEED,), 1),
    "word": ((WORD_START,), 0),
    "character": (_CHARACTER_STARTS, 0),
}

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Infilling:
    unit: str = "line"
    rate: int = 100
    """The percentage of documents that are transformed."""
    spm_rate: int = 50
    """The percentage of transformed documents that use suffix-prefix-middle order."""
    seed: int = 7
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    """The sentinel tokens that precede the prefix, suffix and middle."""

    def __post_init__(self) -> None:
        if not (
            self.unit in UNITS and 0 <= self.rate <= 100 and 0 <= self.spm_rate <= 100
        ):
            raise ValueError(f"invalid settings: {self}")
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            first.endswith(second[:size])
            for first, second in pairs
            for size in range(1, len(second))
        )
        if has_overlap or any(
            first in second for first, second in permutations(self.sentinels, 2)
        ):
            raise ValueError(
                f"the sentinels {self.sentinels} can overlap, so a text could not be restored"
            )


class SplitPoints(NamedTuple):
    """The unit count and the prefix and middle lengths of each text in a batch."""

    n: np.ndarray
    prefix_bytes: np.ndarray
    middle_bytes: np.ndarray
    prefix_chars: np.ndarray
    middle_chars: np.ndarray


def classify_bytes(content: bytes) -> np.ndarray:
    """Return the class of each UTF-8 byte. A word starts at the first byte after a run of ASCII whitespace."""
    codes = np.frombuffer(content, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    classes = (np.roll(is_space, 1) & ~is_space) * np.uint8(WORD_START)
    classes[codes == ord("\n")] = LINE_FEED
    classes[codes >> 6 == 0b10] = CONTINUATION
    return classes


def find_split_points(
    texts: Sequence[bytes], draws: np.ndarray, unit: str
) -> SplitPoints:
    """Find two split points per text, at the unit offsets given by its random ``draws`` modulo (unit count + 1)."""
    markers, boundary_offset = UNITS[unit]
    matrix = WaveletMatrix(classify_bytes(b"".join(texts)), bits=2)
    bounds = np.cumsum([0, *map(len, texts)])
    starts, ends = bounds[:-1], bounds[1:]
    # A unit begins at the start of the text and at each interior boundary.
    start_ranks = matrix.rank(markers, np.minimum(starts + 1 - boundary_offset, ends))
    counts = np.where(
        starts < ends,
        matrix.rank(markers, np.maximum(ends - boundary_offset, starts))
        - start_ranks
        + 1,
        0,
    )

    def to_byte_offsets(unit_offsets: np.ndarray) -> np.ndarray:
        interior_offsets = (
            matrix.select(markers, start_ranks + unit_offsets - 1) + boundary_offset
        )
        return np.select(
            [unit_offsets == 0, unit_offsets == counts],
            [starts, ends],
            interior_offsets,
        )

    byte_offsets = [
        starts,
        *map(to_byte_offsets, np.sort(draws % (counts + 1), axis=0)),
    ]
    char_offsets = [matrix.rank(_CHARACTER_STARTS, offsets) for offsets in byte_offsets]
    return SplitPoints(
        counts, *np.diff(byte_offsets, axis=0), *np.diff(char_offsets, axis=0)
    )


def _seeded_random_columns(seed: int) -> list[Column]:
    """Return the first four unsigned 32-bit integers of the SHA-256 digest of ``seed:doc_id``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]


def fill_in_middle(documents: DataFrame, config: Infilling = Infilling()) -> DataFrame:
    """Add or replace ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` in ``(doc_id, text)`` rows.

    ``n`` is the unit count: a line includes its line feed, a word includes its trailing whitespace, and whitespace
    before the first word is a separate unit. ``output`` is ordered prefix, suffix, middle (``psm``) or suffix, prefix,
    middle (``spm``), with each part preceded by its sentinel. Split points may coincide, leaving the middle empty.

    A text stays ``plain``, with null sizes, if it is null or empty, contains a sentinel, or is not sampled. Null text
    produces an empty output. A null id is hashed as the empty string, and duplicate rows get identical results. Other
    columns are preserved, rows are never shuffled, and empty input gives empty output. A task needs memory of about
    eight times the size of its longest text.
    """

    def find_batch_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
        results = []
        for chunk in iter_byte_chunks(texts, _CHUNK_BYTES):
            chunk_draws, draws = np.hsplit(draws, [len(chunk)])
            results.append(find_split_points(chunk, chunk_draws, config.unit))
        return pa.StructArray.from_arrays(list(np.hstack(results)), SplitPoints._fields)

    distribute_package(documents.sparkSession)
    splits_udf = arrow_udf(
        find_batch_splits, ", ".join(f"{field} bigint" for field in SplitPoints._fields)
    )
    *split_draws, rate_draw, order_draw = _seeded_random_columns(config.seed)
    text = coalesce("text", lit(""))
    temp_col = unique_column_name(documents, "cuts")
    is_plain = (text == "") | (rate_draw % 100 >= config.rate)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, PLAIN)
        .when(order_draw % 100 < config.spm_rate, SPM)
        .otherwise(PSM)
    )
    splits_df = documents.withColumns(
        {temp_col: splits_udf("text", *split_draws), "form": form}
    )

    splits, form = col(temp_col), col("form")
    prefix_end = splits["prefix_bytes"].cast("int")
    middle_end = (splits["prefix_bytes"] + splits["middle_bytes"]).cast("int")
    byte_ranges = [
        (lit(0), prefix_end),
        (middle_end, octet_length(text)),
        (prefix_end, middle_end),
    ]
    prefix, suffix, middle = (
        concat(
            lit(sentinel),
            substring(text.cast("binary"), start + 1, end - start).cast("string"),
        )
        for sentinel, (start, end) in zip(config.sentinels, byte_ranges)
    )
    output = when(form == PSM, concat(prefix, suffix, middle)).when(
        form == SPM, concat(suffix, prefix, middle)
    )
    size_cols = {
        name: when(form != PLAIN, splits[name])
        for name in ("prefix_chars", "middle_chars")
    }
    return splits_df.withColumns(
        {"n": splits["n"], **size_cols, "output": output.otherwise(text)}
    ).drop(temp_col)


def restored(output: Column, form: Column, config: Infilling = Infilling()) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of :func:`fill_in_middle`."""
    prefix, suffix, middle = map(lit, config.sentinels)

    def extract_between(start_sentinel: Column, end_sentinel: Column) -> Column:
        return split_part(
            split_part(output, start_sentinel, lit(2)), end_sentinel, lit(1)
        )

    middle_text = split_part(output, middle, lit(2))
    return (
        when(
            form == PSM,
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SPM,
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )
