"""Operators for whole files stored as ``(file_path, raw_bytes)`` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    is_valid_utf8,
    lit,
    octet_length,
    replace,
    substring,
    substring_index,
)

from kithlex.functions.tokens import BYTE_ORDER_MARK, decode_text, split_lines


def file_lines(files: DataFrame) -> DataFrame:
    """Split files into ``(file_path, line)`` rows exactly as :func:`kithlex.sources.text.read_lines` does."""
    is_hidden = substring_index("file_path", "/", -1).rlike(r"\A[_.]")
    lines = split_lines(decode_text(col("raw_bytes")))
    return files.filter(~is_hidden).select("file_path", explode(lines).alias("line"))


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's size, line endings and encoding issues. All metrics are null if ``raw_bytes`` is null."""
    raw_bytes = col("raw_bytes")
    # The cast preserves every byte, including invalid UTF-8.
    text = raw_bytes.cast("string")
    byte_count = octet_length(raw_bytes).cast("bigint")

    def count_occurrences(line_ending: str) -> Column:
        return (
            (byte_count - octet_length(replace(text, lit(line_ending))))
            / len(line_ending)
        ).cast("bigint")

    crlf_count = count_occurrences("\r\n")
    return files.select(
        "file_path",
        byte_count.alias("byte_count"),
        crlf_count.alias("crlf_count"),
        (count_occurrences("\n") - crlf_count).alias("lf_count"),
        (count_occurrences("\r") - crlf_count).alias("cr_count"),
        (substring(raw_bytes, 1, 3) == BYTE_ORDER_MARK.encode()).alias("has_bom"),
        is_valid_utf8(text).alias("valid_utf8"),
        (~substring(raw_bytes, -1, 1).isin(b"", b"\r", b"\n")).alias("open_last_line"),
    )
