"""Column expressions for line splitting and tokenization. Null input returns null."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    make_valid_utf8,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    when,
)

Tokenizer = Callable[[Column], Column]

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The only word delimiters are space, tab, line feed, carriage return and form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"
LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]"


def whitespace_words(line: Column) -> Column:
    """Split a line on whitespace into non-empty words."""
    return regexp_extract_all(line, lit(WORD_PATTERN), 0)


def space_tokens(line: Column) -> Column:
    """Split a line on single spaces.

    Leading and interior empty tokens are kept and trailing ones dropped, so a line of spaces has no
    tokens. An empty line yields one empty token.
    """
    trimmed = rtrim(line)
    return when((line == "") | (trimmed != ""), split(trimmed, " ")).when(
        line.isNotNull(), array()
    )


def split_lines(text: Column) -> Column:
    """Split text into lines. A trailing line terminator adds no extra line, and empty text yields no lines."""
    return regexp_extract_all(text, lit(LINE_PATTERN), 1)


def decode_text(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and stripping one leading byte order mark."""
    return regexp_replace(
        make_valid_utf8(raw_bytes.cast("string")), rf"\A{BYTE_ORDER_MARK}", ""
    )


def normalize_word(token: Column) -> Column:
    """Lowercase a token, normalize it to NFC and strip surrounding punctuation."""

    # Spark has no built-in Unicode normalization. The UDF is nested so executors can run it without this package.
    @pandas_udf("string")
    def lowercase_and_normalize(tokens: pd.Series) -> pd.Series:
        return tokens.str.lower().str.normalize("NFC")

    return regexp_extract(
        lowercase_and_normalize(token),
        rf"(?s){_ALPHANUMERIC_PATTERN}(?:.*{_ALPHANUMERIC_PATTERN})?",
        0,
    )
