"""Parse and format ids, id lists and word counts as text. No quoting, escaping or trimming is applied."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    concat,
    get,
    left,
    length,
    lit,
    ltrim,
    sort_array,
    split,
    substring,
    when,
)

ID_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_id(text: Column) -> Column:
    """Parse a signed decimal as a bigint. Returns null if it is padded, non-numeric or out of range."""
    return when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_ids(text: Column) -> Column:
    """Parse comma-separated ids into an array, empty for an empty string. Returns null if any entry is invalid."""
    ids = split(text, ",").try_cast("array<bigint>")
    all_parsed = get(sort_array(ids), 0).isNotNull()
    return when(text == "", array()).when(~text.rlike("[^0-9,+-]") & all_parsed, ids)


def join_ids(ids: Column) -> Column:
    """Format an array of ids as a comma-separated string."""
    return array_join(ids.cast("array<string>"), ",")


def format_tab_record(key: Column, value: Column) -> Column:
    """Format a record as ``key<TAB>value``. The tab is included even if the value is empty."""
    return concat(key.cast("string"), lit("\t"), value.cast("string"))


def format_tuple_record(key: Column, value: Column) -> Column:
    """Format a record as ``(key,value)``."""
    return concat(
        lit("("), key.cast("string"), lit(","), value.cast("string"), lit(")")
    )


def parse_count(line: Column) -> tuple[Column, Column]:
    """Parse ``word<TAB>count`` or ``(word,count)`` into ``word`` and ``word_count``, splitting on the last separator.

    The count is null if the line matches neither format.
    """
    is_tuple = line.startswith("(") & line.endswith(")")
    record = when(is_tuple, substring(line, 2, length(line) - 2)).otherwise(line)
    separator = when(is_tuple, ",").otherwise("\t")
    count_text = call_function("substring_index", record, separator, lit(-1))
    word = left(record, length(record) - length(count_text) - 1)
    is_valid_count = record.contains(separator) & (
        ltrim(count_text, lit(string.digits)) == ""
    )
    return word.alias("word"), when(
        is_valid_count, count_text.try_cast("bigint")
    ).alias("word_count")
