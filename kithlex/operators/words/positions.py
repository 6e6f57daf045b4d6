"""Position-aware word operators over ``(corpus, file_name, line_no, line)`` rows.

Input rows are deduplicated. Files are split into blocks of lines, and file-level windows only sort one summary row
per block, so arbitrarily large files are distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kithlex.functions.records import join_ids
from kithlex.functions.tokens import WORD_PATTERN, whitespace_words
from kithlex.operators.skew import (
    common_key_join,
    hot_keys,
    materialize_sizes,
    tasks_for,
)
from kithlex.operators.words.counts import count_words
from kithlex.settings import BLOCK_ROWS, HOT_KEY_ROWS
from kithlex.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

FILE = ["corpus", "file_name"]
_BLOCK = [*FILE, "block"]

# Approximate bytes per word, used to choose the number of partitions.
_WORD_BYTES = 6

# Sample one in this many n-grams to detect prefixes that are too frequent for a single task.
_PHRASES_PER_PROBE = 128


def _block_of(lines: DataFrame) -> Column:
    return expr(f"line_no div {BLOCK_ROWS.of(lines)}").alias("block")


def _lines_with_words(lines: DataFrame) -> DataFrame:
    """Return the distinct lines that contain at least one word, with a ``block`` column added."""
    deduped = (
        lines.filter(col("line").rlike(WORD_PATTERN))
        .select(*FILE, "line_no", "line")
        .distinct()
    )
    # Explicit not-null filters on the keys give all consumers the same plan, so Spark reuses one shuffle.
    return deduped.select("*", _block_of(lines)).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in _BLOCK)
    )


def _repartition_by_block(lines: DataFrame) -> DataFrame:
    """Drop lines without words and repartition by file and ``block``, sized by the estimated word count.

    A file with at most ``BLOCK_ROWS`` rows forms a single block and is flagged as ``whole_file``.
    """
    is_large_file = col("rows") > BLOCK_ROWS.of(lines)
    file_sizes, metrics = materialize_with_metrics(
        lines.groupBy(*FILE).agg(
            F.count("*").alias("rows"), F.sum(octet_length("line")).alias("bytes")
        ),
        bytes=zeroifnull(F.sum("bytes")),
    )
    is_whole_file = col("rows").isNull()
    return (
        lines.filter(col("line").rlike(WORD_PATTERN))
        .select(*FILE, "line_no", "line")
        .dropna()
        .join(broadcast(file_sizes.filter(is_large_file)), FILE, "left")
        .withColumns(
            {
                "block": when(is_whole_file, 0).otherwise(_block_of(lines)),
                "whole_file": is_whole_file,
            }
        )
        .drop("rows", "bytes")
        .repartition(tasks_for(lines, metrics["bytes"] / _WORD_BYTES), *_BLOCK)
    )


def count_by_file(lines: DataFrame, count_repeats: bool = False) -> DataFrame:
    """Return ``(corpus, file_name, word, word_count)``, deduplicating input rows unless ``count_repeats`` is set.

    Each block is aggregated within one task. Only the counts of multi-block files need another shuffle.
    """
    blocks = _repartition_by_block(lines)
    counts = count_words(
        blocks if count_repeats else blocks.distinct(), [*_BLOCK, "whole_file"]
    )
    large_files = (
        counts.filter(~col("whole_file"))
        .groupBy(*FILE, "word")
        .agg(F.sum("word_count").alias("word_count"))
    )
    return counts.filter("whole_file").select(*large_files.columns).union(large_files)


def with_file_count(counts: DataFrame) -> DataFrame:
    """Add each word's document frequency (``file_count``) to the materialized output of :func:`count_by_file`."""
    sizes, hot_words = materialize_sizes(
        counts.groupBy("word").agg(F.count("*").alias("file_count")),
        "word",
        "file_count",
    )
    return common_key_join(counts, sizes, "word", "file_count", hot_words)


def word_positions(lines: DataFrame) -> DataFrame:
    """Return every word occurrence with its position in the line (``word_no``) and file (``file_word_no``)."""
    sized_lines = _lines_with_words(lines).withColumn(
        "size", regexp_count("line", lit(WORD_PATTERN))
    )

    def count_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    block_offsets = (
        sized_lines.groupBy(*_BLOCK)
        .agg(F.sum("size").alias("size"))
        .select(
            *_BLOCK,
            count_preceding_words(Window.partitionBy(*FILE).orderBy("block")).alias(
                "start"
            ),
        )
    )
    return (
        sized_lines.join(block_offsets, _BLOCK)
        .withColumn(
            "start",
            col("start")
            + count_preceding_words(Window.partitionBy(*_BLOCK).orderBy("line_no")),
        )
        .select("*", posexplode(whitespace_words(col("line"))).alias("index", "word"))
        .select(
            *FILE,
            "line_no",
            (col("index").cast("bigint") + 1).alias("word_no"),
            (col("start") + col("index") + 1).alias("file_word_no"),
            "word",
        )
    )


def _last_words(words: Column, count: int) -> Column:
    return F.slice(words, greatest(size(words) - count + 1, lit(1)), count)


def _words_at_offsets(column: str, offsets: range, window: WindowSpec) -> Column:
    """Concatenate the word arrays of the rows at the given window offsets."""
    return concat(
        *(coalesce(lead(column, offset).over(window), array()) for offset in offsets)
    )


def with_context_words(lines: DataFrame, width: int) -> DataFrame:
    """Return each line's ``words`` with up to ``width`` context words ``before`` and ``after`` it in the same file.

    After filtering, every line and block has at least one word, so scanning ``width`` rows in each direction is enough.
    """
    lag_offsets = range(-width, 0)
    lead_offsets = range(1, width + 1)
    words = col("words")
    line_window = Window.partitionBy(*_BLOCK).orderBy("line_no")
    line_context = materialize(
        _repartition_by_block(lines)
        .distinct()
        .withColumn("words", whitespace_words(col("line")))
        .withColumns(
            {"head": F.slice(words, 1, width), "tail": _last_words(words, width)}
        )
        .withColumns(
            {
                "before": _words_at_offsets("tail", lag_offsets, line_window),
                "after": _words_at_offsets("head", lead_offsets, line_window),
            }
        )
        .select(
            *_BLOCK,
            "line_no",
            "words",
            _last_words(col("before"), width).alias("before"),
            F.slice("after", 1, width).alias("after"),
        )
    )

    is_block_start = size("before") == 0
    is_block_end = size("after") == 0
    block_window = Window.partitionBy(*FILE).orderBy("block")
    block_context = (
        line_context.filter(is_block_start | is_block_end)
        .groupBy(*_BLOCK)
        .agg(
            F.max(
                when(is_block_start, F.slice(concat(words, "after"), 1, width))
            ).alias("head"),
            F.max(
                when(is_block_end, _last_words(concat("before", words), width))
            ).alias("tail"),
        )
        .select(
            *_BLOCK,
            _words_at_offsets("tail", lag_offsets, block_window).alias("before_block"),
            _words_at_offsets("head", lead_offsets, block_window).alias("after_block"),
        )
        .filter(size("before_block") + size("after_block") > 0)
    )
    # Only the few lines near a block boundary have incomplete context, so only those are shuffled again.
    has_full_context = (size("before") == width) & (size("after") == width)
    boundary_lines = line_context.filter(~has_full_context).join(
        block_context, _BLOCK, "left"
    )
    extended_context = {
        "before": _last_words(
            concat(coalesce("before_block", array()), "before"), width
        ),
        "after": F.slice(concat("after", coalesce("after_block", array())), 1, width),
    }
    return (
        line_context.filter(has_full_context)
        .union(
            boundary_lines.withColumns(extended_context).select(*line_context.columns)
        )
        .drop("block")
    )


def count_ngrams(lines: DataFrame, sizes: Sequence[int] = (2, 3)) -> DataFrame:
    """Return ``(ngram, gram_size, ngram_count)``. N-grams may span lines but never files.

    N-grams starting at the same position are shuffled as one row, partitioned by their shared prefix (``opening``).
    The partition count scales with the input size. Hot prefixes use map-side partial aggregation instead to avoid skew.
    """
    if min(sizes) < 2:
        raise ValueError("a phrase has at least two words")
    min_size, max_size = min(sizes), max(sizes)
    start = col("start")
    gram_size = col("gram_size")
    start_positions = (
        with_context_words(lines, max_size - 1)
        .select(
            *FILE,
            "line_no",
            concat("words", "after").alias("run"),
            size("words").alias("own_words"),
        )
        .withColumn("start", explode(sequence(lit(1), "own_words")))
        .filter(start + min_size - 1 <= size("run"))
    )
    prefix = array_join(F.slice("run", start, min_size), " ").alias("opening")
    suffix_words = {
        f"word_{offset + 1}": get("run", start + offset - 1)
        for offset in range(min_size, max_size)
    }
    phrases = start_positions.select(
        prefix, *(word.alias(name) for name, word in suffix_words.items())
    )

    def aggregate_ngrams(df: DataFrame) -> DataFrame:
        ngram = col("opening")
        ngram_by_size = {min_size: col("opening")}
        for length, name in enumerate(suffix_words, min_size + 1):
            ngram_by_size[length] = ngram = concat(ngram, lit(" "), name)
        structs = (
            struct(ngram_by_size[n].alias("ngram"), lit(n).alias("gram_size"))
            for n in sorted(set(sizes))
        )
        return (
            df.select("opening", inline(array(*structs)))
            .dropna()
            .groupBy("opening", "ngram", gram_size)
            .agg(F.count("*").alias("ngram_count"))
            .select("ngram", gram_size.cast("bigint"), "ngram_count")
        )

    estimated_words = (
        lines.select(zeroifnull(F.sum(octet_length("line")))).first()[0] / _WORD_BYTES
    )
    num_partitions = tasks_for(lines, estimated_words * len(set(sizes)))
    hot_prefixes = None
    if estimated_words > HOT_KEY_ROWS.of(lines):
        sample = start_positions.filter(
            xxhash64(*FILE, "line_no", start) % _PHRASES_PER_PROBE == 0
        ).groupBy(prefix)
        hot_prefixes = hot_keys(
            sample.agg((F.count("*") * _PHRASES_PER_PROBE).alias("rows")),
            "opening",
            "rows",
        )
    if not hot_prefixes:
        return aggregate_ngrams(phrases.repartition(num_partitions, "opening"))
    tagged = hot_prefixes.attach(phrases, "opening", "salts")
    is_hot = col("salts").isNotNull()
    return aggregate_ngrams(
        tagged.filter(~is_hot).repartition(num_partitions, "opening")
    ).union(aggregate_ngrams(tagged.filter(is_hot)))


def concordance(lines: DataFrame, keywords: DataFrame, width: int = 5) -> DataFrame:
    """Return every occurrence of ``keywords``, with up to ``width`` words from the same file on either side."""
    word_offset = col("lead_in") + col("index")
    before_size = least(word_offset, lit(width))
    return (
        with_context_words(lines, width)
        .withColumns(
            {"run": concat("before", "words", "after"), "lead_in": size("before")}
        )
        .select("*", posexplode("words").alias("index", "word"))
        .select(
            *FILE,
            "line_no",
            (col("index").cast("bigint") + 1).alias("word_no"),
            "word",
            array_join(
                F.slice("run", word_offset - before_size + 1, before_size), " "
            ).alias("before_text"),
            array_join(F.slice("run", word_offset + 2, width), " ").alias("after_text"),
        )
        .join(keywords, "word", "left_semi")
        .select(*FILE, "line_no", "word_no", "word", "before_text", "after_text")
    )


def postings(lines: DataFrame) -> DataFrame:
    """Build an inverted index sorted by word, with one row per word and file block containing it.

    Each row has the word's ``word_count`` and ``line_nos`` in that block and its overall ``file_count``. Most
    blocks cover a ``whole_file``, so their rows need no merging.
    """
    # Spark sorts by the grouping key for collect aggregates, which is much faster when the key starts with a hash.
    # This hash also clusters rows by word, which improves compression.
    leading_hash = shiftleft(xxhash64("word"), 32).bitwiseOR(
        shiftrightunsigned(xxhash64(*_BLOCK), 32)
    )
    entries, entry_count = materialize_with_count(
        _repartition_by_block(lines)
        .distinct()
        .select(
            *_BLOCK,
            "whole_file",
            "line_no",
            explode(whitespace_words(col("line"))).alias("word"),
        )
        .groupBy(leading_hash.alias("hash"), "word", *_BLOCK, "whole_file")
        .agg(
            F.count("*").alias("word_count"),
            sort_array(collect_set("line_no")).alias("line_nos"),
        )
        .drop("hash")
    )
    large_file_key = when(~col("whole_file"), struct(*FILE)).alias("long_file")
    num_files = when(col("long_file").isNull(), col("count")).otherwise(1)
    per_file = entries.groupBy("word", large_file_key).count()
    per_word = per_file.groupBy("word").agg(
        F.sum(num_files).alias("file_count"), F.sum("count").alias("rows")
    )
    file_counts, hot_words = materialize_sizes(per_word, "word", "rows")
    index = common_key_join(entries, file_counts, "word", "rows", hot_words).drop(
        "rows"
    )
    sort_keys = ["word", *_BLOCK]
    return index.repartitionByRange(
        tasks_for(lines, entry_count), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def postings_by_file(index: DataFrame) -> DataFrame:
    """Merge the output of :func:`postings` into one row per word and file, with ``line_nos`` as a string."""
    large_files = (
        index.filter(~col("whole_file"))
        .groupBy("word", *FILE)
        .agg(
            F.sum("word_count").alias("word_count"),
            flatten(sort_array(collect_list("line_nos"))).alias("line_nos"),
            F.max("file_count").alias("file_count"),
        )
    )
    small_files = index.filter("whole_file").select(*large_files.columns)
    return small_files.union(large_files).withColumn(
        "line_nos", join_ids(col("line_nos"))
    )
