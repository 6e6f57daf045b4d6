"""Tests for the persisted search index. All test data is synthetic."""

from collections import Counter

from pyspark.sql import DataFrameReader

from kithlex.cli import main
from kithlex.jobs.search import index_files, search
from kithlex.settings import BUCKET_ROWS
from tests.building import configured, frame, write_rows
from tests.comparing import assert_rows_equal
from tests.plain_text import bm25_ranking, words


def make_line_rows(texts):
    return [("c", name, 1, text) for name, text in texts.items()]


def reference_ranking(texts, terms):
    return bm25_ranking(
        {("c", name): Counter(words(text)) for name, text in texts.items()}, terms
    )


def test_incremental_batches_insert_update_and_clear_files(spark, tmp_path):
    first_batch = {
        "kept": "oak elm",
        "twin": "elm oak",
        "changed": "oak oak oak",
        "emptied": "oak ash",
        "other": "fir",
    }
    second_batch = {"changed": "ash fir", "emptied": None, "added": "oak ash ash yew"}
    for batch_id, texts in {"first": first_batch, "second": second_batch}.items():
        write_rows(tmp_path / batch_id, "text_lines", make_line_rows(texts) * 2)
    for batch_id in ("first", "second", "first"):
        main(["index-files", f"{tmp_path}/{batch_id}", f"{tmp_path}/index", batch_id])
    main(
        [
            "search-files",
            f"{tmp_path}/index",
            f"{tmp_path}/out",
            "oak",
            "ash",
            "oak",
            "Elm",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        reference_ranking(first_batch | second_batch, {"oak", "ash"}),
    )


def test_search_reads_only_buckets_for_query_terms(spark, tmp_path, monkeypatch):
    texts = {
        f"file{n}": " ".join(f"w{word_id}" for word_id in range(n, 300, n))
        for n in range(1, 9)
    }
    with configured(spark, {BUCKET_ROWS.key: 60}):
        index_files(frame(spark, "text_lines", make_line_rows(texts)), str(tmp_path))
    scanned_paths = []
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: scanned_paths.extend(paths)
        or original_read(reader, *paths),
    )

    assert_rows_equal(
        search(frame(spark, "word string", [("w12",)]), str(tmp_path)),
        reference_ranking(texts, {"w12"}),
    )
    assert sum(path.startswith(f"{tmp_path}/counts/") for path in scanned_paths) == 1
    assert len(list(tmp_path.glob("counts/*/_bucket=*"))) == 16
    assert search(frame(spark, "word string", []), str(tmp_path)).isEmpty()
