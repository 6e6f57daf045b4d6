"""Tests for reading, auditing and writing text files."""

import re

import pytest

from kithlex.operators.words.raw_files import audit_files, file_lines
from kithlex.plans.text import audit_text_files, scan_text_lines
from kithlex.sources.text import (
    read_lines,
    read_named_inputs,
    read_numbered_lines,
    write_lines,
    write_partitioned_lines,
)
from tests.building import BOM, configured, frame, read_rows, text, write_files
from tests.comparing import rows

# Synthetic files, several of them deliberately malformed.
FILES = {
    "a/mixed.txt": b"one\r\ntwo\rthree\n\nfive",
    "a/empty.txt": b"",
    "a/only ends+%41.txt": b"\n\r\n\r",
    "a/marked.txt": b"\xef\xbb\xbf\xef\xbb\xbfx\n\xef\xbb\xbfy\n",
    "a/mark-alone.txt": b"\xef\xbb\xbf",
    "b/deep/damaged.txt": b"a\xff\xe2\x82\r\n\xf0\n\xed\xa0\x80z\xc3",
    "b/replacement.txt": "\N{REPLACEMENT CHARACTER}\f\x85\N{LINE SEPARATOR}\r".encode(),
    "b/_hidden.txt": b"skipped",
    "b/.hidden.txt": b"skipped",
}


def expected_lines(files):
    return sorted(
        (path, line.decode(errors="replace"))
        for path, raw in files
        if raw is not None and not path.rsplit("/", 1)[-1].startswith(("_", "."))
        for line in raw.removeprefix(BOM.encode()).splitlines()
    )


def expected_audit(path, raw):
    if raw is None:
        return (path, *[None] * 7)
    line_endings = re.findall(rb"\r\n|\r|\n", raw)
    counts = (line_endings.count(ending) for ending in (b"\r\n", b"\n", b"\r"))
    is_valid_utf8 = raw.decode(errors="ignore").encode() == raw
    return (
        path,
        len(raw),
        *counts,
        raw.startswith(BOM.encode()),
        is_valid_utf8,
        raw[-1:] not in (b"", b"\r", b"\n"),
    )


def test_disk_and_table_sources_yield_same_lines(spark, tmp_path):
    disk_rows = rows(read_lines(spark, write_files(tmp_path, FILES)))
    assert [
        (path.split(f"{tmp_path}/")[1], line) for path, line in disk_rows
    ] == expected_lines(FILES.items())
    files_df = frame(spark, "text_files", [*FILES.items(), ("a/lost.txt", None)])
    assert rows(file_lines(files_df)) == expected_lines(FILES.items())


def test_read_lines_accepts_file_path_or_glob(spark, tmp_path):
    write_files(tmp_path, {"x.txt": "x", "y.txt": "y", "z.log": "z"})
    assert rows(read_lines(spark, f"{tmp_path}/z.log").select("line")) == [("z",)]
    assert rows(read_lines(spark, f"{tmp_path}/*.txt").select("line")) == [
        ("x",),
        ("y",),
    ]


def test_audit_handles_edge_case_files(spark):
    files = [*FILES.items(), ("a/lost.txt", None)]
    assert rows(audit_files(frame(spark, "text_files", files))) == sorted(
        expected_audit(*file) for file in files
    )


def test_reports_on_sample_files(spark, medium_dir):
    files = read_rows(medium_dir, "text_files")
    assert rows(scan_text_lines(spark, medium_dir)) == expected_lines(files)
    assert rows(audit_text_files(spark, medium_dir)) == sorted(
        expected_audit(*file) for file in files
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    content = "".join(f"{line_no}\r\n" for line_no in range(1, 301))
    input_dir = write_files(tmp_path, {"a": content, "b": content})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        actual = rows(read_numbered_lines(spark, input_dir).select("line_no", "line"))
    assert actual == sorted([(line_no, str(line_no)) for line_no in range(1, 301)] * 2)


def test_inputs_are_named_after_top_level_file_or_directory(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a b+c%20[1].txt": "x", "k=v/deep/er.txt": "y", "_skipped/z": "z"}
    )
    assert rows(read_named_inputs(spark, input_dir)) == [
        ("a b+c%20[1].txt", "x"),
        ("k=v", "y"),
    ]
    with pytest.raises(FileNotFoundError):
        read_named_inputs(spark, f"{input_dir}/missing")


def test_bom_prefixed_lines_round_trip(spark, tmp_path):
    lines_df = text(spark, [f"{BOM}{n}" for n in range(20)])
    write_lines(lines_df.repartition(3), f"{tmp_path}/out")
    assert rows(read_lines(spark, f"{tmp_path}/out").select("line")) == rows(lines_df)


def test_bom_prefixed_lines_share_an_output_file(spark, tmp_path):
    lines_df = frame(
        spark,
        "name string, line string",
        [("a", "plain"), *(("a", f"{BOM}{n}") for n in range(300))],
    )
    write_partitioned_lines(lines_df.coalesce(1), f"{tmp_path}/out")
    assert rows(read_named_inputs(spark, f"{tmp_path}/out")) == rows(lines_df)
    assert len(list(tmp_path.rglob("part-*"))) == 2
