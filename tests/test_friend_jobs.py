"""Tests for the friend jobs: output files and tables, failure handling and recovery."""

import pyarrow.parquet as pq
import pytest

from kithlex.cli import main
from kithlex.jobs import erasure
from kithlex.jobs.adjacency import MalformedInputError, export_mutual_friendships
from kithlex.jobs.recommendations import recommend_from_text
from kithlex.plans import recommendations
from kithlex.settings import BUCKET_ROWS
from kithlex.sources.tables import read_table
from tests.building import (
    configured,
    frame,
    make_edge_case_lists,
    read_rows,
    write_files,
    write_rows,
    read_output_lines,
)
from tests.comparing import rows


def test_recommendations_are_in_numeric_order_and_can_be_looked_up(
    spark, tmp_path, capsys
):
    source = write_files(tmp_path / "in", {"graph": "1\t2,10\n-4\t100\n"})
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        main(["recommend-friends", source, f"{tmp_path}/out"])
    assert read_output_lines(tmp_path / "out") == ["-4\t", "1\t", "2\t10", "10\t2"]
    main(["lookup-users", f"{tmp_path}/out", "2", "1", "77"])
    assert capsys.readouterr().out == "1\t\n2\t10\n"


def test_existing_output_is_backed_up_and_replaced(spark, tmp_path):
    write_files(
        tmp_path,
        {"in/graph": "1\t2\n", "out/part-9": "9\t8\n", "out/_temporary/0/x": ""},
    )
    run = recommend_from_text(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows(run.recommendations) == [(1, "")]
    assert [run.replaced_path] == [
        f"file:{backup_dir}" for backup_dir in tmp_path.glob("_out.replaced-*")
    ]
    assert read_output_lines(tmp_path / "out") == ["1\t"]
    assert [
        read_output_lines(backup_dir) for backup_dir in tmp_path.glob("_out.replaced-*")
    ] == [["9\t8"]]


@pytest.mark.parametrize(
    ("source", "output"),
    [("a/in", "a"), ("a/in", "a/in/"), ("*/in/g*", "b/../a"), ("a", "a/out")],
)
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, source, output):
    write_files(tmp_path, {"a/in/graph": "1\t2\n"})
    with pytest.raises(ValueError, match="overlaps"):
        recommend_from_text(spark, f"{tmp_path}/{source}", f"{tmp_path}/{output}")
    assert (tmp_path / "a/in/graph").exists()


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    source = write_files(tmp_path / "in", {"graph": "user\tfriends\n1\t2,3\n4\n"})
    output = f"{tmp_path}/out"
    assert rows(recommend_from_text(spark, source, output).recommendations) == [
        (1, ""),
        (2, "3"),
        (3, "2"),
    ]
    assert rows(spark.read.parquet(f"{output}/_quarantine/lines").select("line")) == [
        ("user\tfriends",)
    ]
    with pytest.raises(MalformedInputError):
        recommend_from_text(spark, source, output, strict=True)
    assert read_output_lines(tmp_path / "out") == ["1\t", "2\t3", "3\t2"]


def test_rejected_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    source = write_files(tmp_path / "in", {"graph": "1\t2,3\n" * 100 + "\n4\t5,x\n6\n"})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        run = recommend_from_text(spark, source, f"{tmp_path}/out")
    assert (run.rejected_lines, run.replaced_path) == (2, None)
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/_quarantine/lines")
    assert rows(quarantine_df.drop("file_name")) == [
        (101, "", "blank"),
        (102, "4\t5,x", "bad_entry"),
    ]
    assert rows(run.report.filter("status <> 'malformed'")) == [
        (f"file:{source}/graph", "no_friends", "skipped", 1, 103),
        (f"file:{source}/graph", "ok", "accepted", 100, 1),
    ]


@pytest.mark.parametrize(
    "report",
    [recommendations.recommend_friends, recommendations.recommendation_run_report],
)
def test_null_lines_in_input_table_are_quarantined(
    spark, tmp_path, monkeypatch, report
):
    write_rows(
        tmp_path / "adjacency_text.parquet",
        "adjacency_text",
        [("a", 1, "1\t2"), ("a", 7, None)],
    )
    monkeypatch.setattr(recommendations, "scratch_path", lambda *_: f"{tmp_path}/out")
    report(spark, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/out/_quarantine/lines")) == [
        ("a", 7, None, "null_line")
    ]


def test_erasure_preserves_schema_and_unrelated_data(spark, odd_dir, tmp_path):
    erased_ids = {user for (user,) in read_rows(odd_dir, "watched_users")} - {None}
    main(
        ["erase-users", odd_dir, f"{odd_dir}/watched_users.parquet", f"{tmp_path}/out"]
    )
    for table in erasure.ID_COLUMNS:
        input_rows = read_rows(odd_dir, table)
        if table == "friend_lists":
            expected = [
                (user, ids and [n for n in ids if n not in erased_ids])
                for user, ids in input_rows
                if user not in erased_ids
            ]
        else:
            expected = [row for row in input_rows if erased_ids.isdisjoint(row[1:3])]
        output_df = spark.read.parquet(f"{tmp_path}/out/{table}.parquet")
        assert output_df.dtypes == read_table(spark, odd_dir, table).dtypes
        assert sorted(map(str, output_df.collect())) == sorted(
            map(str, frame(spark, table, expected).collect())
        )


def test_incomplete_erasure_does_not_write_success_marker(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(erasure._Eraser, "_without_entries", lambda _, lists: lists)
    with pytest.raises(erasure.ErasureError):
        main(
            [
                "erase-users",
                odd_dir,
                f"{odd_dir}/watched_users.parquet",
                f"{tmp_path}/out",
            ]
        )
    assert not (tmp_path / "out/_SUCCESS").exists()


def test_load_adjacency_accepts_skips_or_rejects_each_line(spark, tmp_path):
    source = write_files(tmp_path / "in", {"graph": "1\t+2,02\n4\n5\t1, 2\n"})
    main(["load-adjacency", source, f"{tmp_path}/out"])
    assert rows(spark.read.parquet(f"{tmp_path}/out/lists")) == [(1, [2, 2])]
    assert rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        (f"file:{source}/graph", 3, "5\t1, 2")
    ]
    with pytest.raises(MalformedInputError):
        main(["load-adjacency", "--strict", source, f"{tmp_path}/strict"])
    assert not (tmp_path / "strict").exists()


def test_graph_export_is_idempotent(spark, tmp_path):
    exported = rows(
        export_mutual_friendships(
            frame(spark, "friend_lists", make_edge_case_lists(2)), f"{tmp_path}/first"
        )
    )
    lists = [
        (user, [int(friend_id) for friend_id in ids.split(",") if friend_id])
        for user, ids in exported
    ]
    write_rows(tmp_path / "lists.parquet", "friend_lists", lists)
    main(
        [
            "export-confirmed-adjacency",
            f"{tmp_path}/lists.parquet",
            f"{tmp_path}/second",
        ]
    )
    assert read_output_lines(tmp_path / "second") == [
        f"{user}\t{ids}" for user, ids in exported
    ]
