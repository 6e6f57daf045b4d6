"""User lookups in result files, with and without an index. All test data is synthetic."""

import gzip
import os
import random
import shutil
from pathlib import Path

import pytest

from kithlex.cli import main
from kithlex.jobs.recommendations import look_up, look_up_users, read_recommendations
from kithlex.sources.id_index import find_files_for_ids, write_index
from tests.building import MAX_ID, BOM, configured, frame, write_files, write_rows
from tests.comparing import rows

FILES = {
    "part-0": f"{BOM}-20\t1\n-3\t\n",
    "part-1": "9\t5,6\n10\t7\n100\t8\n",
    "part-2.gz": gzip.compress(b"101\t9\n500\t1\n"),
    "a +%20[b]/part-1": f"{MAX_ID}\t2\n900\t3\n",
    "empty": "",
    "notes": "no user here\n",
}


def get_scanned_files(df):
    """Return the names of the result files a lookup scans, excluding the Parquet table of requested users."""
    return sorted(
        Path(file).name for file in df.inputFiles() if not file.endswith(".parquet")
    )


def look_up_as_table(spark, results, users):
    return look_up_users(
        frame(spark, "watched_users", [(user,) for user in [None, *users, *users]]),
        results,
    )


def rewrite_file(path, content, seconds_later):
    mtime_ns = path.stat().st_mtime_ns + seconds_later * 10**9
    path.write_bytes(content)
    os.utime(path, ns=(mtime_ns, mtime_ns))


@pytest.fixture
def results(spark, tmp_path):
    results_dir = write_files(tmp_path / "the [results]", FILES)
    write_index(spark, results_dir)
    return results_dir


@pytest.mark.parametrize(
    "users, files",
    [
        ([-20, -3], ["part-0"]),
        ([9, 11, 100], ["part-1"]),
        ([101, 900, MAX_ID], ["part-1", "part-2.gz"]),
        ([-21, 0, 501], []),
        ([], []),
    ],
)
@pytest.mark.parametrize("find", [look_up, look_up_as_table])
def test_lookup_prunes_files_by_id_range(spark, results, find, users, files):
    result_df = find(spark, results, users)
    assert get_scanned_files(result_df) == files
    assert rows(result_df) == [
        row for row in rows(read_recommendations(spark, results)) if row[0] in users
    ]


def test_pruned_files_are_not_opened_during_listing(spark, results):
    # Corrupt the file, preserving its size and mtime, so that opening it would fail.
    rewrite_file(
        Path(results, "part-2.gz"), b"x" * len(FILES["part-2.gz"]), seconds_later=0
    )
    assert rows(look_up(spark, results, [10])) == [(10, "7")]


@pytest.mark.parametrize("find", [look_up, look_up_as_table])
def test_lookup_scans_modified_file_with_unchanged_size(spark, results, find):
    rewrite_file(
        Path(results, "part-1"),
        FILES["part-1"].replace("100", "700").encode(),
        seconds_later=1,
    )
    assert rows(find(spark, results, [700])) == [(700, "8")]


def test_lookup_falls_back_to_full_scan_without_index(spark, tmp_path):
    results_dir = write_files(tmp_path, FILES)
    assert rows(look_up(spark, results_dir, [-3, 500, 7])) == [(-3, ""), (500, "1")]
    assert rows(look_up(spark, f"{results_dir}/part-1", [10, 500])) == [(10, "7")]


def test_new_and_modified_files_are_scanned_until_reindexed(spark, results):
    write_files(Path(results), {"part-0": "-20\t1\n700\t4\n", "part-9": "701\t5\n"})
    assert rows(look_up(spark, results, [700, 701])) == [(700, "4"), (701, "5")]
    assert get_scanned_files(look_up(spark, results, [-99])) == ["part-0", "part-9"]
    main(["index-results", results])
    assert get_scanned_files(
        look_up(spark, results, [-99])
    ) == [] and get_scanned_files(look_up(spark, results, [701])) == ["part-9"]


def test_recommender_writes_index_mapping_each_user_to_one_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"graph": "".join(f"{n}\t{n + 1},{n + 2}\n" for n in range(-200, 200))},
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        main(["recommend-friends", input_dir, f"{tmp_path}/out"])
    assert len(list(tmp_path.glob("out/part-*"))) == 8
    assert [
        len(find_files_for_ids(spark, f"{tmp_path}/out", [user]))
        for user in (-200, 9, 10, 201, 202)
    ] == [1, 1, 1, 1, 0]
    assert rows(look_up(spark, f"{tmp_path}/out", [10])) == [(10, "9")]
    copy_dir = shutil.copytree(
        f"{tmp_path}/out", f"{tmp_path}/copy", copy_function=shutil.copyfile
    )
    assert len(find_files_for_ids(spark, copy_dir, [10])) == 1


def test_table_lookup_scans_only_matching_files_when_id_ranges_overlap(spark, tmp_path):
    rng = random.Random(0)
    starts = rng.choices(range(-300, 300), k=30)
    ids_by_file = {
        f"part-{n}": sorted({start, start + rng.choice([0, 1, 9, 80])})
        for n, start in enumerate(starts)
    }
    results_dir = write_files(
        tmp_path,
        {
            name: "".join(f"{user}\t1\n" for user in ids)
            for name, ids in ids_by_file.items()
        },
    )
    write_index(spark, results_dir)
    users = [
        *rng.sample(range(-300, 300), 20),
        *(ids[-1] for ids in list(ids_by_file.values())[:4]),
        *starts[4:8],
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = look_up_as_table(spark, results_dir, users)
    expected_files = sorted(
        name
        for name, ids in ids_by_file.items()
        if any(ids[0] <= user <= ids[-1] for user in users)
    )
    assert get_scanned_files(result_df) == expected_files and len(expected_files) < len(
        ids_by_file
    )
    assert sorted(result_df.collect()) == sorted(
        (user, "1") for ids in ids_by_file.values() for user in ids if user in users
    )


def test_table_lookup_works_without_index(spark, tmp_path):
    write_rows(
        tmp_path / "users.parquet",
        "watched_users",
        [(-3,), (500,), (500,), (7,), (None,)],
    )
    main(
        [
            "lookup-table",
            write_files(tmp_path / "results", FILES),
            f"{tmp_path}/users.parquet",
            f"{tmp_path}/out",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(-3, ""), (500, "1")]
