"""Crash recovery at each step of output replacement. All test data is synthetic."""

from pathlib import Path
from unittest.mock import patch

import pytest

from kithlex.jobs.recommendations import look_up, read_recommendations
from kithlex.sources.id_index import write_index
from kithlex.sources.paths import SharedPath
from kithlex.sources.results import current_output, replace_output
from tests.building import write_files
from tests.comparing import rows


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def publish(spark, output_path, ids, on_staged=lambda staging: None):
    def write(staging):
        write_files(
            Path(staging.removeprefix("file:")),
            {"part-0": f"1\t{ids}\n", "part-1": "50\t\n"},
        )
        on_staged(staging)

    return replace_output(spark, output_path, write)


def cut_off(staging):
    raise SimulatedCrash


def publish_until_crash(spark, output_path, ids):
    """Stage indexed results, then simulate a crash just before the final rename."""
    original_rename = SharedPath.rename
    staged_paths = []

    def index_staged_output(staging):
        write_index(spark, staging)
        staged_paths.append(staging)

    def rename_or_crash(source, target):
        if str(source) in staged_paths:
            raise SimulatedCrash
        original_rename(source, target)

    with patch.object(SharedPath, "rename", rename_or_crash), pytest.raises(
        SimulatedCrash
    ):
        publish(spark, output_path, ids, index_staged_output)
    assert not Path(output_path).exists()


@pytest.fixture
def output(spark, tmp_path):
    path = f"{tmp_path}/the [results]"
    publish(spark, path, "2")
    publish(spark, path, "3")
    return path


def test_output_is_readable_after_crash_between_renames(spark, output):
    publish_until_crash(spark, output, "4")
    assert rows(read_recommendations(spark, output)) == [(1, "4"), (50, "")]
    result_df = look_up(spark, output, [1])
    assert rows(result_df) == [(1, "4")] and len(result_df.inputFiles()) == 1
    assert not Path(output).exists()


def test_next_run_recovers_staged_output_even_if_its_own_write_fails(spark, output):
    publish_until_crash(spark, output, "4")
    with pytest.raises(SimulatedCrash):
        publish(spark, output, "5", cut_off)
    assert Path(output, "part-0").read_text() == "1\t4\n"


def test_consecutive_crashes_do_not_lose_output(spark, output, tmp_path):
    publish_until_crash(spark, output, "4")
    publish_until_crash(spark, output, "5")
    assert rows(look_up(spark, output, [1])) == [(1, "5")]
    assert rows(look_up(spark, publish(spark, output, "6"), [1])) == [(1, "5")]
    assert sorted(file.read_text() for file in tmp_path.glob("*/part-0")) == [
        f"1\t{ids}\n" for ids in "23456"
    ]


def test_readers_ignore_incomplete_staged_output(spark, output, tmp_path):
    with pytest.raises(SimulatedCrash):
        publish(spark, output, "4", cut_off)
    assert rows(look_up(spark, output, [1])) == [(1, "3")]
    Path(output).rename(tmp_path / "archived")
    assert not current_output(spark, output).exists()
