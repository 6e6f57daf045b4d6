"""Check reports against their SQL and Python reference implementations, and on edge-case input tables."""

import pytest

from kithlex.cli import main
from kithlex.plans.catalog import REPORTS, report_sql
from kithlex.sources.tables import SCHEMAS
from tests.building import low_thresholds, read_rows, write_rows
from tests.comparing import assert_rows_equal, assert_matches_sql, run_reports
from tests.plain_friends import ReferenceFriendReports
from tests.plain_text import ReferenceTextReports

SQL_REPORTS = [name for name in REPORTS if report_sql(name)]
REFERENCE_REPORTS = {
    name: cls
    for cls in (ReferenceTextReports, ReferenceFriendReports)
    for name in vars(cls)
    if not name.startswith("_")
}


def get_selected_reports(request):
    """Return the report names that the selected tests need from the requesting fixture."""
    return {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }


@pytest.fixture(scope="module")
def sample_report(request, spark, small_dir):
    return run_reports(spark, small_dir, get_selected_reports(request))


@pytest.fixture(scope="module")
def odd_report(request, spark, odd_dir):
    with low_thresholds(spark):
        return run_reports(spark, odd_dir, get_selected_reports(request))


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_report_matches_sql_on_sample_tables(sample_report, small_dir, name):
    assert_matches_sql(sample_report(name), report_sql(name), small_dir)


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_report_matches_sql_on_edge_case_and_skewed_tables(odd_report, odd_dir, name):
    assert_matches_sql(odd_report(name), report_sql(name), odd_dir)


@pytest.mark.parametrize("name", REFERENCE_REPORTS)
def test_report_matches_python_reference(odd_report, odd_dir, name):
    assert_rows_equal(
        odd_report(name), getattr(REFERENCE_REPORTS[name](odd_dir), name)()
    )


def test_frequency_table_is_sorted_in_byte_order(spark, odd_dir):
    words = [row.word for row in REPORTS["order_by_key"](spark, odd_dir).collect()]
    assert len(words) > 20 and words == sorted(words, key=str.encode)


@pytest.fixture(scope="module")
def empty_report(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, [])
    return run_reports(spark, str(data_dir), get_selected_reports(request))


@pytest.mark.parametrize(
    ("name", "row_count"),
    {
        "word_count": 0,
        "word_count_by_corpus": 0,
        "word_frequency_ranks": 0,
        "approx_frequent_words": 0,
        "approx_vocabulary_size": 1,
        "recommendation_backtest": 10,
        "search_files": 0,
        "suggestion_features_as_of": 0,
        "match_introductions": 0,
    }.items(),
)
def test_report_on_empty_tables(empty_report, name, row_count):
    assert empty_report(name).count() == row_count


def test_report_reads_multi_file_table(spark, odd_dir, tmp_path):
    messages = read_rows(odd_dir, "text_feed")
    for part in range(3):
        write_rows(
            tmp_path / f"text_feed.parquet/{part}.parquet",
            "text_feed",
            messages[part::3],
        )
    main(["report", "stream_word_count", str(tmp_path), f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), report_sql("stream_word_count"), odd_dir
    )
