"""Compare registered queries with their reference SQL on sample and edge-case data, and check them on empty tables."""

import pytest

from embergrid.plans.statements import load_statements
from embergrid.registry import discover_queries
from tests.builders import write_dataset
from tests.comparison import assert_same_rows, physical_plan, run_sql

QUERIES = discover_queries()
STATEMENTS = load_statements()


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0 or data == "small_data"
    assert_same_rows(result_df, expected)
    plan = physical_plan(result_df)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]


@pytest.mark.parametrize(
    "name",
    [
        "archive_to_dashboard",
        "redownload_diff",
        "upsert_reprocessed_detections",
        "reload_selected_countries",
        "strongest_detections",
        "fires_near_static_sources",
        "stream_dashboard_totals",
        "stream_satellite_confirmation",
    ],
)
def test_query_matches_reference_sql_on_large_data_code_paths(
    spark, awkward_data, as_if_huge, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_data), run_sql(STATEMENTS[name], awkward_data)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_dataset(tmp_path)).collect() == []
