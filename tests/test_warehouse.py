"""Tests for staging rules against hand-computed rows, fact table layout and the restartable full run."""

from datetime import date
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from embergrid import schemas
from embergrid.dashboard import queries as dashboard
from embergrid.dashboard.measures import summarise, summarise_staged
from embergrid.ingest.manifest import build_download_manifest
from embergrid.plans.facts import facts, stage
from embergrid.plans.observations import as_observations, observations
from embergrid.plans.statements import load_statements, with_shared_ctes
from embergrid.sources.catalog import create_unique_database, register_external
from embergrid.sources.dataset import read_tables
from embergrid.sources.observation_table import EXTERNAL_TABLE, append_observations
from embergrid.warehouse import build, full_run, queries
from tests.builders import make_detection, make_df, to_sorted_tuples, utc
from tests.comparison import assert_same_rows, physical_plan, run_sql
from tests.stops import completion_of, stop_before_move

ROWS = [
    make_detection(country="United_States", acq_date=date(2020, 1, 1), acq_time=0),
    make_detection(
        country="Ardale",
        acq_date=date(2020, 2, 29),
        acq_time=5,
        type=1,
        scan=1.5,
        track=1.25,
    ),
    make_detection(
        country="Russian_Federation", acq_date=date(2021, 7, 15), acq_time=930, type=2
    ),
    make_detection(
        country="North_Brill",
        acq_date=date(2022, 6, 1),
        acq_time=100,
        type=7,
        scan=None,
    ),
    make_detection(
        country="united_states", acq_date=date(2022, 8, 20), acq_time=1405, type=None
    ),
    make_detection(
        country="Ardale",
        acq_date=date(2023, 12, 31),
        acq_time=2359,
        type=3,
        scan=4.0,
        track=2.0,
    ),
]


def test_staging_matches_hand_computed_rows(spark):
    staged_df = stage(as_observations(make_df(spark, ROWS))).drop("brightness_kelvin")
    assert [tuple(row.values()) for row in staged_df.toArrow().to_pylist()] == [
        (
            utc(2020, 1, 1, 0, 0),
            2020,
            "United States",
            0,
            "presumed vegetation fire",
            1.0,
        ),
        (utc(2020, 2, 29, 0, 5), 2020, "Ardale", 1, "active volcano", 1.875),
        (utc(2021, 7, 15, 9, 30), 2021, "Russia", 2, "other static land source", 1.0),
        (utc(2022, 6, 1, 1, 0), 2022, "North_Brill", 7, "unknown", None),
        (utc(2022, 8, 20, 14, 5), 2022, "united_states", 0, "unknown", 1.0),
        (utc(2023, 12, 31, 23, 59), 2023, "Ardale", 3, "offshore", 8.0),
    ]


def test_country_aliases_can_be_overridden(spark):
    observations_df = as_observations(make_df(spark, ROWS[2:4]))
    staged_df = stage(observations_df, aliases={"North_Brill": "Brill d'en \\Haut"})
    assert to_sorted_tuples(staged_df, "country") == [
        ("Brill d'en \\Haut",),
        ("Russian_Federation",),
    ]
    assert to_sorted_tuples(stage(observations_df, aliases={}), "country") == [
        ("North_Brill",),
        ("Russian_Federation",),
    ]


def test_lookup_join_drops_unmatched_countries_and_fans_out_on_duplicate_keys(spark):
    lookup_rows = [("Ardale", 1.0), ("Ardale", 2.0), ("North Brill", 3.0)]
    lookup_df = make_df(
        spark,
        [{"location": name, "land_area_km2": area} for name, area in lookup_rows],
        schemas.LOOKUP,
    )
    assert (
        to_sorted_tuples(
            facts(make_df(spark, ROWS[3:]), lookup_df), "location", "land_area_km2"
        )
        == lookup_rows[:2]
    )


def test_summary_is_identical_with_lookup_join_before_or_after_aggregation(
    spark, awkward_data
):
    detections_df, lookup_df = read_tables(
        spark, awkward_data, "detections", "population_lookup"
    )
    assert_same_rows(
        summarise_staged(stage(observations(detections_df)), lookup_df),
        summarise(facts(detections_df, lookup_df)),
    )


def test_measures_prune_columns_and_push_down_year_and_country_filters(
    spark, small_data
):
    plan = physical_plan(dashboard.country_case_study(spark, small_data, years=[2021]))
    assert (
        "GreaterThanOrEqual(acq_date,2021-01-01)" in plan
        and "BroadcastHashJoin" in plan
    )
    assert "latitude" not in plan and "frp" not in plan
    assert "In(country, [United States,United_States])" in plan
    assert dashboard.country_case_study(
        spark, small_data, country="United_States"
    ).isEmpty()


def test_reading_facts_requires_years_and_prunes_partitions(spark, small_data):
    database = create_unique_database(spark, "test")
    build.rebuild_fact(
        facts(*read_tables(spark, small_data, "detections", "population_lookup")),
        database,
    )
    plan = physical_plan(build.read_facts(spark, database, [2022]))
    assert any(
        line.startswith("PartitionFilters") and "= 2022" in line
        for line in plan.splitlines()
    )
    for invalid_call in (
        lambda: build.read_facts(spark, database, None),
        lambda: dashboard.dashboard_measures(spark, small_data, years=[]),
        lambda: dashboard.country_case_study(spark, small_data, years=[]),
    ):
        with pytest.raises(ValueError, match="at least one year"):
            invalid_call()
    assert dashboard.country_case_study(spark, small_data, country="Nowhere").isEmpty()


def test_clustering_sorts_each_file_by_country_and_preserves_rows(
    spark, small_data, many_slices
):
    summary_df = queries.clustered_fact_table(spark, small_data)
    expected_sql = """SELECT acq_year, country, count(*) AS n_rows, min(acq_timestamp) AS first_acq,
        max(acq_timestamp) AS last_acq FROM facts GROUP BY ALL"""
    assert_same_rows(
        summary_df.drop("n_files"), run_sql(with_shared_ctes(expected_sql), small_data)
    )
    countries_per_file = [
        pq.ParquetFile(unquote(urlparse(uri).path)).read()["country"].to_pylist()
        for uri in summary_df.inputFiles()
    ]
    assert len(countries_per_file) > 6 and all(
        countries == sorted(countries) for countries in countries_per_file
    )
    assert summary_df.agg(F.sum("n_files")).first()[0] == sum(
        len(set(countries)) for countries in countries_per_file
    )


@pytest.mark.parametrize("renames", range(6))
def test_warehouse_build_never_reads_partial_append(spark, tmp_path, renames):
    observations_df = observations(
        make_df(
            spark,
            [make_detection(acq_date=date(2022, month, 1)) for month in range(1, 5)],
        )
    )
    table = append_observations(observations_df, str(tmp_path))
    database = create_unique_database(spark, "test")
    register_external(table, database, EXTERNAL_TABLE)
    with stop_before_move(lambda _: True, renames):
        table.append(observations_df)
    facts_df = build.build_warehouse(
        make_df(spark, [{"location": "Ardale"}], schemas.LOOKUP), database, database
    )
    assert (
        facts_df.count()
        == spark.table(f"{database}.{build.STAGING_VIEW}").count()
        == (8 if renames else 4)
    )


def test_full_run_resumes_from_incomplete_stage(spark, awkward_data, tmp_path):
    files_df, lines_df, lookup_df = read_tables(
        spark, awkward_data, "archive_files", "archive_lines", "population_lookup"
    )
    manifest_df = build_download_manifest(
        *read_tables(spark, awkward_data, "selected_years", "selected_countries")
    )
    run_args = (
        files_df,
        lines_df,
        manifest_df,
        lookup_df,
        str(tmp_path),
        database := create_unique_database(spark, "test"),
    )
    expected_count = sum(
        run_sql(load_statements()["archive_to_dashboard"], awkward_data)[
            "n_detections"
        ].to_pylist()
    )

    with stop_before_move(completion_of("observations")):
        full_run.run_all_stages(*run_args)
    with patch.object(
        full_run, "land_files", side_effect=AssertionError("landing was finished")
    ):
        with stop_before_move(lambda target: target.endswith("stages/register")):
            full_run.run_all_stages(*run_args)
        assert full_run.run_all_stages(*run_args).count() == expected_count
        spark.sql(f"DROP TABLE {database}.{build.FACT_TABLE}")
        assert full_run.run_all_stages(*run_args).count() == expected_count
    assert (
        spark.catalog.getTable(f"{database}.{build.STAGING_VIEW}").tableType == "VIEW"
    )
