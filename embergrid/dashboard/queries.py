"""Dashboard queries over the tables in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from embergrid.dashboard import measures, rankings, trends
from embergrid.functions.names import get_country_folders
from embergrid.ingest.manifest import build_download_manifest
from embergrid.plans.facts import (
    filter_detections_by_years,
    facts,
    require_years,
    stage,
)
from embergrid.plans.observations import filter_vegetation_fires, observations
from embergrid.sources.catalog import create_unique_database, rebuild_table
from embergrid.sources.dataset import read_table, read_tables
from embergrid.sources.tables import rebalance_for_write
from embergrid.sources.workspace import create_workspace_path
from embergrid.warehouse.build import read_facts, rebuild_fact
from embergrid.warehouse.full_run import run_all_stages

DASHBOARD_YEARS = (2022, 2023)
CASE_STUDY_COUNTRY = "United States"
CASE_STUDY_YEARS = (2020, 2021, 2022, 2023)
RANKING_YEAR = 2023
SUMMARY_TABLE = "dashboard_summary"


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(*read_tables(spark, data_dir, "detections", "population_lookup"))


def _load_summary(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] | None = None,
    country: str | None = None,
) -> DataFrame:
    detections_df, lookup_df = read_tables(
        spark, data_dir, "detections", "population_lookup"
    )
    if years is not None:
        detections_df = filter_detections_by_years(detections_df, years)
    if country is not None:
        detections_df = detections_df.filter(
            detections_df["country"].isin(get_country_folders(country))
        )
    return measures.summarise_staged(stage(observations(detections_df)), lookup_df)


def archive_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the selection lists and raw CSV files to the yearly dashboard measures."""
    files_df, lines_df, lookup_df = read_tables(
        spark, data_dir, "archive_files", "archive_lines", "population_lookup"
    )
    manifest_df = build_download_manifest(
        *read_tables(spark, data_dir, "selected_years", "selected_countries")
    )
    fact_df = run_all_stages(
        files_df,
        lines_df,
        manifest_df,
        lookup_df,
        create_workspace_path(spark, "run"),
        create_unique_database(spark, "warehouse"),
    )
    return measures.select_headline_measures(measures.summarise(fact_df)).drop(
        "max_kelvin"
    )


def dashboard_measures(
    spark: SparkSession, data_dir: str, years: Collection[int] = DASHBOARD_YEARS
) -> DataFrame:
    """Write the fact table, then report frequency, extent and intensity from the selected year partitions."""
    years = require_years(years)
    database = create_unique_database(spark, "warehouse")
    rebuild_fact(
        rebalance_for_write(
            _load_facts(spark, data_dir), ["acq_year"], count_first=True
        ),
        database,
    )
    return measures.select_headline_measures(
        measures.summarise(read_facts(spark, database, years))
    )


def country_case_study(
    spark: SparkSession,
    data_dir: str,
    country: str = CASE_STUDY_COUNTRY,
    years: Collection[int] = CASE_STUDY_YEARS,
) -> DataFrame:
    """Report one country's hot-spot counts, composition, extent and intensity for the given years."""
    return measures.case_study(
        _load_summary(spark, data_dir, years, country), country, years
    )


def land_normalised_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detected footprint relative to land area per country, year and hot-spot type."""
    return measures.compute_relative_extent(_load_summary(spark, data_dir))


def type_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hot-spot type's share of detections per country and year."""
    return measures.compute_type_shares(_load_summary(spark, data_dir))


def dominant_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most common hot-spot types per country and year."""
    return measures.find_top_types(_load_summary(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary table covering every combination of dashboard filters, and read it back."""
    return rebuild_table(
        measures.build_filter_cube(_load_facts(spark, data_dir)),
        create_unique_database(spark, "dashboard"),
        SUMMARY_TABLE,
    )


def brightness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact brightness percentiles per country, year and hot-spot type."""
    return measures.compute_intensity_percentiles(_load_facts(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year change and growth rate in detections per country and hot-spot type."""
    return trends.compute_year_on_year_change(_load_summary(spark, data_dir))


def wildfire_growth_ranking(
    spark: SparkSession, data_dir: str, year: int = RANKING_YEAR
) -> DataFrame:
    """Return the top five and bottom five countries by vegetation fire growth rate in the given year."""
    return trends.rank_by_growth(_load_summary(spark, data_dir, [year - 1, year]), year)


def wildfire_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each country's vegetation fire counts across all years."""
    return trends.fit_trend_slopes(_load_summary(spark, data_dir))


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries each year by vegetation fires per million people, and report fires per 1000 square km."""
    detections_df, lookup_df = read_tables(
        spark, data_dir, "detections", "population_lookup"
    )
    return rankings.rank_by_exposure(filter_vegetation_fires(detections_df), lookup_df)


def confidence_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how yearly fire counts and country ranks change when low-confidence detections are excluded."""
    return rankings.rank_by_confidence_threshold(
        filter_vegetation_fires(read_table(spark, data_dir, "detections"))
    )
