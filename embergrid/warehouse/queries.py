"""Warehouse jobs that run on the tables in a data directory. Each job uses its own database or folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from embergrid import schemas
from embergrid.functions.numbers import kelvin_to_celsius, kelvin_to_fahrenheit
from embergrid.functions.validity import has_acquisition_time
from embergrid.plans.facts import join_dimension, facts, stage
from embergrid.plans.observations import (
    as_observations,
    number_by_acquisition_time,
    observations,
)
from embergrid.sources.catalog import (
    create_unique_database,
    qualified_name,
    register_external,
)
from embergrid.sources.dataset import read_table, read_tables
from embergrid.sources.observation_table import (
    EXTERNAL_TABLE,
    append_by_day,
    append_observations,
    open_observation_table,
)
from embergrid.sources.workspace import create_workspace_path
from embergrid.warehouse import build


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("acq_timestamp").alias("first_acq"),
        F.max("acq_timestamp").alias("last_acq"),
    ]


def _create_observations_database(spark: SparkSession, data_dir: str) -> str:
    table = append_observations(
        clean_observations(spark, data_dir),
        create_workspace_path(spark, "observations"),
    )
    database = create_unique_database(spark, "source")
    register_external(table, database, EXTERNAL_TABLE)
    return database


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid detections as observations with a UTC timestamp, year and month, without storing them."""
    return observations(read_table(spark, data_dir, "detections"))


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register stored observations as an external table; return row counts and time ranges per month and country."""
    external_df = spark.table(
        qualified_name(_create_observations_database(spark, data_dir), EXTERNAL_TABLE)
    )
    return external_df.groupBy(*schemas.MONTH_KEYS, "country").agg(
        count("*").alias("n_rows"), *_time_range_aggregates()
    )


def staging_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view over a source table that, unlike a regular load, allows null confidence and type."""
    source_table = open_observation_table(
        spark, create_workspace_path(spark, "observations"), required=()
    )
    valid_time_df = read_table(spark, data_dir, "detections").filter(
        has_acquisition_time()
    )
    source_table.append(as_observations(valid_time_df), count_first=True)
    database = create_unique_database(spark, "staging")
    register_external(source_table, database, EXTERNAL_TABLE)
    return build.create_staging_view(spark, database, database)


def build_fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the stored observations and return the fact table."""
    lookup_df = read_table(spark, data_dir, "population_lookup")
    return build.build_warehouse(
        lookup_df,
        _create_observations_database(spark, data_dir),
        create_unique_database(spark, "warehouse"),
    )


def wide_country_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to the six-column country dimension, adding population and density to each detection."""
    lookup_df = read_table(spark, data_dir, "population_lookup")
    dimension_df = build.build_dimension(
        lookup_df, create_unique_database(spark, "warehouse"), wide=True
    )
    fact_df = join_dimension(stage(clean_observations(spark, data_dir)), dimension_df)
    return fact_df.select(
        "acq_timestamp",
        "country",
        "observation_type",
        "area_km2",
        *dimension_df.columns
    ).drop("location")


def brightness_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged observation's brightness in kelvin, Celsius and Fahrenheit."""
    return stage(clean_observations(spark, data_dir)).select(
        "acq_timestamp",
        "country",
        "brightness_kelvin",
        kelvin_to_celsius("brightness_kelvin").alias("brightness_celsius"),
        kelvin_to_fahrenheit("brightness_kelvin").alias("brightness_fahrenheit"),
    )


def daily_partitioned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations partitioned by year, month and day, and return statistics for each partition."""
    table = append_by_day(
        clean_observations(spark, data_dir),
        create_workspace_path(spark, "daily-observations"),
    )
    counts = (
        count("*").alias("n_rows"),
        count_distinct("country").alias("n_countries"),
    )
    return (
        table.read()
        .groupBy(*table.partition_by)
        .agg(*counts, *_time_range_aggregates())
    )


def country_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each country's observations in order of acquisition time."""
    return number_by_acquisition_time(clean_observations(spark, data_dir))


def clustered_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table clustered by country; return row count, time range and file count per year and country."""
    fact_df = facts(*read_tables(spark, data_dir, "detections", "population_lookup"))
    clustered_df = build.rebuild_fact(
        fact_df, create_unique_database(spark, "warehouse"), clustered=True
    )
    return (
        clustered_df.withColumn("file", col("_metadata.file_name"))
        .groupBy("acq_year", "country")
        .agg(
            count("*").alias("n_rows"),
            *_time_range_aggregates(),
            count_distinct("file").alias("n_files")
        )
    )
