"""Aggregations for the dashboard measures.

Detections are aggregated once into a summary with a few rows per country and year, either from the
fact table or directly from staged observations. Shares, ranks and trends are derived from that summary.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lead,
    row_number,
    try_divide,
)

from embergrid.functions.numbers import share_of_group
from embergrid.functions.times import utc_date
from embergrid.operators.quantiles import exact_percentile, rank_values
from embergrid.plans.facts import filter_by_years

LABEL_COLUMN = "observation_type_description"
COUNTRY_YEAR_KEYS = ("country", "acq_year")
TYPE_GROUP_KEYS = (*COUNTRY_YEAR_KEYS, LABEL_COLUMN)
EXTENT_AND_INTENSITY = ("total_area_km2", "avg_kelvin", "max_kelvin")
PERCENTILES = (25, 50, 75, 99)


def summarise(fact_df: DataFrame) -> DataFrame:
    """Aggregate frequency, extent, intensity and land area per country, year and hot-spot type.

    Extent is the sum of pixel footprints, including overlaps, so it does not measure burned area. Land area
    is repeated on every fact row, so it is never summed.
    """
    return fact_df.groupBy(*TYPE_GROUP_KEYS).agg(
        *_measure_aggregates(), F.max("land_area_km2").alias("land_area_km2")
    )


def summarise_staged(staged_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Compute the same result as `summarise` directly from staged rows, joining the lookup after aggregation."""
    locations_df = lookup_df.groupBy(col("location").alias("country")).agg(
        count("*").alias("n_listings"), F.max("land_area_km2").alias("land_area_km2")
    )
    scaled_measures = {
        name: col(name) * col("n_listings")
        for name in ("n_detections", "total_area_km2")
    }
    totals_df = staged_df.groupBy(*TYPE_GROUP_KEYS).agg(*_measure_aggregates())
    return (
        totals_df.join(locations_df, "country")
        .withColumns(scaled_measures)
        .drop("n_listings")
    )


def extent_ratio() -> Column:
    """Return the ratio of a summary row's footprint to its land area, or null if the land area is null or zero."""
    return try_divide("total_area_km2", "land_area_km2").alias("extent_ratio")


def select_headline_measures(summary_df: DataFrame) -> DataFrame:
    """Select the frequency, extent and intensity measures shown on the dashboard."""
    return summary_df.select(*TYPE_GROUP_KEYS, "n_detections", *EXTENT_AND_INTENSITY)


def case_study(
    summary_df: DataFrame, country: str, years: Collection[int] | None
) -> DataFrame:
    """Return all measures for one country by year and type. At least one year is required."""
    country_df = filter_by_years(summary_df, years).filter(col("country") == country)
    share = share_of_group("n_detections", "acq_year").alias("share")
    return country_df.select(
        "acq_year",
        LABEL_COLUMN,
        "n_detections",
        share,
        *EXTENT_AND_INTENSITY,
        extent_ratio(),
    )


def compute_relative_extent(summary_df: DataFrame) -> DataFrame:
    """Normalise the detected footprint by land area so that countries of different sizes are comparable."""
    return summary_df.select(
        *TYPE_GROUP_KEYS, "total_area_km2", "land_area_km2", extent_ratio()
    )


def compute_type_shares(summary_df: DataFrame) -> DataFrame:
    """Compute each type's share of detections per country and year."""
    return summary_df.select(
        *TYPE_GROUP_KEYS,
        "n_detections",
        share_of_group("n_detections", *COUNTRY_YEAR_KEYS).alias("share"),
    )


def find_top_types(summary_df: DataFrame) -> DataFrame:
    """Return the most common type and the runner-up per country and year, breaking ties alphabetically."""
    rank_window = Window.partitionBy(*COUNTRY_YEAR_KEYS).orderBy(
        desc("n_detections"), LABEL_COLUMN
    )
    return (
        compute_type_shares(summary_df)
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "runner_up_type": lead(LABEL_COLUMN).over(rank_window),
            }
        )
        .filter("place = 1")
        .select(
            *COUNTRY_YEAR_KEYS,
            col(LABEL_COLUMN).alias("dominant_type"),
            "n_detections",
            "share",
            "runner_up_type",
        )
    )


def build_filter_cube(fact_df: DataFrame) -> DataFrame:
    """Build a cube of measures over country, year and type, where null marks an unfiltered dimension.

    Facts are pre-aggregated to daily grain, so the cube's 8x row expansion applies only to the daily rows.
    """
    daily_df = fact_df.groupBy(
        *TYPE_GROUP_KEYS, utc_date("acq_timestamp").alias("acq_date")
    ).agg(
        count("*").alias("n"),
        F.sum("area_km2").alias("area"),
        F.sum("brightness_kelvin").alias("kelvin_sum"),
        count("brightness_kelvin").alias("kelvin_count"),
        F.max("brightness_kelvin").alias("kelvin_max"),
    )
    return daily_df.cube(*TYPE_GROUP_KEYS).agg(
        F.sum("n").alias("n_detections"),
        count_distinct("acq_date").alias("active_days"),
        F.sum("area").alias("total_area_km2"),
        try_divide(F.sum("kelvin_sum"), F.sum("kelvin_count")).alias("avg_kelvin"),
        F.max("kelvin_max").alias("max_kelvin"),
    )


def compute_intensity_percentiles(
    fact_df: DataFrame, percentiles: Collection[int] = PERCENTILES
) -> DataFrame:
    """Compute exact brightness percentiles per country, year and type."""
    percentile_cols = (
        exact_percentile("brightness_kelvin", p / 100).alias(f"p{p}_kelvin")
        for p in percentiles
    )
    ranked_df = rank_values(fact_df, TYPE_GROUP_KEYS, "brightness_kelvin")
    return ranked_df.groupBy(*TYPE_GROUP_KEYS).agg(
        F.sum("n_rows").alias("n_values"), *percentile_cols
    )


def _measure_aggregates() -> list[Column]:
    return [
        count("*").alias("n_detections"),
        F.sum("area_km2").alias("total_area_km2"),
        avg("brightness_kelvin").alias("avg_kelvin"),
        F.max("brightness_kelvin").alias("max_kelvin"),
    ]
