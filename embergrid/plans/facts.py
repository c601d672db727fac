"""Build facts from observations: add type labels, standardise country names and join the land area."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from embergrid.functions.names import (
    COUNTRY_ALIASES,
    country_name_sql,
    hot_spot_label_sql,
)
from embergrid.functions.times import utc_date_sql
from embergrid.operators.joins import lookup_join
from embergrid.plans.observations import observations

LAND_AREA_COLUMNS = ("location", "land_area_km2")


def staging_expressions(aliases: Mapping[str, str] = COUNTRY_ALIASES) -> list[str]:
    """Return the SQL expressions for the staging columns, shared by the DataFrame plan and the stored view.

    The label is derived from the raw type, so a null type gets code 0 but is not labelled a vegetation fire.
    """
    return [
        "CAST(acq_timestamp AS TIMESTAMP_LTZ) AS acq_timestamp",
        f"CAST(year({utc_date_sql('acq_timestamp')}) AS BIGINT) AS acq_year",
        f"{country_name_sql('country', aliases)} AS country",
        "coalesce(try_cast(type AS BIGINT), 0) AS observation_type",
        f"{hot_spot_label_sql('type')} AS observation_type_description",
        "brightness AS brightness_kelvin",
        "scan * track AS area_km2",
    ]


def stage(
    observations_df: DataFrame,
    *extra_columns: str,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
) -> DataFrame:
    """Stage observations with their year, standardised country, label and pixel area, followed by `extra_columns`."""
    return observations_df.selectExpr(*staging_expressions(aliases), *extra_columns)


def join_dimension(staged_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Inner-join staged rows to the dimension table on an exact match of `country` and `location`.

    Unmatched countries are dropped and duplicate locations cause join fan-out; the quality reports
    count the rows affected by each.
    """
    keyed_df = dimension_df.withColumn("country", col("location"))
    return lookup_join(staged_df, keyed_df, ["country"]).select(
        *staged_df.columns, *dimension_df.columns
    )


def facts(detections_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Build the fact table rows directly from raw detections, without persisting anything."""
    return join_dimension(
        stage(observations(detections_df)), lookup_df.select(*LAND_AREA_COLUMNS)
    )


def require_years(years: Collection[int] | None) -> list[int]:
    """Return the sorted distinct years. At least one is required, to prevent accidental full-history scans."""
    if not years:
        raise ValueError("name at least one year")
    return sorted(set(years))


def filter_by_years(df: DataFrame, years: Collection[int] | None) -> DataFrame:
    """Filter rows by `acq_year`, which enables partition pruning on a stored fact table."""
    return df.filter(col("acq_year").isin(require_years(years)))


def filter_detections_by_years(
    detections_df: DataFrame, years: Collection[int] | None
) -> DataFrame:
    """Filter detections to the given years, using date ranges that are pushed down to the Parquet scan."""
    predicates = (
        col("acq_date").between(date(year, 1, 1), date(year, 12, 31))
        for year in require_years(years)
    )
    return detections_df.filter(reduce(or_, predicates))
