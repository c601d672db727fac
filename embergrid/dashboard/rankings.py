"""Country rankings based on population and detection confidence, which the fact table does not store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from embergrid.dashboard.measures import COUNTRY_YEAR_KEYS
from embergrid.functions.names import country_name

CONFIDENCE_THRESHOLDS = (0, 30, 50, 80)
MAX_CONFIDENCE = 100


def rank_by_exposure(fires_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Rank countries by fires per million people in each year.

    The lookup is deduplicated by location, taking the maximum population and land area.
    """
    locations_df = lookup_df.groupBy(col("location").alias("country")).agg(
        F.max("population").alias("population"),
        F.max("land_area_km2").alias("land_area_km2"),
    )

    def compute_fire_rate(scale: float, denominator_col: str) -> Column:
        return when(
            col(denominator_col) > 0, col("n_fires") * scale / col(denominator_col)
        )

    rank = F.rank().over(
        Window.partitionBy("acq_year").orderBy(desc("per_million_people"))
    )
    return (
        fires_df.groupBy(country_name().alias("country"), "acq_year")
        .agg(count("*").alias("n_fires"))
        .join(locations_df, "country")
        .select(
            *COUNTRY_YEAR_KEYS,
            "n_fires",
            compute_fire_rate(1e6, "population").alias("per_million_people"),
            compute_fire_rate(1e3, "land_area_km2").alias("per_1000_km2"),
        )
        .withColumn("rank", when(col("per_million_people").isNotNull(), rank))
    )


def rank_by_confidence_threshold(
    fires_df: DataFrame, thresholds: Sequence[int] = CONFIDENCE_THRESHOLDS
) -> DataFrame:
    """Compute yearly fire counts and country ranks for each minimum confidence threshold in a single pass."""
    threshold_counts = [
        struct(
            lit(threshold).alias("min_confidence"),
            count_if(col("confidence").between(threshold, MAX_CONFIDENCE)).alias(
                "n_fires"
            ),
        )
        for threshold in thresholds
    ]
    rank = F.rank().over(
        Window.partitionBy("acq_year", "min_confidence").orderBy(desc("n_fires"))
    )
    return (
        fires_df.groupBy(*COUNTRY_YEAR_KEYS)
        .agg(count("*").alias("n_all"), array(*threshold_counts).alias("kept"))
        .select(*COUNTRY_YEAR_KEYS, "n_all", inline("kept"))
        .withColumns({"kept_share": col("n_fires") / col("n_all"), "rank": rank})
        .drop("n_all")
    )
