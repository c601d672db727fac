"""Aggregations based on sketches whose size is independent of the number of detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    shiftleft,
)

from embergrid.functions.geo import PIXEL_GRID
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS
from embergrid.sources.workspace import materialize

# 2^14 registers take at most 16 KB per sketch and give a standard error of 0.8%.
SKETCH_PRECISION = 14

# The rank error of an approximate quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
POWER_PERCENTILES = (50, 90, 99)


def build_monthly_cell_sketches(fires: DataFrame) -> DataFrame:
    """Compute the exact `n_fires` and a HyperLogLog sketch of burned cells (`places`) per country and month."""
    cell_id = shiftleft(col("cell_y").cast("long"), 32) + col("cell_x")
    return (
        assign_grid_cells(fires, PIXEL_GRID)
        .groupBy("country", "acq_year", month("acq_date").alias("month"))
        .agg(
            count("*").alias("n_fires"),
            hll_sketch_agg(cell_id, SKETCH_PRECISION).alias("places"),
        )
    )


def estimate_distinct_cells(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches per country and year, per country, per year and overall; a null key means 'all'."""
    return sketches.cube("country", "acq_year").agg(
        F.sum("n_fires").alias("n_fires"),
        hll_sketch_estimate(hll_union_agg("places")).alias("approx_cells"),
    )


def estimate_power_quantiles(valid_df: DataFrame) -> DataFrame:
    """Estimate fire radiative power quantiles per country and type, and per type worldwide (null country)."""
    quantiles = percentile_approx(
        "frp", [p / 100 for p in POWER_PERCENTILES], QUANTILE_ACCURACY
    )
    percentile_columns = (
        col("quantiles")[index].alias(f"p{p}_frp")
        for index, p in enumerate(POWER_PERCENTILES)
    )
    return (
        valid_df.filter("frp IS NOT NULL")
        .groupingSets([["country", "type"], ["type"]], "country", "type")
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select("country", "type", "n_values", *percentile_columns)
    )


def find_heavy_hitter_cells(
    valid_df: DataFrame, cells_per_degree: int = 4, inverse_support: int = 1000
) -> DataFrame:
    """Return the grid cells that contain at least 1 / `inverse_support` of all detections.

    The grid size limits the summary to about a million counters, so the counts are exact.
    """
    counts = materialize(
        assign_grid_cells(valid_df, cells_per_degree)
        .groupBy(*CELL_KEYS)
        .agg(count("*").alias("approx_detections"))
    )
    n_total = counts.agg(F.sum("approx_detections")).first()[0] or 0
    heavy_hitters = counts.filter(col("approx_detections") * inverse_support >= n_total)
    return heavy_hitters.withColumn("n_total", lit(n_total).cast("long"))
