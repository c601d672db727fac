"""Map layers: multi-resolution heatmaps, statistically significant hotspots and robust regional trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    when,
)

from embergrid.functions.numbers import to_wide_decimal
from embergrid.operators.grid import with_neighbourhood
from embergrid.operators.projection import with_columns_once
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS
from embergrid.sources.workspace import materialize

ZOOM_LEVELS = (1, 4, 16)


def heatmap(valid_df: DataFrame, levels: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Aggregate detection count, total fire radiative power and peak brightness by zoom level, cell, year and type.

    Levels are in cells per degree. Detections are aggregated once at the finest level, then rolled up.
    """
    max_level = max(levels)
    if any(max_level % level for level in levels):
        raise ValueError(f"every zoom level must divide the finest one: {levels}")
    coarse_keys = [
        floor(col(axis) * col("cells_per_degree") / max_level).cast("int").alias(axis)
        for axis in CELL_KEYS
    ]
    return (
        assign_grid_cells(valid_df, max_level)
        .groupBy(*CELL_KEYS, "acq_year", "type")
        .agg(
            count("*").alias("n"),
            F.sum("frp").alias("frp"),
            F.max("brightness").alias("kelvin"),
        )
        .withColumn("cells_per_degree", explode(lit(list(levels))))
        .groupBy("cells_per_degree", *coarse_keys, "acq_year", "type")
        .agg(
            F.sum("n").alias("n_detections"),
            F.sum("frp").alias("total_frp"),
            F.max("kelvin").alias("max_kelvin"),
        )
    )


def compute_getis_ord(fires_df: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Compute the yearly Getis-Ord Gi* z-score of each cell with fires, against a global grid including empty cells.

    A cell's neighbourhood is the cell itself plus its eight neighbours, or five in the top and bottom rows.
    """
    top_row = 90 * cells_per_degree - 1
    bottom_row = -90 * cells_per_degree
    n_cells = 180 * 360 * cells_per_degree**2
    counts_df = materialize(
        assign_grid_cells(fires_df, cells_per_degree, wrap=True)
        .groupBy("acq_year", least("cell_y", lit(top_row)).alias("cell_y"), "cell_x")
        .count()
    )
    total = to_wide_decimal(F.sum("count"))
    scaled_variance = (
        n_cells * F.sum(to_wide_decimal("count") * to_wide_decimal("count"))
        - total * total
    )
    yearly_stats_df = counts_df.groupBy("acq_year").agg(
        (F.sum("count") / n_cells).alias("mean"),
        (sqrt(scaled_variance.cast("double")) / n_cells).alias("deviation"),
    )
    block_size = when(col("cell_y").isin(top_row, bottom_row), 6.0).otherwise(9.0)
    excess = col("block_fires") - block_size * col("mean")
    z_score = try_divide(
        excess,
        col("deviation")
        * sqrt((n_cells * block_size - block_size * block_size) / (n_cells - 1)),
    )
    return (
        with_neighbourhood(
            counts_df, cells_per_degree, {"block_fires": F.sum("count")}, ["acq_year"]
        )
        .join(yearly_stats_df, "acq_year")
        .select(
            "acq_year",
            *CELL_KEYS,
            col("count").alias("n_fires"),
            "block_fires",
            z_score.alias("z_score"),
        )
    )


def compute_robust_trends(
    fires_df: DataFrame, cells_per_degree: int = 1, min_years: int = 3
) -> DataFrame:
    """Compute each cell's Mann-Kendall score and Theil-Sen slope, both of which are robust to an outlier year.

    Both compare all pairs of years in the full period, within one row per cell. Years without fires count as zero.
    """
    counts_df = materialize(
        assign_grid_cells(fires_df, cells_per_degree)
        .groupBy(*CELL_KEYS, "acq_year")
        .count()
    )
    first_year, last_year = counts_df.selectExpr(
        "coalesce(min(acq_year), 0)", "coalesce(max(acq_year), 0)"
    ).first()
    series_sql = f"transform(sequence({first_year}L, {last_year}L), year -> coalesce(by_year[year], 0))"
    slopes_sql = """sort_array(flatten(transform(series, (later, j) ->
        transform(slice(series, 1, j), (earlier, i) -> (later - earlier) / (j - i)))))"""
    cells_df = (
        counts_df.groupBy(*CELL_KEYS)
        .agg(
            count("*").cast("int").alias("active_years"),
            F.sum("count").alias("n_fires"),
            map_from_entries(collect_list(struct("acq_year", "count"))).alias(
                "by_year"
            ),
        )
        .filter(col("active_years") >= max(min_years, 2))
    )
    cells_df = with_columns_once(
        with_columns_once(cells_df, {"series": expr(series_sql)}),
        {"slopes": expr(slopes_sql)},
    )
    return cells_df.selectExpr(
        *CELL_KEYS,
        "active_years",
        "n_fires",
        "aggregate(slopes, 0, (score, slope) -> score + int(sign(slope))) AS trend_score",
        "(slopes[int((size(slopes) - 1) / 2)] + slopes[int(size(slopes) / 2)]) / 2 AS median_slope",
    )
