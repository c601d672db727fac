"""Trends in yearly counts: year-on-year change, growth rankings and linear regression."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    regr_r2,
    regr_slope,
    row_number,
    when,
)

from embergrid.dashboard.measures import LABEL_COLUMN, TYPE_GROUP_KEYS
from embergrid.functions.names import HOT_SPOT_LABELS, VEGETATION_FIRE
from embergrid.functions.numbers import snap_to_zero


def compute_year_on_year_change(summary_df: DataFrame) -> DataFrame:
    """Compute change and growth per country and type; both are null if the previous calendar year has no such row."""
    previous_year_window = (
        Window.partitionBy("country", LABEL_COLUMN)
        .orderBy("acq_year")
        .rangeBetween(-1, -1)
    )
    return (
        summary_df.select(
            *TYPE_GROUP_KEYS,
            "n_detections",
            F.max("n_detections").over(previous_year_window).alias("n_previous")
        )
        .withColumn("change", col("n_detections") - col("n_previous"))
        .withColumn("growth", col("change") / col("n_previous"))
    )


def rank_by_growth(summary_df: DataFrame, year: int, top_n: int = 5) -> DataFrame:
    """Return the countries with the highest and lowest vegetation fire growth in `year`, breaking ties by name."""
    sort_key = expr("if(direction = 'rising', -growth, growth)")
    rank = row_number().over(
        Window.partitionBy("direction").orderBy(sort_key, "country")
    )
    return (
        compute_year_on_year_change(_filter_vegetation_fires(summary_df))
        .filter((col("acq_year") == year) & col("growth").isNotNull())
        .withColumn("direction", explode(lit(["rising", "falling"])))
        .withColumn("rank", rank)
        .filter(col("rank") <= top_n)
        .selectExpr(
            "direction",
            "rank",
            "country",
            "n_detections AS n_fires",
            "n_previous",
            "growth",
        )
    )


def fit_trend_slopes(summary_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each country's yearly fire counts. Years without fires count as missing, not zero."""
    count_col = "n_detections"
    slope = regr_slope(count_col, "acq_year")
    return (
        _filter_vegetation_fires(summary_df)
        .groupBy("country")
        .agg(
            count("*").cast("int").alias("n_years"),
            avg(count_col).alias("mean_fires"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(slope / avg(count_col)).alias("relative_slope"),
            when(
                F.min(count_col) < F.max(count_col),
                snap_to_zero(regr_r2(count_col, "acq_year")),
            ).alias("r_squared"),
        )
        .filter(col("n_years") >= min_years)
    )


def _filter_vegetation_fires(summary_df: DataFrame) -> DataFrame:
    return summary_df.filter(col(LABEL_COLUMN) == HOT_SPOT_LABELS[VEGETATION_FIRE])
