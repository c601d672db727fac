"""Forecast monthly fire counts per country from seasonality and trend."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    regr_slope,
    when,
)

from embergrid.activity.seasons import count_monthly_fires
from embergrid.sources.workspace import materialize

# A trend fitted to a few noisy years overshoots, so damp it by half and clamp the factor to [0.5, 2].
TREND_DAMPING = 0.5
MAX_TREND_FACTOR = 2.0
MIN_TREND_YEARS = 3


def forecast_year(fires_df: DataFrame, year: int) -> DataFrame:
    """Return `forecast_fires`, `baseline_fires` and `actual_fires` per country and month of `year`.

    The forecast uses only prior years: the month's median, which is robust to a single extreme season,
    times the damped exponential trend of the yearly totals. The baseline is the historical mean of all months.
    """
    monthly_counts_df = materialize(count_monthly_fires(fires_df))
    history_df = monthly_counts_df.filter(col("acq_year") < year)
    seasonality_df = history_df.groupBy("country", "month").agg(
        median("n_fires").alias("typical")
    )

    log_growth = (
        regr_slope(log("total"), "acq_year") * (year - avg("acq_year")) * TREND_DAMPING
    )
    log_limit = math.log(MAX_TREND_FACTOR)
    trend_factor = when(
        count("*") >= MIN_TREND_YEARS,
        exp(greatest(lit(-log_limit), least(lit(log_limit), log_growth))),
    )
    trends_df = (
        history_df.groupBy("country", "acq_year")
        .agg(F.sum("n_fires").alias("total"))
        .groupBy("country")
        .agg(
            F.round(trend_factor.otherwise(1.0), 6).alias("factor"),
            (avg("total") / 12).alias("baseline_fires"),
        )
    )
    return (
        seasonality_df.join(trends_df, "country")
        .join(
            monthly_counts_df.filter(col("acq_year") == year),
            ["country", "month"],
            "left",
        )
        .selectExpr(
            "country",
            "month",
            "coalesce(n_fires, 0) AS actual_fires",
            "typical * factor AS forecast_fires",
            "baseline_fires",
        )
    )


def held_out_error(forecast_df: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    return forecast_df.selectExpr(
        "sum(abs(actual_fires - forecast_fires)) AS model_error",
        "sum(abs(actual_fires - baseline_fires)) AS baseline_error",
    )
