"""Daily, monthly and seasonal fire activity per country.

Fires are pre-aggregated by country and day or month. Window functions run only on those counts,
so partition size is bounded by the date range regardless of how many fires a country has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    datediff,
    expr,
    lag,
    min_by,
    posexplode,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from embergrid.functions.numbers import ceil_div, snap_to_zero, to_wide_decimal
from embergrid.functions.times import MONTHS, count_by_month
from embergrid.operators.ordered import label_consecutive_days, fill_missing_days

SEASON_START_PERCENT = 10
SEASON_END_PERCENT = 90
EXTREME_PERCENTILE = 95


def count_daily_fires(fires_df: DataFrame) -> DataFrame:
    """Count fires per country and day as `n_fires`, omitting days without fires."""
    return fires_df.groupBy("country", "acq_date").agg(count("*").alias("n_fires"))


def count_monthly_fires(fires_df: DataFrame) -> DataFrame:
    """Count fires per month as `n_fires`, covering all twelve months of each country and year with any fires."""
    return (
        fires_df.groupBy("country", "acq_year")
        .agg(count_by_month().alias("months"))
        .select("country", "acq_year", posexplode("months").alias("month", "n_fires"))
        .withColumn("month", col("month") + 1)
    )


def compute_rolling_activity(fires_df: DataFrame) -> DataFrame:
    """Compute daily fire counts with rolling 7-day, year-to-date and prior year-to-date totals."""
    date_window = Window.partitionBy("country").orderBy("acq_date")
    ytd_window = Window.partitionBy("country", year("acq_date")).orderBy("acq_date")
    spans_leap_day = datediff("acq_date", add_months("acq_date", -12)) == 366
    previous_ytd = when(spans_leap_day, lag("fires_ytd", 366).over(date_window))
    return (
        fill_missing_days(count_daily_fires(fires_df), ["country"], "acq_date")
        .withColumn("fires_7d", F.sum("n_fires").over(date_window.rowsBetween(-6, 0)))
        .withColumn("fires_ytd", F.sum("n_fires").over(ytd_window))
        .withColumn(
            "previous_ytd",
            previous_ytd.otherwise(lag("fires_ytd", 365).over(date_window)),
        )
    )


def score_monthly_anomalies(fires_df: DataFrame) -> DataFrame:
    """Compute each monthly count's z-score against the same month in the country's other years.

    The sums are integers, so a zero-variance baseline is detected without floating-point error.
    """
    month_window = Window.partitionBy("country", "month")
    squared_count = to_wide_decimal("n_fires") * to_wide_decimal("n_fires")
    baseline_df = count_monthly_fires(fires_df).withColumns(
        {
            "years": count("*").over(month_window) - 1,
            "total": F.sum("n_fires").over(month_window) - col("n_fires"),
            "squares": F.sum(squared_count).over(month_window) - squared_count,
        }
    )
    n_years = col("years")
    mean = try_divide("total", "years")
    scaled_variance = (
        n_years * col("squares") - to_wide_decimal("total") * to_wide_decimal("total")
    ).cast("double")
    z_score = when(
        scaled_variance > 0,
        snap_to_zero(
            (col("n_fires") - mean) / sqrt(scaled_variance / (n_years * (n_years - 1)))
        ),
    )
    return baseline_df.select(
        "country",
        "acq_year",
        "month",
        "n_fires",
        mean.alias("baseline_mean"),
        z_score.alias("z_score"),
    )


def compute_season_timing(fires_df: DataFrame) -> DataFrame:
    """Compute the start, peak and end dates of each fire season.

    A country's fire year starts in the month with the fewest fires, so a season spanning New Year is not split.
    """
    country_window = Window.partitionBy("country")
    month_totals = array(
        *(
            expr(f"sum(if(month(acq_date) = {m}, n_fires, 0))").over(country_window)
            for m in MONTHS
        )
    )
    months_into_year = expr(
        "int(pmod(month(acq_date) - array_position(totals, array_min(totals)), 12))"
    )
    fire_year_window = Window.partitionBy("country", "year_start")

    def find_percentile_date(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("in_year") * percent, col("acq_date"))
        )

    return (
        count_daily_fires(fires_df)
        .withColumn("totals", month_totals)
        .withColumn(
            "year_start", add_months(trunc("acq_date", "month"), -months_into_year)
        )
        .withColumn(
            "so_far", F.sum("n_fires").over(fire_year_window.orderBy("acq_date"))
        )
        .withColumn("in_year", F.sum("n_fires").over(fire_year_window))
        .groupBy("country", "year_start")
        .agg(
            F.sum("n_fires").alias("n_fires"),
            find_percentile_date(SEASON_START_PERCENT).alias("season_start"),
            min_by("acq_date", struct(-col("n_fires"), "acq_date")).alias("peak_date"),
            find_percentile_date(SEASON_END_PERCENT).alias("season_end"),
        )
        .withColumn("season_days", datediff("season_end", "season_start") + 1)
    )


def find_extreme_spells(
    fires_df: DataFrame, percentile: int = EXTREME_PERCENTILE, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive days at or above the given percentile of a country's nonzero daily fire counts."""
    country_window = Window.partitionBy("country")
    is_threshold_row = row_number().over(country_window.orderBy("n_fires")) == ceil_div(
        percentile * count("*").over(country_window), 100
    )
    extreme_days_df = (
        count_daily_fires(fires_df)
        .withColumn("at_threshold", is_threshold_row)
        .withColumn(
            "threshold",
            F.max(when(col("at_threshold"), col("n_fires"))).over(country_window),
        )
        .filter("n_fires >= threshold")
    )
    return (
        label_consecutive_days(extreme_days_df, ["country"], "acq_date")
        .groupBy("country", "run")
        .agg(
            F.min("acq_date").alias("start_date"),
            F.max("acq_date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.sum("n_fires").alias("n_fires"),
            F.max("n_fires").alias("peak_fires"),
            F.max("threshold").alias("threshold"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )
