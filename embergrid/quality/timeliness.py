"""Checks for missing and late-arriving data: satellite outages and delivery lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from embergrid.functions.names import AQUA, TERRA, VEGETATION_FIRE
from embergrid.functions.times import SECONDS_PER_DAY, utc_date
from embergrid.operators.ordered import label_consecutive_days, fill_missing_days
from embergrid.operators.quantiles import exact_percentile, rank_values


def find_coverage_gaps(valid_df: DataFrame) -> DataFrame:
    """Find date ranges in which a satellite had no detections worldwide, with the other satellite's count for each."""
    counts = [
        struct(
            lit(satellite).alias("satellite"),
            count_if(col("satellite") == satellite).alias("n_own"),
            count_if(col("satellite") == other_satellite).alias("n_other"),
        )
        for satellite, other_satellite in ((TERRA, AQUA), (AQUA, TERRA))
    ]
    daily_df = (
        valid_df.groupBy("acq_date")
        .agg(array(*counts).alias("views"))
        .select("acq_date", inline("views"))
    )
    outage_days_df = fill_missing_days(daily_df, ["satellite"], "acq_date").filter(
        "n_own = 0"
    )
    return (
        label_consecutive_days(outage_days_df, ["satellite"], "acq_date")
        .groupBy("satellite", "run")
        .agg(
            F.min("acq_date").alias("gap_start"),
            F.max("acq_date").alias("gap_end"),
            count("*").cast("int").alias("n_days"),
            F.sum("n_other").alias("n_other"),
        )
        .drop("run")
    )


def adjust_for_outages(valid_df: DataFrame) -> DataFrame:
    """Count observed fires and estimate those missed during satellite outages, per country and year.

    On days when only one satellite reports anywhere, the other's count is imputed from the observed
    count, using the ratio between the two in that country over all days when both report.
    """
    is_fire = col("type") == VEGETATION_FIRE
    is_terra, is_aqua = (col("satellite") == name for name in (TERRA, AQUA))
    day_window = Window.partitionBy("acq_date")
    country_window = Window.partitionBy("country")
    terra_up = col("terra_up")
    aqua_up = col("aqua_up")

    def estimate_missed_fires(
        source_col: str, target_col: str, target_is_up: Column
    ) -> Column:
        source_total, target_total = (
            F.sum(when(terra_up & aqua_up, col(c))).over(country_window)
            for c in (source_col, target_col)
        )
        return zeroifnull(
            when(
                ~target_is_up, col(source_col) * try_divide(target_total, source_total)
            )
        )

    return (
        valid_df.groupBy("country", "acq_year", "acq_date")
        .agg(
            count_if(is_fire).alias("n_fires"),
            count_if(is_fire & is_terra).alias("terra_fires"),
            count_if(is_fire & is_aqua).alias("aqua_fires"),
            (count_if(is_terra) > 0).alias("terra_up"),
            (count_if(is_aqua) > 0).alias("aqua_up"),
        )
        .withColumns(
            {
                "terra_up": F.max(terra_up).over(day_window),
                "aqua_up": F.max(aqua_up).over(day_window),
            }
        )
        .withColumn(
            "by_aqua", estimate_missed_fires("terra_fires", "aqua_fires", aqua_up)
        )
        .withColumn(
            "by_terra", estimate_missed_fires("aqua_fires", "terra_fires", terra_up)
        )
        .groupBy("country", "acq_year")
        .agg(
            F.sum("n_fires").alias("n_fires"),
            expr("sum(by_aqua + by_terra) AS missed_fires"),
        )
        .filter("n_fires > 0")
        .withColumn("adjusted_fires", col("n_fires") + col("missed_fires"))
    )


def compute_freshness(
    messages_df: DataFrame, late_after_s: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute delivery lag statistics and the latest acquisition time to date, per country and delivery week."""
    keys = ["country", "week_start"]
    lag_df = messages_df.withColumns(
        {
            "week_start": trunc(utc_date("received_at"), "week"),
            "lag_s": unix_seconds("received_at") - unix_seconds("acq_timestamp"),
        }
    )
    cumulative_window = Window.partitionBy("country").orderBy("week_start")
    return (
        rank_values(lag_df, keys, "lag_s", F.max("acq_timestamp").alias("newest_acq"))
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_messages"),
            F.sum(when(col("lag_s") > late_after_s, col("n_rows")).otherwise(0)).alias(
                "n_late"
            ),
            exact_percentile("lag_s", 0.5).alias("median_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
            F.max("newest_acq").alias("newest_acq"),
        )
        .withColumn("newest_acq", F.max("newest_acq").over(cumulative_window))
    )
