"""Fire radiative power (FRP) metrics: hourly profiles, strongest detections and concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
)

from embergrid.functions.names import hot_spot_label
from embergrid.functions.numbers import ceil_div, share_of_group, snap_to_zero
from embergrid.functions.times import solar_hour
from embergrid.functions.validity import has_valid_position
from embergrid.operators.joins import lookup_join
from embergrid.operators.quantiles import rank_values
from embergrid.sources.workspace import materialize


def aggregate_by_solar_hour(valid_df: DataFrame) -> DataFrame:
    """Compute detection counts, shares and mean FRP per country, hot-spot type and local solar hour."""
    label_col = "observation_type_description"
    return (
        valid_df.filter(has_valid_position())
        .groupBy(
            "country",
            hot_spot_label().alias(label_col),
            solar_hour().alias("solar_hour"),
        )
        .agg(count("*").alias("n_detections"), avg("frp").alias("avg_frp"))
        .withColumn("share", share_of_group("n_detections", "country", label_col))
        .select("country", label_col, "solar_hour", "n_detections", "share", "avg_frp")
    )


def rank_strongest_detections(valid_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` distinct detections by FRP for each country and year.

    A first pass reads only the group keys and `frp` to find each group's FRP cutoff, so only the few
    candidate rows that reach it are shuffled for deduplication.
    """
    keys = ["country", "acq_year"]
    detail_cols = ["acq_timestamp", "latitude", "longitude", "type"]
    with_frp_df = valid_df.filter("frp IS NOT NULL")
    window = Window.partitionBy(*keys)
    thresholds_df = materialize(
        with_frp_df.select(*keys, "frp")
        .distinct()
        .withColumn("place", row_number().over(window.orderBy(desc("frp"))))
        .filter(col("place") <= top_n)
        .groupBy(*keys)
        .agg(F.min("frp").alias("threshold"))
    )
    return (
        lookup_join(with_frp_df.select(*keys, *detail_cols, "frp"), thresholds_df, keys)
        .filter("frp >= threshold")
        .distinct()
        .withColumn(
            "rank",
            row_number().over(
                window.orderBy(desc("frp"), *map(asc_nulls_last, detail_cols))
            ),
        )
        .filter(col("rank") <= top_n)
        .select(*keys, "rank", *detail_cols, "frp")
    )


def compute_power_concentration(fires_df: DataFrame) -> DataFrame:
    """Compute each year's share of total FRP from the top 1% and 10% of fires, and the Gini coefficient of FRP."""
    frp = col("frp")
    frequency = col("n_rows")
    n_preceding = col("total_before")
    n = F.sum(frequency)
    total_frp = F.sum(frp * frequency)

    def compute_top_share(denominator: int) -> Column:
        n_stronger = col("group_total") - n_preceding - frequency
        n_remaining = ceil_div(col("group_total"), denominator) - n_stronger
        return F.sum(frp * greatest(lit(0), least(frequency, n_remaining))) / total_frp

    mean_rank = n_preceding + (frequency + 1) / 2
    gini = 2 * F.sum(frp * frequency * mean_rank) / (n * total_frp) - (n + 1) / n
    return (
        rank_values(fires_df.filter("frp > 0"), ["acq_year"], "frp")
        .groupBy("acq_year")
        .agg(
            n.alias("n_fires"),
            total_frp.alias("total_frp"),
            compute_top_share(100).alias("top1_share"),
            compute_top_share(10).alias("top10_share"),
            snap_to_zero(gini).alias("gini"),
        )
    )
