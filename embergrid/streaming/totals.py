"""Streaming aggregations for the dashboard's yearly measures and the daily bulletins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, when, year

from embergrid.dashboard.measures import TYPE_GROUP_KEYS, extent_ratio
from embergrid.functions.names import COUNTRY_ALIASES
from embergrid.functions.times import utc_date, year_and_month
from embergrid.functions.validity import is_valid
from embergrid.plans.facts import LAND_AREA_COLUMNS, join_dimension, stage
from embergrid.plans.observations import observations
from embergrid.schemas import (
    ARRIVAL_ORDER,
    DATE,
    DOUBLE,
    FEED,
    INT,
    LONG,
    MONTH_KEYS,
    STRING,
    build_schema,
)
from embergrid.sources.merging import merge_aggregates
from embergrid.sources.tables import MICROSECONDS, PartitionedTable
from embergrid.streaming.job import StreamJob

DEADLINE_DAYS = 2

DASHBOARD_TOTALS_SCHEMA = build_schema(
    country=STRING,
    acq_year=LONG,
    observation_type_description=STRING,
    n_detections=LONG,
    total_area_km2=DOUBLE,
    avg_kelvin=DOUBLE,
    extent_ratio=DOUBLE,
    n_kelvin=LONG,
    land_area_km2=DOUBLE,
)
BULLETIN_SCHEMA = build_schema(
    country=STRING,
    acq_date=DATE,
    n_on_time=LONG,
    n_late=LONG,
    total_frp=DOUBLE,
    max_kelvin=DOUBLE,
    year=INT,
)


def dashboard_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of measures per country, year and type, maintained by `keep_dashboard_totals`."""
    return PartitionedTable(
        spark, f"{root}/totals", DASHBOARD_TOTALS_SCHEMA, ["acq_year"]
    )


def bulletin_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of totals per country and day, maintained by `publish_bulletins`."""
    return PartitionedTable(spark, f"{root}/bulletins", BULLETIN_SCHEMA, ["year"])


def late_messages_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of raw messages that missed their bulletin deadline, partitioned by arrival month."""
    return PartitionedTable(
        spark,
        f"{root}/late",
        build_schema(FEED, year=INT, month=INT),
        MONTH_KEYS,
        timestamps=MICROSECONDS,
    )


def keep_dashboard_totals(
    feed: DataFrame,
    lookup: DataFrame,
    root: str,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
) -> StreamJob:
    """Merge each batch's facts into the stored measures. `n_kelvin` counts the non-null values in `avg_kelvin`."""
    dimension = lookup.select(*LAND_AREA_COLUMNS)

    def combine_totals(partial_totals: DataFrame) -> DataFrame:
        totals = partial_totals.groupBy(*TYPE_GROUP_KEYS).agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_detections", "total_area_km2", "n_kelvin")
            ),
            expr("try_divide(sum(avg_kelvin * n_kelvin), sum(n_kelvin))").alias(
                "avg_kelvin"
            ),
            F.max("land_area_km2").alias("land_area_km2"),
        )
        return totals.select("*", extent_ratio())

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        partial_totals = join_dimension(batch_df, dimension).selectExpr(
            *TYPE_GROUP_KEYS,
            "1L AS n_detections",
            "area_km2 AS total_area_km2",
            "brightness_kelvin AS avg_kelvin",
            "bigint(brightness_kelvin IS NOT NULL) AS n_kelvin",
            "land_area_km2",
        )
        merge_aggregates(
            dashboard_table(batch_df.sparkSession, root),
            partial_totals.select("*", extent_ratio()),
            combine_totals,
            batch_id,
        )

    return StreamJob(
        stage(observations(feed, *ARRIVAL_ORDER), *ARRIVAL_ORDER, aliases=aliases),
        root,
        process_batch,
    )


def publish_bulletins(
    feed: DataFrame, root: str, deadline_days: int = DEADLINE_DAYS
) -> StreamJob:
    """Aggregate on-time messages per country and day, and write late messages to a separate table.

    The deadline is 00:00 UTC, `deadline_days` after the acquisition date. It is compared with
    `received_at`, so the result does not depend on processing order.
    """
    is_on_time = datediff(utc_date("received_at"), "acq_date") < deadline_days

    def combine_totals(partial_totals: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("n_on_time", "n_late", "total_frp")
        )
        return partial_totals.groupBy("country", "acq_date", "year").agg(
            *sums, F.max("max_kelvin").alias("max_kelvin")
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        late_messages = batch_df.filter(~is_on_time).withColumns(
            year_and_month(utc_date("received_at"))
        )
        late_messages_table(spark, root).append(late_messages, batch_id)
        partial_totals = batch_df.select(
            "country",
            "acq_date",
            is_on_time.cast("long").alias("n_on_time"),
            (~is_on_time).cast("long").alias("n_late"),
            when(is_on_time, col("frp")).alias("total_frp"),
            when(is_on_time, col("brightness")).alias("max_kelvin"),
            year("acq_date").alias("year"),
        )
        merge_aggregates(
            bulletin_table(spark, root), partial_totals, combine_totals, batch_id
        )

    return StreamJob(feed.filter(is_valid()), root, process_batch)
