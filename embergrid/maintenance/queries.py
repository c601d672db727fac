"""Maintenance jobs over a data folder: detections provide the initial load and the feed provides the updates."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, trunc

from embergrid import schemas
from embergrid.functions.times import utc_date
from embergrid.maintenance import borders, deliveries, repair, revisions, warehouse
from embergrid.plans.facts import LAND_AREA_COLUMNS, facts
from embergrid.plans.observations import observations, filter_valid_detections
from embergrid.sources.catalog import (
    create_unique_database,
    qualified_name,
    register_external,
)
from embergrid.sources.dataset import read_table, read_tables
from embergrid.sources.observation_table import (
    EXTERNAL_TABLE,
    append_observations,
    open_observation_table,
)
from embergrid.sources.tables import PartitionedTable, write_and_reload
from embergrid.sources.workspace import materialize, create_workspace_path
from embergrid.warehouse.aliases import read_aliases
from embergrid.warehouse.build import build_warehouse

REPORTING_DATE = datetime(2024, 9, 1, tzinfo=UTC)

# Maps download folders that match no location by default to their names in the lookup table.
ADDITIONAL_ALIASES = {
    "South_Kelvaresh": "South Kelvaresh",
    "Tessaquon": "Téssaquon",
    "Nyssorath": "NYSSORATH",
}


def _create_initial_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    observations_df = observations(read_table(spark, data_dir, "detections"))
    return append_observations(
        observations_df, create_workspace_path(spark, "observations")
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detection_feed")


def _count_and_frp_aggregates() -> list[Column]:
    return [count("*").alias("n_rows"), F.sum("frp").alias("total_frp")]


def append_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the registered observation table, and count each month's rows before and after."""
    table = _create_initial_table(spark, data_dir)
    database = create_unique_database(spark, "source")
    table_name = qualified_name(database, EXTERNAL_TABLE)
    register_external(table, database, EXTERNAL_TABLE)
    before_df = materialize(
        spark.table(table_name)
        .groupBy(*schemas.MONTH_KEYS)
        .agg(count("*").alias("n_before"))
    )
    deliveries.append_delivery(
        observations(_read_feed(spark, data_dir)), table.path, database
    )
    return (
        spark.table(table_name)
        .groupBy(*schemas.MONTH_KEYS)
        .agg(
            count("*").alias("n_after"), count_distinct("country").alias("n_countries")
        )
        .join(before_df, list(schemas.MONTH_KEYS), "left")
        .fillna({"n_before": 0})
        .selectExpr(
            *schemas.MONTH_KEYS,
            "n_before",
            "n_after - n_before AS n_appended",
            "n_after",
            "n_countries",
        )
    )


def replace_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the month partitions present in the feed, and summarise the table per month and country."""
    table = _create_initial_table(spark, data_dir)
    batch_df = observations(_read_feed(spark, data_dir))
    deliveries.replace_months(batch_df, table.path)
    summary_df = (
        table.read()
        .groupBy(*schemas.MONTH_KEYS, "country")
        .agg(*_count_and_frp_aggregates())
    )
    return summary_df.withColumn(
        "replaced", table.in_partitions(table.partitions_of(batch_df))
    )


def reload_selected_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the selected countries' months from the feed, preserving other countries in the same partitions."""
    path = _create_initial_table(spark, data_dir).path
    deliveries.reload_countries(
        _read_feed(spark, data_dir),
        read_table(spark, data_dir, "selected_countries"),
        path,
    )
    is_reloaded = (count("message_id") > 0).alias("reloaded")
    result_df = open_observation_table(spark, path, "message_id").read()
    return result_df.groupBy(*schemas.MONTH_KEYS, "country").agg(
        *_count_and_frp_aggregates(), is_reloaded
    )


def upsert_reprocessed_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed record for each pixel into the observation table, and return the resulting rows."""
    path = _create_initial_table(spark, data_dir).path
    deliveries.merge_feed(_read_feed(spark, data_dir), path)
    result_df = (
        open_observation_table(spark, path, "message_id", "action")
        .read()
        .fillna({"action": "kept"})
    )
    return result_df.select(
        *schemas.PIXEL_KEYS,
        *revisions.REVISION_VALUE_COLUMNS,
        "version",
        "message_id",
        "action",
    )


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the feed into a fact table, writing only the years with new rows, and summarise it."""
    detections_df, lookup_df = read_tables(
        spark, data_dir, "detections", "population_lookup"
    )
    path = create_workspace_path(spark, "facts")
    dimension_df = lookup_df.select(*LAND_AREA_COLUMNS)
    PartitionedTable(spark, path, schemas.FACTS, ["acq_year"]).append(
        facts(detections_df, lookup_df), count_first=True
    )
    updated_years = deliveries.refresh_facts(
        _read_feed(spark, data_dir), dimension_df, path
    )
    return (
        deliveries.open_fact_table(dimension_df, path)
        .read()
        .groupBy("acq_year", "country")
        .agg(
            count_if(isnull("message_id")).alias("n_before"),
            count("*").alias("n_after"),
            F.sum("area_km2").alias("total_area_km2"),
        )
        .withColumn("year_touched", col("acq_year").isin(updated_years))
    )


def apply_country_aliases(
    spark: SparkSession,
    data_dir: str,
    new_aliases: Mapping[str, str] = ADDITIONAL_ALIASES,
) -> DataFrame:
    """Build the warehouse, add aliases for unmatched countries, refresh it, and count the facts from each step."""
    database = create_unique_database(spark, "warehouse")
    register_external(_create_initial_table(spark, data_dir), database, EXTERNAL_TABLE)
    initial_facts_df = build_warehouse(
        read_table(spark, data_dir, "population_lookup"), database, database
    )
    before_df = materialize(
        initial_facts_df.groupBy("country", "acq_year").agg(
            count("*").alias("n_before")
        )
    )
    warehouse.set_aliases(
        spark, {**read_aliases(spark, database), **new_aliases}, database, database
    )
    warehouse.refresh_warehouse(_read_feed(spark, data_dir), database)
    after_df = (
        warehouse.open_warehouse_facts(spark, database)
        .read()
        .groupBy("country", "acq_year")
        .agg(
            count("message_id").alias("n_delivered"),
            count("*").alias("n_after"),
            F.sum("area_km2").alias("total_area_km2"),
        )
    )
    counts_df = after_df.join(before_df, ["country", "acq_year"], "left").fillna(
        {"n_before": 0}
    )
    return counts_df.selectExpr(
        *before_df.columns,
        "n_after - n_before - n_delivered AS n_recovered",
        *after_df.columns[2:],
    )


def assign_border_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each detection reported by multiple countries under only the nearest one, and return the assignments."""
    observations_df = observations(read_table(spark, data_dir, "detections"))
    base_path = create_workspace_path(spark, "borders")
    return borders.write_border_deduplicated(
        observations_df, f"{base_path}/observations", f"{base_path}/removed"
    )


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an observation table with the highest-quality row per pixel, and return the deduplicated rows."""
    observations_df = observations(read_table(spark, data_dir, "detections"))
    table = repair.write_deduplicated(
        observations_df, create_workspace_path(spark, "observations")
    )
    return table.read().select(*schemas.PIXEL_KEYS, *repair.QUALITY_ORDER, "n_copies")


def compact_observation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed in batches by arrival quarter, compact the table, and compare file counts per month."""
    quarter = trunc(utc_date("received_at"), "quarter")
    feed_df = observations(
        _read_feed(spark, data_dir).withColumn("quarter", quarter), "quarter"
    )
    appends_df = materialize(feed_df.select("quarter", *schemas.MONTH_KEYS).distinct())
    table = open_observation_table(spark, create_workspace_path(spark, "observations"))
    for (quarter_start,) in sorted(appends_df.select("quarter").distinct().collect()):
        table.append(feed_df.filter(col("quarter") == quarter_start).drop("quarter"))
    before_df = repair.collect_file_stats(table).selectExpr(
        *schemas.MONTH_KEYS, "n_files AS files_before"
    )
    repair.compact(spark, table.path)
    after_df = repair.collect_file_stats(table).selectExpr(
        *schemas.MONTH_KEYS, "n_files AS files_after"
    )
    append_counts_df = appends_df.groupBy(*schemas.MONTH_KEYS).agg(
        count("*").cast("int").alias("n_appends")
    )
    summary_df = (
        table.read().groupBy(*schemas.MONTH_KEYS).agg(*_count_and_frp_aggregates())
    )
    for stats_df in (append_counts_df, before_df, after_df):
        summary_df = summary_df.join(stats_df, list(schemas.MONTH_KEYS))
    return summary_df


def detection_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 revision history of each pixel in the feed, and read it back."""
    history_df = revisions.build_revision_history(
        filter_valid_detections(_read_feed(spark, data_dir))
    )
    return write_and_reload(history_df, create_workspace_path(spark, "revisions"))


def restated_monthly_counts(
    spark: SparkSession, data_dir: str, reported_at: datetime = REPORTING_DATE
) -> DataFrame:
    """Compare monthly fire counts as of a reporting date with those after all late arrivals and corrections."""
    return revisions.compute_restatement(
        filter_valid_detections(_read_feed(spark, data_dir)), reported_at
    )
