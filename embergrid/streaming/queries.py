"""Queries that run a streaming job over a data directory's entire feed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.maintenance.revisions import REVISION_VALUE_COLUMNS
from embergrid.schemas import DAY_KEYS, OBSERVATIONS, PIXEL_KEYS
from embergrid.sources.dataset import read_table, table_path
from embergrid.sources.workspace import create_workspace_path
from embergrid.streaming import confirmations, observations, sessions, surges, totals
from embergrid.streaming.job import read_feed_stream


def _create_feed_and_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    return read_feed_stream(
        spark, table_path(data_dir, "detection_feed")
    ), create_workspace_path(spark, "stream")


def stream_ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming detections and append each message exactly once to the observation table."""
    feed, root = _create_feed_and_workspace(spark, data_dir)
    observations.ingest(feed, root).catch_up()
    return (
        observations.ingested_table(spark, root)
        .read()
        .select("message_id", *OBSERVATIONS.names)
    )


def stream_latest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values for each pixel, handling out-of-order corrections."""
    feed, root = _create_feed_and_workspace(spark, data_dir)
    observations.keep_latest(feed, root).catch_up()
    return (
        observations.latest_table(spark, root)
        .read()
        .select("message_id", *PIXEL_KEYS, "received_at", *REVISION_VALUE_COLUMNS)
    )


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate incoming detections into the dashboard's yearly measures."""
    feed, root = _create_feed_and_workspace(spark, data_dir)
    totals.keep_dashboard_totals(
        feed, read_table(spark, data_dir, "population_lookup"), root
    ).catch_up()
    return totals.dashboard_table(spark, root).read().drop("n_kelvin", "land_area_km2")


def stream_daily_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per country as of a delivery deadline, counting and storing late messages separately."""
    feed, root = _create_feed_and_workspace(spark, data_dir)
    totals.publish_bulletins(feed, root).catch_up()
    return totals.bulletin_table(spark, root).read().drop("year")


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active vegetation fire surge alerts per cell and sliding 24-hour window."""
    feed, root = _create_feed_and_workspace(spark, data_dir)
    surges.raise_alerts(feed, root).catch_up()
    return surges.standing_alerts(surges.alert_table(spark, root).read())


def stream_fire_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fires per quarter-degree cell with a two-day inactivity gap."""
    feed, root = _create_feed_and_workspace(spark, data_dir)
    sessions.track_sessions(feed, root).catch_up()
    return (
        sessions.session_table(spark, root)
        .read()
        .select(*sessions.SESSION_SCHEMA.names)
    )


def stream_satellite_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Terra fire reports confirmed by Aqua in the same cell within six hours."""
    feed, root = _create_feed_and_workspace(spark, data_dir)
    confirmations.confirm_fires(feed, root).catch_up()
    return confirmations.confirmation_table(spark, root).read().drop(*DAY_KEYS)
