"""Entry points for the fire event jobs, which read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.events import behaviour, linking
from embergrid.events.ignitions import trace_ignitions
from embergrid.events.perimeters import build_daily_perimeters
from embergrid.events.register import EventStore
from embergrid.plans.observations import filter_vegetation_fires, read_fires
from embergrid.sources.dataset import read_table
from embergrid.sources.workspace import create_workspace_path


def fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detections adjacent in space and time into events with their duration, size and radiative power."""
    return linking.summarise_events(read_fires(spark, data_dir))


def fire_event_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily growth in burned cells for each multi-day event."""
    return linking.compute_daily_growth(
        linking.build_event_nodes(read_fires(spark, data_dir))
    )


def extend_fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise an event store, apply the detection feed, and return the events it created, extended or merged."""
    store = EventStore(spark, create_workspace_path(spark, "events"))
    store.start(read_fires(spark, data_dir))
    store.extend(filter_vegetation_fires(read_table(spark, data_dir, "detection_feed")))
    return store.current().filter("n_new_nodes > 0")


def fire_ignition_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each year's burned cells back to their ignition cells."""
    return trace_ignitions(read_fires(spark, data_dir))


def fire_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily WKT perimeters for events of ten or more cells, excluding unburned islands."""
    return build_daily_perimeters(
        linking.build_event_nodes(read_fires(spark, data_dir))
    )


def fire_spread_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's daily spread speed and direction."""
    return behaviour.compute_spread_rates(
        linking.build_event_nodes(read_fires(spark, data_dir))
    )


def concurrent_fire_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent events per country and year, for crew capacity planning."""
    return behaviour.count_concurrent_events(read_fires(spark, data_dir))


def fire_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each year's burned cells by event size class."""
    return behaviour.aggregate_by_size_class(
        linking.build_event_nodes(read_fires(spark, data_dir))
    )
