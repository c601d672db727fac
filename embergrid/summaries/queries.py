"""Sketch and map sampling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.validity import has_valid_position
from embergrid.plans.observations import read_fires, read_valid_detections
from embergrid.sources.tables import write_and_reload
from embergrid.sources.workspace import create_workspace_path
from embergrid.summaries import sketches
from embergrid.summaries.sampling import stratified_sample


def approx_distinct_fire_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per country and month, then estimate the distinct burned cell count from the sketches alone."""
    monthly_sketches = sketches.build_monthly_cell_sketches(read_fires(spark, data_dir))
    return sketches.estimate_distinct_cells(
        write_and_reload(
            monthly_sketches, create_workspace_path(spark, "place-sketches")
        )
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of fire power per country and hot-spot type, and worldwide."""
    return sketches.estimate_power_quantiles(read_valid_detections(spark, data_dir))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: quarter-degree cells with at least 0.1% of all detections."""
    return sketches.find_heavy_hitter_cells(read_valid_detections(spark, data_dir))


def stratified_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 weighted map points per country and type, so rare types and small countries are represented."""
    geolocated_detections = read_valid_detections(spark, data_dir).filter(
        has_valid_position()
    )
    points = geolocated_detections.select(
        "country", "type", "acq_timestamp", "latitude", "longitude", "frp"
    )
    return stratified_sample(points, ["country", "type"])
