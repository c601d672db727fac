"""Map layer and spatial report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.plans.observations import read_fires, read_valid_detections
from embergrid.sources.tables import write_and_reload
from embergrid.sources.workspace import create_workspace_path
from embergrid.spatial import footprints, maps, places, proximity, sites


def grid_heatmap_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the heat map at three zoom levels, partitioned by level and year for pruning, and read it back."""
    layers = maps.heatmap(read_valid_detections(spark, data_dir))
    return write_and_reload(
        layers,
        create_workspace_path(spark, "heatmap"),
        ["cells_per_degree", "acq_year"],
    )


def hot_spot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Getis-Ord hot spot statistic for each year's fires on a half-degree global grid."""
    return maps.compute_getis_ord(read_fires(spark, data_dir))


def regional_fire_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multi-year trend in vegetation fires per one-degree cell."""
    return maps.compute_robust_trends(read_fires(spark, data_dir))


def distinct_fire_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fire-affected area per country and year, counting overlapping pixel footprints once."""
    return footprints.compute_footprint_area(read_fires(spark, data_dir))


def persistent_heat_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells active in at least six months of a year, flagging those probably mislabelled as fires."""
    return places.find_persistent_cells(read_valid_detections(spark, data_dir))


def fire_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between fires for cells that burn repeatedly."""
    return places.compute_return_intervals(read_fires(spark, data_dir))


def fire_radiative_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute radiative energy per quarter-degree cell and year, an intensity measure that reflects duration."""
    return places.compute_radiative_energy(read_fires(spark, data_dir))


def cross_satellite_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Terra fire detection against Aqua fire detections within 2 km and four hours."""
    return proximity.match_satellites(read_fires(spark, data_dir))


def fires_near_static_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vegetation fires within 5 km of a known static source, which may be threats or mislabelled detections."""
    detections = read_valid_detections(spark, data_dir)
    return proximity.find_fires_near_sources(
        detections, proximity.find_static_sources(detections)
    )


def static_source_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue of volcano, industrial and offshore sites, excluding noise pixels."""
    return sites.cluster_sites(read_valid_detections(spark, data_dir))


def static_source_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dates and intensity of each activity episode at volcano, industrial and offshore sites."""
    return sites.compute_site_episodes(read_valid_detections(spark, data_dir))
