"""Proximity searches by great-circle distance, implemented as equi-joins on equal-area tiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_distinct,
    size,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from embergrid.functions.geo import (
    PIXEL_GRID,
    cell_centre_degrees,
    great_circle_km,
    squared_chord,
    km_to_squared_chord,
    unit_vector,
)
from embergrid.functions.names import SATELLITES, STATIC_TYPES, VEGETATION_FIRE
from embergrid.functions.validity import has_valid_position
from embergrid.operators.joins import lookup_join
from embergrid.operators.nearby import POINT_COLUMNS, summarise_nearby
from embergrid.operators.projection import with_columns_once
from embergrid.operators.tiles import (
    TILE_KEYS,
    assign_tile,
    explode_tiles_within_radius,
)
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS
from embergrid.sources.workspace import materialize

DETECTION_KEY = ("acq_timestamp", "latitude", "longitude")


def match_satellites(
    fires: DataFrame, radius_km: float = 2.0, max_minutes: int = 240, **task_sizes: int
) -> DataFrame:
    """For each distinct Terra detection, count nearby Aqua detections and find the minimum distance and time gap.

    `task_sizes` are passed to `summarise_nearby`; they affect how work is distributed, never the result.
    """
    detections = fires.filter(has_valid_position()).withColumn(
        "second", unix_seconds("acq_timestamp")
    )
    terra, aqua = (
        detections.filter(col("satellite") == satellite).select(*POINT_COLUMNS)
        for satellite in SATELLITES
    )
    return (
        summarise_nearby(terra, aqua, radius_km, 60 * max_minutes, **task_sizes)
        .withColumn("acq_timestamp", timestamp_seconds("second"))
        .selectExpr(
            *DETECTION_KEY,
            "n_matches",
            "nearest_km",
            "int(least_gap DIV 60) AS least_minutes",
        )
    )


def find_static_sources(detections: DataFrame, min_dates: int = 3) -> DataFrame:
    """Return the centres of cells with volcano, industrial or offshore detections on at least `min_dates` dates."""
    latitude, longitude = (cell_centre_degrees(axis, PIXEL_GRID) for axis in CELL_KEYS)
    # Cells at latitude 90 have their centres just past the pole, on the opposite meridian.
    is_past_pole = latitude > 90
    return (
        assign_grid_cells(
            detections.filter(col("type").isin(*STATIC_TYPES)), PIXEL_GRID
        )
        .groupBy(*CELL_KEYS)
        .agg(count_distinct("acq_date").alias("n_dates"))
        .filter(col("n_dates") >= min_dates)
        .select(
            when(is_past_pole, 180 - latitude).otherwise(latitude).alias("latitude"),
            when(is_past_pole, longitude + 180).otherwise(longitude).alias("longitude"),
        )
    )


def find_fires_near_sources(
    detections: DataFrame, sources: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Return vegetation fires within `radius_km` of a source, with the source count and nearest distance.

    Candidate sources are collected into one array per tile, whose size is bounded by the grid used in
    `find_static_sources`. Each fire therefore joins at most one row, avoiding fan-out and re-aggregation.
    """
    source_tiles = explode_tiles_within_radius(sources, radius_km, tile_km=radius_km)
    sources_by_tile = materialize(
        source_tiles.groupBy(*TILE_KEYS).agg(
            collect_list(unit_vector()).alias("sources")
        )
    )
    fires = detections.filter(
        has_valid_position() & (col("type") == VEGETATION_FIRE)
    ).select("country", *DETECTION_KEY)
    squared_chords = transform(
        "sources", lambda source: squared_chord(col("point"), source)
    )
    return (
        lookup_join(assign_tile(fires, tile_km=radius_km), sources_by_tile, TILE_KEYS)
        .transform(with_columns_once, {"point": unit_vector()})
        .transform(
            with_columns_once,
            {
                "close": F.filter(
                    squared_chords, lambda x: x <= km_to_squared_chord(radius_km)
                )
            },
        )
        .filter("size(close) > 0")
        .select(
            *fires.columns,
            size("close").cast("long").alias("n_sources"),
            great_circle_km(array_min("close")).alias("nearest_km"),
        )
    )
