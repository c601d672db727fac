"""Approximately equal-area tiles that turn distance and overlap searches into equi-joins.

The globe is divided into latitude bands, and each band into as many columns as fit its circumference.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    when,
)

from embergrid.functions.geo import KM_PER_DEGREE

TILE_KEYS = ("tile_band", "tile_column")

# Pads the search radius so that floating-point error cannot drop a match on a tile boundary.
_RADIUS_MARGIN = 1.0001


def band_area_fraction(latitude: Column, band: Column, tile_km: float) -> Column:
    """Return the fraction of a band's area that lies south of `latitude`, from 0 to 1."""
    south, north = (_band_latitude(edge, tile_km) for edge in (band, band + 1))
    clamped_lat = greatest(south, least(north, radians(latitude)))
    return (sin(clamped_lat) - sin(south)) / (sin(north) - sin(south))


def column_position(longitude: Column, band: Column, tile_km: float) -> Column:
    """Convert a longitude to a fractional column offset from -180. Its floor is the unwrapped column index."""
    return (longitude + 180) / 360 * _column_count(band, tile_km)


def tile_area_km2(band: Column, tile_km: float) -> Column:
    """Return the surface area of one tile in the given band."""
    height_km = 180 * KM_PER_DEGREE / _band_count(tile_km)
    return height_km * _band_length_km(band, tile_km) / _column_count(band, tile_km)


def assign_tile(points_df: DataFrame, tile_km: float) -> DataFrame:
    """Add the keys of the tile that contains each row's latitude and longitude."""
    band = col("tile_band")
    column_index = floor(column_position(col("longitude"), band, tile_km))
    banded_df = points_df.withColumn("tile_band", _band_index(col("latitude"), tile_km))
    return banded_df.withColumn(
        "tile_column", pmod(column_index, _column_count(band, tile_km))
    )


def explode_overlapping_tiles(
    df: DataFrame,
    south: Column,
    north: Column,
    west: Column,
    east: Column,
    tile_km: float,
    num_partitions: int | None = None,
) -> DataFrame:
    """Explode each row into one row per tile that its bounding box overlaps, including across the antimeridian.

    `unwrapped_column` is the tile's column on the scale of `column_position`. If `num_partitions` is set, rows
    are repartitioned after exploding bands and before exploding columns, which helps with very large boxes.
    """
    band = col("tile_band")
    num_columns = _column_count(band, tile_km)
    first_column = floor(column_position(west, band, tile_km))
    last_column = least(
        floor(column_position(east, band, tile_km)), first_column + num_columns - 1
    )
    bands_df = df.withColumn(
        "tile_band",
        explode(sequence(_band_index(south, tile_km), _band_index(north, tile_km))),
    )
    return (
        (
            bands_df.repartition(num_partitions, *bands_df.columns)
            if num_partitions
            else bands_df
        )
        .withColumn("unwrapped_column", explode(sequence(first_column, last_column)))
        .withColumn("tile_column", pmod(col("unwrapped_column"), num_columns))
    )


def explode_tiles_within_radius(
    points_df: DataFrame, radius_km: float, tile_km: float
) -> DataFrame:
    """Explode each point into one row per tile that may contain a location within `radius_km` of it."""
    latitude = col("latitude")
    longitude = col("longitude")
    radius_deg = radius_km / KM_PER_DEGREE * _RADIUS_MARGIN
    nonpolar_lon_delta = degrees(
        asin(sin(radians(lit(radius_deg))) / cos(radians(latitude)))
    )
    lon_delta = when(F.abs(latitude) + radius_deg < 90, nonpolar_lon_delta).otherwise(
        180.0
    )
    bbox = (
        latitude - radius_deg,
        latitude + radius_deg,
        longitude - lon_delta,
        longitude + lon_delta,
    )
    return explode_overlapping_tiles(points_df, *bbox, tile_km).drop("unwrapped_column")


def _band_count(tile_km: float) -> int:
    return max(1, int(180 * KM_PER_DEGREE / tile_km))


def _band_index(latitude: Column, tile_km: float) -> Column:
    num_bands = _band_count(tile_km)
    return greatest(
        lit(0), least(floor((latitude + 90) / 180 * num_bands), lit(num_bands - 1))
    )


def _band_latitude(bands_from_south_pole: Column, tile_km: float) -> Column:
    """Convert a band offset from the South Pole to a latitude in radians."""
    return bands_from_south_pole * (math.pi / _band_count(tile_km)) - math.pi / 2


def _band_length_km(band: Column, tile_km: float) -> Column:
    return 360 * KM_PER_DEGREE * cos(_band_latitude(band + 0.5, tile_km))


def _column_count(band: Column, tile_km: float) -> Column:
    return greatest(lit(1), floor(_band_length_km(band, tile_km) / tile_km))
