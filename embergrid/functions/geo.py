"""Map grids and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    expr,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180

# 1/64 degree (about 1.7 km) is the power-of-two resolution closest to the instrument's pixel size.
PIXEL_GRID = 64


def grid_cell(cells_per_degree: int, wrap: bool = False) -> dict[str, Column]:
    """Return `cell_y` and `cell_x` for a row's coordinates. With `wrap`, longitude 180 is treated as -180."""
    coords_sql = {
        "cell_y": "latitude",
        "cell_x": "if(longitude = 180, -180, longitude)" if wrap else "longitude",
    }
    return {
        axis: expr(f"try_cast(floor({cells_per_degree} * {coord}) AS INT)")
        for axis, coord in coords_sql.items()
    }


def cell_centre_degrees(index_col: str, cells_per_degree: int) -> Column:
    """Return the latitude or longitude of a cell's centre."""
    return (col(index_col) + 0.5) / cells_per_degree


def bearing_degrees(north_km: Column, east_km: Column) -> Column:
    """Return the compass bearing of a short displacement in [0, 360), or null for zero displacement."""
    return when(
        (north_km != 0) | (east_km != 0),
        (degrees(atan2(east_km, north_km)) + 360) % 360,
    )


def unit_vector(
    latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> Column:
    """Convert coordinates to (x, y, z) on the unit sphere, so distances can be compared without trigonometry."""
    lat_rad = radians(latitude_col)
    lon_rad = radians(longitude_col)
    x = cos(lat_rad) * cos(lon_rad)
    y = cos(lat_rad) * sin(lon_rad)
    return struct(x.alias("x"), y.alias("y"), sin(lat_rad).alias("z"))


def squared_chord(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two unit vectors, which increases with great-circle distance."""
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    return dx * dx + dy * dy + dz * dz


def km_to_squared_chord(km: float) -> float:
    """Convert a great-circle distance in km to a squared chord length on the unit sphere."""
    return (2 * math.sin(km / EARTH_RADIUS_KM / 2)) ** 2


def great_circle_km(chord_squared: Column) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * asin(sqrt(chord_squared) / 2)
