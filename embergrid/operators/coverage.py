"""Estimate the area of a union of rectangles using bitmaps that Spark partially aggregates before the shuffle.

Each 2 km tile is sampled on a lattice of 819 points: thirteen 7 x 9 grids, each stored in a 64-bit word and
offset so that the points fall on evenly spaced lines along both axes. A rectangle sets the bits of the
points it covers, `bit_or` computes the union, and the bit count gives the area. Each task shuffles only
one bitmap per group and tile, regardless of how many rectangles overlap there.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from embergrid.operators import tiles
from embergrid.session import get_shuffle_partitions

_TILE_KM = 2.0
_ROWS, _COLUMNS = 7, 9

# Consecutive Fibonacci numbers: grid k is offset by k steps east and 8k steps north, modulo 13.
_GRIDS, _NORTH_SHIFT = 13, 8


def compute_union_area(
    boxes: DataFrame, keys: Sequence[str], is_oversized: Column
) -> DataFrame:
    """Compute `union_km2` per group from boxes with `south`, `north`, `west` and `east` bounds in degrees.

    Edge resolution is about 20 m. The error is unbiased, so it averages out over many boxes. Boxes matching
    `is_oversized` cover so many tiles that each is split across tasks, which does not affect the result.
    """
    south, north, west, east = (
        col(side) for side in ("south", "north", "west", "east")
    )
    band = col("tile_band")
    column = col("unwrapped_column")
    tiling_args = (south, north, west, east, _TILE_KM)
    regular = tiles.explode_overlapping_tiles(boxes.filter(~is_oversized), *tiling_args)
    oversized = tiles.explode_overlapping_tiles(
        boxes.filter(is_oversized).distinct(),
        *tiling_args,
        get_shuffle_partitions(boxes.sparkSession),
    )
    clipped = regular.unionByName(oversized).select(
        *keys,
        *tiles.TILE_KEYS,
        _lattice_line_index(
            tiles.band_area_fraction(south, band, _TILE_KM), _ROWS
        ).alias("y_from"),
        _lattice_line_index(
            tiles.band_area_fraction(north, band, _TILE_KM), _ROWS
        ).alias("y_to"),
        _lattice_line_index(
            tiles.column_position(west, band, _TILE_KM) - column, _COLUMNS
        ).alias("x_from"),
        _lattice_line_index(
            tiles.column_position(east, band, _TILE_KM) - column, _COLUMNS
        ).alias("x_to"),
    )
    covered_points_sql = " + ".join(
        f"bit_count(bit_or({_coverage_bitmask_sql(grid_index)}))"
        for grid_index in range(_GRIDS)
    )
    point_area = tiles.tile_area_km2(band, _TILE_KM) / (_GRIDS * _ROWS * _COLUMNS)
    return (
        clipped.groupBy(*keys, *tiles.TILE_KEYS)
        .agg(expr(covered_points_sql).alias("points"))
        .groupBy(*keys)
        .agg(F.sum(col("points") * point_area).alias("union_km2"))
    )


def _lattice_line_index(tile_fraction: Column, points_per_axis: int) -> Column:
    """Clip a box edge to the tile and return the number of lattice lines before it."""
    clipped = greatest(lit(0.0), least(lit(1.0), tile_fraction))
    return (clipped * (points_per_axis * _GRIDS) + 0.5).cast("int")


def _coverage_bitmask_sql(grid_index: int) -> str:
    """Build the SQL expression for the bitmask of one grid's points that fall within a row's lattice bounds."""

    def points_before_sql(bound: str, shift: int) -> str:
        return f"int(({bound} + {_GRIDS - 1 - shift}) DIV {_GRIDS})"

    x_from, x_to = (
        points_before_sql(bound, grid_index) for bound in ("x_from", "x_to")
    )
    y_from, y_to = (
        points_before_sql(bound, grid_index * _NORTH_SHIFT % _GRIDS)
        for bound in ("y_from", "y_to")
    )
    first_column_mask = sum(1 << (_COLUMNS * row) for row in range(_ROWS))
    column_mask = (
        f"(shiftleft(1L, {x_to}) - shiftleft(1L, {x_from})) * {first_column_mask}L"
    )
    row_mask = (
        f"shiftleft(-1L, {_COLUMNS} * {y_from}) ^ shiftleft(-1L, {_COLUMNS} * {y_to})"
    )
    return f"({column_mask}) & ({row_mask})"
