"""Build daily perimeter polygons for large fires."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    cos,
    count,
    date_from_unix_date,
    explode,
    expr,
    radians,
    sequence,
    struct,
    unix_date,
    when,
)

from embergrid.events import rings
from embergrid.events.linking import (
    EVENT_KEY_COLUMNS,
    cells_east_of_origin,
    unpack_event_id,
)
from embergrid.functions.geo import KM_PER_DEGREE, PIXEL_GRID, cell_centre_degrees
from embergrid.operators.grid import node_cell, node_date, unpack_node
from embergrid.operators.joins import lookup_join, disable_broadcast
from embergrid.schemas import CELL_KEYS
from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize

# Pickle the module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(rings)

LARGE_FIRE_CELLS = 10

# A cell's four corners as (north offset, east offset, quadrant the cell occupies relative to that corner).
_CELL_CORNER_OFFSETS = (
    (1, 1, rings.SOUTH_WEST),
    (1, 0, rings.SOUTH_EAST),
    (0, 1, rings.NORTH_WEST),
    (0, 0, rings.NORTH_EAST),
)


def build_daily_perimeters(
    nodes: DataFrame, min_cells: int = LARGE_FIRE_CELLS
) -> DataFrame:
    """Build the cumulative burn perimeter for each active date of events with at least `min_cells` cells.

    `nodes` is the output of `build_event_nodes`. `outline_wkt` is a valid MULTIPOLYGON whose holes are unburned
    islands. Longitudes stay within 180 degrees of the event's origin, so they extend past 180 or -180 when a fire
    crosses the antimeridian. Spark finds the perimeter corners; only those are sent to Python for ring assembly.
    """
    epoch_day = unix_date(node_date("node"))
    by_cell = nodes.groupBy("event", node_cell("node"))
    cells = by_cell.agg(
        F.min("node").alias("first_burn"), F.max(epoch_day).alias("last_day")
    )
    event_sizes = cells.groupBy("event").agg(
        count("*").alias("size"), F.max("last_day").alias("last_day")
    )
    large_events = materialize(
        event_sizes.filter(col("size") >= min_cells).drop("size")
    )
    burned_cells = materialize(
        lookup_join(cells.select("event", "first_burn"), large_events, ["event"])
        .select(
            "event",
            "last_day",
            *unpack_node("event", *EVENT_KEY_COLUMNS),
            *unpack_node("first_burn", "burn_date", *CELL_KEYS),
        )
        .withColumns(
            {
                "cell_x": col("origin_x") + cells_east_of_origin(),
                "day": unix_date("burn_date"),
            }
        )
        .select("event", "day", "last_day", *CELL_KEYS)
    )
    active_days = lookup_join(nodes, large_events, ["event"], "left_semi").select(
        "event", epoch_day.alias("day")
    )
    daily = _compute_cumulative_burned_area(burned_cells, active_days).join(
        disable_broadcast(_find_daily_corners(burned_cells)), ["event", "day"]
    )
    perimeters = daily.withColumns(
        {
            "acq_date": date_from_unix_date("day"),
            "outline": _corners_to_wkt(col("corners")),
        }
    )
    return unpack_event_id(
        perimeters.select("event", "acq_date", "n_cells", "area_km2", "outline.*")
    )


def _compute_cumulative_burned_area(
    burned_cells: DataFrame, active_days: DataFrame
) -> DataFrame:
    """Compute running totals of `n_cells` and `area_km2` per event and active day."""
    cell_area = (KM_PER_DEGREE / PIXEL_GRID) ** 2 * cos(
        radians(cell_centre_degrees("cell_y", PIXEL_GRID))
    )
    cumulative_window = Window.partitionBy("event").orderBy("day")
    return (
        burned_cells.unionByName(active_days, allowMissingColumns=True)
        .groupBy("event", "day")
        .agg(count("cell_y").alias("n_cells"), F.sum(cell_area).alias("area_km2"))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("n_cells", "area_km2")
            }
        )
    )


def _find_daily_corners(burned_cells: DataFrame) -> DataFrame:
    """Collect the perimeter `corners` per event and day.

    A grid point is on the perimeter from the day the first of its four cells burns until the last one does,
    so interior points generate no rows for later days.
    """
    offsets_sql = ", ".join(
        "struct({} AS north, {} AS east, {} AS quadrant)".format(*offset)
        for offset in _CELL_CORNER_OFFSETS
    )
    burn_days = {
        quadrant: F.min(when(col("quadrant") == quadrant, col("day")))
        for quadrant in rings.QUADRANTS
    }
    last_exposed = when(count("*") == 4, F.max("day") - 1).otherwise(F.max("last_day"))
    pattern = sum(
        when(col(f"day_{quadrant}") <= col("day"), quadrant).otherwise(0)
        for quadrant in burn_days
    )
    return (
        burned_cells.selectExpr("*", f"inline(array({offsets_sql}))")
        .groupBy("event", expr("cell_y + north AS y"), expr("cell_x + east AS x"))
        .agg(
            F.min("day").alias("first_exposed"),
            last_exposed.alias("last_exposed"),
            *(
                burn_day.alias(f"day_{quadrant}")
                for quadrant, burn_day in burn_days.items()
            ),
        )
        .filter("first_exposed <= last_exposed")
        .withColumn("day", explode(sequence("first_exposed", "last_exposed")))
        .select("event", "day", "y", "x", pattern.alias("pattern"))
        .filter(col("pattern").isin(*rings.CORNER_PATTERNS))
        .repartition(get_shuffle_partitions(burned_cells.sparkSession), "event", "day")
        .groupBy("event", "day")
        .agg(collect_list(struct("y", "x", "pattern")).alias("corners"))
    )


def _corners_to_wkt(corners: Column) -> Column:
    @arrow_udf("n_polygons int, n_islands int, outline_wkt string")
    def polygonize(outlines: pa.Array) -> pa.Array:
        return rings.draw(outlines, PIXEL_GRID)

    return polygonize(corners)
