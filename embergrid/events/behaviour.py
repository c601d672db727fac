"""Fire behaviour metrics: spread rate, concurrent events and size distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    hypot,
    lag,
    min_by,
    radians,
    sequence,
    struct,
    unix_date,
    year,
)

from embergrid.events.linking import (
    EVENT_KEY_COLUMNS,
    cells_east_of_origin,
    with_event_id,
    unpack_event_id,
    with_node_id,
)
from embergrid.functions.geo import (
    KM_PER_DEGREE,
    PIXEL_GRID,
    bearing_degrees,
    cell_centre_degrees,
)
from embergrid.functions.numbers import share_of_group
from embergrid.operators.grid import node_cell, node_date, unpack_node
from embergrid.schemas import CELL_KEYS


def compute_spread_rates(nodes: DataFrame) -> DataFrame:
    """Compute the daily movement of the centroid of each event's active cells.

    `nodes` is the output of `build_event_nodes`. `speed_km_per_day` and `bearing` are measured from the
    event's previous active date, so its first date is omitted.
    """
    cell_km = KM_PER_DEGREE / PIXEL_GRID
    event_window = Window.partitionBy("event").orderBy("acq_date")
    longitude_scale = cos(radians(cell_centre_degrees("y", PIXEL_GRID)))
    north_km = (col("y") - lag("y").over(event_window)) * cell_km
    east_km = (col("x") - lag("x").over(event_window)) * cell_km * longitude_scale
    elapsed_days = datediff("acq_date", lag("acq_date").over(event_window))
    return unpack_event_id(
        nodes.select(
            "event",
            *unpack_node("event", *EVENT_KEY_COLUMNS),
            *unpack_node("node", "acq_date", *CELL_KEYS)
        )
        .groupBy("event", "acq_date")
        .agg(
            count("*").alias("active_cells"),
            avg("cell_y").alias("y"),
            avg(cells_east_of_origin()).alias("x"),
        )
        .withColumn("speed_km_per_day", hypot(north_km, east_km) / elapsed_days)
        .withColumn("bearing", bearing_degrees(north_km, east_km))
        .filter("speed_km_per_day IS NOT NULL")
        .drop("y", "x")
    )


def count_concurrent_events(fires: DataFrame) -> DataFrame:
    """Return the peak concurrent event count, earliest peak date and total event-days per country and year.

    An event is active in a country from its first to its last detection there, including days lost to cloud cover.
    """
    country_year = ["country", year("day").cast("long").alias("acq_year")]
    return (
        with_event_id(with_node_id(fires).select("node", "country").distinct())
        .groupBy("event", "country")
        .agg(
            sequence(
                *(unix_date(node_date(agg_func("node"))) for agg_func in (F.min, F.max))
            ).alias("days")
        )
        .select("country", explode("days").alias("epoch_day"))
        .groupBy("country", date_from_unix_date("epoch_day").alias("day"))
        .count()
        .groupBy(*country_year)
        .agg(
            F.max("count").alias("peak_events"),
            min_by("day", struct(-col("count"), "day")).alias("peak_date"),
            F.sum("count").alias("event_days"),
        )
    )


def aggregate_by_size_class(nodes: DataFrame) -> DataFrame:
    """Count events and burned cells by start year and power-of-two size class.

    `nodes` is the output of `build_event_nodes`. Each class covers cell counts in `[min_cells, 2 * min_cells)`.
    """
    min_cells = expr("shiftleft(1L, length(bin(size)) - 1)").alias("min_cells")
    return (
        nodes.groupBy("event")
        .agg(count_distinct(node_cell("node")).alias("size"))
        .groupBy(year(node_date("event")).cast("long").alias("start_year"), min_cells)
        .agg(count("*").alias("n_events"), F.sum("size").alias("n_cells"))
        .withColumn("cell_share", share_of_group("n_cells", "start_year"))
    )
