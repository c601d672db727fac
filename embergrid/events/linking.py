"""Cluster detections into fire events by spatiotemporal adjacency.

A node is a (date, pixel-grid cell) pair with at least one fire. Nodes are linked if they are at most one cell
and `MAX_GAP_DAYS` apart, including across borders, year boundaries and the antimeridian. An event is a
connected component, identified by its minimum node: start_date, origin_y and origin_x.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod

from embergrid.functions.geo import PIXEL_GRID
from embergrid.operators.grid import (
    label_regions,
    node_cell,
    node_date,
    pack_node,
    unpack_node,
)
from embergrid.plans.observations import assign_grid_cells

# Cloud cover and gaps between orbits can hide an active fire for a day.
MAX_GAP_DAYS = 2
EVENT_KEY_COLUMNS = ("start_date", "origin_y", "origin_x")


def with_node_id(fires: DataFrame) -> DataFrame:
    """Add the packed `node` ID, dropping fires with invalid coordinates."""
    node_id = pack_node(col("acq_date"), col("cell_y"), col("cell_x"))
    return assign_grid_cells(fires, PIXEL_GRID, wrap=True).withColumn("node", node_id)


def with_event_id(nodes: DataFrame, known_event: str | None = None) -> DataFrame:
    """Add `event`, the minimum node ID in each node's connected component."""
    return label_regions(nodes, MAX_GAP_DAYS, known_event).withColumnRenamed(
        "region", "event"
    )


def unpack_event_id(df: DataFrame) -> DataFrame:
    """Replace the packed `event` ID with its three key columns."""
    return df.select(*unpack_node("event", *EVENT_KEY_COLUMNS), "*").drop("event")


def cells_east_of_origin() -> Column:
    """Return the shortest signed eastward offset from `origin_x` to `cell_x`, wrapping at the antimeridian."""
    half_globe_cells = 180 * PIXEL_GRID
    return (
        pmod(
            col("cell_x") - col("origin_x") + half_globe_cells,
            lit(2 * half_globe_cells),
        )
        - half_globe_cells
    )


def build_event_nodes(fires: DataFrame) -> DataFrame:
    """Return one row per node with its `n_fires` count and `event` ID."""
    return with_event_id(
        with_node_id(fires).groupBy("node").agg(count("*").alias("n_fires"))
    )


def summarise_events(fires: DataFrame) -> DataFrame:
    """Return one row per event with its date range, size, country count and total fire radiative power."""
    nodes = (
        with_node_id(fires)
        .groupBy("node", "country")
        .agg(count("*").alias("n"), F.sum("frp").alias("frp"))
    )
    return unpack_event_id(
        with_event_id(nodes)
        .groupBy("event")
        .agg(
            F.max(node_date("node")).alias("end_date"),
            F.sum("n").alias("n_fires"),
            count_distinct(node_cell("node")).alias("n_cells"),
            count_distinct("country").cast("int").alias("n_countries"),
            F.sum("frp").alias("total_frp"),
        )
    )


def compute_daily_growth(nodes: DataFrame, min_dates: int = 2) -> DataFrame:
    """Count active, new and cumulative cells per day for events active on at least `min_dates` dates.

    `nodes` is the output of `build_event_nodes`.
    """
    active_cells = nodes.select("event", node_date("node").alias("acq_date"), "n_fires")
    first_burns = nodes.groupBy("event", node_cell("node").alias("cell")).agg(
        F.min(node_date("node")).alias("acq_date")
    )
    event_window = Window.partitionBy("event")
    return unpack_event_id(
        active_cells.unionByName(first_burns, allowMissingColumns=True)
        .groupBy("event", "acq_date")
        .agg(
            F.sum("n_fires").alias("n_fires"),
            count("n_fires").alias("active_cells"),
            count("cell").alias("new_cells"),
        )
        .withColumn(
            "cells_so_far", F.sum("new_cells").over(event_window.orderBy("acq_date"))
        )
        .withColumn("n_dates", count("*").over(event_window))
        .filter(col("n_dates") >= min_dates)
        .drop("n_dates")
    )
