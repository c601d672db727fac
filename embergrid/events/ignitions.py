"""Trace burned cells back through adjacent cells to their ignition points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    datediff,
    struct,
    transform,
    when,
)

from embergrid.functions.geo import PIXEL_GRID
from embergrid.operators.graphs import trace_to_roots
from embergrid.operators.grid import (
    node_date,
    pack_node,
    unpack_node,
    with_neighbourhood,
)
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS

MAX_SPREAD_DAYS = 3


def trace_ignitions(
    fires: DataFrame, max_spread_days: int = MAX_SPREAD_DAYS
) -> DataFrame:
    """Return the ignition cell, hop count and days since ignition for each year and burned cell.

    A cell's parent is a neighbour that first burned one to `max_spread_days` days before it. The most recent
    one is chosen, with ties broken by lowest row and column. A cell with no parent is an ignition point.
    Every hop goes back at least a day, so the year bounds the depth and size of each tree.
    """
    burned_cells = (
        assign_grid_cells(fires, PIXEL_GRID, wrap=True)
        .groupBy("acq_year", *CELL_KEYS)
        .agg(pack_node(F.min("acq_date"), *map(col, CELL_KEYS)).alias("node"))
    )

    def to_parent_candidate(neighbour: Column) -> Column:
        delay = datediff(node_date("node"), node_date(neighbour))
        return when(
            delay.between(1, max_spread_days),
            struct(delay.alias("delay"), neighbour.alias("node")),
        )

    neighbourhoods = with_neighbourhood(
        burned_cells, PIXEL_GRID, {"around": collect_list("node")}, ["acq_year"]
    )
    parents = neighbourhoods.withColumn(
        "parent", array_min(transform("around", to_parent_candidate))["node"]
    )
    return (
        trace_to_roots(parents)
        .select(
            *unpack_node("node", "burn_date", *CELL_KEYS),
            *unpack_node("root", "ignition_date", "ignition_y", "ignition_x"),
            "hops",
        )
        .selectExpr(
            "bigint(year(burn_date)) AS acq_year",
            *CELL_KEYS,
            "burn_date",
            "ignition_y",
            "ignition_x",
            "hops",
            "datediff(burn_date, ignition_date) AS spread_days",
        )
    )
