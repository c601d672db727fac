"""Predict on a fire's first day whether it will grow large."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    log,
    log1p,
    unix_date,
    zeroifnull,
)

from embergrid.events.linking import (
    MAX_GAP_DAYS,
    with_event_id,
    unpack_event_id,
    with_node_id,
)
from embergrid.events.perimeters import LARGE_FIRE_CELLS
from embergrid.functions.geo import PIXEL_GRID
from embergrid.models.features import null_if_out_of_range
from embergrid.models.logistic import LogisticModel
from embergrid.operators.grid import node_cell, node_date, with_neighbourhood
from embergrid.operators.joins import disable_broadcast
from embergrid.schemas import CELL_KEYS
from embergrid.sources.workspace import materialize

REGION_CELLS = 32
RECENT_DAYS = 14

_COUNT_FEATURES = (
    "cells_around",
    "cells_further",
    "power",
    "power_around",
    "recent_cells",
)
_RATIO_FEATURES = ("confidence", "at_night", "usual_clustering")


def build_fire_start_examples(fires_df: DataFrame) -> DataFrame:
    """Build one example per event: its identifier, `end_date`, `grew_large` and first-day features at its origin.

    Features are computed for every node before event linking, so later links cannot leak into them.
    """
    nodes_df = (
        with_node_id(fires_df)
        .groupBy("node", "acq_date", *CELL_KEYS)
        .agg(
            zeroifnull(F.max(null_if_out_of_range("frp", 0, 1e5))).alias("power"),
            coalesce(
                F.max(null_if_out_of_range("confidence", 0, 100)) / 100, lit(0.5)
            ).alias("confidence"),
            bool_or(col("daynight").eqNullSafe("N")).alias("at_night"),
        )
    )
    nodes_df = materialize(nodes_df)
    labels_df = (
        with_event_id(nodes_df.select("node"))
        .groupBy("event")
        .agg(
            F.max(node_date("node")).alias("end_date"),
            (count_distinct(node_cell("node")) >= LARGE_FIRE_CELLS).alias("grew_large"),
        )
    )
    features_df = _add_neighbourhood_features(nodes_df).select(
        col("node").alias("event"), *_COUNT_FEATURES, *_RATIO_FEATURES
    )
    return unpack_event_id(features_df.join(disable_broadcast(labels_df), "event"))


def filter_finalized_before(examples_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep examples whose events are final, meaning no detection on or after `cutoff_date` can extend them."""
    return examples_df.filter(col("end_date") < cutoff_date - timedelta(MAX_GAP_DAYS))


class GrowthModel(LogisticModel):
    """Predict the probability (`risk`) that a fire from `build_fire_start_examples` grows large."""

    outcome = "grew_large"

    @staticmethod
    def features() -> list[Column]:
        """Return the feature expressions, log-transforming the heavy-tailed count and power features."""
        return [*map(log1p, _COUNT_FEATURES), *map(col, _RATIO_FEATURES)]


def _add_neighbourhood_features(nodes_df: DataFrame) -> DataFrame:
    """Add features for same-day fire activity within one and two cells, and for the region's prior activity."""
    neighbour_aggregates = {"cells_around": count("*"), "power_around": F.sum("power")}
    nodes_df = with_neighbourhood(
        nodes_df, PIXEL_GRID, neighbour_aggregates, ["acq_date"]
    )
    nodes_df = with_neighbourhood(
        nodes_df, PIXEL_GRID, {"cells_further": F.sum("cells_around")}, ["acq_date"]
    )
    region_keys = (floor(col(axis) / REGION_CELLS) for axis in CELL_KEYS)
    region_window = Window.partitionBy(*region_keys).orderBy(unix_date("acq_date"))
    history_window = region_window.rangeBetween(Window.unboundedPreceding, -1)
    older_history_window = region_window.rangeBetween(
        Window.unboundedPreceding, -RECENT_DAYS - 1
    )
    return nodes_df.withColumns(
        {
            "recent_cells": count("*").over(history_window)
            - count("*").over(older_history_window),
            "usual_clustering": zeroifnull(
                log(avg("cells_around").over(history_window))
            ),
        }
    )
