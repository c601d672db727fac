"""Density-based clustering (DBSCAN) of volcano, industrial and offshore detections into sites on the pixel grid.

A cell is a core cell if it and its neighbours total at least `min_detections`. Adjacent core cells form a site,
identified by its lowest core cell id. Other cells join the adjacent site with the lowest id, or are dropped as noise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    lag,
    least,
    lit,
    struct,
)

from embergrid.functions.geo import PIXEL_GRID
from embergrid.functions.names import STATIC_TYPES
from embergrid.operators.grid import (
    label_regions,
    pack_node,
    unpack_node,
    with_neighbourhood,
)
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS
from embergrid.sources.workspace import materialize

MIN_DETECTIONS = 5


def cluster_sites(
    detections: DataFrame, min_detections: int = MIN_DETECTIONS
) -> DataFrame:
    """Return one row per site, with its extent, date range and most frequent type."""
    cells = materialize(
        _get_static_detections(detections)
        .groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("n"),
            F.min("acq_date").alias("first_date"),
            F.max("acq_date").alias("last_date"),
            *(
                count_if(col("type") == code).alias(f"n_type_{code}")
                for code in STATIC_TYPES
            ),
        )
    )
    type_sort_keys = [
        struct(-F.sum(f"n_type_{code}"), lit(code).alias("code"))
        for code in STATIC_TYPES
    ]
    return _with_site_name(
        _assign_cells_to_sites(cells, min_detections)
        .groupBy("site")
        .agg(
            count("*").alias("n_cells"),
            F.sum("n").alias("n_detections"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            least(*type_sort_keys)["code"].alias("main_type"),
        )
    )


def compute_site_episodes(
    detections: DataFrame,
    min_detections: int = MIN_DETECTIONS,
    max_inactive_days: int = 30,
) -> DataFrame:
    """Group each site's activity into episodes, such as eruptions or flaring, split at gaps over `max_inactive_days`."""
    cell_days = materialize(
        _get_static_detections(detections)
        .groupBy(*CELL_KEYS, "acq_date")
        .agg(count("*").alias("n"), F.max("frp").alias("frp"))
    )
    site_cells = _assign_cells_to_sites(
        cell_days.groupBy(*CELL_KEYS).agg(F.sum("n").alias("n")), min_detections
    ).select(*CELL_KEYS, "site")
    site_window = Window.partitionBy("site").orderBy("acq_date")
    return _with_site_name(
        cell_days.join(site_cells, list(CELL_KEYS))
        .groupBy("site", "acq_date")
        .agg(F.sum("n").alias("n"), F.max("frp").alias("frp"))
        .withColumn(
            "resumes",
            datediff("acq_date", lag("acq_date").over(site_window)) - 1
            > max_inactive_days,
        )
        .withColumn("episode", count_if("resumes").over(site_window).cast("int") + 1)
        .groupBy("site", "episode")
        .agg(
            F.min("acq_date").alias("start_date"),
            F.max("acq_date").alias("end_date"),
            count("*").cast("int").alias("active_days"),
            F.sum("n").alias("n_detections"),
            F.max("frp").alias("peak_frp"),
        )
    )


def _get_static_detections(detections: DataFrame) -> DataFrame:
    return assign_grid_cells(
        detections.filter(col("type").isin(*STATIC_TYPES)), PIXEL_GRID, wrap=True
    )


def _assign_cells_to_sites(cells: DataFrame, min_detections: int) -> DataFrame:
    """Assign a `site` to each cell based on the detection counts in `n`, dropping noise cells."""
    placeholder_date = date_from_unix_date(lit(0))
    core_cells = (
        with_neighbourhood(cells, PIXEL_GRID, {"n_around": F.sum("n")})
        .filter(col("n_around") >= min_detections)
        .select(
            *CELL_KEYS, pack_node(placeholder_date, *map(col, CELL_KEYS)).alias("node")
        )
    )
    labelled_cells = cells.join(
        label_regions(core_cells, max_gap_days=0), list(CELL_KEYS), "left"
    )
    return with_neighbourhood(
        labelled_cells, PIXEL_GRID, {"site": F.min("region")}
    ).filter("site IS NOT NULL")


def _with_site_name(df: DataFrame) -> DataFrame:
    return df.select(*unpack_node("site", "day", "site_y", "site_x"), "*").drop(
        "day", "site"
    )
