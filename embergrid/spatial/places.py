"""Per-cell time series metrics: persistent heat sources, fire return intervals and radiative energy.

Each job first aggregates a cell to distinct days or minutes, so the time range bounds the row count of skewed cells.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lead,
    month,
    sequence,
    unix_seconds,
    when,
)

from embergrid.functions.names import VEGETATION_FIRE
from embergrid.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS

_PERIOD_S = 30 * SECONDS_PER_DAY


def find_persistent_cells(
    detections: DataFrame, cells_per_degree: int = 16, min_months: int = 6
) -> DataFrame:
    """Return cells active in at least `min_months` of a year, flagged `suspect` if mostly labelled vegetation fire."""
    monthly_counts = (
        assign_grid_cells(detections, cells_per_degree)
        .groupBy(*CELL_KEYS, "acq_year", month("acq_date"))
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, day(acq_date)))) AS days"),
            count("*").alias("n"),
            count_if(col("type") == VEGETATION_FIRE).alias("vegetation"),
            count_if(col("daynight") == "N").alias("night"),
        )
    )
    return (
        monthly_counts.groupBy(*CELL_KEYS, "acq_year")
        .agg(
            count("*").cast("int").alias("active_months"),
            F.sum("days").cast("int").alias("active_days"),
            F.sum("n").alias("n_detections"),
            F.sum("vegetation").alias("n_vegetation"),
            (F.sum("night") / F.sum("n")).alias("night_share"),
            (2 * F.sum("vegetation") > F.sum("n")).alias("suspect"),
        )
        .filter(col("active_months") >= min_months)
    )


def compute_return_intervals(
    fires: DataFrame, cells_per_degree: int = 16, gap_threshold_days: int = 90
) -> DataFrame:
    """Compute fire return intervals for cells that burn again after a gap of more than `gap_threshold_days`."""
    gap_days = datediff(
        "acq_date",
        lag("acq_date").over(Window.partitionBy(*CELL_KEYS).orderBy("acq_date")),
    )
    return_interval = when(col("pause") > gap_threshold_days, col("pause"))
    return (
        assign_grid_cells(fires, cells_per_degree)
        .select(*CELL_KEYS, "acq_date")
        .distinct()
        .withColumn("pause", gap_days)
        .groupBy(*CELL_KEYS)
        .agg(
            count(return_interval).cast("int").alias("n_returns"),
            F.min(return_interval).alias("min_days"),
            avg(return_interval).alias("mean_days"),
            F.min("acq_date").alias("first_date"),
            F.max("acq_date").alias("last_date"),
        )
        .filter("n_returns > 0")
    )


def compute_radiative_energy(
    fires: DataFrame, cells_per_degree: int = 4, max_gap_hours: int = 12
) -> DataFrame:
    """Compute radiative energy per cell and year by trapezoidal integration of fire power between overpasses.

    The window is partitioned by cell and 30-day period. Overpasses at the start of a period are also
    replicated into the previous period, where they close its last interval.
    """
    max_gap_s = max_gap_hours * SECONDS_PER_HOUR
    epoch_second = col("second")
    acq_period = floor(epoch_second / _PERIOD_S)
    period_window = Window.partitionBy(*CELL_KEYS, "period").orderBy("second")
    return (
        assign_grid_cells(fires.filter("frp > 0"), cells_per_degree)
        .groupBy(
            *CELL_KEYS,
            "acq_year",
            unix_seconds("acq_timestamp").alias("second"),
            "latitude",
            "longitude"
        )
        .agg(F.max("frp").alias("frp"))
        .groupBy(*CELL_KEYS, "acq_year", "second")
        .agg(F.sum("frp").alias("power"))
        .withColumn(
            "period",
            explode(
                sequence(floor((epoch_second - max_gap_s) / _PERIOD_S), acq_period)
            ),
        )
        .withColumn("duration", lead("second").over(period_window) - epoch_second)
        .withColumn(
            "mean_power", (col("power") + lead("power").over(period_window)) / 2
        )
        .filter((col("period") == acq_period) & (col("duration") <= max_gap_s))
        .groupBy(*CELL_KEYS, "acq_year")
        .agg(
            count("*").alias("n_intervals"),
            (F.sum("duration") / SECONDS_PER_HOUR).alias("burning_hours"),
            expr("sum(mean_power * duration) AS energy_mj"),
        )
    )
