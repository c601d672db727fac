"""Alerts for grid cells where vegetation fire counts surge relative to the previous 24 hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from embergrid.functions.times import SECONDS_PER_HOUR, utc_date, year_and_month
from embergrid.plans.observations import filter_vegetation_fires, assign_grid_cells
from embergrid.schemas import (
    ARRIVAL_ORDER,
    BOOLEAN,
    CELL_KEYS,
    DOUBLE,
    INT,
    LONG,
    MONTH_KEYS,
    TIMESTAMP,
    build_schema,
)
from embergrid.sources.merging import merge_aggregates
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize
from embergrid.streaming.job import StreamJob

SLOT_S = 6 * SECONDS_PER_HOUR
SLOTS_PER_WINDOW = 4

SLOT_SCHEMA = build_schema(
    cell_y=INT,
    cell_x=INT,
    slot=LONG,
    n_fires=LONG,
    total_frp=DOUBLE,
    year=INT,
    month=INT,
)
ALERT_SCHEMA = build_schema(
    cell_y=INT,
    cell_x=INT,
    window_start=TIMESTAMP,
    n_fires=LONG,
    total_frp=DOUBLE,
    withdrawn=BOOLEAN,
    year=INT,
    month=INT,
)


def alert_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of all alerts ever raised, one per cell and window; `withdrawn` if retracted by late data."""
    return PartitionedTable(spark, f"{root}/alerts", ALERT_SCHEMA, MONTH_KEYS)


def standing_alerts(stored: DataFrame) -> DataFrame:
    """Filter rows of the alert table to the alerts that have not been withdrawn."""
    return stored.filter("NOT withdrawn").drop("withdrawn", *MONTH_KEYS)


def raise_alerts(
    feed: DataFrame,
    root: str,
    cells_per_degree: int = 1,
    min_fires: int = 5,
    factor: int = 3,
) -> StreamJob:
    """Alert on sliding 24-hour windows with at least `min_fires` and `factor` times the previous 24 hours' count.

    Fire counts are stored per cell and six-hour slot. Each batch updates its slots and re-evaluates
    only the windows that include those slots in their own or their previous 24 hours.
    """
    slot = floor(unix_seconds("acq_timestamp") / SLOT_S).alias("slot")
    stream = assign_grid_cells(filter_vegetation_fires(feed), cells_per_degree).select(
        *ARRIVAL_ORDER, *CELL_KEYS, slot, "frp"
    )
    is_surge = (col("n_fires") >= min_fires) & (
        col("n_fires") >= factor * col("n_previous")
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        slots = PartitionedTable(spark, f"{root}/slots", SLOT_SCHEMA, MONTH_KEYS)
        alerts = alert_table(spark, root).recover()
        batch_counts = batch_df.selectExpr(
            *CELL_KEYS, "slot", "1L AS n_fires", "frp AS total_frp"
        )
        batch_counts = materialize(
            _aggregate_slots(_with_window_start(batch_counts, "slot"))
        )
        merge_aggregates(slots, batch_counts, _aggregate_slots, batch_id)

        max_offset = 2 * SLOTS_PER_WINDOW - 1
        boundary_slots = batch_counts.select(
            explode(array(col("slot") - max_offset, col("slot") + max_offset)).alias(
                "slot"
            )
        )
        months = slots.partitions_of(_with_window_start(boundary_slots, "slot"))
        evaluated_windows = _aggregate_affected_windows(
            batch_counts, slots.read(months)
        ).withColumn("withdrawn", ~is_surge)
        alerts.rewrite(_upsert_alerts(alerts.read(months), evaluated_windows))

    return StreamJob(stream, root, process_batch)


def _with_window_start(df: DataFrame, slot_column: str) -> DataFrame:
    with_start = df.withColumn(
        "window_start", timestamp_seconds(col(slot_column) * SLOT_S)
    )
    return with_start.withColumns(year_and_month(utc_date("window_start")))


def _aggregate_slots(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_fires", "total_frp"))
    return counts.groupBy(*CELL_KEYS, "slot", *MONTH_KEYS).agg(*sums)


def _aggregate_affected_windows(
    changed_slots: DataFrame, slots: DataFrame
) -> DataFrame:
    """Aggregate the windows with a changed slot in their own or their previous 24 hours, keyed by first slot."""
    slot = col("slot")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    change_markers = changed_slots.select(
        *CELL_KEYS, "slot", lit(True).alias("changed")
    )
    windows = (
        slots.join(
            changed_slots.select(*CELL_KEYS).distinct(), list(CELL_KEYS), "left_semi"
        )
        .unionByName(change_markers, allowMissingColumns=True)
        .withColumn(
            "first",
            explode(sequence(slot - (SLOTS_PER_WINDOW - 1), slot + SLOTS_PER_WINDOW)),
        )
        .groupBy(*CELL_KEYS, "first")
        .agg(
            sum_if("n_fires", slot >= col("first")).alias("n_fires"),
            sum_if("total_frp", slot >= col("first")).alias("total_frp"),
            sum_if("n_fires", slot < col("first")).alias("n_previous"),
            bool_or("changed").alias("changed"),
        )
    )
    return _with_window_start(
        windows.filter("changed").fillna({"n_fires": 0, "n_previous": 0}), "first"
    )


def _upsert_alerts(stored: DataFrame, evaluated_windows: DataFrame) -> DataFrame:
    """Upsert evaluated windows into the stored alerts. A non-surge window is kept only if it previously alerted."""
    join_keys = [*CELL_KEYS, "window_start"]
    alert_struct = struct(*ALERT_SCHEMA.names)
    return (
        stored.select(*join_keys, alert_struct.alias("old"))
        .join(
            evaluated_windows.select(*join_keys, alert_struct.alias("new")),
            join_keys,
            "full",
        )
        .filter("old IS NOT NULL OR NOT new.withdrawn")
        .select(coalesce("new", "old").alias("alert"))
        .select("alert.*")
    )
