"""Sessionization of fires per grid cell. Late-arriving fires can extend or merge existing sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor, lit, unix_seconds

from embergrid.functions.times import SECONDS_PER_HOUR, utc_date, year_and_month
from embergrid.operators.joins import lookup_join, disable_broadcast
from embergrid.plans.observations import filter_vegetation_fires, assign_grid_cells
from embergrid.schemas import (
    ARRIVAL_ORDER,
    CELL_KEYS,
    DOUBLE,
    INT,
    LONG,
    MONTH_KEYS,
    TIMESTAMP,
    build_schema,
)
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize
from embergrid.streaming.job import StreamJob

SESSION_SCHEMA = build_schema(
    cell_y=INT,
    cell_x=INT,
    first_acq=TIMESTAMP,
    last_acq=TIMESTAMP,
    n_fires=LONG,
    peak_frp=DOUBLE,
)


def session_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of sessions, including open ones, partitioned by the month of their last fire."""
    return PartitionedTable(
        spark,
        f"{root}/sessions",
        build_schema(SESSION_SCHEMA, year=INT, month=INT),
        MONTH_KEYS,
    )


def track_sessions(
    feed: DataFrame, root: str, cells_per_degree: int = 4, gap_hours: int = 48
) -> StreamJob:
    """Maintain each cell's sessions: sequences of fires with no gap longer than `gap_hours`.

    New fires are merged with the stored session aggregates rather than with the underlying fires.
    Partitions too old to be affected by the batch are pruned, only sessions in the batch's cells are
    merged, and only the month partitions with changed sessions are rewritten.
    """
    gap_s = gap_hours * SECONDS_PER_HOUR
    stream = assign_grid_cells(
        filter_vegetation_fires(feed), cells_per_degree
    ).selectExpr(
        *ARRIVAL_ORDER,
        *CELL_KEYS,
        "acq_timestamp AS first_acq",
        "acq_timestamp AS last_acq",
        "frp AS peak_frp",
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table = session_table(batch_df.sparkSession, root).recover()
        earliest_date = batch_df.agg(F.min(utc_date("first_acq"))).first()[0]
        if earliest_date is None:
            return
        cutoff_date = earliest_date - timedelta(days=gap_hours // 24 + 1)
        months = [
            month
            for month in table.partitions()
            if month >= (cutoff_date.year, cutoff_date.month)
        ]

        # Fires in the same `gap_s` time bucket share a session, so even skewed cells pre-aggregate to few rows.
        bucketed_fires = batch_df.withColumns(
            {"n_fires": lit(1), "run": floor(unix_seconds("first_acq") / gap_s)}
        )
        partial_sessions = materialize(_aggregate_sessions(bucketed_fires))
        stored_sessions = materialize(
            lookup_join(
                table.read(months),
                partial_sessions.select(*CELL_KEYS),
                CELL_KEYS,
                "left_semi",
            )
        )
        merged_sessions = _merge_sessions(
            stored_sessions.drop(*MONTH_KEYS).unionByName(partial_sessions), gap_s
        )
        merged_sessions = materialize(
            merged_sessions.withColumns(year_and_month(utc_date("last_acq")))
        )
        comparison_keys = [*CELL_KEYS, "first_acq", "n_fires"]
        stale_sessions = materialize(
            stored_sessions.join(
                disable_broadcast(merged_sessions), comparison_keys, "left_anti"
            )
        )
        upserts = merged_sessions.join(
            disable_broadcast(stored_sessions), comparison_keys, "left_anti"
        )
        table.replace_rows(
            stale_sessions.select(*CELL_KEYS, "first_acq", *MONTH_KEYS),
            upserts,
            batch_id,
        )

    return StreamJob(stream, root, process_batch)


def _merge_sessions(partial_sessions: DataFrame, gap_s: int) -> DataFrame:
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("first_acq", "last_acq")
    max_previous_end = F.max("last_acq").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = partial_sessions.withColumn(
        "opens", unix_seconds("first_acq") - unix_seconds(max_previous_end) > gap_s
    )
    return _aggregate_sessions(
        with_start_flags.withColumn("run", count_if("opens").over(cell_window))
    )


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    return (
        partial_sessions.groupBy(*CELL_KEYS, "run")
        .agg(
            F.min("first_acq").alias("first_acq"),
            F.max("last_acq").alias("last_acq"),
            F.sum("n_fires").alias("n_fires"),
            F.max("peak_frp").alias("peak_frp"),
        )
        .drop("run")
    )
