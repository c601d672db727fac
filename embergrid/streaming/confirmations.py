"""Streaming confirmation of Terra fire reports by Aqua reports in the same grid cell."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    sequence,
    unix_date,
    unix_seconds,
    when,
)

from embergrid.functions.names import AQUA, SATELLITES
from embergrid.functions.times import SECONDS_PER_DAY, utc_date, year_month_and_day
from embergrid.operators.joins import lookup_join, disable_broadcast
from embergrid.plans.observations import filter_vegetation_fires, assign_grid_cells
from embergrid.schemas import (
    BOOLEAN,
    CELL_KEYS,
    DAY_KEYS,
    INT,
    LONG,
    TIMESTAMP,
    build_schema,
)
from embergrid.sources.merging import upsert
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize
from embergrid.streaming.job import StreamJob

_REPORT_BASE_SCHEMA = build_schema(
    message_id=LONG,
    cell_y=INT,
    cell_x=INT,
    acq_timestamp=TIMESTAMP,
    year=INT,
    month=INT,
    day=INT,
)
REPORT_SCHEMA = build_schema(_REPORT_BASE_SCHEMA, confirms=BOOLEAN)
CONFIRMATION_SCHEMA = build_schema(
    _REPORT_BASE_SCHEMA, n_confirmations=LONG, confirmed_at=TIMESTAMP
)


def confirmation_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of confirmed Terra messages, each with the count and earliest time of its Aqua matches."""
    return PartitionedTable(
        spark, f"{root}/confirmations", CONFIRMATION_SCHEMA, DAY_KEYS
    )


def confirm_fires(
    feed: DataFrame, root: str, cells_per_degree: int = 16, max_minutes: int = 360
) -> StreamJob:
    """Confirm each Terra fire against Aqua fires in its cell up to `max_minutes` later, regardless of arrival order.

    A stream-stream join would produce a quadratic number of pairs for skewed cells. Instead, all
    reports are appended to a table. For the cells and days affected by a batch, reports are counted
    per minute and summed over a sliding window frame.
    """
    max_delay_s = 60 * max_minutes
    gridded_fires = assign_grid_cells(
        filter_vegetation_fires(feed).filter(col("satellite").isin(*SATELLITES)),
        cells_per_degree,
    )
    report_stream = gridded_fires.withColumns(
        {"confirms": col("satellite") == AQUA, **year_month_and_day("acq_date")}
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        report_table = PartitionedTable(
            spark, f"{root}/reports", REPORT_SCHEMA, DAY_KEYS
        )
        report_table.append(batch_df.drop("received_at"), batch_id)

        affected_keys = materialize(
            _explode_affected_days(batch_df, max_delay_s)
            .select(*CELL_KEYS, "epoch_day")
            .distinct()
        )
        days_to_read = sequence(
            col("epoch_day"), col("epoch_day") + (max_delay_s // SECONDS_PER_DAY + 1)
        )
        lookup_keys = affected_keys.withColumn("epoch_day", explode(days_to_read))
        lookup_keys = lookup_keys.withColumns(
            year_month_and_day(date_from_unix_date("epoch_day"))
        ).select(*CELL_KEYS, *DAY_KEYS)
        reports = lookup_join(
            report_table.read(report_table.partitions_of(lookup_keys)),
            lookup_keys,
            [*CELL_KEYS, *DAY_KEYS],
            "left_semi",
        )
        minute_counts = reports.groupBy(*CELL_KEYS, "acq_timestamp").agg(
            count_if("confirms").alias("n_aqua"),
            bool_or(~col("confirms")).alias("has_terra"),
        )
        affected_minutes = _explode_affected_days(minute_counts, max_delay_s).join(
            disable_broadcast(affected_keys), [*CELL_KEYS, "epoch_day"], "left_semi"
        )
        confirmed_minutes = materialize(
            _get_confirmed_minutes(affected_minutes, max_delay_s)
        )
        confirmed_messages = lookup_join(
            reports.filter("NOT confirms").drop("confirms"),
            confirmed_minutes,
            [*CELL_KEYS, "acq_timestamp"],
        )
        upsert(confirmation_table(spark, root), confirmed_messages, ["message_id"])

    return StreamJob(
        report_stream.select(*REPORT_SCHEMA.names, "received_at"), root, process_batch
    )


def _explode_affected_days(df: DataFrame, max_delay_s: int) -> DataFrame:
    """Emit each row once per `epoch_day` that could contain a Terra fire at most `max_delay_s` before it."""
    first_day = floor(
        (unix_seconds("acq_timestamp") - max_delay_s) / SECONDS_PER_DAY
    ).cast("int")
    return df.withColumn(
        "epoch_day", explode(sequence(first_day, unix_date(utc_date("acq_timestamp"))))
    )


def _get_confirmed_minutes(minute_counts: DataFrame, max_delay_s: int) -> DataFrame:
    lookahead_window = (
        Window.partitionBy(*CELL_KEYS, "epoch_day")
        .orderBy(unix_seconds("acq_timestamp"))
        .rangeBetween(0, max_delay_s)
    )
    confirmation_columns = {
        "n_confirmations": F.sum("n_aqua").over(lookahead_window),
        "confirmed_at": F.min(when(col("n_aqua") > 0, col("acq_timestamp"))).over(
            lookahead_window
        ),
    }
    is_acq_day = col("epoch_day") == unix_date(utc_date("acq_timestamp"))
    confirmed_minutes = (
        minute_counts.withColumns(confirmation_columns)
        .filter(is_acq_day)
        .filter("has_terra AND n_confirmations > 0")
    )
    return confirmed_minutes.select(*CELL_KEYS, "acq_timestamp", *confirmation_columns)
