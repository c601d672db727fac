"""Per-pixel change tracking for the detection feed: latest records, revision history and restatements."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, trunc, when

from embergrid.functions.names import VEGETATION_FIRE
from embergrid.operators.joins import (
    ROWS_PER_TASK,
    find_hot_keys,
    lookup_join,
    disable_broadcast,
)
from embergrid.operators.ordered import with_lag_and_lead
from embergrid.schemas import ARRIVAL_ORDER, PIXEL_KEYS
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize

REVISION_VALUE_COLUMNS = ("brightness", "frp", "confidence", "type")


def get_latest_per_pixel(messages_df: DataFrame) -> DataFrame:
    """Return each pixel's latest message by arrival. Partial aggregation reduces hot keys before the shuffle."""
    other_columns = [
        name
        for name in messages_df.columns
        if name not in (*PIXEL_KEYS, *ARRIVAL_ORDER)
    ]
    latest_df = messages_df.groupBy(*PIXEL_KEYS).agg(
        F.max(struct(*ARRIVAL_ORDER, *other_columns)).alias("latest")
    )
    return latest_df.select(*PIXEL_KEYS, "latest.*").select(*messages_df.columns)


def filter_newer_than_stored(
    incoming_df: DataFrame,
    table: PartitionedTable,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return incoming rows newer than all stored rows for their pixel, flagging existing pixels with `is_update`.

    Expects one incoming row per pixel. Only the pixel and `order_by` columns of the affected partitions are read.
    Stored rows that did not come from a message have null arrival columns, which sort before any real arrival.
    """
    incoming_df = materialize(incoming_df)
    if not table.partitions():
        return incoming_df.withColumn("is_update", lit(False))
    pixel_key = struct(*PIXEL_KEYS).alias("pixel")
    arrival_key = struct(*order_by)
    stored_df = table.read(table.partitions_of(incoming_df)).select(
        pixel_key, arrival_key.alias("held")
    )
    matched_df = lookup_join(
        stored_df, incoming_df.select(pixel_key), ["pixel"], "left_semi"
    )
    return materialize(
        incoming_df.select("*", pixel_key)
        .join(
            disable_broadcast(
                matched_df.groupBy("pixel").agg(F.max("held").alias("held"))
            ),
            "pixel",
            "left",
        )
        .filter(col("held").isNull() | (arrival_key > col("held")))
        .select(*incoming_df.columns, col("held").isNotNull().alias("is_update"))
    )


def build_revision_history(
    messages_df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history with one row and validity period per change in a pixel's values.

    A replayed message sorts next to the original and has the same values, so no separate deduplication is needed.
    """
    values = struct(*REVISION_VALUE_COLUMNS).alias("values")
    values_df = messages_df.select(*PIXEL_KEYS, *ARRIVAL_ORDER, values)
    hot_keys = find_hot_keys(values_df, PIXEL_KEYS, rows_per_task)
    lagged_df = with_lag_and_lead(
        values_df, hot_keys, ARRIVAL_ORDER, previous=["values"]
    )
    changes_df = lagged_df.filter(
        ~col("values").eqNullSafe(col("previous_values"))
    ).select(*values_df.columns)
    return with_lag_and_lead(
        changes_df, hot_keys, ARRIVAL_ORDER, following=["received_at"]
    ).select(
        "message_id",
        *PIXEL_KEYS,
        col("position").cast("int").alias("revision"),
        "values.*",
        col("received_at").alias("valid_from"),
        col("next_received_at").alias("valid_to"),
    )


def compute_restatement(messages_df: DataFrame, reported_at: datetime) -> DataFrame:
    """Compare monthly fire pixel counts as of `reported_at` with current counts, and break down the difference."""
    state = struct(*ARRIVAL_ORDER, (col("type") == VEGETATION_FIRE).alias("is_fire"))
    pixels_df = messages_df.groupBy(
        *PIXEL_KEYS, trunc("acq_date", "month").alias("month_start")
    ).agg(
        F.max(when(col("received_at") < reported_at, state))["is_fire"].alias(
            "reported"
        ),
        F.max(state)["is_fire"].alias("final"),
    )
    was_fire = col("reported")
    is_fire = col("final")
    return pixels_df.groupBy("country", "month_start").agg(
        count_if(was_fire).alias("n_reported"),
        count_if(is_fire).alias("n_final"),
        count_if(is_fire & was_fire.isNull()).alias("n_arrived"),
        count_if(is_fire & ~was_fire).alias("n_gained"),
        count_if(was_fire & ~is_fire).alias("n_lost"),
    )
