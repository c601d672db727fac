"""Skew-resistant row numbers, lag/lead values and running totals within groups of any size.

A window function sends a whole group to one task. These operators instead range-partition the rows
into partitions of similar size, compute within each, and add an offset from the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lead,
    monotonically_increasing_id,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
)

from embergrid.operators.joins import HotKeys, lookup_join, disable_broadcast
from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows across partitions of similar size, even if the sort columns are skewed."""
    return _slice(df, order_by).sortWithinPartitions(*order_by)


def number_rows(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add `position`, a consecutive 1-based row number within each group in the given order."""
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    indexed_df = materialize(
        range_partition_and_sort(df, [*keys, *order_by]).withColumns(id_cols)
    )
    indexed_df = indexed_df.withColumn("_group", struct(*keys))
    stats_df = indexed_df.groupBy("_group", "_slice").agg(
        count("*").alias("_amount"), F.min("_serial").alias("_first")
    )
    offsets_df = stats_df.select(
        "_group", "_slice", (_slice_offset() + 1 - col("_first")).alias("_shift")
    )
    joined_df = lookup_join(indexed_df, materialize(offsets_df), ["_group", "_slice"])
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias("position")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add `total_before`, the sum of `value_col` over the group's preceding rows, and `group_total`."""
    partitioned_df = materialize(
        _slice(df, [*keys, *order_by]).withColumn("_slice", spark_partition_id())
    )
    partitioned_df = partitioned_df.withColumn("_group", struct(*keys))
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum(value_col).alias("_amount"))
        .select(
            "_group",
            "_slice",
            _slice_offset().alias("_carried"),
            F.sum("_amount").over(Window.partitionBy("_group")).alias("group_total"),
        )
    )
    window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(
            "_within", F.sum(value_col).over(window) - col(value_col)
        )
        .join(offsets_df, ["_group", "_slice"])
        .select(
            *df.columns,
            (col("_carried") + col("_within")).alias("total_before"),
            "group_total",
        )
    )


def with_lag_and_lead(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: SortOrder,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add `position`, `previous_<column>` (lag) and `next_<column>` (lead) within each group of `hot_keys.keys`.

    Regular keys use a single window. Hot keys are numbered across range partitions and self-joined on position.
    """
    offset_specs = [(f"previous_{name}", name, -1) for name in previous]
    offset_specs += [(f"next_{name}", name, 1) for name in following]
    window = Window.partitionBy(*hot_keys.keys).orderBy(*order_by)
    regular_df = df.filter(~hot_keys.contains_row()).select(
        "*",
        F.row_number().over(window).cast("long").alias("position"),
        *(
            lead(source, offset).over(window).alias(name)
            for name, source, offset in offset_specs
        ),
    )
    if not hot_keys:
        return regular_df
    hot_df = numbered_df = number_rows(
        df.filter(hot_keys.contains_row()), hot_keys.keys, order_by
    ).withColumn("_group", struct(*hot_keys.keys))
    for name, source, offset in offset_specs:
        shifted_df = numbered_df.select(
            "_group",
            (col("position") - offset).alias("position"),
            col(source).alias(name),
        )
        hot_df = hot_df.join(
            disable_broadcast(shifted_df), ["_group", "position"], "left"
        )
    return regular_df.unionByName(hot_df.drop("_group"))


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a row of zero counts for every missing date between each group's first and last date."""
    count_cols = [name for name in daily_df.columns if name not in (*keys, date_col)]
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        daily_df.withColumn("_last", coalesce(date_sub(next_date, 1), date_col))
        .select(
            *keys,
            *count_cols,
            posexplode(sequence(unix_date(date_col), unix_date("_last"))).alias(
                "_gap", "_day"
            ),
        )
        .selectExpr(
            *keys,
            f"date_from_unix_date(_day) AS {date_col}",
            *(f"if(_gap = 0, {name}, 0) AS {name}" for name in count_cols),
        )
    )


def label_consecutive_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add `run`, an ID shared by consecutive dates (gaps and islands).

    Expects one row per group and date, so the date range bounds the size of each window partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return daily_df.withColumn("run", unix_date(date_col) - row_number)


def _slice(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition rows so that even exact duplicates are spread across partitions.

    The input partition ID is the tiebreaker. An explicit partition count stops AQE from coalescing
    the partitions again, which it would otherwise do because duplicates compress well.
    """
    tagged_df = df.withColumn("_split", spark_partition_id())
    return tagged_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by, "_split"
    ).drop("_split")


def _slice_offset() -> Column:
    return F.sum("_amount").over(Window.partitionBy("_group").orderBy("_slice")) - col(
        "_amount"
    )
