"""Observation table repairs: pixel deduplication and small-file compaction."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from embergrid import schemas
from embergrid.functions.numbers import ceil_div
from embergrid.operators.joins import lookup_join
from embergrid.session import UNSORTED_WRITE_SETTINGS, session_settings
from embergrid.sources.observation_table import LINEAGE_COLUMNS, open_observation_table
from embergrid.sources.tables import ROWS_PER_WRITER, Partition, PartitionedTable
from embergrid.sources.workspace import materialize

# Deduplication keeps each pixel's first row when sorted by these columns, descending with nulls last.
QUALITY_ORDER = ("version", "confidence", "frp", "brightness", "type")
TARGET_FILE_BYTES = 256 * 1024 * 1024

# Half the per-writer limit, since duplicates of a single pixel can double a task's row count.
ROWS_PER_TASK = ROWS_PER_WRITER // 2

# Bucket count and per-bucket relative error for estimating a month's distinct pixels; the sum has 1/4 of that error.
_PIXEL_BUCKETS = 16
_BUCKET_ERROR = 0.2


def deduplicate_by_pixel(df: DataFrame, dealt_by: str | None = None) -> DataFrame:
    """Return the highest-quality row per pixel, with `n_copies` including duplicates removed by earlier repairs.

    By default, an aggregation reduces duplicates before the shuffle. If the input is already partitioned by the
    column `dealt_by`, which must be constant per pixel, a window ranks the rows instead to avoid sorting twice.
    """
    keys = [*schemas.PIXEL_KEYS, *schemas.MONTH_KEYS]
    other_columns = [
        name
        for name in df.columns
        if name not in (*keys, *QUALITY_ORDER, "n_copies", dealt_by)
    ]
    n_copies = (
        F.sum(coalesce("n_copies", lit(1))) if "n_copies" in df.columns else count("*")
    )
    if dealt_by:
        rank_window = Window.partitionBy(*keys, dealt_by).orderBy(
            *map(desc_nulls_last, (*QUALITY_ORDER, *other_columns))
        )
        pixel_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_df = df.withColumns(
            {
                "rank": row_number().over(rank_window),
                "n_copies": n_copies.over(pixel_window),
            }
        )
        # Adding zero normalises -0.0 to 0.0, matching groupBy.
        coordinates = {name: col(name) + 0.0 for name in ("latitude", "longitude")}
        return (
            ranked_df.filter("rank = 1")
            .withColumns(coordinates)
            .select(*keys, *QUALITY_ORDER, *other_columns, "n_copies")
        )
    return (
        df.groupBy(*keys)
        .agg(
            F.max(struct(*QUALITY_ORDER, *other_columns)).alias("best"),
            n_copies.alias("n_copies"),
        )
        .select(*keys, "best.*", "n_copies")
    )


def write_deduplicated(
    df: DataFrame, path: str, rows_per_task: int = ROWS_PER_TASK
) -> PartitionedTable:
    """Write the highest-quality row per pixel to the table at `path`, which may also be the source table.

    A single shuffle co-locates rows by month and pixel, so each task deduplicates its rows and writes one file.
    Only heavily duplicated or skewed months are pre-aggregated in a separate shuffle.
    """
    spark = df.sparkSession
    table = open_observation_table(
        spark,
        path,
        *(name for name in LINEAGE_COLUMNS if name in (*df.columns, "n_copies")),
    )
    # Safe to collect: one small row per calendar month, regardless of input size.
    task_plan = _plan_monthly_tasks(df, rows_per_task).toArrow()
    if preagg_months := [
        (month["year"], month["month"])
        for month in task_plan.drop_null().to_pylist()
        if month["crowded"]
    ]:
        needs_preagg = table.in_partitions(preagg_months)
        df = df.filter(~needs_preagg).unionByName(
            deduplicate_by_pixel(df.filter(needs_preagg)), allowMissingColumns=True
        )
    deduplicated_df = deduplicate_by_pixel(
        _repartition_by_month(df, task_plan), dealt_by="task"
    )
    with session_settings(spark, UNSORTED_WRITE_SETTINGS):
        table.rewrite(deduplicated_df, keep_layout=True)
    return table


def collect_file_stats(table: PartitionedTable) -> DataFrame:
    """Return a snapshot of `n_files` and `n_bytes` per partition; later writes do not change the result."""
    aggregates = (count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
    return materialize(table.data_files().groupBy(*table.partition_by).agg(*aggregates))


def compact(
    spark: SparkSession, table_path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[Partition]:
    """Compact the month partitions that have more files than their size requires, and return those partitions.

    Large months are repartitioned into one task per target file. The replaced files are removed from the table.
    """
    table = open_observation_table(spark, table_path, *LINEAGE_COLUMNS).recover()
    plan_df = (
        collect_file_stats(table)
        .withColumn("n_wanted", ceil_div(col("n_bytes"), target_file_bytes))
        .filter("n_wanted < n_files")
        .select(*schemas.MONTH_KEYS, "n_wanted")
    )
    target_file_counts = {
        (row.year, row.month): row.n_wanted for row in plan_df.collect()
    }
    if target_file_counts:
        df = lookup_join(table.read(target_file_counts), plan_df, schemas.MONTH_KEYS)
        file_number = pmod(
            F.hash(*schemas.PIXEL_KEYS, spark_partition_id()), col("n_wanted")
        )
        repartitioned_df = df.withColumn("file", file_number).repartition(
            sum(target_file_counts.values()), *schemas.MONTH_KEYS, "file"
        )
        table.rewrite(repartitioned_df.drop("n_wanted", "file"), keep_layout=True)
    return sorted(target_file_counts)


def _plan_monthly_tasks(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Estimate each month's `n_tasks` and whether to pre-aggregate it (`crowded`). Neither affects the output rows.

    A month is pre-aggregated if that shuffles fewer rows overall, or if a hot pixel key could overload a task.
    Pixels hash evenly into buckets, so bucket skew indicates a hot key.
    """
    keyed_df = df.withColumns(
        {"pixel": xxhash64(*schemas.PIXEL_KEYS), "split": spark_partition_id()}
    )
    buckets_df = keyed_df.groupBy(
        *schemas.MONTH_KEYS, pmod("pixel", lit(_PIXEL_BUCKETS))
    ).agg(
        count("*").alias("n_rows"),
        approx_count_distinct(xxhash64("pixel", "split"), _BUCKET_ERROR).alias(
            "n_collapsed"
        ),
        approx_count_distinct("pixel", _BUCKET_ERROR).alias("n_pixels"),
    )
    n_rows = F.sum("n_rows")
    n_pixels = F.sum("n_pixels")
    needs_preagg = (F.sum("n_collapsed") + n_pixels < n_rows) | (
        F.max("n_rows") - F.min("n_rows") > rows_per_task
    )
    n_tasks = ceil_div(when(needs_preagg, n_pixels).otherwise(n_rows), rows_per_task)
    return buckets_df.groupBy(*schemas.MONTH_KEYS).agg(
        needs_preagg.alias("crowded"), n_tasks.alias("n_tasks")
    )


def _repartition_by_month(df: DataFrame, task_plan: pa.Table) -> DataFrame:
    """Assign each month in `task_plan` its own range of `task` IDs, and hash-partition by pixel within that range."""
    *task_offsets, n_tasks = accumulate(task_plan["n_tasks"].to_pylist(), initial=0)
    plan_df = df.sparkSession.createDataFrame(
        task_plan.append_column("first_task", pa.array(task_offsets, pa.int64()))
    )
    task_id = col("first_task") + pmod(xxhash64(*schemas.PIXEL_KEYS), col("n_tasks"))
    return (
        df.join(broadcast(plan_df), list(schemas.MONTH_KEYS), "left")
        .select(*df.columns, task_id.cast("int").alias("task"))
        .repartitionById(max(n_tasks, 1), "task")
    )
