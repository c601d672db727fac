"""The stored observation table, partitioned by year and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, lit

from embergrid import schemas
from embergrid.functions.times import utc_date
from embergrid.sources.tables import PartitionedTable

EXTERNAL_TABLE = "observation_external"

# Optional lineage columns that record each row's source. A column missing from a file is read as null.
LINEAGE_COLUMNS = {
    "file_path": schemas.STRING,
    "message_id": schemas.LONG,
    "received_us": schemas.LONG,
    "action": schemas.STRING,
    "n_copies": schemas.LONG,
}


def open_observation_table(
    spark: SparkSession,
    path: str,
    *lineage_cols: str,
    required: Sequence[str] = schemas.REQUIRED_OBSERVATION_COLUMNS
) -> PartitionedTable:
    """Open the observation table at `path`, adding the given lineage columns to its schema."""
    schema = schemas.build_schema(
        schemas.OBSERVATIONS, **{name: LINEAGE_COLUMNS[name] for name in lineage_cols}
    )
    return PartitionedTable(spark, path, schema, schemas.MONTH_KEYS, required)


def with_all_lineage(df: DataFrame) -> DataFrame:
    """Add any missing lineage columns as typed nulls."""
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in LINEAGE_COLUMNS.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols)


def append_observations(
    df: DataFrame, path: str, change_id: str | None = None
) -> PartitionedTable:
    """Append observations to the table at `path`, creating it if needed."""
    table = open_observation_table(df.sparkSession, path)
    table.append(df, change_id, count_first=True)
    return table


def append_by_day(df: DataFrame, path: str) -> PartitionedTable:
    """Append observations to a table partitioned by day, for data volumes where monthly partitions are too large."""
    schema = schemas.build_schema(schemas.OBSERVATIONS, day=schemas.INT)
    table = PartitionedTable(
        df.sparkSession,
        path,
        schema,
        schemas.DAY_KEYS,
        schemas.REQUIRED_OBSERVATION_COLUMNS,
    )
    table.append(
        df.withColumn("day", dayofmonth(utc_date("acq_timestamp"))), count_first=True
    )
    return table
