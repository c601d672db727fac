"""Readers for the input tables in a data directory, each stored as `<name>.parquet` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from embergrid import schemas

TABLE_SCHEMAS = {
    "detections": schemas.DETECTIONS,
    "detection_feed": schemas.FEED,
    "archive_files": schemas.ARCHIVE_FILES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "population_lookup": schemas.LOOKUP,
    "selected_years": schemas.SELECTED_YEARS,
    "selected_countries": schemas.SELECTED_COUNTRIES,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference from the Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
