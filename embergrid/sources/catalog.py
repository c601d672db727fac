"""Catalog helpers for external tables over existing directories and for fully rebuilt tables."""

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from embergrid.functions.names import sql_string_literal
from embergrid.session import session_settings
from embergrid.sources.folders import Folder, escape_glob
from embergrid.sources.tables import PartitionedTable, require_schema, write_parquet
from embergrid.sources.workspace import create_workspace_path

_FINISHED = "_FINISHED"

# Catalog-managed partitions ignore pathGlobFilter and keep their old paths when the table location changes.
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}

log = logging.getLogger(__name__)


def qualified_name(database: str, table: str) -> str:
    """Return the quoted `database.table` name, safe to interpolate into SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. The location defaults to the session's warehouse directory."""
    location_clause = (
        f" LOCATION {sql_string_literal(Folder(spark, location).path)}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
    )


def create_unique_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database in the shared directory and return its name."""
    database = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, create_workspace_path(spark, prefix))
    return database


def register_external(table: PartitionedTable, database: str, table_name: str) -> int:
    """Register a table's directory as an external table, without copying data, and return its file count.

    Fails if the table name already exists. The root directory is registered rather than a list of files, so that
    `refresh_external` can pick up later writes.
    """
    if not table.folder.exists():
        raise FileNotFoundError(table.path)
    table.recover()
    create_database(table.spark, database)
    _create_table(
        table.spark,
        qualified_name(database, table_name),
        table.schema,
        table.partition_by,
        table.path,
    )
    n_files = len(
        table.spark.table(qualified_name(database, table_name))._jdf.inputFiles()
    )
    log.info("%s.%s exposes %d Parquet files", database, table_name, n_files)
    return n_files


def refresh_external(table: PartitionedTable, database: str, table_name: str) -> None:
    """Refresh an external table to pick up all partitions and files, registering it if needed."""
    if is_registered(table.spark, database, table_name):
        table.recover()
        table.spark.catalog.refreshTable(qualified_name(database, table_name))
    else:
        register_external(table, database, table_name)


def recover_external(spark: SparkSession, database: str, table_name: str) -> DataFrame:
    """Complete any interrupted write to an external table, then refresh and read the table."""
    full_name = qualified_name(database, table_name)
    metadata = _describe_table(spark, full_name)
    schema = spark.table(full_name).schema
    if "partition_columns" in metadata:
        PartitionedTable(
            spark, metadata["location"], schema, metadata["partition_columns"]
        ).recover()
    spark.catalog.refreshTable(full_name)
    return spark.table(full_name)


def is_registered(spark: SparkSession, database: str, table_name: str) -> bool:
    """Return whether a table or view with this name exists in the catalog."""
    return spark.catalog.tableExists(qualified_name(database, table_name))


def rebuild_table(
    df: DataFrame, database: str, table_name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or fully overwrite a catalog table and read it back. The schema must match any existing table.

    Each rebuild writes a new versioned directory and then switches the table location atomically, so the
    previous version stays readable during the rebuild and after a failure. Old versions are not deleted.
    """
    spark = df.sparkSession
    full_name = qualified_name(database, table_name)
    table_folder = get_storage_folder(spark, database, table_name)
    table_exists = is_registered(spark, database, table_name)
    if table_exists:
        require_schema(df, spark.table(full_name).schema, full_name)
    last_build = max(
        (int(folder.removeprefix("build-")) for folder in table_folder.glob("build-*")),
        default=0,
    )
    build_dir = f"build-{last_build + 1:06d}"
    write_parquet(df, table_folder / build_dir, partition_by)
    table_folder.write_text(f"{build_dir}/{_FINISHED}")
    if table_exists:
        spark.sql(
            f"ALTER TABLE {full_name} SET LOCATION {sql_string_literal(table_folder / build_dir)}"
        )
        spark.catalog.refreshTable(full_name)
    else:
        _create_table(
            spark, full_name, df.schema, partition_by, table_folder / build_dir
        )
    return spark.table(full_name).select(*df.columns)


def is_rebuilt(spark: SparkSession, database: str, table_name: str) -> bool:
    """Return whether `rebuild_table` has completed at least one build of this table."""
    return bool(
        get_storage_folder(spark, database, table_name).glob(f"build-*/{_FINISHED}")
    )


def get_rebuilt_location(spark: SparkSession, database: str, table_name: str) -> str:
    """Return the current location of a `rebuild_table` table, even in a later session without a metastore."""
    if is_registered(spark, database, table_name):
        return _describe_table(spark, qualified_name(database, table_name))["location"]
    table_folder = get_storage_folder(spark, database, table_name)
    success_markers = table_folder.glob(f"build-*/{_FINISHED}")
    if not success_markers:
        raise FileNotFoundError(f"{database}.{table_name} has not been built")
    return table_folder / success_markers[-1].split("/")[0]


def read_rebuilt(spark: SparkSession, database: str, table_name: str) -> DataFrame:
    """Read a table written by `rebuild_table`, from the catalog if registered and otherwise by path."""
    if is_registered(spark, database, table_name):
        return spark.table(qualified_name(database, table_name))
    return spark.read.parquet(
        escape_glob(get_rebuilt_location(spark, database, table_name))
    )


def get_storage_folder(spark: SparkSession, database: str, name: str) -> Folder:
    """Return the directory of a table or setting under the database location, creating the database if needed."""
    create_database(spark, database)
    metadata = dict(
        spark.sql(f"DESCRIBE DATABASE {_quote_identifier(database)}").collect()
    )
    return Folder(spark, f"{metadata['Location']}/{name}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _describe_table(spark: SparkSession, full_name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {full_name} AS JSON").first()[0]
    )


def _create_table(
    spark: SparkSession,
    full_name: str,
    schema: StructType,
    partition_by: Sequence[str],
    location: str,
) -> None:
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    with session_settings(spark, _PARTITION_DISCOVERY_SETTINGS):
        spark.sql(
            f"CREATE TABLE {full_name} ({columns_ddl}) USING parquet OPTIONS (pathGlobFilter '*.parquet')"
            f" {partition_clause} LOCATION {sql_string_literal(location)}"
        )
