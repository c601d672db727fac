"""Ingestion jobs and archive audits that run on the tables in a data folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from embergrid.ingest import audit, landing, loading, manifest
from embergrid.sources.dataset import read_table, read_tables
from embergrid.sources.observation_table import open_observation_table
from embergrid.sources.raw_csv import is_csv_path, read_uniform_csv, write_uniform_csv
from embergrid.sources.tables import write_and_reload
from embergrid.sources.workspace import create_workspace_path

FIRST_RUN_CUTOFF = datetime(2023, 1, 1, tzinfo=UTC)


def _read_archive(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "archive_files", "archive_lines")


def extract_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files for the selected years and countries in a raw folder and list its contents."""
    files, lines = _read_archive(spark, data_dir)
    downloads = manifest.build_download_manifest(
        *read_tables(spark, data_dir, "selected_years", "selected_countries")
    )
    raw_dir = create_workspace_path(spark, "raw")
    landing.land_files(
        manifest.filter_files_by_manifest(files, downloads), lines, raw_dir
    )
    return landing.describe_raw_folder(spark, raw_dir)


def transform_raw_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archive's CSV files, load their valid lines into an empty observation table and read it back."""
    files, lines = _read_archive(spark, data_dir)
    root = create_workspace_path(spark, "load")
    landing.land_files(files.filter(is_csv_path()), lines, f"{root}/raw")
    loading.load_raw_folder(
        spark, f"{root}/raw", f"{root}/observations", f"{root}/quarantine"
    )
    return open_observation_table(spark, f"{root}/observations").read()


def incremental_file_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Incrementally load the files fetched before `cutoff`, then the rest, and return the per-file load history.

    A third run finds no new files and appends nothing.
    """
    files, lines = _read_archive(spark, data_dir)
    root = create_workspace_path(spark, "scheduled-load")
    raw_dir = f"{root}/raw"
    table_path = f"{root}/observations"
    quarantine_path = f"{root}/quarantine"
    for available_files in (files.filter(col("fetched_at") < cutoff), files):
        landing.land_files(available_files.filter(is_csv_path()), lines, raw_dir)
        loading.load_new_files(spark, raw_dir, table_path, quarantine_path)
    loading.load_new_files(spark, raw_dir, table_path, quarantine_path)
    return loading.read_load_history(spark, table_path, quarantine_path)


def export_country_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detections as CSV files partitioned by country and read them back unchanged."""
    raw_dir = create_workspace_path(spark, "export")
    write_uniform_csv(read_table(spark, data_dir, "detections"), raw_dir)
    return read_uniform_csv(spark, raw_dir)


def ingest_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downloaded files and lines that the CSV suffix filter includes and skips, per country."""
    return audit.count_files(*_read_archive(spark, data_dir))


def archive_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to find files that would widen a numeric column to string."""
    return audit.infer_column_types(*_read_archive(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid archive lines to a quarantine table with their file and rejection reason, and read it back."""
    invalid_lines = audit.find_invalid_lines(*_read_archive(spark, data_dir))
    return write_and_reload(
        invalid_lines.hint("rebalance"), create_workspace_path(spark, "quarantine")
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files with an unexpected header and the number of lines that loading by position would corrupt."""
    return audit.detect_header_drift(*_read_archive(spark, data_dir))


def redownload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each re-download adds and removes, to show whether skipping it would miss upstream changes."""
    return audit.compare_redownloads(*_read_archive(spark, data_dir))
