"""Load the raw folder into the observation table and quarantine invalid lines."""

import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, struct, when

from embergrid.ingest.landing import describe_raw_folder, land_folder, build_path_table
from embergrid.ingest.parsing import parse_lines
from embergrid.plans.observations import as_observations
from embergrid.schemas import DETECTIONS, INT, LONG, STRING, build_schema
from embergrid.sources import raw_csv
from embergrid.sources.folders import Folder, escape_glob
from embergrid.sources.observation_table import open_observation_table
from embergrid.sources.tables import (
    ROWS_PER_WRITER,
    PartitionedTable,
    empty_dataframe,
    write_parquet,
)
from embergrid.sources.workspace import materialize_as_table

QUARANTINE_SCHEMA = build_schema(
    file_path=STRING, reason=STRING, line_text=STRING, n_lines=LONG, load_id=STRING
)
LOADED_FILES_SCHEMA = build_schema(file_path=STRING, run_number=INT)

log = logging.getLogger(__name__)


class InvalidLinesError(ValueError):
    """Raised when a strict load encounters lines that cannot be parsed into observations."""


@dataclass(frozen=True)
class LoadReport:
    """File and row counts for a single load."""

    n_files: int = 0
    n_loaded: int = 0
    n_rejected: int = 0


def load_raw_folder(
    spark: SparkSession,
    raw_dir: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
    load_id: str | None = None,
) -> LoadReport:
    """Atomically append the valid lines of all CSV files under country folders to the observation table.

    Invalid lines are quarantined. With `strict`, they also fail the load and nothing is appended.
    Every call appends the whole folder again unless its `load_id` has already been applied.
    """
    files = _list_loadable_files(spark, raw_dir)
    table = open_observation_table(spark, table_path)
    return _load_files(
        raw_dir, files, table, quarantine_path, strict, load_id or uuid.uuid4().hex
    )


def load_new_files(
    spark: SparkSession, raw_dir: str, table_path: str, quarantine_path: str
) -> list[LoadReport]:
    """Incrementally load new CSV files and return a report for each run that this call completes.

    A run records its files in the ledger before appending them under its run number, so a restart
    resumes an interrupted run with exactly the same files before checking for new ones.
    A run with no new files still consumes a run number. Rows retain their source `file_path`.
    """
    table = open_observation_table(spark, table_path, "file_path")
    ledger = _get_ledger_table(table)
    files = _list_loadable_files(spark, raw_dir)

    def complete_run(run_number: int) -> LoadReport:
        run_files = {
            row.file_path: files.get(row.file_path)
            for row in ledger.read([(run_number,)]).collect()
        }
        return _load_files(
            raw_dir, run_files, table, quarantine_path, False, f"run-{run_number}"
        )

    (last_run,) = max(ledger.partitions(), default=(0,))
    reports = (
        [complete_run(last_run)]
        if last_run and not table.has_applied(f"run-{last_run}")
        else []
    )
    loaded_paths = {row.file_path for row in ledger.read().collect()}
    new_files = [path for path in files if path not in loaded_paths]
    idle_runs = Folder(spark, table.folder / ".ledger/idle-runs")
    run_number = max([last_run, *map(int, idle_runs.glob("[0-9]*"))]) + 1
    if new_files:
        ledger.append(
            build_path_table(spark, new_files).withColumn("run_number", lit(run_number))
        )
        reports.append(complete_run(run_number))
    elif not reports:
        idle_runs.write_text(str(run_number))
    return reports


def import_folder(
    spark: SparkSession,
    source_dir: str,
    raw_dir: str,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Land the CSV files of a manually populated folder and load the new ones. The import is idempotent.

    Returns each raw file's relative_path, country, n_lines and n_loaded. Files outside a country folder
    are landed and listed with a null country, but not loaded.
    """
    line_counts = land_folder(spark, source_dir, raw_dir)
    load_new_files(spark, raw_dir, table_path, quarantine_path)
    load_history = read_load_history(spark, table_path, quarantine_path)
    return (
        describe_raw_folder(spark, raw_dir, known_lines=line_counts)
        .join(load_history, "file_path", "left")
        .selectExpr(
            "file_path AS relative_path",
            "country",
            "n_lines",
            "coalesce(n_loaded, 0) AS n_loaded",
        )
    )


def read_load_history(
    spark: SparkSession, table_path: str, quarantine_path: str
) -> DataFrame:
    """Return the run_number and the loaded and rejected row counts of each file processed by `load_new_files`."""
    table = open_observation_table(spark, table_path, "file_path")
    loaded = table.read().groupBy("file_path").agg(count("*").alias("n_loaded"))
    rejected = (
        read_quarantine(spark, quarantine_path)
        .groupBy("file_path")
        .agg(F.sum("n_lines").alias("n_rejected"))
    )
    return (
        _get_ledger_table(table)
        .read()
        .join(loaded, "file_path", "left")
        .join(rejected, "file_path", "left")
        .fillna(0)
    )


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the lines rejected by each load's latest attempt. `n_lines` counts a line's occurrences in its file."""
    folder = Folder(spark, quarantine_path)
    latest_attempts = {
        attempt.split("/")[0]: attempt for attempt in folder.glob("load_id=*/attempt=*")
    }
    return _read_attempts(folder, latest_attempts.values())


def _get_ledger_table(table: PartitionedTable) -> PartitionedTable:
    return PartitionedTable(
        table.spark, table.folder / ".ledger/files", LOADED_FILES_SCHEMA, ["run_number"]
    )


def _list_loadable_files(spark: SparkSession, raw_dir: str) -> dict[str, str | None]:
    files = raw_csv.find_csv_files(spark, raw_dir)
    if skipped := [path for path in files if not raw_csv.has_country_folder(path)]:
        log.warning(
            "%d CSV files lie in no country folder and are not loaded, such as %s",
            len(skipped),
            skipped[0],
        )
    return {
        path: head for path, head in files.items() if raw_csv.has_country_folder(path)
    }


def _load_files(
    raw_dir: str,
    files: Mapping[str, str | None],
    table: PartitionedTable,
    quarantine_path: str,
    strict: bool,
    load_id: str,
) -> LoadReport:
    """Load the files, parsing them once and reusing the typed result for the quarantine, the table and the counts."""
    if table.recover().has_applied(load_id):
        return LoadReport()
    headers = raw_csv.read_headers(table.spark, raw_dir, files)
    lines = parse_lines(
        headers, raw_csv.read_text_lines(table.spark, raw_dir, files), "file_path"
    )
    is_header = col("line_text") == regexp_replace(
        "header_line", "^\N{BYTE ORDER MARK}", ""
    )
    error_details = when(
        col("reason").isNotNull(),
        struct("part", "line_text", is_header.alias("is_header")),
    )
    parsed = materialize_as_table(
        lines.select(
            *DETECTIONS.names, "file_path", "reason", error_details.alias("fault")
        )
    )

    n_rejected = _quarantine(
        _aggregate_rejected_lines(parsed), quarantine_path, load_id
    )
    if strict and n_rejected:
        raise InvalidLinesError(
            f"{n_rejected} invalid lines, listed in {quarantine_path}; nothing was appended"
        )

    observations = as_observations(parsed.filter("reason IS NULL"), "file_path")
    n_loaded = observations.count()
    table.append(
        observations.select(*table.schema.names),
        change_id=load_id,
        count_first=n_loaded > ROWS_PER_WRITER,
    )
    return LoadReport(len(files), n_loaded, n_rejected)


def _aggregate_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Count invalid lines by text, excluding the one header line expected in each part file."""
    return (
        parsed.filter("reason IS NOT NULL")
        .groupBy(
            "file_path", "reason", "fault.part", "fault.line_text", "fault.is_header"
        )
        .count()
        .selectExpr(
            "file_path", "reason", "line_text", "count - int(is_header) AS n_lines"
        )
        .filter("n_lines > 0")
    )


def _quarantine(rejected: DataFrame, quarantine_path: str, load_id: str) -> int:
    """Write the rejected lines to the load's next attempt partition and return their count."""
    folder = Folder(rejected.sparkSession, quarantine_path)
    attempt_dir = f"load_id={load_id}/attempt={len(folder.glob(f'load_id={load_id}/attempt=*')) + 1:04d}"
    with folder.staging_area() as staging_dir:
        write_parquet(rejected, folder / f"{staging_dir}/lines")
        folder.move(f"{staging_dir}/lines", attempt_dir)
    return _sum_line_counts(_read_attempts(folder, [attempt_dir]))


def _read_attempts(folder: Folder, attempts: Collection[str]) -> DataFrame:
    if not attempts:
        return empty_dataframe(folder.spark, QUARANTINE_SCHEMA)
    reader = folder.spark.read.schema(QUARANTINE_SCHEMA).option("basePath", folder.path)
    return reader.parquet(
        *(escape_glob(folder / attempt) for attempt in attempts)
    ).select(*QUARANTINE_SCHEMA.names)


def _sum_line_counts(line_counts: DataFrame) -> int:
    return line_counts.agg(F.sum("n_lines")).first()[0] or 0
