"""Builders for test rows and small datasets. All detections and locations are synthetic."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embergrid import schemas
from embergrid.sources.dataset import TABLE_SCHEMAS, table_path

HEADER = ",".join(schemas.RAW_FIELDS.names)
DEFAULT_DETECTION = {
    "latitude": 10.0,
    "longitude": 20.0,
    "brightness": 330.0,
    "scan": 1.0,
    "track": 1.0,
    "acq_date": date(2022, 6, 15),
    "acq_time": 1030,
    "satellite": "Terra",
    "instrument": "MODIS",
    "confidence": 80,
    "version": 6.1,
    "bright_t31": 295.0,
    "frp": 25.0,
    "daynight": "D",
    "type": 0,
    "country": "Ardale",
}


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time fields."""
    return datetime(*fields, tzinfo=UTC)


def make_detection(**overrides) -> dict:
    """Build a valid vegetation fire detection with the given column overrides."""
    return {**DEFAULT_DETECTION, **overrides}


def make_message(message_id: int, **overrides) -> dict:
    """Build a feed message for a valid vegetation fire with the given column overrides."""
    return {
        "message_id": message_id,
        "received_at": utc(2022, 6, 15, 12),
        **DEFAULT_DETECTION,
        **overrides,
    }


def make_csv_line(header: str = HEADER, **overrides) -> str:
    """Format a detection as a CSV line in the header's column order."""
    fields = make_detection(**overrides)
    return ",".join(
        "" if fields.get(name) is None else str(fields[name])
        for name in header.split(",")
    )


def archive(files: dict[str, list[str | None]]) -> dict[str, list[dict]]:
    """Build both archive tables from a mapping of each file path to its header followed by its data lines."""
    file_rows, line_rows = [], []
    for file_id, (file_path, (header, *lines)) in enumerate(files.items(), start=-1):
        fetched_at = utc(2022 + file_id % 2, 1, 1)
        file_rows.append(
            {
                "file_id": file_id,
                "file_path": file_path,
                "header_line": header,
                "fetched_at": fetched_at,
            }
        )
        line_rows += [
            {
                "line_id": 3 * (len(line_rows) + index) - 10,
                "file_id": file_id,
                "line_text": text,
            }
            for index, text in enumerate(lines)
        ]
    return {"archive_files": file_rows, "archive_lines": line_rows[::-1]}


def arrow(rows: list[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.DETECTIONS
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return spark.createDataFrame(arrow(rows, schema))


def make_archive_dfs(
    spark: SparkSession, files: dict[str, list[str | None]]
) -> list[DataFrame]:
    """Return the file and line tables built by `archive` as DataFrames."""
    return [
        make_df(spark, rows, TABLE_SCHEMAS[name])
        for name, rows in archive(files).items()
    ]


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
