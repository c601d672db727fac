"""Land downloaded files in the raw folder as CSV text, preserving every line."""

import logging
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    concat_ws,
    count,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from embergrid.operators.joins import lookup_join
from embergrid.session import get_shuffle_partitions
from embergrid.sources import raw_csv
from embergrid.sources.folders import Folder, parallel_map
from embergrid.sources.workspace import materialize, materialize_as_table

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_NUMBER_BITS = 33

log = logging.getLogger(__name__)


def build_path_table(
    spark: SparkSession, file_paths: Sequence[str], **counts: Sequence[int]
) -> DataFrame:
    """Build a DataFrame with a `file_path` column followed by one column per entry in `counts`."""
    count_columns = {
        name: pa.array(values, pa.int64()) for name, values in counts.items()
    }
    return spark.createDataFrame(
        pa.table({"file_path": pa.array(file_paths, pa.string()), **count_columns})
    )


def land_files(files: DataFrame, lines: DataFrame, raw_dir: str) -> int:
    """Write the files missing from the raw folder and return the number written.

    Lines are range-partitioned into tasks of similar size, so large files are written in parallel. Tasks write
    to a hidden staging directory, and each file's parts are then published with a single rename. Rerunning
    after an interruption therefore completes the raw folder without duplicating lines.
    """
    spark = files.sparkSession
    folder = Folder(spark, raw_dir)
    # Safe to collect: one small row per file, no larger than the file listing Spark keeps for any folder it reads.
    missing_files = files.select("file_id", "file_path", "header_line").toArrow()
    if folder.exists():
        exists_flags = parallel_map(
            folder.exists,
            map(raw_csv.stored_name, missing_files["file_path"].to_pylist()),
        )
        missing_files = missing_files.filter(
            pa.array([not exists for exists in exists_flags], pa.bool_())
        )
    missing_files = _fill_missing_headers(missing_files, lines)
    with folder.staging_area() as staging_dir:
        _write_parts(
            spark.createDataFrame(missing_files.drop_null()),
            lines,
            folder / f"{staging_dir}/text",
        )

        def publish_file(file: dict) -> None:
            parts_dir = f"{staging_dir}/text/file_id={file['file_id']}"
            if file["header_line"] is None:
                folder.make(parts_dir)
            folder.move(parts_dir, raw_csv.stored_name(file["file_path"]))

        parallel_map(publish_file, missing_files.to_pylist())
    log.info("landed %d files in %s", len(missing_files), folder.path)
    return len(missing_files)


def land_folder(spark: SparkSession, source_dir: str, raw_dir: str) -> dict[str, int]:
    """Recursively land the CSV files of a manually populated folder, preserving their relative paths.

    Returns a mapping from each newly landed path to its line count, excluding the header.
    """
    existing = (
        raw_csv.find_csv_files(spark, raw_dir)
        if Folder(spark, raw_dir).exists()
        else {}
    )
    files = {
        path: head
        for path, head in raw_csv.find_csv_files(spark, source_dir).items()
        if path not in existing
    }
    file_id = xxhash64("file_path").alias("file_id")
    line_id = struct(
        "part", "split", monotonically_increasing_id().alias("serial")
    ).alias("line_id")
    raw_lines = raw_csv.read_text_lines(spark, source_dir, files)
    raw_lines = materialize_as_table(raw_lines.select(file_id, line_id, "line_text"))
    first_line_id = F.min("line_id").alias("line_id")
    n_data_lines = (count("*") - 1).alias("n_lines")
    part_stats = materialize(
        raw_lines.groupBy("file_id", "line_id.part").agg(first_line_id, n_data_lines)
    )
    data_lines = lookup_join(
        raw_lines, part_stats.drop("n_lines"), ["file_id", "line_id"], "left_anti"
    )
    headers = raw_csv.read_headers(spark, source_dir, files).select(file_id, "*")
    land_files(headers, data_lines, raw_dir)
    line_counts = dict(part_stats.groupBy("file_id").sum("n_lines").collect())
    return {
        file.file_path: line_counts.get(file.file_id, 0)
        for file in headers.drop("header_line").collect()
    }


def describe_raw_folder(
    spark: SparkSession, raw_dir: str, known_lines: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the file_path, year, country and n_lines (excluding the header) of each file in a raw folder.

    Files with a line count in `known_lines`, as returned by `land_folder`, are not scanned.
    """
    file_paths, known_lines = (
        list(raw_csv.find_csv_files(spark, raw_dir)),
        known_lines or {},
    )
    paths_to_scan = [path for path in file_paths if path not in known_lines]
    part_counts = (
        raw_csv.read_text_lines(spark, raw_dir, paths_to_scan)
        .groupBy("file_path", "part")
        .count()
    )
    known_counts = build_path_table(
        spark, file_paths, n_lines=[known_lines.get(path, 0) for path in file_paths]
    )
    year = regexp_extract("file_path", r"/modis_(-?[0-9]+)_", 1).try_cast("int")
    return (
        known_counts.unionByName(
            part_counts.selectExpr("file_path", "count - 1 AS n_lines")
        )
        .groupBy("file_path")
        .agg(F.sum("n_lines").alias("n_lines"))
        .select(
            "file_path",
            year.alias("year"),
            raw_csv.extract_country_from_path().alias("country"),
            "n_lines",
        )
    )


def _fill_missing_headers(files: pa.Table, lines: DataFrame) -> pa.Table:
    """Add an empty header to non-empty files that have none, so their first data line is not read as the header."""
    headers = list(
        zip(files["file_id"].to_pylist(), files["header_line"].to_pylist(), strict=True)
    )
    is_headerless = col("file_id").isin(
        [file_id for file_id, header in headers if header is None]
    )
    nonempty_ids = {
        file_id
        for (file_id,) in lines.filter(is_headerless)
        .select("file_id")
        .distinct()
        .collect()
    }
    filled_headers = [
        "" if header is None and file_id in nonempty_ids else header
        for file_id, header in headers
    ]
    return files.drop_columns("header_line").append_column(
        "header_line", pa.array(filled_headers, pa.string())
    )


def _write_parts(files: DataFrame, lines: DataFrame, path: str) -> None:
    """Write headers and lines partitioned by file_id. A task that starts mid-file repeats the header."""
    headers = files.select("file_id", col("header_line").alias("line_text"))
    file_header = headers.agg(map_from_entries(collect_list(struct("*")))).scalar()[
        col("file_id")
    ]
    starts_mid_file = (
        monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
    ) & col("line_id").isNotNull()
    text = when(starts_mid_file, concat_ws("\n", file_header, "line_text")).otherwise(
        col("line_text")
    )
    (
        lookup_join(lines, files.select("file_id"), ["file_id"], "left_semi")
        .unionByName(headers, allowMissingColumns=True)
        .repartitionByRange(
            get_shuffle_partitions(files.sparkSession),
            "file_id",
            asc_nulls_first("line_id"),
        )
        .sortWithinPartitions("file_id", asc_nulls_first("line_id"))
        .select("file_id", text.alias("text"))
        .write.partitionBy("file_id")
        .text(path, compression="none")
    )
