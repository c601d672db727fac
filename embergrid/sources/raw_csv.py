"""Read and write raw CSV downloads, stored at any depth under `country=<name>`, each with its own header.

A landed download is always a directory named after the source file, regardless of size. It holds the
lines in order, in `part-*.txt` files that each start with the header. Plain files added by other means
are also read. Ingestion uses the text reader because Spark's CSV reader assumes the same column order
for all files and silently skips blank lines.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from embergrid import schemas
from embergrid.session import session_settings
from embergrid.sources.folders import Folder, escape_glob, parallel_map
from embergrid.sources.tables import rebalance_for_write, empty_dataframe

CSV_SUFFIX = "csv"
EXPORT_ROWS_PER_FILE = 1_000_000

# CSV reader options that fail on a mismatched header or malformed value. An empty field is null; "" is an empty string.
# Quoted values may contain doubled quotes and line breaks, so files are not splittable and each is read by one task.
STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "\0",
    "escape": '"',
    "multiLine": True,
}

_TEXT_LINES_SCHEMA = schemas.build_schema(
    file_path=schemas.STRING,
    part=schemas.STRING,
    split=schemas.LONG,
    line_text=schemas.STRING,
)
_COUNTRY_FOLDER_PATTERN = r"(?s)^(?:.*/)?country=([^/]+)/"
_ESCAPED_PERCENT_PATTERN = "%25(?=(25)*3A)"
_PART_SUFFIX = ".txt"

log = logging.getLogger(__name__)


def is_csv_path(file_path: str = "file_path") -> Column:
    """Match paths with the CSV suffix, excluding repeat downloads such as `.csv.1` that would duplicate rows."""
    return col(file_path).endswith(CSV_SUFFIX)


def extract_country_from_path(file_path: str = "file_path") -> Column:
    """Extract the innermost `country=` value from a relative path, or null. The country is recorded only in the path."""
    return nullif(regexp_extract(file_path, _COUNTRY_FOLDER_PATTERN, 1), lit(""))


def has_country_folder(file_path: str) -> bool:
    """Return whether a relative path contains a `country=<name>` directory."""
    return re.match(_COUNTRY_FOLDER_PATTERN, file_path) is not None


def stored_name(file_path: str) -> str:
    """Escape a path for storage. Hadoop disallows colons, so `:` becomes `%3A` and a literal `%3A` becomes `%253A`."""
    return re.sub(r"%(?=(25)*3A)", "%25", file_path).replace(":", "%3A")


def find_csv_files(spark: SparkSession, raw_dir: str) -> dict[str, str | None]:
    """Recursively find the relative paths with the CSV suffix, in sorted order.

    Each path maps to the stored name of its first file, or to None if the landed download is empty.
    """
    folder = Folder(spark, raw_dir)
    entries_by_dir, header_files = _walk(folder), {}
    for name in (
        name
        for names in entries_by_dir.values()
        for name in names
        if name.endswith(CSV_SUFFIX)
    ):
        file_path = re.sub(_ESCAPED_PERCENT_PATTERN, "%", name.replace("%3A", ":"))
        if name in entries_by_dir:
            if all(map(_is_part_file, entries_by_dir[name])):
                header_files[file_path] = entries_by_dir[name][0]
        elif folder.is_folder(name):
            header_files[file_path] = None
        elif name.rpartition("/")[2].startswith((".", "_")):
            log.warning(
                "skipping %s: Spark reads no plain file whose name starts with '.' or '_'",
                folder / name,
            )
        else:
            header_files[file_path] = name
    return dict(sorted(header_files.items()))


def read_headers(
    spark: SparkSession, raw_dir: str, files: Mapping[str, str | None]
) -> DataFrame:
    """Read only the header of each `find_csv_files` entry, returning file_path and raw header_line (null if empty)."""
    folder = Folder(spark, raw_dir)
    headers = parallel_map(
        lambda header_file: header_file and folder.first_line(header_file),
        files.values(),
    )
    columns = {"file_path": list(files), "header_line": headers}
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def read_text_lines(
    spark: SparkSession, raw_dir: str, file_paths: Collection[str]
) -> DataFrame:
    """Read one row per line: `file_path`, `part` (file name), `split` (input split byte offset) and `line_text`.

    The header line of each part file is included, without a BOM.
    """
    if not file_paths:
        return empty_dataframe(spark, _TEXT_LINES_SCHEMA)
    folder = Folder(spark, raw_dir)
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        lines_df = spark.read.text(
            [escape_glob(folder / stored_name(path)) for path in file_paths]
        )
    uri = col("_metadata.file_path")
    part_name = col("_metadata.file_name")
    source_uri = when(
        uri.endswith(_PART_SUFFIX), replace(uri, concat(lit("/"), part_name))
    ).otherwise(uri)
    relative_path_start = lit(len(folder.path) + 2)
    decoded_path = substr(
        url_decode(replace(source_uri, lit("+"), lit("%2B"))), relative_path_start
    )
    unescaped_path = regexp_replace(
        replace(decoded_path, lit("%3A"), lit(":")), _ESCAPED_PERCENT_PATTERN, "%"
    )
    return lines_df.select(
        when(uri.contains("%"), unescaped_path)
        .otherwise(substr(source_uri, relative_path_start))
        .alias("file_path"),
        part_name.alias("part"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )


def write_uniform_csv(
    detections: DataFrame, raw_dir: str, rows_per_file: int = EXPORT_ROWS_PER_FILE
) -> None:
    """Export detections to a new raw directory, partitioned by country, for tools that only accept CSV."""
    rebalanced_df = rebalance_for_write(
        detections.select(*schemas.DETECTIONS.names), ["country"], count_first=True
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = rebalanced_df.write.partitionBy("country").option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.csv(raw_dir, header=True, escape='"', **whitespace_options)


def read_uniform_csv(
    spark: SparkSession, raw_dir: str, infer_types: bool = False
) -> DataFrame:
    """Read a raw directory of well-formed exported or landed files with Spark's CSV reader.

    The country comes from the directory name. A mismatched header or a malformed line fails the read.
    """
    reader = spark.read.options(
        **STRICT_CSV_OPTIONS, pathGlobFilter=f"{{*{CSV_SUFFIX},part-*{_PART_SUFFIX}}}"
    )
    typed_reader = (
        reader.option("inferSchema", True)
        if infer_types
        else reader.schema(schemas.DETECTIONS)
    )
    # Spark writes an empty country name to the default partition, which is read back as null.
    return typed_reader.csv(escape_glob(raw_dir)).fillna({"country": ""})


def _walk(folder: Folder) -> dict[str, list[str]]:
    """List the entries of each non-empty directory breadth-first, excluding staging directories."""
    if not folder.exists():
        raise FileNotFoundError(folder.path)
    entries_by_dir = defaultdict(list)
    for depth in count(1):
        names = [
            name
            for name in folder.glob("/".join("*" * depth))
            if not name.startswith(".staging-")
        ]
        for name in names:
            entries_by_dir[name.rpartition("/")[0]].append(name)
        if all(map(_is_part_file, names)):
            return entries_by_dir


def _is_part_file(name: str) -> bool:
    return name.rpartition("/")[2].startswith("part-") and name.endswith(_PART_SUFFIX)
