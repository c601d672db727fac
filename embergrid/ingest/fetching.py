"""Download the manifest's files into the archive tables in parallel."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    current_timestamp,
    monotonically_increasing_id,
    xxhash64,
)

from embergrid.ingest import transfer
from embergrid.sources.workspace import materialize

# Pickle the module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(transfer)

MAX_CONNECTIONS = 8


def fetch_archive(
    manifest: DataFrame, connections: int = MAX_CONNECTIONS
) -> tuple[DataFrame, DataFrame]:
    """Download each `source_url` from `build_download_manifest` and return archive_files and archive_lines rows.

    Files are streamed rather than loaded fully into memory. Years missing from the source are
    skipped; any other error, including a truncated transfer, fails the task so that Spark retries it.
    """
    lines = materialize(
        manifest.repartition(connections, "file_path")
        .mapInArrow(
            transfer.download, "file_path string, number long, line_text string"
        )
        .withColumns(
            {
                "line_id": monotonically_increasing_id(),
                "fetched_at": current_timestamp(),
            }
        )
    ).withColumn("file_id", xxhash64("file_path"))
    files = lines.filter("number = 0").selectExpr(
        "file_id", "file_path", "line_text AS header_line", "fetched_at"
    )
    return files, lines.filter("number > 0").select("line_id", "file_id", "line_text")
