"""Build and apply the download manifest, which lists every combination of the selected years and countries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
)

ARCHIVE_URL = "https://archive.example/modis"


def build_download_manifest(
    years: DataFrame, countries: DataFrame, archive_url: str = ARCHIVE_URL
) -> DataFrame:
    """Return one row per selected year and country, with its source_url, landing_folder and file_path.

    Null and duplicate entries are ignored. Country names are not normalized.
    """
    selected_years = years.agg(collect_set("year")).scalar()
    file_name = format_string("modis_%d_%s.csv", "year", "country")
    landing_folder = concat(lit("country="), "country")
    return (
        countries.select("country")
        .dropna()
        .distinct()
        .withColumn("years", selected_years)
        .select(explode("years").alias("year"), "country")
        .withColumns(
            {
                "source_url": concat_ws(
                    "/", lit(archive_url.rstrip("/")), "year", file_name
                ),
                "landing_folder": landing_folder,
                "file_path": concat_ws("/", landing_folder, file_name),
            }
        )
    )


def with_download_status(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Add a `downloaded` flag indicating whether the archive contains each manifest entry's exact file path."""
    downloaded_files = files.select("file_path", lit(True).alias("downloaded"))
    return (
        manifest.join(downloaded_files, "file_path", "left")
        .fillna({"downloaded": False})
        .drop("file_path")
    )


def filter_files_by_manifest(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the archive files listed in the manifest, which excludes re-downloads and unexpected files."""
    return files.join(manifest, "file_path", "left_semi")
