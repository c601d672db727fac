"""Resumable end-to-end pipeline, from the download archive to the fact table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from embergrid.ingest.landing import land_files
from embergrid.ingest.loading import load_raw_folder
from embergrid.ingest.manifest import filter_files_by_manifest
from embergrid.sources.catalog import is_registered, qualified_name, refresh_external
from embergrid.sources.folders import Folder
from embergrid.sources.observation_table import EXTERNAL_TABLE, open_observation_table
from embergrid.warehouse.build import FACT_TABLE, build_warehouse

log = logging.getLogger(__name__)


def run_all_stages(
    files_df: DataFrame,
    lines_df: DataFrame,
    manifest_df: DataFrame,
    lookup_df: DataFrame,
    root: str,
    database: str,
) -> DataFrame:
    """Land, load and register the downloads in the manifest, build the warehouse and return the fact table.

    A run needs exclusive use of the `root` folder and the database. Each stage is idempotent and writes
    a completion marker under `root`, so a retry resumes at the first incomplete stage without
    duplicating rows. A completed stage is rerun if its output table is missing from the catalog.
    """
    spark = files_df.sparkSession
    root_dir = Folder(spark, root)
    table = open_observation_table(spark, root_dir / "observations")

    def run_stage(
        stage: str, action: Callable[[], object], output_table: str | None = None
    ) -> None:
        is_complete = root_dir.exists(f"stages/{stage}")
        if is_complete and (
            output_table is None or is_registered(spark, database, output_table)
        ):
            log.info("stage %s is already done", stage)
            return
        action()
        if not is_complete:
            root_dir.write_text(f"stages/{stage}")

    run_stage(
        "land",
        lambda: land_files(
            filter_files_by_manifest(files_df, manifest_df), lines_df, root_dir / "raw"
        ),
    )
    run_stage(
        "load",
        lambda: load_raw_folder(
            spark,
            root_dir / "raw",
            table.path,
            root_dir / "quarantine",
            load_id="full-run",
        ),
    )
    run_stage(
        "register",
        lambda: refresh_external(table, database, EXTERNAL_TABLE),
        output_table=EXTERNAL_TABLE,
    )
    run_stage(
        "build",
        lambda: build_warehouse(lookup_df, database, database),
        output_table=FACT_TABLE,
    )
    return spark.table(qualified_name(database, FACT_TABLE))
