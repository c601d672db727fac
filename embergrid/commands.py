"""Jobs exposed as CLI subcommands. Each function's parameters after `spark` become its options."""

import ast
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from embergrid import schemas
from embergrid.dashboard import measures as dashboard
from embergrid.events.register import EventStore
from embergrid.functions.names import COUNTRY_ALIASES
from embergrid.ingest import landing, loading
from embergrid.ingest.fetching import MAX_CONNECTIONS, fetch_archive
from embergrid.ingest.manifest import (
    ARCHIVE_URL,
    with_download_status,
    filter_files_by_manifest,
    build_download_manifest,
)
from embergrid.maintenance import borders, deliveries, repair, warehouse
from embergrid.models.early_warning import GrowthModel, build_fire_start_examples
from embergrid.models.fire_power import PowerModel
from embergrid.models.hot_spot_types import TypeClassifier
from embergrid.models.risk import RiskModel, build_cell_month_examples
from embergrid.plans.observations import (
    as_detections,
    filter_vegetation_fires,
    observations,
)
from embergrid.registry import discover_queries
from embergrid.sources import catalog, lists
from embergrid.sources.dataset import read_table, read_tables, table_path
from embergrid.sources.observation_table import (
    EXTERNAL_TABLE,
    LINEAGE_COLUMNS,
    open_observation_table,
)
from embergrid.sources.tables import require_schema, write_and_reload
from embergrid.streaming import confirmations, sessions, surges, totals
from embergrid.streaming.job import StreamJob, read_feed_stream
from embergrid.streaming.observations import ingest, keep_latest
from embergrid.warehouse.aliases import read_aliases
from embergrid.warehouse.build import build_warehouse, load_lookup, read_facts
from embergrid.warehouse.full_run import run_all_stages


def manifest(
    spark: SparkSession,
    archive: str,
    year_list: str,
    country_list: str,
    archive_url: str = ARCHIVE_URL,
) -> DataFrame:
    """Build the download manifest with URLs and flag files missing from the archive."""
    manifest_df = _read_download_manifest(spark, year_list, country_list, archive_url)
    return with_download_status(
        manifest_df, read_table(spark, archive, "archive_files")
    )


def fetch(
    spark: SparkSession,
    archive_url: str,
    year_list: str,
    country_list: str,
    archive: str,
    connections: int = MAX_CONNECTIONS,
) -> str:
    """Download the listed years and countries into tables in a new archive directory."""
    files_df, lines_df = fetch_archive(
        _read_download_manifest(spark, year_list, country_list, archive_url),
        connections,
    )
    write_and_reload(lines_df, table_path(archive, "archive_lines"))
    return f"fetched {write_and_reload(files_df, table_path(archive, 'archive_files')).count()} files"


def extract(
    spark: SparkSession, archive: str, year_list: str, country_list: str, raw: str
) -> str:
    """Extract the listed years and countries from the archive into the raw directory."""
    files_df, lines_df = read_tables(spark, archive, "archive_files", "archive_lines")
    selected_files_df = filter_files_by_manifest(
        files_df, _read_download_manifest(spark, year_list, country_list)
    )
    return f"landed {landing.land_files(selected_files_df, lines_df, raw)} files"


def transform(
    spark: SparkSession,
    raw: str,
    table: str,
    quarantine: str,
    strict: bool = False,
    load_id: str | None = None,
) -> loading.LoadReport:
    """Append all files in the raw directory to the observation table."""
    return loading.load_raw_folder(spark, raw, table, quarantine, strict, load_id)


def load_new(
    spark: SparkSession, raw: str, table: str, quarantine: str
) -> list[loading.LoadReport]:
    """Incrementally append raw files that have not been loaded yet."""
    return loading.load_new_files(spark, raw, table, quarantine)


def import_folder(
    spark: SparkSession, source: str, raw: str, table: str, quarantine: str
) -> DataFrame:
    """Recursively land and load new CSV files from a manually populated directory, and report on each raw file."""
    return loading.import_folder(spark, source, raw, table, quarantine)


def register(
    spark: SparkSession, table: str, database: str, name: str = EXTERNAL_TABLE
) -> str:
    """Register an observation directory as an external table, failing if the name already exists."""
    return f"exposed {catalog.register_external(open_observation_table(spark, table), database, name)} Parquet files"


def build(
    spark: SparkSession,
    lookup_csv: str,
    source_database: str,
    target_database: str,
    table: str | None = None,
    clustered: bool = False,
    wide: bool = False,
) -> str:
    """Rebuild the lookup, dimension, staging view and fact table, first registering --table as the source if given."""
    if table:
        catalog.refresh_external(
            open_observation_table(spark, table), source_database, EXTERNAL_TABLE
        )
    lookup_df = load_lookup(lists.read_lookup_csv(spark, lookup_csv), target_database)
    return f"built {build_warehouse(lookup_df, source_database, target_database, clustered, wide).count()} facts"


def run_all(
    spark: SparkSession,
    archive: str,
    year_list: str,
    country_list: str,
    lookup_csv: str,
    root: str,
    database: str,
) -> DataFrame:
    """Run the full pipeline from the archive to the dashboard measures, resuming an interrupted run."""
    files_df, lines_df = read_tables(spark, archive, "archive_files", "archive_lines")
    manifest_df = _read_download_manifest(spark, year_list, country_list)
    lookup_df = lists.read_lookup_csv(spark, lookup_csv)
    fact_df = run_all_stages(files_df, lines_df, manifest_df, lookup_df, root, database)
    return dashboard.select_headline_measures(dashboard.summarise(fact_df))


def measures(spark: SparkSession, database: str, years: list[int]) -> DataFrame:
    """Report frequency, extent and intensity from the fact table for the given years."""
    return dashboard.select_headline_measures(
        dashboard.summarise(read_facts(spark, database, years))
    )


def case_study(
    spark: SparkSession, database: str, country: str, years: list[int]
) -> DataFrame:
    """Report one country's measures from the fact table for the given years."""
    return dashboard.case_study(
        dashboard.summarise(read_facts(spark, database, years)), country, years
    )


def export_detections(spark: SparkSession, table: str) -> DataFrame:
    """Export the observation table as detections. Write them to DATA/detections.parquet for use by named queries."""
    return as_detections(open_observation_table(spark, table).read())


def append_delivery(
    spark: SparkSession,
    feed: str,
    table: str,
    database: str,
    delivery_id: str | None = None,
) -> None:
    """Append a delivery's valid rows to the registered observation table."""
    deliveries.append_delivery(
        observations(_read_feed(spark, feed)), table, database, delivery_id=delivery_id
    )


def replace_months(spark: SparkSession, feed: str, table: str) -> None:
    """Overwrite entire month partitions of the observation table with a delivery's valid rows."""
    deliveries.replace_months(observations(_read_feed(spark, feed)), table)


def reload_countries(
    spark: SparkSession, feed: str, table: str, country_list: str
) -> None:
    """Overwrite the listed countries' monthly data with a delivery's messages, leaving other countries unchanged."""
    deliveries.reload_countries(
        _read_feed(spark, feed), lists.read_country_list(spark, country_list), table
    )


def merge_delivery(spark: SparkSession, feed: str, table: str) -> None:
    """Upsert a delivery into the observation table by pixel."""
    deliveries.merge_feed(_read_feed(spark, feed), table)


def refresh_facts(spark: SparkSession, feed: str, database: str) -> str:
    """Add a delivery's new messages to the fact table."""
    return f"years that gained facts: {warehouse.refresh_warehouse(_read_feed(spark, feed), database)}"


def set_aliases(
    spark: SparkSession,
    database: str,
    aliases: list[str],
    source_database: str | None = None,
    table: str | None = None,
    feed: str | None = None,
) -> dict[str, str]:
    """Set warehouse-wide FOLDER=NAME country aliases and update the fact table. FOLDER=FOLDER removes an alias.

    If --table is given, it is registered as the source first. --feed points to the deliveries from earlier refreshes.
    """
    source_database = source_database or database
    if table:
        catalog.refresh_external(
            open_observation_table(spark, table), source_database, EXTERNAL_TABLE
        )
    merged_aliases = read_aliases(spark, database) | dict(
        alias.split("=", 1) for alias in aliases
    )
    merged_aliases = {
        folder: name for folder, name in merged_aliases.items() if folder != name
    }
    warehouse.set_aliases(
        spark,
        merged_aliases,
        source_database,
        database,
        _read_feed(spark, feed) if feed else None,
    )
    return merged_aliases


def settle_borders(
    spark: SparkSession, table: str, settled_table: str, removed: str
) -> DataFrame:
    """Copy an observation table, deduplicating cross-border detections so each belongs to a single country."""
    return borders.write_border_deduplicated(
        open_observation_table(spark, table).read(), settled_table, removed
    )


def deduplicate(spark: SparkSession, table: str) -> None:
    """Deduplicate the observation table, keeping the best row per pixel."""
    repair.write_deduplicated(
        open_observation_table(spark, table, *LINEAGE_COLUMNS).recover().read(), table
    )


def compact(
    spark: SparkSession, table: str, target_file_bytes: int = repair.TARGET_FILE_BYTES
) -> str:
    """Compact small files in each month partition of the observation table."""
    return f"compacted {len(repair.compact(spark, table, target_file_bytes))} months"


def recover(spark: SparkSession, table: str) -> None:
    """Complete an interrupted commit to the observation table without writing new data."""
    open_observation_table(spark, table).recover()


def update_events(spark: SparkSession, detections: str, root: str) -> None:
    """Apply detections or a delivery to the fire event store, which may be empty."""
    EventStore(spark, root).extend(
        filter_vegetation_fires(_read_detections(spark, detections))
    )


def stream(
    spark: SparkSession,
    job: Literal[
        "ingest", "latest", "totals", "bulletins", "surges", "sessions", "confirmations"
    ],
    feed: str,
    root: str,
    lookup_csv: str | None = None,
    database: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job on the available data and stop, or keep it running with --every '5 minutes'.

    The totals job reads the country aliases from --database once, at startup.
    """
    if job == "totals" and not lookup_csv:
        raise ValueError("the totals job needs --lookup-csv")

    def build_totals_job(stream_df: DataFrame, path: str) -> StreamJob:
        aliases = read_aliases(spark, database) if database else COUNTRY_ALIASES
        return totals.keep_dashboard_totals(
            stream_df, lists.read_lookup_csv(spark, lookup_csv), path, aliases
        )

    job_factory = {
        "ingest": ingest,
        "latest": keep_latest,
        "totals": build_totals_job,
        "bulletins": totals.publish_bulletins,
        "surges": surges.raise_alerts,
        "sessions": sessions.track_sessions,
        "confirmations": confirmations.confirm_fires,
    }[job]
    job_factory(read_feed_stream(spark, feed, files_per_batch), root).start(
        every
    ).awaitTermination()


def score_types(spark: SparkSession, model: str, detections: str) -> DataFrame:
    """Predict the hot-spot type of detections with a saved classifier."""
    return TypeClassifier.load(spark, model).score(_read_detections(spark, detections))


def score_power(spark: SparkSession, model: str, detections: str) -> DataFrame:
    """Impute the fire power of detections with a saved model."""
    return PowerModel.load(model).score(_read_detections(spark, detections))


def score_risk(
    spark: SparkSession, model: str, detections: str, year: int, month: int
) -> DataFrame:
    """Predict each region's fire risk for a month from earlier detections, using a saved model."""
    examples_df = build_cell_month_examples(
        filter_vegetation_fires(_read_detections(spark, detections)), year
    )
    return RiskModel.load(model).score(
        examples_df.filter((col("year") == year) & (col("month") == month))
    )


def score_growth(spark: SparkSession, model: str, detections: str) -> DataFrame:
    """Predict each detected fire's probability of growing large, as of its first day, using a saved model."""
    return GrowthModel.load(model).score(
        build_fire_start_examples(
            filter_vegetation_fires(_read_detections(spark, detections))
        )
    )


def query(
    spark: SparkSession, name: str, data: str, parameters: list[str] | None = None
) -> DataFrame:
    """Run a named query on a data directory. Parameters are Python literals, e.g. years=[2021] or "country='Peru'"."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name!r}; `embergrid list` shows them all")
    pairs = (parameter.split("=", 1) for parameter in parameters or ())
    return queries[name](
        spark, data, **{key: ast.literal_eval(value) for key, value in pairs}
    )


def _read_download_manifest(
    spark: SparkSession,
    year_list: str,
    country_list: str,
    archive_url: str = ARCHIVE_URL,
) -> DataFrame:
    years_df = lists.read_year_list(spark, year_list)
    countries_df = lists.read_country_list(spark, country_list)
    return build_download_manifest(years_df, countries_df, archive_url)


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    feed_df = spark.read.parquet(path)
    require_schema(feed_df, schemas.FEED, "the feed's schema")
    return feed_df


def _read_detections(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.DETECTIONS.names)
