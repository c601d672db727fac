"""Warehouse maintenance: incremental refreshes and country alias updates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from embergrid.functions.names import get_country_folders
from embergrid.maintenance.deliveries import open_fact_table, refresh_facts
from embergrid.plans.facts import join_dimension, stage
from embergrid.plans.observations import deduplicate_messages, observations
from embergrid.sources import catalog
from embergrid.sources.observation_table import EXTERNAL_TABLE
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize
from embergrid.warehouse.aliases import read_aliases, save_aliases
from embergrid.warehouse.build import (
    COUNTRY_TABLE,
    FACT_TABLE,
    LAND_AREA_TABLE,
    create_staging_view,
)


def open_warehouse_facts(spark: SparkSession, database: str) -> PartitionedTable:
    """Open a database's fact table, including the `message_id` column populated by incremental refreshes."""
    return open_fact_table(
        _read_dimension(spark, database),
        catalog.get_rebuilt_location(spark, database, FACT_TABLE),
    )


def refresh_warehouse(feed_df: DataFrame, database: str) -> list[int]:
    """Load a delivery's new messages into the fact table using the database's aliases; return the updated years."""
    spark = feed_df.sparkSession
    path = catalog.get_rebuilt_location(spark, database, FACT_TABLE)
    updated_years = refresh_facts(
        feed_df, _read_dimension(spark, database), path, read_aliases(spark, database)
    )
    _refresh_fact_table_cache(spark, database)
    return updated_years


def set_aliases(
    spark: SparkSession,
    aliases: Mapping[str, str],
    source_database: str,
    database: str,
    deliveries: DataFrame | None = None,
) -> None:
    """Replace a warehouse's aliases, and update its staging view and any stored facts to match.

    Only countries affected by a remapped folder are rebuilt, from the source observations and `deliveries`
    (the messages of all earlier refreshes). `deliveries` is required only if a folder is remapped away from a
    country with facts from those messages. If it is omitted, previously unmatched messages are loaded when
    their delivery is replayed. If interrupted, retry the call.
    """
    old_aliases = read_aliases(spark, database)
    remapped_folders = [
        folder
        for folder in {*old_aliases, *aliases}
        if old_aliases.get(folder, folder) != aliases.get(folder, folder)
    ]
    if remapped_folders and catalog.is_rebuilt(spark, database, FACT_TABLE):
        old_countries, new_countries = (
            {mapping.get(folder, folder) for folder in remapped_folders}
            for mapping in (old_aliases, aliases)
        )
        observations_df = catalog.recover_external(
            spark, source_database, EXTERNAL_TABLE
        )
        _rebuild_country_facts(
            database, observations_df, deliveries, aliases, old_countries, new_countries
        )
    if remapped_folders:
        save_aliases(spark, database, aliases)
    if catalog.is_registered(spark, source_database, EXTERNAL_TABLE):
        create_staging_view(spark, source_database, database)


def _rebuild_country_facts(
    database: str,
    observations_df: DataFrame,
    deliveries: DataFrame | None,
    aliases: Mapping[str, str],
    old_countries: set[str],
    new_countries: set[str],
) -> None:
    spark = observations_df.sparkSession
    countries = sorted(old_countries | new_countries)
    table = open_warehouse_facts(spark, database).recover()
    stale_df = (
        table.read()
        .filter(col("country").isin(countries))
        .select("acq_year", "country", "message_id")
    )
    source_df = observations_df.withColumn("message_id", lit(None).cast("long"))
    if deliveries is not None:
        source_df = source_df.unionByName(
            deduplicate_messages(observations(deliveries, "message_id")), True
        )
        stale_df = stale_df.drop("message_id")
    elif stale_df.filter(
        col("country").isin(old_countries) & col("message_id").isNotNull()
    ).isEmpty():
        stale_df = stale_df.filter("message_id IS NULL")
    else:
        raise ValueError(
            f"refreshes added facts to {' or '.join(sorted(old_countries))}; pass their deliveries"
        )
    folders = [
        folder
        for country in countries
        for folder in get_country_folders(country, aliases)
    ]
    staged_df = stage(
        source_df.filter(col("country").isin(folders)), "message_id", aliases=aliases
    )
    table.replace_rows(
        materialize(stale_df.distinct()),
        join_dimension(staged_df, _read_dimension(spark, database)),
    )
    _refresh_fact_table_cache(spark, database)


def _read_dimension(spark: SparkSession, database: str) -> DataFrame:
    has_population = (
        "population" in catalog.read_rebuilt(spark, database, FACT_TABLE).columns
    )
    return catalog.read_rebuilt(
        spark, database, COUNTRY_TABLE if has_population else LAND_AREA_TABLE
    )


def _refresh_fact_table_cache(spark: SparkSession, database: str) -> None:
    if catalog.is_registered(spark, database, FACT_TABLE):
        spark.catalog.refreshTable(catalog.qualified_name(database, FACT_TABLE))
