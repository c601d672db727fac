"""Incremental load strategies for the observation and fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, when

from embergrid import schemas
from embergrid.functions.names import COUNTRY_ALIASES
from embergrid.maintenance.revisions import (
    get_latest_per_pixel,
    filter_newer_than_stored,
)
from embergrid.operators.joins import lookup_join, disable_broadcast
from embergrid.plans.facts import join_dimension, stage
from embergrid.plans.observations import deduplicate_messages, observations
from embergrid.sources.catalog import refresh_external
from embergrid.sources.observation_table import (
    EXTERNAL_TABLE,
    LINEAGE_COLUMNS,
    append_observations,
    open_observation_table,
    with_all_lineage,
)
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize


def append_delivery(
    batch_df: DataFrame,
    table_path: str,
    database: str,
    table_name: str = EXTERNAL_TABLE,
    delivery_id: str | None = None,
) -> None:
    """Append observations to a registered table and refresh the catalog so their month partitions are visible.

    Rejects a batch whose schema differs from the table's. Appends are idempotent for a given `delivery_id`.
    """
    refresh_external(
        append_observations(batch_df, table_path, delivery_id), database, table_name
    )


def replace_months(batch_df: DataFrame, table_path: str) -> None:
    """Overwrite every month partition present in the batch, so reloading it creates no duplicates.

    All countries share a month partition, so countries missing from the batch lose their rows for that month.
    Use `reload_countries` to preserve them.
    """
    open_observation_table(batch_df.sparkSession, table_path).rewrite(
        batch_df, count_first=True
    )


def reload_countries(
    feed_df: DataFrame, countries_df: DataFrame, table_path: str
) -> None:
    """For each given country, replace the months that have messages in the feed. All other rows are preserved."""
    table = open_observation_table(
        feed_df.sparkSession, table_path, *LINEAGE_COLUMNS
    ).recover()
    filtered_df = lookup_join(
        observations(feed_df, "message_id"), countries_df, ["country"], "left_semi"
    )
    batch_df = materialize(deduplicate_messages(filtered_df))
    table.replace_rows(
        materialize(batch_df.select(*schemas.MONTH_KEYS, "country").distinct()),
        with_all_lineage(batch_df),
    )


def merge_feed(feed_df: DataFrame, table_path: str) -> None:
    """Upsert the latest feed message for each pixel, rewriting only the month partitions with replaced rows.

    Each upsert replaces all existing rows for its pixel (`action` 'updated') or adds a new row ('inserted').
    Rows store their message lineage, so replayed or older messages have no effect.
    """
    table = open_observation_table(
        feed_df.sparkSession, table_path, *LINEAGE_COLUMNS
    ).recover()
    latest_df = get_latest_per_pixel(observations(feed_df, "message_id", "received_at"))
    incoming_df = latest_df.withColumn("received_us", unix_micros("received_at")).drop(
        "received_at"
    )
    upserts_df = filter_newer_than_stored(
        incoming_df, table, ["received_us", "message_id"]
    )
    with_action_df = upserts_df.withColumn(
        "action", when(col("is_update"), "updated").otherwise("inserted")
    )
    updated_keys_df = upserts_df.filter("is_update").select(
        *schemas.PIXEL_KEYS, *schemas.MONTH_KEYS
    )
    table.replace_rows(
        updated_keys_df, with_all_lineage(with_action_df.drop("is_update"))
    )


def open_fact_table(dimension_df: DataFrame, path: str) -> PartitionedTable:
    """Open a fact table built with `dimension_df`, including `message_id` in the schema for facts from the feed."""
    schema = schemas.build_schema(
        schemas.STAGED, dimension_df.schema, message_id=schemas.LONG
    )
    return PartitionedTable(dimension_df.sparkSession, path, schema, ["acq_year"])


def refresh_facts(
    feed_df: DataFrame,
    dimension_df: DataFrame,
    fact_path: str,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
) -> list[int]:
    """Append facts for messages not yet in the table, and return the years that received new rows.

    Only reads message ids from the year partitions present in the feed. Existing files are not modified.
    """
    table = open_fact_table(dimension_df, fact_path).recover()
    staged_df = stage(
        observations(feed_df, "message_id"), "message_id", aliases=aliases
    )
    existing_ids_df = (
        table.read(table.partitions_of(staged_df)).select("message_id").dropna()
    )
    new_messages_df = deduplicate_messages(staged_df).join(
        disable_broadcast(existing_ids_df), "message_id", "left_anti"
    )
    new_facts_df = materialize(join_dimension(new_messages_df, dimension_df))
    table.append(new_facts_df)
    return [year for (year,) in table.partitions_of(new_facts_df)]
