"""Row-level streaming jobs: exactly-once ingestion and upserts of the latest message per pixel."""

from pyspark.sql import DataFrame, SparkSession

from embergrid import schemas
from embergrid.functions.times import utc_date, year_and_month, year_month_and_day
from embergrid.functions.validity import is_valid
from embergrid.maintenance.revisions import (
    get_latest_per_pixel,
    filter_newer_than_stored,
)
from embergrid.plans.observations import observations
from embergrid.sources.observation_table import open_observation_table
from embergrid.sources.tables import MICROSECONDS, PartitionedTable
from embergrid.streaming.job import StreamJob


def ingested_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of observations appended by `ingest`, each with its message_id."""
    return open_observation_table(spark, f"{root}/observations", "message_id")


def quarantine_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of raw messages rejected by `ingest`, partitioned by arrival month."""
    schema = schemas.build_schema(schemas.FEED, year=schemas.INT, month=schemas.INT)
    return PartitionedTable(
        spark, f"{root}/quarantine", schema, schemas.MONTH_KEYS, timestamps=MICROSECONDS
    )


def latest_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the `keep_latest` table of current values per pixel. A correction rewrites only its day partition."""
    arrival_schema = schemas.build_schema(
        received_at=schemas.TIMESTAMP, message_id=schemas.LONG
    )
    schema = schemas.build_schema(schemas.OBSERVATIONS, arrival_schema, day=schemas.INT)
    return PartitionedTable(
        spark, f"{root}/latest", schema, schemas.DAY_KEYS, timestamps=MICROSECONDS
    )


def ingest(feed: DataFrame, root: str) -> StreamJob:
    """Append each message exactly once to either the observation table or the quarantine table."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        invalid_messages = batch_df.filter(~is_valid()).withColumns(
            year_and_month(utc_date("received_at"))
        )
        quarantine_table(spark, root).append(invalid_messages, batch_id)
        ingested_table(spark, root).append(
            observations(batch_df, "message_id"), batch_id
        )

    return StreamJob(feed, root, process_batch)


def keep_latest(feed: DataFrame, root: str) -> StreamJob:
    """Upsert each pixel's latest valid message by arrival order. A replay ties with the original, so it is a no-op."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table = latest_table(batch_df.sparkSession, root).recover()
        candidates = get_latest_per_pixel(batch_df).withColumns(
            year_month_and_day(utc_date("acq_timestamp"))
        )
        upserts = filter_newer_than_stored(candidates, table)
        stale_keys = upserts.filter("is_update").select(
            *schemas.PIXEL_KEYS, *schemas.DAY_KEYS
        )
        table.replace_rows(stale_keys, upserts.drop("is_update"), batch_id)

    return StreamJob(
        observations(feed, *schemas.ARRIVAL_ORDER),
        root,
        process_batch,
        replay_proof=True,
    )
