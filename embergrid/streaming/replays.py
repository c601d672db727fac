"""Deduplication of replayed messages, no matter how late they arrive.

Spark's built-in streaming deduplication would keep every id ever seen in executor state and shuffle
all duplicates of a message to one task. A table of ids avoids both: duplicates are combined before
the shuffle, and since a replay keeps its `received_at`, only that month's partition needs to be read.
"""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.times import utc_date, year_and_month
from embergrid.operators.joins import lookup_join
from embergrid.plans.observations import deduplicate_messages
from embergrid.schemas import INT, LONG, MONTH_KEYS, build_schema
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize


class ProcessedMessageStore:
    """Stores the ids of the messages a job has processed, partitioned by month of first arrival."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, path, build_schema(message_id=LONG, year=INT, month=INT), MONTH_KEYS
        )

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop messages already recorded as processed."""
        messages = materialize(deduplicate_messages(batch_df))
        if not self.table.recover().partitions():
            return messages
        processed_ids = self.table.read(
            self.table.partitions_of(_ids(messages))
        ).select("message_id")
        replayed_ids = materialize(
            lookup_join(
                processed_ids,
                messages.select("message_id"),
                ["message_id"],
                "left_semi",
            )
        )
        return lookup_join(messages, replayed_ids, ["message_id"], "left_anti")

    def record(self, messages: DataFrame, batch_id: str) -> None:
        """Record the messages as processed. Idempotent per `batch_id`."""
        self.table.append(_ids(messages), batch_id)


def _ids(messages: DataFrame) -> DataFrame:
    return messages.withColumns(year_and_month(utc_date("received_at"))).select(
        "message_id", *MONTH_KEYS
    )
