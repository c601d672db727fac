"""Streaming feed reader and job runner with exactly-once message processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from embergrid import schemas
from embergrid.sources.folders import escape_glob
from embergrid.streaming.replays import ProcessedMessageStore


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed from a directory of Parquet files, or from a single file."""
    reader = spark.readStream.schema(schemas.FEED).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark treats a plain path as a directory, but accepts a single file given as a glob pattern.
    parent, separator, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class StreamJob:
    """A stream and its micro-batch handler. The checkpoint is stored under `root`, alongside the job's tables.

    Messages are deduplicated before `apply`, so the stream must include message_id and received_at,
    unless the job is inherently idempotent (`replay_proof`). After a restart, `apply` receives the
    unfinished batch again with the same batch id, which it must pass to every non-idempotent table write.
    """

    stream: DataFrame
    root: str
    apply: Callable[[DataFrame, str], None]
    replay_proof: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '5 minutes'); if omitted, process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.foreachBatch(self._apply_batch).trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available messages, blocking until done."""
        self.start().awaitTermination()

    def _apply_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = f"batch-{batch_number}"
        if self.replay_proof:
            self.apply(batch_df, batch_id)
            return
        processed_store = ProcessedMessageStore(
            batch_df.sparkSession, f"{self.root}/seen"
        )
        new_messages = processed_store.unseen(batch_df)
        self.apply(new_messages, batch_id)
        # Record the ids last, so a retried batch contains either the same messages or none.
        processed_store.record(new_messages, batch_id)
