"""Persistent fire event store, updated incrementally without reprocessing the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    isnull,
    lit,
    sequence,
    unix_date,
)

from embergrid.events.linking import (
    MAX_GAP_DAYS,
    with_event_id,
    unpack_event_id,
    with_node_id,
)
from embergrid.functions.times import year_and_month
from embergrid.operators.grid import node_date
from embergrid.operators.joins import lookup_join, disable_broadcast
from embergrid.schemas import DATE, INT, LONG, MONTH_KEYS, build_schema
from embergrid.sources.merging import upsert
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize

NODES_SCHEMA = build_schema(node=LONG, event=LONG, year=INT, month=INT)
EVENTS_SCHEMA = build_schema(
    event=LONG,
    end_date=DATE,
    n_nodes=LONG,
    n_new_nodes=LONG,
    n_old_events=LONG,
    joined_into=LONG,
    year=INT,
    month=INT,
)


class EventStore:
    """Manages two month-partitioned tables under `root`: the node-to-event mapping and the event summaries.

    An event that is merged into another is soft-deleted, with `joined_into` pointing to
    its successor. `n_new_nodes` and `n_old_events` describe the last batch that changed an event.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.nodes = PartitionedTable(spark, f"{root}/nodes", NODES_SCHEMA, MONTH_KEYS)
        self.events = PartitionedTable(
            spark, f"{root}/events", EVENTS_SCHEMA, MONTH_KEYS
        )

    def current(self) -> DataFrame:
        """Return the events that have not been merged into another event."""
        return unpack_event_id(
            self.events.read()
            .filter("joined_into IS NULL")
            .drop("joined_into", *MONTH_KEYS)
        )

    def start(self, fires: DataFrame) -> None:
        """Initialise an empty store from historical fires. Subsequent calls are no-ops."""
        nodes = with_event_id(with_node_id(fires).select("node").distinct())
        self.nodes.append(_with_partition_columns(nodes, "node"), change_id="start")
        initial_counts = {
            "n_new_nodes": lit(0).cast("long"),
            "n_old_events": lit(1).cast("long"),
        }
        self.events.append(
            _aggregate_events(self.nodes.read()).withColumns(initial_counts),
            change_id="start",
        )

    def extend(self, fires: DataFrame) -> None:
        """Apply a batch of fires, which may create, extend or merge events.

        Only stored nodes within `MAX_GAP_DAYS` of the batch's dates are relinked. The update is idempotent:
        events are written first, with fully recomputed counts, and nodes last. A retry after a failure sees
        the same new nodes and produces the same events; once the nodes are written, a replay is a no-op.
        Retry a failed batch before applying the next one.
        """
        self.nodes.recover()
        self.events.recover()
        batch = with_node_id(fires)
        nearby_nodes = self._nodes_near(batch).selectExpr("node", "event AS old_event")
        candidates = (
            nearby_nodes.unionByName(batch.select("node"), allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("old_event").alias("old_event"))
        )
        linked_nodes = materialize(with_event_id(candidates, known_event="old_event"))
        changes = materialize(
            linked_nodes.groupBy("event")
            .agg(
                count_if(isnull("old_event")).alias("n_new_nodes"),
                count_distinct("old_event").alias("n_old_events"),
            )
            .filter("n_new_nodes > 0")
        )
        if not changes.isEmpty():
            self._store(linked_nodes, changes)

    def _nodes_near(self, batch: DataFrame) -> DataFrame:
        date_range = array(
            *(
                date_add("acq_date", offset)
                for offset in range(-MAX_GAP_DAYS, MAX_GAP_DAYS + 1)
            )
        )
        days = materialize(
            batch.select("acq_date").distinct().select(explode(date_range).alias("day"))
        )
        stored_nodes = self.nodes.read(
            self.nodes.partitions_of(days.withColumns(year_and_month("day")))
        )
        return lookup_join(
            stored_nodes.withColumn("day", node_date("node")),
            days,
            ["day"],
            "left_semi",
        )

    def _store(self, linked_nodes: DataFrame, changes: DataFrame) -> None:
        """Upsert changed events, append new nodes, and rewrite only the node partitions with relabelled rows."""
        id_mapping = (
            linked_nodes.filter("old_event IS NOT NULL")
            .select("old_event", "event")
            .distinct()
        )
        id_mapping = id_mapping.join(disable_broadcast(changes), "event", "left_semi")
        id_mapping = materialize(
            _with_partition_columns(
                id_mapping.selectExpr("old_event AS event", "event AS successor"),
                "event",
            )
        )
        old_events = self.events.read(self.events.partitions_of(id_mapping))
        old_events = materialize(
            lookup_join(old_events, id_mapping.drop(*MONTH_KEYS), ["event"])
        )

        epoch_day = explode(
            sequence(unix_date(node_date("event")), unix_date("end_date"))
        )
        event_days = old_events.select(epoch_day.alias("day")).withColumns(
            year_and_month(date_from_unix_date("day"))
        )
        old_nodes = self.nodes.read(self.nodes.partitions_of(event_days))
        old_nodes = materialize(
            lookup_join(old_nodes, id_mapping.drop(*MONTH_KEYS), ["event"])
        )
        new_nodes = linked_nodes.filter("old_event IS NULL").select("node", "event")

        event_nodes = old_nodes.selectExpr("node", "successor AS event").unionByName(
            new_nodes
        )
        superseded_events = (
            old_events.filter("event != successor")
            .withColumn("joined_into", col("successor"))
            .drop("successor")
        )
        upsert(
            self.events,
            _aggregate_events(event_nodes)
            .join(disable_broadcast(changes), "event")
            .unionByName(superseded_events),
            ["event"],
        )
        relabelled_nodes = old_nodes.filter("event != successor")
        nodes_to_write = relabelled_nodes.selectExpr(
            "node", "successor AS event"
        ).unionByName(new_nodes)
        self.nodes.replace_rows(
            relabelled_nodes.select("node", *MONTH_KEYS),
            _with_partition_columns(nodes_to_write, "node"),
        )


def _with_partition_columns(df: DataFrame, node_col: str) -> DataFrame:
    return df.withColumns(year_and_month(node_date(node_col)))


def _aggregate_events(nodes: DataFrame) -> DataFrame:
    return (
        nodes.groupBy("event")
        .agg(F.max(node_date("node")).alias("end_date"), count("*").alias("n_nodes"))
        .withColumns(
            {
                "joined_into": lit(None).cast("long"),
                **year_and_month(node_date("event")),
            }
        )
    )
