"""Merge a batch into an existing table, reading and rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from embergrid.operators.joins import lookup_join
from embergrid.sources.tables import PartitionedTable
from embergrid.sources.workspace import materialize


def upsert(table: PartitionedTable, batch_df: DataFrame, keys: Sequence[str]) -> None:
    """Replace existing rows that match on `keys` and insert the rest. The operation is idempotent."""
    batch_df = materialize(batch_df)
    existing_df = (
        table.recover()
        .read(table.partitions_of(batch_df))
        .select(*keys, *table.partition_by)
    )
    table.replace_rows(
        materialize(
            lookup_join(existing_df, batch_df.select(*keys), keys, "left_semi")
        ),
        batch_df,
    )


def merge_aggregates(
    table: PartitionedTable,
    batch_df: DataFrame,
    aggregate_func: Callable[[DataFrame], DataFrame],
    change_id: str,
) -> None:
    """Merge a batch into an aggregate table using `aggregate_func`, at most once per `change_id`."""
    existing_df = table.recover().read(table.partitions_of(batch_df))
    table.rewrite(
        aggregate_func(existing_df.unionByName(batch_df)), change_id=change_id
    )
