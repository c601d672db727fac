"""Partitioned Parquet tables with atomic, crash-safe writes.

A table is a standard Hive-style `key=value` directory tree that any Parquet reader understands. Spark's
commit protocol moves files one at a time, so a crash could leave a partial append or lose a partition that
was being overwritten. Appends and rewrites therefore take three steps:

1. Stage: Spark writes the new files to a hidden directory inside the table.
2. Commit: a single marker file commits the change.
3. Publish: the staged files are renamed into place. Replaced partitions move to the hidden `.replaced` directory.

`read` sees none of the change before the marker exists and all of it afterwards. The next write
completes an interrupted publish. A table supports one writer at a time, and its owner is responsible for
the retention of replaced partitions.
"""

import json
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, struct
from pyspark.sql.types import StructType

from embergrid.operators import joins
from embergrid.session import session_settings
from embergrid.sources.folders import Folder, escape_glob, parallel_map

Partition = tuple[int, ...]

# Parquet writer options shared by all stored tables.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "3",
    "parquet.writer.version": "v2",
}
MILLISECONDS = "TIMESTAMP_MILLIS"
MICROSECONDS = "TIMESTAMP_MICROS"

ROWS_PER_WRITER = 500_000

_MAX_SALTS = 32
_PENDING_DIR = ".pending"
_APPLIED_DIR = ".applied"
_REPLACED_DIR = ".replaced"


class SchemaMismatch(ValueError):
    """Raised when a batch's column names or types do not match the table schema."""


def require_schema(rows: DataFrame, schema: StructType, target: str) -> None:
    """Raise `SchemaMismatch` if column names or types differ from `schema`. Column order is ignored."""
    expected = {field.name: field.dataType.simpleString() for field in schema}
    actual = dict(rows.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')} instead of {expected.get(name, 'absent')}"
        for name in sorted({*expected, *actual})
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(f"the rows do not fit {target}: {', '.join(mismatches)}")


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    timestamps: str = MILLISECONDS,
) -> None:
    """Write rows to a new directory as zstd-compressed Parquet v2 with UTC timestamps, without repartitioning."""
    with session_settings(
        rows.sparkSession, {"spark.sql.parquet.outputTimestampType": timestamps}
    ):
        rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)


def rebalance_for_write(
    rows: DataFrame, partition_by: Sequence[str], count_first: bool = False
) -> DataFrame:
    """Rebalance rows by the partition columns to avoid small files, letting Spark split large partitions.

    Spark splits by compressed size, which barely grows with millions of duplicate rows. With `count_first`,
    an extra pass over the partition columns detects skewed partitions by row count and salts them.
    """
    hot_keys = count_first and joins.find_hot_keys(
        rows, partition_by, rows_per_task=ROWS_PER_WRITER, max_tasks=_MAX_SALTS
    )
    if not hot_keys:
        return rows.hint("rebalance", *partition_by)
    return (
        rows.withColumn("_salt", hot_keys.salt(rows))
        .hint("rebalance", *partition_by, "_salt")
        .drop("_salt")
    )


def write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new directory and read them back. Only partitioned output is shuffled first."""
    write_parquet(
        rebalance_for_write(rows, partition_by) if partition_by else rows,
        path,
        partition_by,
        MICROSECONDS,
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(escape_glob(path))
        .select(*rows.columns)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class _PendingCommit:
    """A committed but unpublished write, with its `staged` directory and the partition directories it `replaces`."""

    change_id: str
    staged: str
    replaces: list[str]


class PartitionedTable:
    """A Parquet table partitioned by non-null integer columns, such as year and month."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        required: Sequence[str] = (),
        timestamps: str = MILLISECONDS,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.required = {*required, *partition_by}
        self.timestamps = timestamps
        self._partition_glob = "/".join(f"{column}=*" for column in self.partition_by)

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self.folder.path

    def data_files(self) -> DataFrame:
        """Return one row per published Parquet file, with its partition columns and `length` in bytes."""
        if not self._partitions_under(""):
            return empty_dataframe(self.spark, self.schema).select(
                *self.partition_by, lit(0).alias("length")
            )
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        return reader.load(escape_glob(self.path)).select(*self.partition_by, "length")

    def partitions(self) -> list[Partition]:
        """List the table's partitions from directory names, without reading data."""
        commit = self._pending()
        return sorted(
            {
                *self._partitions_under(""),
                *(self._partitions_under(commit.staged) if commit else ()),
            }
        )

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the distinct partitions in `rows`. Partitions are calendar periods, so the result stays small."""
        return sorted(
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        )

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate for the given partitions that Spark can use for partition pruning."""
        if not partitions:
            return lit(False)
        values = ", ".join(
            f"({', '.join(f'{value}L' for value in partition)})"
            for partition in partitions
        )
        return expr(
            f"({', '.join(f'bigint({column})' for column in self.partition_by)}) IN ({values})"
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the committed rows. If `partitions` is given, only files in those partitions are listed and read."""
        commit = self._pending()
        published_df = self._scan("", partitions)
        if commit is None:
            return published_df
        is_stale = self.in_partitions(
            [self._partition_at(name) for name in self._still_in_place(commit)]
        )
        return published_df.filter(~is_stale).unionByName(
            self._scan(commit.staged, partitions)
        )

    def has_applied(self, change_id: str) -> bool:
        """Return whether `change_id` has been committed."""
        if not re.fullmatch(r"\w[\w.-]*", change_id):
            raise ValueError(
                f"a change id is made of letters, digits, '_', '.' and '-', not {change_id!r}"
            )
        commit = self._pending()
        return self.folder.exists(f"{_APPLIED_DIR}/{change_id}") or (
            commit is not None and commit.change_id == change_id
        )

    def append(
        self, rows: DataFrame, change_id: str | None = None, count_first: bool = False
    ) -> None:
        """Append rows atomically without modifying existing files.

        The call is a no-op if `change_id` has already been committed, so retries are idempotent.
        Use `count_first` when the rows may contain many exact duplicates; see `rebalance_for_write`.
        """
        self._apply(
            rebalance_for_write(self._conform(rows), self.partition_by, count_first),
            change_id,
            replacing=(),
        )

    def rewrite(
        self,
        rows: DataFrame,
        change_id: str | None = None,
        keep_layout: bool = False,
        count_first: bool = False,
    ) -> None:
        """Atomically overwrite the partitions present in `rows`, which may be derived from this table.

        With `keep_layout`, rows are not rebalanced and each task writes one file per table partition it holds.
        """
        rows = self._conform(rows)
        self._apply(
            (
                rows
                if keep_layout
                else rebalance_for_write(rows, self.partition_by, count_first)
            ),
            change_id,
            None,
        )

    def replace_rows(
        self, deletes_df: DataFrame, rows: DataFrame, change_id: str | None = None
    ) -> None:
        """Delete existing rows that match `deletes_df` and insert `rows` in a single atomic write.

        `deletes_df` must be stored or materialized, and contain the partition columns plus any other join keys.
        Matching is null-safe. Only its partitions are rewritten, and their remaining rows are copied without a
        shuffle unless `deletes_df` is too large to broadcast. All other partitions are only appended to.
        """
        affected_partitions = self.recover().partitions_of(deletes_df)
        output_df = rebalance_for_write(self._conform(rows), self.partition_by)
        if affected_partitions:
            join_key = struct(*deletes_df.columns).alias("_key")
            existing_df = self.read(affected_partitions).select("*", join_key)
            keys_df = deletes_df.select(join_key)
            if joins.fits_broadcast(keys_df):
                retained_df = existing_df.join(
                    broadcast(keys_df), "_key", "left_anti"
                ).drop("_key")
            else:
                unmatched_df = joins.salted_join(
                    existing_df,
                    keys_df,
                    joins.find_hot_keys(existing_df, ["_key"]),
                    "left_anti",
                )
                retained_df = rebalance_for_write(
                    unmatched_df.drop("_key"), self.partition_by
                )
            output_df = output_df.unionByName(retained_df)
        self._apply(output_df, change_id, affected_partitions)

    def recover(self) -> "PartitionedTable":
        """Publish any pending commit left by an interrupted write. Call this before reading rows for a rewrite."""
        commit = self._pending()
        if commit is not None:
            self._publish(commit)
        return self

    def _conform(self, rows: DataFrame) -> DataFrame:
        require_schema(rows, self.schema, self.path)
        return rows.selectExpr(
            *(
                (
                    f"coalesce({name}, raise_error('{name} must not be null')) AS {name}"
                    if name in self.required
                    else name
                )
                for name in self.schema.names
            )
        )

    def _apply(
        self,
        rows: DataFrame,
        change_id: str | None,
        replacing: Collection[Partition] | None,
    ) -> None:
        """Stage, commit and publish rows, overwriting the partitions in `replacing` (or those in `rows` if None)."""
        self.recover()
        if change_id is not None and self.has_applied(change_id):
            return
        with self.folder.staging_area() as staging_dir:
            staged_path = f"{staging_dir}/rows/"
            write_parquet(
                rows, self.folder / staged_path, self.partition_by, self.timestamps
            )
            target_partitions = set(
                self._partitions_under(staged_path) if replacing is None else replacing
            )
            existing = (
                sorted(target_partitions.intersection(self._partitions_under("")))
                if target_partitions
                else []
            )
            commit = _PendingCommit(
                change_id or uuid.uuid4().hex,
                staged_path,
                [self._folder_of(p) for p in existing],
            )
            self.folder.write_text(_PENDING_DIR, json.dumps(asdict(commit)))
            self._publish(commit)

    def _publish(self, commit: _PendingCommit) -> None:
        """Swap the replaced partitions and move the other staged files into place. Safe to retry after a crash."""
        for name in self._still_in_place(commit):
            self.folder.make(name)
            self.folder.move(name, f"{_REPLACED_DIR}/{commit.change_id}/{name}")
            if self.folder.exists(commit.staged + name):
                self.folder.move(commit.staged + name, name)
        self._move_new_entries(commit.staged)
        self.folder.move(_PENDING_DIR, f"{_APPLIED_DIR}/{commit.change_id}")

    def _still_in_place(self, commit: _PendingCommit) -> list[str]:
        return [
            name
            for name in commit.replaces
            if not self.folder.exists(f"{_REPLACED_DIR}/{commit.change_id}/{name}")
        ]

    def _move_new_entries(self, staged_path: str) -> None:
        """Move staged entries that are not yet in the table, top-down so that a new year takes a single rename."""

        def move_if_new(entry: str) -> None:
            if not self.folder.exists(target := entry.removeprefix(staged_path)):
                self.folder.move(entry, target)

        level_globs = [*(f"{column}=*" for column in self.partition_by), "*.parquet"]
        for depth in range(1, len(level_globs) + 1):
            parallel_map(
                move_if_new,
                self.folder.glob(staged_path + "/".join(level_globs[:depth])),
            )

    def _pending(self) -> _PendingCommit | None:
        return (
            _PendingCommit(**json.loads(self.folder.read_text(_PENDING_DIR)))
            if self.folder.exists(_PENDING_DIR)
            else None
        )

    def _scan(
        self, prefix: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        root = self.folder / prefix.rstrip("/")
        existing = self._partitions_under(prefix)
        selected = (
            existing if partitions is None else sorted(set(existing) & set(partitions))
        )
        if not selected:
            return empty_dataframe(self.spark, self.schema)
        paths = (
            [root]
            if len(selected) == len(existing)
            else [f"{root}/{self._folder_of(p)}" for p in selected]
        )
        reader = self.spark.read.schema(self.schema).options(
            basePath=root, pathGlobFilter="*.parquet"
        )
        return reader.parquet(*map(escape_glob, paths)).select(*self.schema.names)

    def _partitions_under(self, prefix: str) -> list[Partition]:
        partition_dirs = self.folder.glob(prefix + self._partition_glob)
        return [
            self._partition_at(name.removeprefix(prefix)) for name in partition_dirs
        ]

    def _partition_at(self, name: str) -> Partition:
        return tuple(
            int(segment.partition("=")[2])
            for segment in name.split("/")[: len(self.partition_by)]
        )

    def _folder_of(self, partition: Partition) -> str:
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, partition, strict=True)
        )
