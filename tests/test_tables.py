"""Tests for partitioned and catalog tables: encoding, schema validation and failure recovery at each write step."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error, upper

from embergrid.plans.observations import observations
from embergrid.schemas import INT, STRING, build_schema
from embergrid.sources import catalog, tables
from embergrid.sources.observation_table import append_observations
from embergrid.sources.tables import PartitionedTable, SchemaMismatch
from tests.builders import make_detection, make_df, to_sorted_tuples
from tests.stops import (
    commit_of,
    completion_of,
    stop_before_move,
    get_visible_file_mtimes,
)

NOTES_SCHEMA = build_schema(note=STRING, year=INT, month=INT)
INITIAL_ROWS = [("a", 2020, 1), ("b", 2020, 2), ("c", 2021, 1)]
INCOMING_ROWS = [("x", 2020, 1), ("y", 2020, 2), ("z", 2022, 5)]


def notes(spark, rows):
    return make_df(
        spark,
        [dict(zip(NOTES_SCHEMA.names, row, strict=True)) for row in rows],
        NOTES_SCHEMA,
    )


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark,
        str(tmp_path / "notes [v1]"),
        NOTES_SCHEMA,
        ["year", "month"],
        required=["note"],
    )
    table.append(notes(spark, INITIAL_ROWS))
    return table


def test_files_are_zstd_parquet_v2_with_millisecond_utc_timestamps(spark, tmp_path):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    append_observations(observations(make_df(spark, [make_detection()])), str(tmp_path))
    (path,) = (tmp_path / "year=2022" / "month=6").glob("*.parquet")
    parquet_file = pq.ParquetFile(path)
    timestamp_metadata = parquet_file.metadata.row_group(0).column(
        parquet_file.schema.names.index("acq_timestamp")
    )
    assert (
        str(parquet_file.schema_arrow.field("acq_timestamp").type)
        == "timestamp[ms, tz=UTC]"
    )
    assert timestamp_metadata.compression == "ZSTD"
    assert "DELTA_BINARY_PACKED" in timestamp_metadata.encodings
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


def test_append_preserves_existing_files_and_is_idempotent_only_with_change_id(
    spark, table
):
    mtimes_before = get_visible_file_mtimes(table.path)
    for change_id in ("delivery-1", "delivery-1", None):
        table.append(notes(spark, INCOMING_ROWS), change_id)
    assert to_sorted_tuples(table.read()) == sorted(INITIAL_ROWS + 2 * INCOMING_ROWS)
    assert mtimes_before.items() <= get_visible_file_mtimes(table.path).items()
    assert table.folder.glob(".staging-*") == []


def test_skewed_partition_of_duplicates_is_written_by_multiple_tasks(
    spark, table, many_slices
):
    duplicates_df = spark.range(3_000_000, numPartitions=16).selectExpr(
        "'copy' AS note", "2024 AS year", "1 AS month"
    )
    table.append(duplicates_df.union(notes(spark, INCOMING_ROWS)), count_first=True)
    file_counts = dict(to_sorted_tuples(table.data_files().groupBy("year").count()))
    assert file_counts[2024] > 2 and file_counts[2022] == 1
    assert table.read([(2024, 1)]).count() == 3_000_000


def test_invalid_batches_are_rejected_without_partial_writes(spark, table):
    batch_df = notes(spark, INCOMING_ROWS)
    for invalid_df in (
        batch_df.drop("note"),
        batch_df.withColumn("extra", lit(1)),
        batch_df.withColumn("note", lit(1)),
    ):
        with pytest.raises(SchemaMismatch):
            table.append(invalid_df)
    with pytest.raises(Exception, match="note must not be null"):
        table.append(notes(spark, [*INCOMING_ROWS, (None, 2020, 1)]))
    with pytest.raises(ValueError, match="change id"):
        table.append(batch_df, "../elsewhere")
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS


def test_rewrite_replaces_only_affected_partitions(spark, table):
    mtimes_before = get_visible_file_mtimes(f"{table.path}/year=2021")
    table.rewrite(table.read([(2020, 1)]).withColumn("note", upper("note")))
    assert to_sorted_tuples(table.read()) == [("A", 2020, 1), *INITIAL_ROWS[1:]]
    assert get_visible_file_mtimes(f"{table.path}/year=2021") == mtimes_before


@pytest.mark.parametrize(
    ("write", "stop", "skip", "committed"),
    [
        ("append", commit_of(), 0, False),
        ("append", lambda target: "year=" in target, 0, True),
        ("append", lambda target: "year=" in target, 2, True),
        ("append", completion_of(), 0, True),
        ("rewrite", commit_of(), 0, False),
        ("rewrite", lambda target: "year=" in target, 0, True),
        ("rewrite", lambda target: "year=" in target, 1, True),
        ("rewrite", lambda target: "year=" in target, 2, True),
        ("rewrite", lambda target: "year=" in target, 4, True),
        ("rewrite", completion_of(), 0, True),
    ],
)
def test_interrupted_write_is_atomic_and_retry_is_idempotent(
    spark, table, write, stop, skip, committed
):
    expected = sorted(
        INCOMING_ROWS + (INITIAL_ROWS if write == "append" else INITIAL_ROWS[2:])
    )
    with stop_before_move(stop, skip):
        getattr(table, write)(notes(spark, INCOMING_ROWS), change_id="delivery")
    assert to_sorted_tuples(table.read()) == (expected if committed else INITIAL_ROWS)
    getattr(table, write)(notes(spark, INCOMING_ROWS), change_id="delivery")
    assert to_sorted_tuples(table.read()) == expected
    assert not table.folder.exists(".pending")


def test_rewrite_writes_once_and_archives_replaced_files(spark, table):
    mtimes_before = get_visible_file_mtimes(f"{table.path}/year=2020")
    with patch.object(tables, "write_parquet", wraps=tables.write_parquet) as write_spy:
        table.rewrite(notes(spark, INCOMING_ROWS), change_id="delivery")
    assert write_spy.call_count == 1
    assert (
        get_visible_file_mtimes(f"{table.path}/.replaced/delivery/year=2020")
        == mtimes_before
    )


@pytest.mark.parametrize("skip", range(5))
def test_replace_rows_atomically_empties_shrinks_and_extends_partitions(
    spark, table, skip
):
    table.append(notes(spark, [("kept", 2020, 2)]))
    deletes_df = notes(spark, INITIAL_ROWS[:2])
    inserts_df = notes(spark, [("d", 2021, 1), ("e", 2022, 5)])
    expected = [("c", 2021, 1), ("d", 2021, 1), ("e", 2022, 5), ("kept", 2020, 2)]
    mtimes_before = get_visible_file_mtimes(f"{table.path}/year=2021")
    with stop_before_move(lambda target: "year=" in target, skip):
        table.replace_rows(deletes_df, inserts_df, "delivery")
    assert to_sorted_tuples(table.read()) == expected
    table.replace_rows(deletes_df, inserts_df, "delivery")
    assert to_sorted_tuples(table.read()) == expected
    assert (
        mtimes_before.items()
        < get_visible_file_mtimes(f"{table.path}/year=2021").items()
    )


def test_partition_lost_during_overwrite_is_recovered(spark, table, tmp_path):
    with stop_before_move(lambda target: "year=" in target):
        table.rewrite(notes(spark, INCOMING_ROWS))
    Path(table.path.removeprefix("file:"), "year=2020", "month=1").rename(
        tmp_path / "lost"
    )
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(table.recover().read())
        == sorted(INCOMING_ROWS + INITIAL_ROWS[2:])
    )


def test_register_external_copies_no_data_and_rejects_duplicate_name(spark, tmp_path):
    rows = [make_detection(), make_detection(acq_date=date(2023, 1, 1))]
    source_table = append_observations(
        observations(make_df(spark, rows)), str(tmp_path / "with space")
    )
    (tmp_path / "with space" / "year=2022" / "month=6" / "notes.txt").write_text(
        "not a data file"
    )
    database = catalog.create_unique_database(spark, "test")
    mtimes_before = get_visible_file_mtimes(tmp_path)
    assert catalog.register_external(source_table, database, "exposed") == 2
    assert to_sorted_tuples(spark.table(f"{database}.exposed"), "year", "month") == [
        (2022, 6),
        (2023, 1),
    ]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        catalog.register_external(source_table, database, "exposed")
    spark.sql(f"DROP TABLE {database}.exposed")
    assert get_visible_file_mtimes(tmp_path) == mtimes_before


def test_rebuild_replaces_all_rows_and_preserves_previous_table_on_failure(spark):
    database = catalog.create_unique_database(spark, "test")
    failing_df = (
        notes(spark, INITIAL_ROWS)
        .repartition(2)
        .withColumn("note", raise_error("stopped").cast("string"))
    )
    for rows in (INITIAL_ROWS, INCOMING_ROWS, INITIAL_ROWS[:1]):
        assert (
            to_sorted_tuples(
                catalog.rebuild_table(notes(spark, rows), database, "notes", ["year"])
            )
            == rows
        )
        with pytest.raises(Exception, match="stopped"):
            catalog.rebuild_table(failing_df, database, "notes", ["year"])
        assert (
            to_sorted_tuples(spark.table(f"{database}.notes"), *NOTES_SCHEMA.names)
            == rows
        )
    spark.sql(f"DROP TABLE {database}.notes")
    assert (
        to_sorted_tuples(
            catalog.read_rebuilt(spark, database, "notes"), *NOTES_SCHEMA.names
        )
        == INITIAL_ROWS[:1]
    )
