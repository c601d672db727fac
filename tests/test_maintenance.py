"""Tests for feed deliveries and table repairs: partition isolation, idempotency and crash recovery."""

from datetime import date
from unittest.mock import patch

import pytest

from embergrid import schemas
from embergrid.maintenance import borders, deliveries, queries, repair, revisions
from embergrid.plans.facts import LAND_AREA_COLUMNS, facts
from embergrid.plans.observations import observations, filter_valid_detections
from embergrid.plans.statements import load_statements, with_shared_ctes
from embergrid.sources import tables
from embergrid.sources.dataset import read_table
from embergrid.sources.observation_table import (
    LINEAGE_COLUMNS,
    append_observations,
    open_observation_table,
)
from embergrid.sources.tables import PartitionedTable
from tests.builders import make_detection, make_df, make_message, to_sorted_tuples, utc
from tests.comparison import assert_same_rows, physical_plan, run_sql
from tests.stops import (
    commit_of,
    completion_of,
    stop_before_move,
    get_visible_file_mtimes,
)

MAY_DATE = date(2021, 5, 1)
STORED_DETECTIONS = [
    make_detection(),
    make_detection(),
    make_detection(country="Brill", latitude=None),
    make_detection(acq_date=MAY_DATE, frp=1.0),
]
STOPPING_POINTS = pytest.mark.parametrize("stopping_point", [commit_of, completion_of])


@pytest.fixture
def table(spark, tmp_path):
    append_observations(observations(make_df(spark, STORED_DETECTIONS)), str(tmp_path))
    mtimes_before = get_visible_file_mtimes(tmp_path / "year=2021")
    yield open_observation_table(spark, str(tmp_path), *LINEAGE_COLUMNS)
    assert get_visible_file_mtimes(tmp_path / "year=2021") == mtimes_before


def make_feed_df(spark, *messages):
    return make_df(spark, list(messages), schemas.FEED)


def test_replace_months_is_idempotent_and_drops_other_countries(spark, table):
    for _ in range(2):
        deliveries.replace_months(
            observations(make_df(spark, [make_detection(frp=7.0)])), table.path
        )
    assert to_sorted_tuples(table.read(), "country", "frp") == [
        ("Ardale", 1.0),
        ("Ardale", 7.0),
    ]


@STOPPING_POINTS
def test_country_reload_preserves_other_countries(spark, table, stopping_point):
    feed_df = make_feed_df(
        spark,
        make_message(1, frp=7.0),
        make_message(1, frp=7.0),
        make_message(2, country="Brill", frp=9.0),
    )
    countries_df = make_df(
        spark,
        [{"country": name} for name in ("Ardale", "Ardale", None)],
        schemas.SELECTED_COUNTRIES,
    )
    with stop_before_move(stopping_point()):
        deliveries.reload_countries(feed_df, countries_df, table.path)
    assert ("Brill", 25.0) in to_sorted_tuples(table.read(), "country", "frp")
    deliveries.reload_countries(feed_df, countries_df, table.path)
    assert to_sorted_tuples(table.read(), "country", "frp") == [
        ("Ardale", 1.0),
        ("Ardale", 7.0),
        ("Brill", 25.0),
    ]


@STOPPING_POINTS
def test_merge_is_idempotent_and_ignores_stale_messages(spark, table, stopping_point):
    feed_df = make_feed_df(
        spark,
        make_message(5, frp=None),
        make_message(6, country="Brill", latitude=None),
        make_message(7, latitude=1.0),
    )
    with stop_before_move(stopping_point()):
        deliveries.merge_feed(feed_df, table.path)
    deliveries.merge_feed(feed_df, table.path)
    assert to_sorted_tuples(table.read(), "message_id", "action", "frp") == [
        (None, None, 1.0),
        (5, "updated", None),
        (6, "updated", 25.0),
        (7, "inserted", 25.0),
    ]
    mtimes_before = get_visible_file_mtimes(table.path)
    deliveries.merge_feed(
        feed_df.union(
            make_feed_df(spark, make_message(9, received_at=utc(2020, 1, 1)))
        ),
        table.path,
    )
    assert get_visible_file_mtimes(table.path) == mtimes_before


def test_interrupted_merge_preserves_lineage_when_recovered_by_append(spark, table):
    with stop_before_move(completion_of()):
        deliveries.merge_feed(make_feed_df(spark, make_message(5)), table.path)
    append_observations(
        observations(make_df(spark, [make_detection(latitude=2.0)])), table.path
    )
    assert to_sorted_tuples(
        table.read().filter("message_id IS NOT NULL"), "message_id", "action"
    ) == [(5, "updated")]


@STOPPING_POINTS
def test_compaction_preserves_rows_and_lineage_and_removes_small_files(
    spark, table, stopping_point
):
    open_observation_table(spark, table.path, "message_id").append(
        observations(make_feed_df(spark, make_message(1)), "message_id")
    )
    snapshot = table.read().toArrow()
    with stop_before_move(stopping_point()):
        repair.compact(spark, table.path)
    assert_same_rows(table.read(), snapshot)
    repair.compact(spark, table.path)
    assert_same_rows(table.read(), snapshot)
    assert len(get_visible_file_mtimes(table.path)) == 2
    assert repair.compact(spark, table.path) == []


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    observations_df = observations(
        make_df(spark, [make_detection(latitude=index / 7) for index in range(400)])
    )
    observations_df.repartition(12).write.partitionBy(*schemas.MONTH_KEYS).parquet(
        str(tmp_path / "table")
    )
    table = open_observation_table(spark, str(tmp_path / "table"))
    repair.compact(
        spark,
        table.path,
        target_file_bytes=repair.collect_file_stats(table).first().n_bytes // 4 + 1,
    )
    assert 1 < table.data_files().count() <= 4
    assert_same_rows(table.read(), observations_df)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_compaction_report(spark, request, data):
    data_dir = request.getfixturevalue(data)
    report_df = queries.compact_observation_table(spark, data_dir)
    expected_sql = """SELECT year, month, count(*) AS n_rows, sum(frp) AS total_frp,
        count(DISTINCT date_trunc('quarter', received_at))::INT AS n_appends FROM valid_deliveries GROUP BY ALL"""
    assert_same_rows(
        report_df.drop("files_before", "files_after"),
        run_sql(with_shared_ctes(expected_sql), data_dir),
    )
    assert report_df.filter("files_before < n_appends OR files_after != 1").isEmpty()


def test_owner_resolution_prunes_undisputed_partition(spark):
    observations_df = observations(
        make_df(
            spark,
            [
                make_detection(),
                make_detection(country="Brill"),
                make_detection(latitude=11.0),
            ],
        )
    )
    with patch.object(
        borders, "materialize", wraps=borders.materialize
    ) as materialize_spy:
        assert to_sorted_tuples(
            borders.resolve_owner_countries(observations_df), "owner"
        ) == [("Ardale",)]
    claims_df = materialize_spy.call_args_list[0].args[0]
    assert "PartitionFilters: [isnotnull(disputed" in physical_plan(claims_df)


@pytest.mark.parametrize("n_lost", [0, 3])
def test_border_deduplication_keeps_same_country_duplicates_and_rows_with_invalid_keys(
    spark, tmp_path, n_lost
):
    invalid_keys = ({"satellite": None}, {"latitude": None}, {"longitude": 181.0})
    expected_rows = [
        make_detection(country=country, **key)
        for country in ("Ardale", "Brill")
        for key in invalid_keys
    ]
    expected_rows += [
        make_detection(country="Brill", latitude=latitude)
        for latitude in (10.0, 10.0, 11.0, 11.0)
    ]
    expected_rows += [make_detection(country=None, latitude=10.1)]
    observations_df = observations(
        make_df(spark, expected_rows + [make_detection()] * n_lost)
    )
    decisions_df = borders.write_border_deduplicated(
        observations_df, f"{tmp_path}/table", f"{tmp_path}/removed"
    )
    assert to_sorted_tuples(decisions_df, "n_countries", "owner", "n_removed") == (
        [(2, "Brill", n_lost)] if n_lost else []
    )
    assert_same_rows(
        open_observation_table(spark, f"{tmp_path}/table").read(),
        observations(make_df(spark, expected_rows)),
    )


def test_owner_falls_back_to_alphabetical_order_when_all_detections_are_disputed(spark):
    observations_df = observations(
        make_df(spark, [make_detection(country="Brill"), make_detection()])
    )
    assert to_sorted_tuples(
        borders.resolve_owner_countries(observations_df), "owner", "nearest_km"
    ) == [("Ardale", None)]


def test_in_place_deduplication_keeps_highest_ranked_row(spark, tmp_path):
    rows = [
        make_detection(version=None, frp=99.0),
        make_detection(frp=None),
        make_detection(frp=2.0, daynight="N"),
        STORED_DETECTIONS[2],
    ]
    target_table = append_observations(
        observations(make_df(spark, rows * 2)), str(tmp_path)
    )
    for _ in range(2):
        target_table = repair.write_deduplicated(target_table.read(), target_table.path)
        assert to_sorted_tuples(
            target_table.read(), "country", "daynight", "n_copies"
        ) == [("Ardale", "N", 6), ("Brill", "D", 2)]


def deduplicate(observations_df, path, **kwargs):
    """Write a deduplicated table and return it with the physical plan of the written DataFrame."""
    with patch.object(tables, "write_parquet", wraps=tables.write_parquet) as write_spy:
        output_table = repair.write_deduplicated(observations_df, str(path), **kwargs)
    return output_table, physical_plan(write_spy.call_args.args[0])


def test_deduplication_shuffles_and_sorts_once_and_splits_only_large_partitions(
    spark, tmp_path
):
    observations_df = observations(
        make_df(
            spark,
            [
                *(make_detection(latitude=index / 7) for index in range(250)),
                *STORED_DETECTIONS,
            ],
        )
    )
    output_table, plan = deduplicate(observations_df, tmp_path, rows_per_task=100)
    assert (plan.count(") Exchange"), plan.count(") Sort\n")) == (1, 1)
    assert to_sorted_tuples(
        repair.collect_file_stats(output_table), "year", "n_files"
    ) == [(2021, 1), (2022, 3)]
    assert_same_rows(
        output_table.read(),
        repair.deduplicate_by_pixel(observations_df).select(*output_table.schema.names),
    )


@pytest.mark.parametrize(("n_copies", "n_of_first"), [(1, 150), (5, 0)])
def test_duplicate_heavy_month_is_deduplicated_before_repartitioning(
    spark, tmp_path, n_copies, n_of_first
):
    rows = [
        make_detection(latitude=index / 7)
        for index in range(400)
        for _ in range(n_copies)
    ]
    observations_df = observations(
        make_df(spark, [*rows, *rows[:1] * n_of_first, *STORED_DETECTIONS])
    )
    output_table, plan = deduplicate(
        observations_df, tmp_path, rows_per_task=100 * n_copies
    )
    assert plan.count(") Exchange") == 2
    assert_same_rows(
        output_table.read(),
        repair.deduplicate_by_pixel(observations_df).select(*output_table.schema.names),
    )


def test_duplicates_with_null_nan_or_signed_zero_keys_are_colocated(spark, tmp_path):
    keys = [
        {"country": None},
        {"satellite": None},
        {"latitude": None},
        {"latitude": float("nan")},
    ]
    rows = [make_detection(frp=frp, **key) for key in keys for frp in (None, 2.0)]
    rows += [
        make_detection(longitude=0.0, frp=1.0),
        make_detection(longitude=-0.0, frp=2.0),
    ]
    rows += [make_detection(latitude=index / 7) for index in range(200)]
    output_table, _ = deduplicate(
        observations(make_df(spark, rows)), tmp_path, rows_per_task=30
    )
    assert (
        to_sorted_tuples(output_table.read(), "frp", "n_copies")
        == [(2.0, 2)] * 5 + [(25.0, 1)] * 200
    )
    assert {
        str(longitude)
        for (longitude,) in to_sorted_tuples(output_table.read(), "longitude")
    } == {"0.0", "20.0"}


def test_deduplication_rejects_null_partition_keys(spark, tmp_path):
    with pytest.raises(Exception, match="year must not be null"):
        repair.write_deduplicated(
            make_df(spark, [make_detection()] * 50, schemas.OBSERVATIONS), str(tmp_path)
        )


def test_fact_refresh_matches_full_rebuild_without_rewriting_existing_files(
    spark, tmp_path
):
    lookup_df = make_df(
        spark,
        [{"location": "Ardale", "land_area_km2": area} for area in (1.0, 2.0)],
        schemas.LOOKUP,
    )
    dimension_df = lookup_df.select(*LAND_AREA_COLUMNS)
    fact_table = PartitionedTable(spark, str(tmp_path), schemas.FACTS, ["acq_year"])
    fact_table.append(facts(make_df(spark, STORED_DETECTIONS), lookup_df))
    mtimes_before = get_visible_file_mtimes(tmp_path)
    first = make_message(1)
    second = make_message(2, acq_date=date(2024, 1, 1))
    overlapping_batches = ([first, first], [first, second], [second])
    updated_years = [
        deliveries.refresh_facts(
            make_feed_df(spark, *messages), dimension_df, fact_table.path
        )
        for messages in overlapping_batches
    ]
    assert updated_years == [[2022], [2024], []]
    assert_same_rows(
        fact_table.read(),
        facts(make_df(spark, [*STORED_DETECTIONS, first, second]), lookup_df),
    )
    assert mtimes_before.items() <= get_visible_file_mtimes(tmp_path).items()


def test_revision_history_matches_sql_when_hot_keys_are_split(
    spark, awkward_data, many_slices
):
    messages_df = filter_valid_detections(
        read_table(spark, awkward_data, "detection_feed")
    )
    expected = run_sql(load_statements()["detection_revision_history"], awkward_data)
    assert_same_rows(
        revisions.build_revision_history(messages_df, rows_per_task=3), expected
    )
