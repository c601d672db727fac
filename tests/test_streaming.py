"""Tests for streaming jobs with out-of-order messages, multiple micro-batches and restarts after mid-batch failures."""

import random
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from embergrid import schemas
from embergrid.plans.statements import load_statements
from embergrid.sources.dataset import read_table
from embergrid.streaming import confirmations, observations, sessions, surges, totals
from embergrid.streaming.job import read_feed_stream
from tests import brute_force
from tests.builders import arrow, make_message, read_rows, to_sorted_tuples, utc
from tests.comparison import assert_same_rows, run_sql
from tests.stops import (
    commit_of,
    completion_of,
    stop_before_move,
    get_visible_file_mtimes,
)

JOBS = {
    "stream_ingest_observations": (
        observations.ingest,
        observations.ingested_table,
        commit_of,
    ),
    "stream_latest_detections": (
        observations.keep_latest,
        observations.latest_table,
        completion_of,
    ),
    "stream_dashboard_totals": (
        totals.keep_dashboard_totals,
        totals.dashboard_table,
        completion_of,
    ),
    "stream_daily_bulletins": (
        totals.publish_bulletins,
        totals.bulletin_table,
        completion_of,
    ),
    "stream_surge_alerts": (surges.raise_alerts, surges.alert_table, commit_of),
    "stream_fire_sessions": (
        sessions.track_sessions,
        sessions.session_table,
        completion_of,
    ),
    "stream_satellite_confirmation": (
        confirmations.confirm_fires,
        confirmations.confirmation_table,
        commit_of,
    ),
}
ACTIVE_ROWS_BY_JOB = {surges.raise_alerts: surges.standing_alerts}


class FeedHarness:
    """A file-based streaming source for test messages, with a root directory for the job that consumes them."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "feed"
        self.folder.mkdir()
        self.root = str(base_dir / "job")
        self.stream = read_feed_stream(spark, str(self.folder), files_per_batch=1)

    def deliver(self, messages):
        pq.write_table(
            arrow(messages, schemas.FEED),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FeedHarness(spark, tmp_path)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_order_and_restarts(
    spark, awkward_data, feed, name
):
    create_job, open_table, failure_point = JOBS[name]
    lookup_args = (
        [read_table(spark, awkward_data, "population_lookup")]
        if create_job is totals.keep_dashboard_totals
        else []
    )
    job = create_job(feed.stream, *lookup_args, feed.root)
    table = open_table(spark, feed.root)
    messages = read_rows(awkward_data, "detection_feed")
    random.Random(2).shuffle(messages)

    feed.deliver(messages[:500])
    job.catch_up()
    feed.deliver(messages[500:-40])
    with stop_before_move(failure_point(table.path)):
        job.catch_up()
    feed.deliver(messages[-40:] + messages[:10])
    job.catch_up()

    expected = run_sql(load_statements()[name], awkward_data)
    actual_df = (
        ACTIVE_ROWS_BY_JOB[create_job](table.read())
        if create_job in ACTIVE_ROWS_BY_JOB
        else table.read()
    )
    assert_same_rows(actual_df.select(*expected.column_names), expected)
    if create_job is observations.ingest:
        invalid_ids = {
            (row["message_id"],) for row in messages if not brute_force.is_valid(row)
        }
        assert to_sorted_tuples(
            observations.quarantine_table(spark, feed.root).read(), "message_id"
        ) == sorted(invalid_ids)
    if create_job is totals.publish_bulletins:
        assert totals.late_messages_table(spark, feed.root).read().count() == sum(
            expected["n_late"].to_pylist()
        )


@pytest.mark.parametrize("stopping_point", [commit_of, completion_of])
def test_failure_while_writing_deduplication_state_does_not_double_count(
    spark, feed, stopping_point
):
    job = totals.publish_bulletins(feed.stream, feed.root)
    feed.deliver(
        [make_message(1), make_message(1), make_message(2, received_at=utc(2022, 9, 1))]
    )
    with stop_before_move(stopping_point("seen")):
        job.catch_up()
    feed.deliver([make_message(1), make_message(3)])
    feed.deliver([make_message(2, received_at=utc(2022, 9, 1))])
    job.catch_up()
    assert to_sorted_tuples(
        totals.bulletin_table(spark, feed.root).read(), "n_on_time", "n_late"
    ) == [(2, 1)]


def test_late_fires_from_previous_day_withdraw_alert(spark, feed):
    job = surges.raise_alerts(feed.stream, feed.root)
    alert_table = surges.alert_table(spark, feed.root)
    feed.deliver(
        [
            make_message(index, acq_date=date(2024, 3, 1), acq_time=1200)
            for index in range(5)
        ]
    )
    job.catch_up()
    assert (
        to_sorted_tuples(alert_table.read(), "n_fires", "withdrawn") == [(5, False)] * 4
    )
    feed.deliver(
        [
            make_message(index, acq_date=date(2024, 2, 29), acq_time=1200)
            for index in (5, 6)
        ]
    )
    job.catch_up()
    assert (
        to_sorted_tuples(alert_table.read(), "n_fires", "withdrawn") == [(5, True)] * 4
    )


def test_late_fire_merges_sessions_across_months(spark, feed):
    job = sessions.track_sessions(feed.stream, feed.root)
    table = sessions.session_table(spark, feed.root)
    feed.deliver(
        [
            make_message(1, acq_date=date(2023, 12, 30), frp=None),
            make_message(2, acq_date=date(2024, 1, 3)),
        ]
    )
    job.catch_up()
    assert to_sorted_tuples(table.read(), "year", "n_fires", "peak_frp") == [
        (2023, 1, None),
        (2024, 1, 25.0),
    ]
    feed.deliver([make_message(3, acq_date=date(2024, 1, 1))])
    job.catch_up()
    assert to_sorted_tuples(table.read(), "year", "n_fires", "peak_frp") == [
        (2024, 3, 25.0)
    ]


@pytest.mark.parametrize(
    ("name", "late", "rewritten"),
    [
        ("stream_fire_sessions", {"latitude": 50.0}, []),
        ("stream_fire_sessions", {}, ["year=2022/month=1"]),
        ("stream_latest_detections", {"latitude": 50.0}, []),
        ("stream_latest_detections", {}, ["year=2022/month=1/day=5"]),
        (
            "stream_satellite_confirmation",
            {"satellite": "Aqua"},
            ["year=2022/month=1/day=5"],
        ),
    ],
)
def test_late_message_does_not_rewrite_unrelated_partitions(
    spark, feed, name, late, rewritten
):
    create_job, open_table, _ = JOBS[name]
    job = create_job(feed.stream, feed.root)
    table = open_table(spark, feed.root)
    overpasses = product(range(1, 13), (5, 20), ("Terra", "Aqua"))
    feed.deliver(
        [
            make_message(index, acq_date=date(2022, month, day), satellite=satellite)
            for index, (month, day, satellite) in enumerate(overpasses)
        ]
    )
    job.catch_up()
    mtimes_before = get_visible_file_mtimes(table.path)
    feed.deliver([make_message(99, acq_date=date(2022, 1, 5), **late)])
    job.catch_up()
    mtimes_after = get_visible_file_mtimes(table.path)
    assert [
        path.rpartition("/")[0]
        for path, _ in mtimes_before.items() - mtimes_after.items()
    ] == rewritten
    assert {
        path.split("/")[1] for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"month=1"}


def test_job_with_trigger_interval_stays_active(spark, feed):
    query = observations.ingest(feed.stream, feed.root).start("200 milliseconds")
    try:
        temp_file = feed.folder / ".draft"
        pq.write_table(arrow([make_message(1)], schemas.FEED), temp_file)
        temp_file.rename(feed.folder / "0.parquet")
        query.processAllAvailable()
        assert (
            query.isActive
            and observations.ingested_table(spark, feed.root).read().count() == 1
        )
    finally:
        query.stop()
