"""Tests that country aliases apply consistently to builds, refreshes and stored facts."""

from datetime import date

import pytest

from embergrid import schemas
from embergrid.functions.names import COUNTRY_ALIASES
from embergrid.maintenance.warehouse import refresh_warehouse, set_aliases
from embergrid.plans.facts import LAND_AREA_COLUMNS, join_dimension, stage
from embergrid.plans.observations import observations
from embergrid.sources.catalog import create_unique_database, register_external
from embergrid.sources.observation_table import EXTERNAL_TABLE, append_observations
from embergrid.warehouse.build import FACT_TABLE, STAGING_VIEW, build_warehouse
from tests.builders import make_detection, make_df, make_message
from tests.comparison import assert_same_rows
from tests.stops import commit_of, stop_before_move

COUNTRY_FOLDERS = ("Ardale", "North_Brill", "Old_Ardale", "United_States")
STORED_DETECTIONS = [
    make_detection(country=name, acq_date=date(year, 1, 1))
    for name in COUNTRY_FOLDERS
    for year in (2020, 2020, 2021)
]
FEED_MESSAGES = [
    make_message(index, country=name) for index, name in enumerate(COUNTRY_FOLDERS)
]
EXTENDED_ALIASES = {
    **COUNTRY_ALIASES,
    "North_Brill": "North Brill",
    "Old_Ardale": "Ardale",
}


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        [{"location": name} for name in ("Ardale", "North Brill", "United States")],
        schemas.LOOKUP,
    )


@pytest.fixture
def database(spark, tmp_path, lookup):
    database = create_unique_database(spark, "test")
    register_external(
        append_observations(
            observations(make_df(spark, STORED_DETECTIONS)), str(tmp_path)
        ),
        database,
        EXTERNAL_TABLE,
    )
    build_warehouse(lookup, database, database)
    return database


def assert_matches_full_rebuild(spark, database, lookup, aliases):
    staged = stage(
        observations(make_df(spark, STORED_DETECTIONS + FEED_MESSAGES)), aliases=aliases
    )
    assert_same_rows(
        spark.table(f"{database}.{FACT_TABLE}").select(*schemas.FACTS.names),
        join_dimension(staged, lookup.select(*LAND_AREA_COLUMNS)),
    )
    assert_same_rows(
        spark.table(f"{database}.{STAGING_VIEW}"), staged.filter("acq_year < 2022")
    )


@pytest.mark.parametrize("stop", [commit_of(), lambda target: target.endswith(".json")])
def test_new_aliases_backfill_facts_idempotently_and_apply_to_refreshes(
    spark, database, lookup, stop
):
    refresh_warehouse(make_df(spark, FEED_MESSAGES[:2], schemas.FEED), database)
    with stop_before_move(stop):
        set_aliases(spark, EXTENDED_ALIASES, database, database)
    set_aliases(spark, EXTENDED_ALIASES, database, database)
    refresh_warehouse(make_df(spark, FEED_MESSAGES, schemas.FEED), database)
    assert_matches_full_rebuild(spark, database, lookup, EXTENDED_ALIASES)
    assert build_warehouse(lookup, database, database).count() == len(STORED_DETECTIONS)


def test_remapping_country_with_feed_facts_requires_deliveries(spark, database, lookup):
    feed = make_df(spark, FEED_MESSAGES * 2, schemas.FEED)
    remapped_aliases = {"Ardale": "North Brill", "Old_Ardale": "Ardale"}
    refresh_warehouse(feed, database)
    with pytest.raises(ValueError, match="pass their deliveries"):
        set_aliases(spark, remapped_aliases, database, database)
    set_aliases(spark, remapped_aliases, database, database, feed)
    assert_matches_full_rebuild(spark, database, lookup, remapped_aliases)
