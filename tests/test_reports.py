"""Tests for report edge cases, using small inputs with hand-computed results."""

from datetime import date

import pytest

from embergrid import schemas
from embergrid.activity import power, seasons
from embergrid.dashboard import measures, trends
from embergrid.plans.facts import facts
from embergrid.plans.observations import (
    filter_vegetation_fires,
    filter_valid_detections,
)
from embergrid.quality import reconciliation, timeliness
from embergrid.spatial import places
from tests.builders import make_detection, make_df, to_sorted_tuples


def make_detections_on(*date_parts: int, times: int = 1, **overrides) -> list[dict]:
    return [make_detection(acq_date=date(*date_parts), **overrides)] * times


def make_lookup_df(spark, *locations: str):
    return make_df(
        spark, [{"location": location} for location in locations], schemas.LOOKUP
    )


def make_summary_df(spark, rows: list[dict]):
    return measures.summarise(
        facts(make_df(spark, rows), make_lookup_df(spark, "Ardale", "Brill"))
    )


def test_growth_is_null_without_previous_calendar_year(spark):
    summary_df = make_summary_df(
        spark,
        make_detections_on(2020, 1, 1)
        + make_detections_on(2022, 1, 1, times=4)
        + make_detections_on(2023, 1, 1),
    )
    assert to_sorted_tuples(
        trends.compute_year_on_year_change(summary_df), "acq_year", "growth"
    ) == [(2020, None), (2022, None), (2023, -0.75)]


def test_r_squared_is_null_for_flat_trend(spark):
    rows = []
    for year in (2018, 2019, 2021):
        rows += make_detections_on(year, 1, 1) + make_detections_on(
            year, 1, 1, times=year - 2017, country="Brill"
        )
    slopes = to_sorted_tuples(
        trends.fit_trend_slopes(make_summary_df(spark, rows)),
        "country",
        "slope",
        "r_squared",
    )
    assert slopes == [
        ("Ardale", 0.0, None),
        ("Brill", pytest.approx(1), pytest.approx(1)),
    ]


def test_top_types_break_ties_alphabetically_and_group_unknown_codes(spark):
    rows = (
        make_detections_on(2022, 1, 1, times=2)
        + make_detections_on(2022, 1, 1, times=2, type=3)
        + make_detections_on(2022, 1, 1, type=7)
        + make_detections_on(2022, 1, 1, type=-1)
    )
    assert to_sorted_tuples(measures.find_top_types(make_summary_df(spark, rows))) == [
        ("Ardale", 2022, "offshore", 2, 1 / 3, "presumed vegetation fire")
    ]


def test_leap_day_is_compared_with_february_28_of_previous_year(spark):
    rows = (
        make_detections_on(2019, 2, 28)
        + make_detections_on(2019, 3, 1, times=2)
        + make_detections_on(2020, 3, 1)
    )
    activity_df = seasons.compute_rolling_activity(
        filter_vegetation_fires(make_df(spark, rows))
    ).filter("acq_date >= DATE '2020-02-27'")
    assert [
        previous_ytd
        for _, previous_ytd in to_sorted_tuples(activity_df, "acq_date", "previous_ytd")
    ] == [None, 1, 1, 3]


def test_season_is_not_split_at_year_boundary(spark):
    rows = (
        make_detections_on(2021, 12, 20)
        + make_detections_on(2021, 12, 31, times=4)
        + make_detections_on(2022, 1, 2, times=4)
        + make_detections_on(2022, 1, 30)
    )
    assert to_sorted_tuples(
        seasons.compute_season_timing(filter_vegetation_fires(make_df(spark, rows)))
    ) == [
        (
            "Ardale",
            date(2021, 2, 1),
            10,
            date(2021, 12, 20),
            date(2021, 12, 31),
            date(2022, 1, 2),
            14,
        )
    ]


def test_top_power_shares_use_exact_fire_count_despite_ties(spark):
    rows = (
        make_detections_on(2022, 1, 1, times=8, frp=1.0)
        + make_detections_on(2022, 1, 1, times=3, frp=4.0)
        + make_detections_on(2022, 1, 1, frp=0.0)
    )
    concentration_df = power.compute_power_concentration(
        filter_vegetation_fires(make_df(spark, rows))
    )
    assert to_sorted_tuples(concentration_df) == [
        (2022, 11, 20.0, 0.2, 0.4, pytest.approx(18 / 55))
    ]


def test_energy_is_integrated_over_gaps_of_up_to_twelve_hours(spark):
    rows = make_detections_on(
        2021, 12, 31, times=2, acq_time=1800, frp=10.0
    ) + make_detections_on(2022, 1, 1, acq_time=600, frp=30.0)
    rows += make_detections_on(2022, 1, 1, acq_time=1801)
    assert to_sorted_tuples(
        places.compute_radiative_energy(filter_vegetation_fires(make_df(spark, rows)))
    ) == [(40, 80, 2021, 1, 12.0, 20 * 43200.0)]


def test_country_suggestions_use_character_level_edit_distance(spark):
    rows = make_detections_on(2022, 1, 1, country="North_Oy") + make_detections_on(
        2022, 1, 1, country="Elsewhere"
    )
    lookup_df = make_lookup_df(spark, "Nörth Øy (Ardale)", "North Oyster")
    assert to_sorted_tuples(
        reconciliation.find_unmatched_countries(
            filter_valid_detections(make_df(spark, rows)), lookup_df
        )
    ) == [
        ("Elsewhere", 1, None, None),
        ("North_Oy", 1, "Nörth Øy (Ardale)", 2),
    ]


def test_outages_are_reported_and_counts_are_adjusted(spark):
    rows = (
        make_detections_on(2022, 5, 1)
        + make_detections_on(2022, 5, 1, times=3, satellite="Aqua")
        + make_detections_on(2022, 5, 3, times=2)
    )
    valid_df = filter_valid_detections(make_df(spark, rows))
    assert to_sorted_tuples(timeliness.find_coverage_gaps(valid_df)) == [
        ("Aqua", date(2022, 5, 2), date(2022, 5, 3), 2, 2),
        ("Terra", date(2022, 5, 2), date(2022, 5, 2), 1, 0),
    ]
    assert to_sorted_tuples(timeliness.adjust_for_outages(valid_df)) == [
        ("Ardale", 2022, 6, 6.0, 12.0)
    ]
