"""Tests for areas, sites and distance searches against brute-force results, including forced skew handling."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from embergrid.operators.nearby import find_nearest_in_group
from embergrid.plans.observations import (
    filter_vegetation_fires,
    read_fires,
    read_valid_detections,
)
from embergrid.plans.statements import load_statements
from embergrid.spatial import footprints, maps, proximity, queries
from tests import brute_force
from tests.brute_force import block_around, group_by, filter_geolocated_rows, node_of
from tests.builders import (
    make_detection,
    make_df,
    read_rows,
    to_sorted_tuples,
    write_dataset,
)
from tests.comparison import assert_same_rows, with_read_counter, physical_plan, run_sql


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_distinct_fire_area_approximates_exact_union(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fire_rows = filter_geolocated_rows(read_rows(data_dir, "detections"), 0)
    pixels = [row for row in fire_rows if min(row["scan"] or 0, row["track"] or 0) > 0]
    groups = group_by(pixels, lambda row: (row["country"], row["acq_date"].year))
    actual = queries.distinct_fire_area(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for country, year, n_fires, summed_area, distinct_area in actual:
        group_rows = groups[country, year]
        assert (n_fires, summed_area) == (
            len(group_rows),
            pytest.approx(sum(row["scan"] * row["track"] for row in group_rows)),
        )
        exact_area = brute_force.union_km2(group_rows)
        assert abs(distinct_area - exact_area) <= 0.05 * exact_area + 2


def test_single_pixel_area_is_accurate_unbiased_and_ignores_duplicates(spark):
    rng = random.Random(5)
    pixels = [
        make_detection(
            country=str(index),
            latitude=rng.uniform(-85, 85),
            longitude=rng.choice([180.0, rng.uniform(-9, 9)]),
        )
        for index in range(2000)
    ]
    areas = [
        row.distinct_area_km2
        for row in footprints.compute_footprint_area(
            filter_vegetation_fires(make_df(spark, pixels * 3))
        ).collect()
    ]
    assert areas == pytest.approx([1.0] * 2000, rel=0.05)
    assert math.fsum(areas) == pytest.approx(2000, rel=0.005)


def test_duplicate_fires_do_not_change_distinct_area(spark, small_data):
    fires_df = read_fires(spark, small_data)
    baseline_df, duplicated_df = (
        footprints.compute_footprint_area(df)
        for df in (fires_df, fires_df.union(fires_df))
    )
    assert_same_rows(
        baseline_df.drop("n_fires", "summed_area_km2"),
        duplicated_df.drop("n_fires", "summed_area_km2"),
    )


def test_oversized_footprint_is_repartitioned_without_losing_area(spark, monkeypatch):
    fires_df = filter_vegetation_fires(
        make_df(
            spark,
            [
                make_detection(latitude=0.0, scan=600.0, track=500.0),
                make_detection(latitude=0.0),
            ]
            * 2,
        )
    )
    area_df = footprints.compute_footprint_area(fires_df)
    assert "REPARTITION_BY_NUM" in physical_plan(area_df)
    assert area_df.first().distinct_area_km2 == pytest.approx(300_000, rel=0.001)
    monkeypatch.setattr(footprints, "OVERSIZED_KM", 1000.0)
    assert_same_rows(footprints.compute_footprint_area(fires_df), area_df)


@pytest.mark.parametrize("points_per_task", [7, 1000])
def test_finds_nearest_neighbour_in_group_at_any_distance(spark, points_per_task):
    def haversine_km(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        )

    rng = random.Random(9)
    targets = [
        ("crowd", rng.uniform(0, 2), rng.choice([1, -1]) * rng.uniform(179, 180))
        for _ in range(150)
    ]
    targets += [
        ("spread", rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)
    ] + [("lone", 0.0, 0.0)]
    positions = [
        (90.0, 0.0),
        (0.0, 180.0),
        *((rng.gauss(1, 9), rng.uniform(170, 180)) for _ in range(30)),
    ]
    probes = [
        (group, *position)
        for group in ("crowd", "lone", "none", "spread")
        for position in sorted(positions)
    ]
    schema = "name string, latitude double, longitude double"
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (probes, targets))
    assert to_sorted_tuples(
        find_nearest_in_group(*input_dfs, "name", points_per_task)
    ) == [
        (
            *probe,
            pytest.approx(
                min(
                    haversine_km(probe, target)
                    for target in targets
                    if target[0] == probe[0]
                )
            ),
        )
        for probe in probes
        if probe[0] != "none"
    ]


def test_nearest_neighbour_search_scans_targets_twice(spark):
    points_df = make_df(
        spark, [make_detection(latitude=index / 7) for index in range(20)]
    )
    targets_df, read_counter = with_read_counter(points_df)
    nearest_df = find_nearest_in_group(
        points_df, targets_df, "country", points_per_task=3
    )
    assert to_sorted_tuples(nearest_df, "nearest_km") == [(0.0,)] * 20
    assert read_counter.value == 2 * 20


def group_cells_by_site(data_dir: str) -> dict[tuple, list[list[dict]]]:
    """Return each site's detections grouped by grid cell, ordered by site key."""
    rows_by_cell = group_by(
        filter_geolocated_rows(read_rows(data_dir, "detections"), 1, 2, 3),
        lambda row: node_of(row)[1:],
    )
    core_cells = [
        cell
        for cell in rows_by_cell
        if sum(len(rows_by_cell.get(neighbour, ())) for neighbour in block_around(cell))
        >= 5
    ]
    site_by_core = {
        core: min(component)
        for component in brute_force.find_connected_components(core_cells, block_around)
        for core in component
    }
    cells_by_site = group_by(
        rows_by_cell,
        lambda cell: min(
            filter(None, map(site_by_core.get, block_around(cell))), default=None
        ),
    )
    return {
        site: [rows_by_cell[cell] for cell in cells_by_site[site]]
        for site in sorted(filter(None, cells_by_site))
    }


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_static_source_sites(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for site, cells in group_cells_by_site(data_dir).items():
        rows = [row for cell in cells for row in cell]
        dates = [row["acq_date"] for row in rows]
        type_counts = Counter(row["type"] for row in rows)
        expected.append(
            (
                *site,
                len(cells),
                len(rows),
                min(dates),
                max(dates),
                max(sorted(type_counts), key=type_counts.get),
            )
        )
    assert (
        expected
        and to_sorted_tuples(queries.static_source_sites(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_static_source_episodes(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for site, cells in group_cells_by_site(data_dir).items():
        episodes = []
        for row in sorted(
            (row for cell in cells for row in cell), key=lambda row: row["acq_date"]
        ):
            if (
                not episodes
                or (row["acq_date"] - episodes[-1][-1]["acq_date"]).days > 31
            ):
                episodes.append([])
            episodes[-1].append(row)
        for episode_number, rows in enumerate(episodes, start=1):
            dates = {row["acq_date"] for row in rows}
            peak_frp = max(
                (row["frp"] for row in rows if row["frp"] is not None), default=None
            )
            expected.append(
                (
                    *site,
                    episode_number,
                    min(dates),
                    max(dates),
                    len(dates),
                    len(rows),
                    peak_frp,
                )
            )
    assert (
        expected
        and to_sorted_tuples(queries.static_source_episodes(spark, data_dir))
        == expected
    )


def test_satellite_matches_are_unchanged_by_forced_skew_handling(spark, awkward_data):
    matches_df = proximity.match_satellites(
        read_fires(spark, awkward_data), crowded_bucket_points=3, points_per_task=2
    )
    assert "CoGroups" in physical_plan(matches_df)
    assert_same_rows(
        matches_df, run_sql(load_statements()["cross_satellite_matches"], awkward_data)
    )


def test_satellite_matches_on_skewed_data(spark, tmp_path):
    rng = random.Random(11)
    clustered_rows = [
        make_detection(
            latitude=rng.gauss(60, 0.02),
            longitude=(rng.gauss(0, 0.04) + 360) % 360 - 180,
            acq_time=rng.choice([100, 459, 500, 501, 900, 100 * rng.randrange(24)]),
            satellite=rng.choice(["Terra", "Aqua"]),
        )
        for _ in range(4000)
    ]
    data_dir = write_dataset(tmp_path, detections=[*clustered_rows, make_detection()])
    matches_df = queries.cross_satellite_matches(spark, data_dir)
    assert "CoGroups" in physical_plan(matches_df)
    assert_same_rows(
        matches_df, run_sql(load_statements()["cross_satellite_matches"], data_dir)
    )


def test_fires_match_static_sources_across_poles_and_antimeridian(spark, tmp_path):
    rng = random.Random(13)
    source_positions = [(90.0, 0.0), (-90.0, 77.0), (89.97, 120.0), (-65.0, 180.0)]
    sources = [
        make_detection(type=2, latitude=lat, longitude=lon, acq_date=date(2022, 1, day))
        for lat, lon in source_positions
        for day in (1, 2, 3)
    ]
    fire_positions = [
        (rng.choice([1, -1]) * rng.uniform(89.9, 90), rng.uniform(-180, 180))
        for _ in range(2000)
    ]
    fire_positions += [
        (rng.gauss(-65, 0.04), (rng.gauss(0, 0.1) + 360) % 360 - 180)
        for _ in range(500)
    ]
    data_dir = write_dataset(
        tmp_path,
        detections=sources
        + [make_detection(latitude=lat, longitude=lon) for lat, lon in fire_positions],
    )
    expected = run_sql(load_statements()["fires_near_static_sources"], data_dir)
    assert_same_rows(queries.fires_near_static_sources(spark, data_dir), expected)


def test_heatmap_prunes_partitions_by_level_and_year(spark, small_data):
    layer_df = queries.grid_heatmap_levels(spark, small_data).filter(
        "cells_per_degree = 4 AND acq_year = 2022"
    )
    (partition_filters,) = [
        line
        for line in physical_plan(layer_df).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "= 4" in partition_filters and "= 2022" in partition_filters


def test_heatmap_rejects_non_nested_zoom_levels(spark, small_data):
    with pytest.raises(ValueError, match="divide"):
        maps.heatmap(read_valid_detections(spark, small_data), levels=(3, 4))
