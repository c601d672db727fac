"""Tests for fire events, growth, ignitions, perimeters and the event store, using brute-force references."""

import math
import random
import re
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, product
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from embergrid.events import queries, rings
from embergrid.events.linking import build_event_nodes
from embergrid.events.perimeters import build_daily_perimeters
from embergrid.events.register import EventStore
from embergrid.plans.observations import filter_vegetation_fires
from embergrid.session import session_settings
from tests import brute_force
from tests.brute_force import block_around, group_by, filter_geolocated_rows, node_of
from tests.builders import (
    make_detection,
    make_df,
    make_message,
    read_rows,
    to_sorted_tuples,
    write_dataset,
)
from tests.comparison import assert_same_rows
from tests.stops import commit_of, stop_before_move, get_visible_file_mtimes

BASE_DATE = date(2022, 12, 28)


def make_fire_at(day_offset: int, y: int, x: int, **overrides) -> dict:
    position = {
        "latitude": (y + 0.5) / 64,
        "longitude": (brute_force.wrap_cell_x(x) + 0.5) / 64,
    }
    return make_detection(
        acq_date=BASE_DATE + timedelta(day_offset), **position, **overrides
    )


@pytest.fixture(scope="module")
def wandering_data(tmp_path_factory) -> str:
    """Write a dataset of months-long random-walk fires that cross block boundaries, the antimeridian and a year boundary.

    The feed supplies some of the rows missing from the detections table.
    """
    rng, rows = random.Random(3), []
    for y, x in [(0, 11500), (60, -30), (-5700, 5000), (0, -11490)]:
        day = rng.randrange(-60, 0)
        for _ in range(450):
            rows.append(
                make_fire_at(
                    day,
                    y,
                    x,
                    country=rng.choice("AB"),
                    frp=rng.choice([None, 0.5, 8.0]),
                )
            )
            day = day + rng.choice([0, 0, 0, 1, 2, -1])
            y = y + rng.choice([-1, 0, 1])
            x = x + rng.choice([0, 1, 1, -1])
    rng.shuffle(rows)
    feed = [make_message(index, **row) for index, row in enumerate(rows[20:150])]
    return write_dataset(
        tmp_path_factory.mktemp("wandering"), detections=rows[100:], detection_feed=feed
    )


@pytest.fixture(params=["small_data", "awkward_data", "wandering_data"])
def data_dir(request, spark):
    """Yield each dataset directory, with an Arrow batch size small enough to split blocks across batches."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        yield request.getfixturevalue(request.param)


def group_fires_by_node(data_dir: str, table: str = "detections") -> dict:
    return group_by(filter_geolocated_rows(read_rows(data_dir, table), 0), node_of)


def test_fire_events(spark, data_dir):
    by_node = group_fires_by_node(data_dir)
    expected = []
    for event in sorted(brute_force.events(by_node), key=min):
        rows = [row for node in event for row in by_node[node]]
        frp_values = [row["frp"] for row in rows if row["frp"] is not None]
        counts = (
            len(rows),
            len({node[1:] for node in event}),
            len({row["country"] for row in rows}),
        )
        expected.append(
            (
                *min(event),
                max(event)[0],
                *counts,
                pytest.approx(sum(frp_values)) if frp_values else None,
            )
        )
    assert to_sorted_tuples(queries.fire_events(spark, data_dir)) == expected


def test_fire_event_growth(spark, data_dir):
    by_node = group_fires_by_node(data_dir)
    expected = []
    for event in brute_force.events(by_node):
        nodes_by_day = group_by(sorted(event), lambda node: node[0])
        burned_cells = set()
        for day, nodes in nodes_by_day.items() if len(nodes_by_day) > 1 else ():
            new_cells = {node[1:] for node in nodes} - burned_cells
            burned_cells |= new_cells
            n_fires = sum(len(by_node[node]) for node in nodes)
            expected.append(
                (
                    *min(event),
                    day,
                    n_fires,
                    len(nodes),
                    len(new_cells),
                    len(burned_cells),
                )
            )
    assert to_sorted_tuples(queries.fire_event_growth(spark, data_dir)) == sorted(
        expected
    )


def test_extend_fire_events(spark, data_dir):
    old_event_by_node = {
        node: min(event)
        for event in brute_force.events(group_fires_by_node(data_dir))
        for node in event
    }
    expected = [
        (
            *min(event),
            max(event)[0],
            len(event),
            len(new_nodes),
            len({old_event_by_node[node] for node in event - new_nodes}),
        )
        for event in brute_force.events(
            [*old_event_by_node, *group_fires_by_node(data_dir, "detection_feed")]
        )
        if (new_nodes := event - old_event_by_node.keys())
    ]
    assert to_sorted_tuples(queries.extend_fire_events(spark, data_dir)) == sorted(
        expected
    )


def test_fire_ignition_tracing(spark, data_dir):
    expected = []
    for year, nodes in group_by(
        group_fires_by_node(data_dir), lambda node: node[0].year
    ).items():
        burn_date = {(y, x): day for day, y, x in sorted(nodes, reverse=True)}
        for cell, day in burn_date.items():
            origin, hops = cell, 0
            while predecessors := [
                (delay, neighbour)
                for neighbour in block_around(origin)
                if neighbour in burn_date
                and 1 <= (delay := (burn_date[origin] - burn_date[neighbour]).days) <= 3
            ]:
                origin, hops = min(predecessors)[1], hops + 1
            expected.append(
                (year, *cell, day, *origin, hops, (day - burn_date[origin]).days)
            )
    assert to_sorted_tuples(queries.fire_ignition_tracing(spark, data_dir)) == sorted(
        expected
    )


def test_fire_spread_rates(spark, data_dir):
    def compute_centroid(nodes, origin_x):
        return fmean(y for _, y, _ in nodes), fmean(
            brute_force.wrap_cell_x(x - origin_x) for _, _, x in nodes
        )

    expected = []
    for event in sorted(brute_force.events(group_fires_by_node(data_dir)), key=min):
        for (prev_day, prev_nodes), (day, nodes) in pairwise(
            group_by(sorted(event), lambda node: node[0]).items()
        ):
            (y0, x0), (y1, x1) = (
                compute_centroid(day_nodes, min(event)[2])
                for day_nodes in (prev_nodes, nodes)
            )
            north = y1 - y0
            east = (x1 - x0) * math.cos(math.radians((y1 + 0.5) / 64))
            speed = pytest.approx(
                math.hypot(north, east) * 111.195 / 64 / (day - prev_day).days, rel=1e-5
            )
            bearing = (
                pytest.approx((math.degrees(math.atan2(east, north)) + 360) % 360)
                if north or east
                else None
            )
            expected.append((*min(event), day, len(nodes), speed, bearing))
    assert to_sorted_tuples(queries.fire_spread_rates(spark, data_dir)) == expected


def test_concurrent_fire_load(spark, data_dir):
    by_node = group_fires_by_node(data_dir)
    active_counts = Counter()
    for event in brute_force.events(by_node):
        rows = (row for node in sorted(event) for row in by_node[node])
        for country, country_rows in group_by(rows, lambda row: row["country"]).items():
            start_date, end_date = (
                country_rows[0]["acq_date"],
                country_rows[-1]["acq_date"],
            )
            active_counts.update(
                (country, start_date + timedelta(offset))
                for offset in range((end_date - start_date).days + 1)
            )
    expected = [
        (
            *key,
            max(map(active_counts.get, country_days)),
            max(country_days, key=active_counts.get)[1],
            sum(map(active_counts.get, country_days)),
        )
        for key, country_days in group_by(
            sorted(active_counts),
            lambda country_day: (country_day[0], country_day[1].year),
        ).items()
    ]
    assert to_sorted_tuples(queries.concurrent_fire_load(spark, data_dir)) == expected


def test_fire_size_classes(spark, data_dir):
    expected = []
    for year, events in group_by(
        brute_force.events(group_fires_by_node(data_dir)),
        lambda event: min(event)[0].year,
    ).items():
        sizes = [len({node[1:] for node in event}) for event in events]
        for min_cells, class_sizes in group_by(
            sizes, lambda size: 2 ** int(math.log2(size))
        ).items():
            expected.append(
                (
                    year,
                    min_cells,
                    len(class_sizes),
                    sum(class_sizes),
                    sum(class_sizes) / sum(sizes),
                )
            )
    assert to_sorted_tuples(queries.fire_size_classes(spark, data_dir)) == sorted(
        expected
    )


def test_large_data_code_paths_produce_same_events(spark, wandering_data, request):
    expected = queries.extend_fire_events(spark, wandering_data).toArrow()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(queries.extend_fire_events(spark, wandering_data), expected)


def test_event_store_merges_events_recovers_from_failure_and_is_idempotent(
    spark, tmp_path
):
    store = EventStore(spark, str(tmp_path))
    chain = [make_fire_at(day, 0, 2) for day in range(0, 400, 2)]
    store.start(
        filter_vegetation_fires(
            make_df(spark, [make_fire_at(-500, 9, 9), make_fire_at(-1, 0, 0), *chain])
        )
    )
    old_partition_mtimes = get_visible_file_mtimes(tmp_path / "nodes" / "year=2021")
    linking_fire_df = filter_vegetation_fires(make_df(spark, [make_fire_at(1, 0, 1)]))
    with stop_before_move(commit_of("nodes")):
        store.extend(linking_fire_df)
    store.extend(linking_fire_df)
    expected = [
        (BASE_DATE - timedelta(500), 9, 9, BASE_DATE - timedelta(500), 1, 0, 1),
        (BASE_DATE - timedelta(1), 0, 0, BASE_DATE + timedelta(398), 202, 1, 2),
    ]
    assert to_sorted_tuples(store.current()) == expected
    assert store.events.read().filter("joined_into IS NOT NULL").count() == 1
    assert store.nodes.read().select("event").distinct().count() == 2
    assert (
        get_visible_file_mtimes(tmp_path / "nodes" / "year=2021")
        == old_partition_mtimes
    )
    mtimes_before_replay = get_visible_file_mtimes(tmp_path)
    store.extend(linking_fire_df)
    assert get_visible_file_mtimes(tmp_path) == mtimes_before_replay


def test_extend_only_appends_nodes_when_event_ids_are_unchanged(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    chain = [make_fire_at(day, 0, 0) for day in range(0, 200, 2)]
    store.start(
        filter_vegetation_fires(
            make_df(
                spark,
                [*chain, *(make_fire_at(day, 50, 50) for day in range(0, 360, 30))],
            )
        )
    )
    mtimes_before = get_visible_file_mtimes(tmp_path)
    store.extend(filter_vegetation_fires(make_df(spark, [make_fire_at(101, 0, 1)])))
    rewritten_partitions = {
        path.rpartition("/")[0]
        for path, _ in mtimes_before.items() - get_visible_file_mtimes(tmp_path).items()
    }
    assert rewritten_partitions == {"events/year=2022/month=12"}
    assert to_sorted_tuples(store.current().filter("n_new_nodes > 0")) == [
        (BASE_DATE, 0, 0, BASE_DATE + timedelta(198), 101, 1, 1)
    ]


def rasterise_polygon(polygon: list) -> set:
    """Return the (x, y) cells whose centres lie inside the polygon, using the even-odd ray casting rule."""
    edges = [edge for ring in polygon for edge in pairwise([*ring, ring[0]])]
    crossings = [
        (y, a[0]) for a, b in edges for y in range(min(a[1], b[1]), max(a[1], b[1]))
    ]
    sorted_crossings = sorted(crossings)
    return {
        (x, y)
        for (y, west), (_, east) in zip(
            sorted_crossings[::2], sorted_crossings[1::2], strict=True
        )
        for x in range(west, east)
    }


def parse_multipolygon(wkt: str) -> list:
    """Parse a WKT MULTIPOLYGON into polygons, each a list of open rings of (x, y) grid points."""
    return [
        [
            [
                tuple(int(64 * float(coord)) for coord in point.split())
                for point in ring.split(",")[:-1]
            ]
            for ring in re.findall(r"\(([^()]+)\)", polygon)
        ]
        for polygon in re.findall(r"\(\([^(].*?\)\)", wkt)
    ]


def signed_area(ring: list) -> float:
    return (
        sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in pairwise([*ring, ring[0]])) / 2
    )


def corners_of(cells: set) -> list[dict]:
    points = []
    for y, x in product(range(8), repeat=2):
        quadrant_cells = zip(
            rings.QUADRANTS,
            [(x - 1, y - 1), (x, y - 1), (x - 1, y), (x, y)],
            strict=True,
        )
        points.append(
            {
                "y": y,
                "x": x,
                "pattern": sum(
                    quadrant for quadrant, cell in quadrant_cells if cell in cells
                ),
            }
        )
    return [
        point for point in reversed(points) if point["pattern"] in rings.CORNER_PATTERNS
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)), max_size=30),
        min_size=1,
        max_size=3,
    )
)
@example(
    [
        {
            (x, y)
            for x in range(7)
            for y in range(7)
            if max(abs(x - 3), abs(y - 3)) in (0, 2)
        }
    ]
)
@example([{(x, y) for x in range(1, 6) for y in range(1, 6) if (x + y) % 2}])
def test_outlines_are_valid_and_enclose_exactly_the_burned_cells(unburned_sets):
    burned_sets = [
        set(product(range(7), repeat=2)) - unburned for unburned in unburned_sets
    ]
    for cells, outline in zip(
        burned_sets,
        rings.draw(pa.array(map(corners_of, burned_sets)), 64).to_pylist(),
        strict=True,
    ):
        polygons = parse_multipolygon(outline["outline_wkt"])
        neighbour_offsets = ((1, 0), (-1, 0), (0, 1), (0, -1))
        components = brute_force.find_connected_components(
            cells,
            lambda cell: [(cell[0] + dx, cell[1] + dy) for dx, dy in neighbour_offsets],
        )
        assert sorted(
            sorted(rasterise_polygon(polygon)) for polygon in polygons
        ) == sorted(map(sorted, components))
        assert (outline["n_polygons"], outline["n_islands"]) == (
            len(polygons),
            sum(map(len, polygons)) - len(polygons),
        )
        for shell, *holes in polygons:
            assert signed_area(shell) > 0 and all(
                signed_area(hole) < 0 for hole in holes
            )
            assert all(len(set(ring)) == len(ring) for ring in (shell, *holes))


def test_fire_crossing_antimeridian_is_one_polygon_with_all_holes(spark):
    islands = {(1, x) for x in range(11_201, 11_799, 2)}
    cells = set(product(range(3), range(11_200, 11_800))) - islands
    (row,) = build_daily_perimeters(
        build_event_nodes(
            filter_vegetation_fires(
                make_df(spark, [make_fire_at(0, *cell) for cell in cells])
            )
        )
    ).collect()
    ((shell, *holes),) = parse_multipolygon(row.outline_wkt)
    assert shell == [(-11_840, 0), (-11_240, 0), (-11_240, 3), (-11_840, 3)]
    assert (row.n_cells, row.n_islands, len(holes)) == (
        len(cells),
        len(islands),
        len(islands),
    )


def test_perimeters_enclose_cumulative_burned_area(spark, wandering_data):
    rows = read_rows(wandering_data, "detections")
    expected = {
        (*min(event), day): sorted(
            {(x, y) for burn_date, y, x in event if burn_date <= day}
        )
        for event in brute_force.events(map(node_of, filter_geolocated_rows(rows, 0)))
        if len({node[1:] for node in event}) >= 10
        for day in {node[0] for node in event}
    }
    actual = {}
    for row in build_daily_perimeters(
        build_event_nodes(filter_vegetation_fires(make_df(spark, rows)))
    ).collect():
        assert tuple(row[:4]) not in actual
        outline = [
            ring for polygon in parse_multipolygon(row.outline_wkt) for ring in polygon
        ]
        cells = rasterise_polygon(outline)
        area = sum(
            (111.195 / 64) ** 2 * math.cos(math.radians((y + 0.5) / 64))
            for _, y in cells
        )
        assert (row.n_cells, row.area_km2) == (
            len(cells),
            pytest.approx(area, rel=1e-4),
        )
        assert row.n_polygons + row.n_islands == len(outline)
        actual[tuple(row[:4])] = sorted(
            (brute_force.wrap_cell_x(x), y) for x, y in cells
        )
    assert actual == expected


def test_unburned_island_is_a_hole_until_it_burns(spark, tmp_path):
    ring = [
        make_fire_at(0, y, x) for y in range(3) for x in range(4) if (y, x) != (1, 1)
    ]
    data_dir = write_dataset(
        tmp_path, detections=[*ring, make_fire_at(1, 1, 1), make_fire_at(0, 50, 50)]
    )
    shell = "(0.0 0.0, 0.0625 0.0, 0.0625 0.046875, 0.0 0.046875, 0.0 0.0)"
    first, second = to_sorted_tuples(
        queries.fire_perimeters(spark, data_dir), "n_cells", "n_islands", "outline_wkt"
    )
    assert first[:2] == (11, 1) and first[2].startswith(f"MULTIPOLYGON (({shell}, (")
    assert second == (12, 0, f"MULTIPOLYGON (({shell}))")
