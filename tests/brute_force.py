"""Pure Python reference implementations of jobs that SQL cannot express, written for clarity rather than speed."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from datetime import date, timedelta
from itertools import pairwise, product

Cell = tuple[int, int]
Node = tuple[date, int, int]


def is_valid(row: dict) -> bool:
    hhmm = row["acq_time"]
    has_required_fields = None not in (
        row["acq_date"],
        hhmm,
        row["confidence"],
        row["type"],
    )
    return has_required_fields and 0 <= hhmm <= 2359 and hhmm % 100 < 60


def filter_geolocated_rows(rows: Iterable[dict], *types: int) -> list[dict]:
    """Return valid rows with in-range coordinates, optionally restricted to the given types."""
    with_coordinates = (
        row
        for row in rows
        if is_valid(row) and None not in (row["latitude"], row["longitude"])
    )
    in_bounds = (
        row
        for row in with_coordinates
        if abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180
    )
    return [row for row in in_bounds if not types or row["type"] in types]


def group_by(items: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def wrap_cell_x(x: int) -> int:
    return (x + 11520) % 23040 - 11520


def get_cell(row: dict, cells_per_degree: int) -> Cell:
    return math.floor(cells_per_degree * row["latitude"]), math.floor(
        cells_per_degree * row["longitude"]
    )


def node_of(row: dict) -> Node:
    y, x = get_cell(row, 64)
    return row["acq_date"], y, wrap_cell_x(x)


def block_around(cell: Cell) -> list[Cell]:
    return [
        (cell[0] + dy, wrap_cell_x(cell[1] + dx))
        for dy, dx in product((-1, 0, 1), repeat=2)
    ]


def find_connected_components(
    nodes: Iterable, get_neighbours: Callable
) -> Iterator[set]:
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= new_neighbours
            component.extend(new_neighbours)
        yield set(component)


def events(nodes: Iterable[Node]) -> list[set[Node]]:
    def get_neighbours(node: Node) -> list[Node]:
        return [
            (node[0] + timedelta(days), *cell)
            for days in range(-2, 3)
            for cell in block_around(node[1:])
        ]

    return list(find_connected_components(nodes, get_neighbours))


def union_km2(pixels: list[dict]) -> float:
    """Compute the exact area of the union of pixel footprints with a south-to-north sweep line."""
    boxes = []
    for row in pixels:
        half_height = row["track"] / 222.39
        half_width = min(
            180, row["scan"] / 222.39 / math.cos(math.radians(row["latitude"]))
        )
        south = max(-90, row["latitude"] - half_height)
        north = min(90, row["latitude"] + half_height)
        for centre in (
            row["longitude"] - 360,
            row["longitude"],
            row["longitude"] + 360,
        ):
            west = max(-180, centre - half_width)
            east = min(180, centre + half_width)
            if west < east:
                boxes.append((west, east, south, north))
    boxes.sort()
    area = 0.0
    for low, high in pairwise(sorted({edge for box in boxes for edge in box[2:]})):
        width, max_east = 0.0, -180.0
        for west, east, south, north in boxes:
            if south <= low and high <= north and east > max_east:
                width += east - max(west, max_east)
                max_east = east
        area += (
            width * (high - low) * math.cos(math.radians((low + high) / 2)) * 111.195**2
        )
    return area
