"""Assemble polygons from the corners of grid outlines, vectorised over a batch of outlines.

A corner is a grid point where the outline turns. Its `pattern` is a bitmask of which of the four adjacent
cells are inside. Outlines are oriented with the interior on the left.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embergrid.operators.union_find import union_sets

SOUTH_WEST, SOUTH_EAST, NORTH_WEST, NORTH_EAST = QUADRANTS = (1, 2, 4, 8)

_SADDLES = (SOUTH_WEST | NORTH_EAST, SOUTH_EAST | NORTH_WEST)
_ALL_QUADRANTS = sum(QUADRANTS)

CORNER_PATTERNS = (
    *QUADRANTS,
    *(_ALL_QUADRANTS - quadrant for quadrant in QUADRANTS),
    *_SADDLES,
)


def draw(outlines: pa.ListArray, cells_per_degree: int) -> pa.StructArray:
    """Convert non-empty lists of corners (y, x, pattern) to n_polygons, n_islands and a WKT MULTIPOLYGON in degrees.

    Each polygon is a 4-connected region of cells: a counterclockwise shell followed by clockwise holes. Rings
    never self-intersect, as required by the Simple Features standard.
    """
    corners = outlines.flatten()
    outline = np.repeat(np.arange(len(outlines)), outlines.value_lengths().to_numpy())
    columns = np.stack(
        [outline, *(corners.field(name).to_numpy() for name in ("y", "x", "pattern"))]
    )
    columns = columns[:, np.lexsort(columns[2::-1])]
    outline, y, x, pattern = np.repeat(
        columns, 1 + np.isin(columns[3], _SADDLES), axis=1
    )

    following, ring_ids = _link_corners(outline, x, pattern)
    shell_ids = _find_shells(outline, y, x, following, ring_ids)
    point_order = np.lexsort(
        (-_count_steps_to_ring_end(following, ring_ids), ring_ids, shell_ids)
    )
    ring_offsets = np.flatnonzero(point_order == ring_ids[point_order])
    rings = point_order[ring_offsets]
    polygon_offsets = np.flatnonzero(rings == shell_ids[rings])
    outline_offsets = np.searchsorted(
        outline[rings[polygon_offsets]], np.arange(len(outlines))
    )

    point_wkt = _concat(
        _format_degrees(x[point_order], cells_per_degree),
        " ",
        _format_degrees(y[point_order], cells_per_degree),
    )
    ring_wkt = _concat(
        "(",
        _join_groups(point_wkt, ring_offsets),
        ", ",
        point_wkt.take(ring_offsets),
        ")",
    )
    polygon_wkt = _concat("(", _join_groups(ring_wkt, polygon_offsets), ")")
    n_polygons = np.diff(outline_offsets, append=len(polygon_offsets))
    counts = (
        pa.array(count, pa.int32())
        for count in (n_polygons, np.bincount(outline[rings]) - n_polygons)
    )
    outline_wkt = _concat(
        "MULTIPOLYGON (", _join_groups(polygon_wkt, outline_offsets), ")"
    )
    return pa.StructArray.from_arrays(
        [*counts, outline_wkt], ["n_polygons", "n_islands", "outline_wkt"]
    )


def _link_corners(
    outline: np.ndarray, x: np.ndarray, pattern: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each corner's successor index and ring ID (the index of the ring's first corner).

    Corners must be sorted by row and column, with saddle points duplicated. Consecutive pairs in a row or column
    form edges. A saddle's two cells start out disconnected, and are connected if a ring would visit it twice.
    """
    index = np.arange(len(pattern))
    is_saddle = np.isin(pattern, _SADDLES)
    is_western = index % 2 == 1
    minority_mask = np.where(
        np.bitwise_count(pattern) == 3, _ALL_QUADRANTS - pattern, pattern
    )
    exits_horizontally = ((minority_mask & _SADDLES[0]) > 0) == (
        minority_mask == pattern
    )

    def build_rings(is_northern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        column_order = np.lexsort(
            (is_northern, index - (is_saddle & ~is_western), x, outline)
        )
        vertical_neighbour = np.empty_like(index)
        vertical_neighbour[column_order] = column_order[index ^ 1]
        following = np.where(exits_horizontally, index ^ 1, vertical_neighbour)
        return following, union_sets(index.copy(), index, following)

    is_northern = is_western == (pattern == _SADDLES[1])
    _, ring_ids = build_rings(is_northern)
    duplicate_index = index + is_saddle * np.where(is_western, 1, -1)
    return build_rings(is_northern ^ (ring_ids == ring_ids[duplicate_index]))


def _find_shells(
    outline: np.ndarray,
    y: np.ndarray,
    x: np.ndarray,
    following: np.ndarray,
    ring_ids: np.ndarray,
) -> np.ndarray:
    """Return each corner's shell ID (the index of its polygon's first corner).

    Uses scanline pairing: the two edges bounding a horizontal run of cells belong to the same polygon.
    """
    heights = np.abs(y[following] - y)
    edge = np.repeat(np.arange(len(y)), heights)
    row = (np.minimum(y, y[following]) + heights - np.cumsum(heights))[
        edge
    ] + np.arange(len(edge))
    crossings = edge[np.lexsort((x[edge], row, outline[edge]))]
    return union_sets(ring_ids.copy(), crossings[::2], crossings[1::2])


def _count_steps_to_ring_end(following: np.ndarray, ring_ids: np.ndarray) -> np.ndarray:
    """Count the corners after each corner in its ring, using pointer doubling."""
    is_last = following == ring_ids
    pointers = np.where(is_last, np.arange(len(ring_ids)), following)
    steps = (~is_last).astype(np.int64)
    while not is_last[pointers].all():
        pointers, steps = pointers[pointers], steps + steps[pointers]
    return steps


def _format_degrees(grid_coords: np.ndarray, cells_per_degree: int) -> pa.Array:
    unique_coords, inverse = np.unique(grid_coords, return_inverse=True)
    return pa.array((unique_coords / cells_per_degree).astype(str)).take(inverse)


def _concat(*strings: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*strings, "")


def _join_groups(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(offsets, len(strings)), strings), ", "
    )
