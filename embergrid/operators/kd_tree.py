"""Exact k-d tree range search over one task's shard of a dense bucket, avoiding an all-pairs comparison.

Each point is a row of (x, y, z, second): a position on the unit sphere and a timestamp.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PROBES_PER_STEP = 512
_DISTANCES_PER_STEP = 1 << 18


class _TreeLevel(NamedTuple):
    """Bounding boxes for one tree level. The children of box i are boxes 2i and 2i + 1 of the next level."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    member: np.ndarray


def search(
    probes: pa.Table, targets: pa.Table, max_chord: float, max_gap: int
) -> pa.Table:
    """Add `n_matches`, `least_chord` (squared) and `least_gap` to each probe, using the targets within both limits."""
    results = np.tile([0.0, np.inf, np.inf], (probes.num_rows, 1))
    if targets.num_rows:
        tree = list(
            _build_tree(
                _to_point_array(targets),
                scale=np.array([max_chord**0.5] * 3 + [max_gap + 1]),
            )
        )
        points = _to_point_array(probes)
        for start in range(0, len(points), _PROBES_PER_STEP):
            batch = slice(start, start + _PROBES_PER_STEP)
            results[batch] = _search_tree(tree, points[batch], max_chord, max_gap)
    count, chord, gap = results.T
    return (
        probes.append_column("n_matches", pa.array(count).cast(pa.int64()))
        .append_column("least_chord", pa.array(chord, mask=count == 0))
        .append_column("least_gap", pa.array(gap, mask=count == 0).cast(pa.int64()))
    )


def find_candidate_boxes(
    probes: pa.Table, boxes: pa.Table, box_columns: Sequence[str]
) -> pa.Table:
    """Pair each probe with every bounding box (`low`, `high`) that may contain its nearest neighbour.

    The output replaces the probe's `point` with the box's `box_columns`. Boxes are never empty, so a box
    is pruned if its minimum distance exceeds the distance to another box's farthest corner.
    """
    index_pairs = [np.empty((2, 0), np.int64)]
    if probes.num_rows and boxes.num_rows:
        vectors = (probes["point"], boxes["low"], boxes["high"])
        points, low, high = (
            np.column_stack([axis.to_numpy() for axis in vector.flatten()])
            for vector in vectors
        )
        batch_size = max(1, _DISTANCES_PER_STEP // len(low))
        for start in range(0, len(points), batch_size):
            to_low = low - points[start : start + batch_size, None]
            to_high = points[start : start + batch_size, None] - high
            near_chord = (np.maximum(np.maximum(to_low, to_high), 0) ** 2).sum(axis=2)
            far_chord = (np.minimum(to_low, to_high) ** 2).sum(axis=2)
            index_pairs.append(
                np.stack(np.nonzero(near_chord <= far_chord.min(axis=1, keepdims=True)))
                + [[start], [0]]
            )
    probe_idx, box_idx = np.concatenate(index_pairs, axis=1)
    candidates = probes.drop_columns("point").take(probe_idx)
    for name in box_columns:
        candidates = candidates.append_column(name, boxes[name].take(box_idx))
    return candidates


def _to_point_array(rows: pa.Table) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy() for column in (*rows["point"].flatten(), rows["second"])]
    )


def _build_tree(points: np.ndarray, scale: np.ndarray) -> Iterator[_TreeLevel]:
    """Yield tree levels, splitting each box at the median of its widest scaled axis until it has at most one point."""
    n = len(points)
    for depth in range((n - 1).bit_length() + 1):
        boundaries = (np.arange(2**depth + 1) * n) >> depth
        starts = boundaries[:-1]
        size = np.diff(boundaries)
        low = np.minimum.reduceat(points, starts)
        high = np.maximum.reduceat(points, starts)
        yield _TreeLevel(low, high, size, points[starts])
        box_idx = np.repeat(np.arange(len(size)), size)
        split_axis = np.argmax((high - low) / scale, axis=1)
        points = points[
            np.lexsort((points[np.arange(n), split_axis[box_idx]], box_idx))
        ]


def _search_tree(
    tree: list[_TreeLevel], probes: np.ndarray, max_chord: float, max_gap: int
) -> np.ndarray:
    """Return each probe's match count, minimum squared chord and minimum time gap.

    A box that is fully in range is counted in bulk, and is expanded only if it may contain a closer match.
    """
    count, (min_chord, min_gap) = np.zeros(len(probes)), np.full(
        (2, len(probes)), np.inf
    )
    probe_idx = np.arange(len(probes))
    box_idx = np.zeros(len(probes), int)
    counted = np.zeros(len(probes), bool)
    for level in tree:
        to_low = level.low[box_idx] - probes[probe_idx]
        to_high = probes[probe_idx] - level.high[box_idx]
        near_chord, near_gap = _squared_chord_and_time_gap(
            np.maximum(np.maximum(to_low, to_high), 0)
        )
        far_chord, far_gap = _squared_chord_and_time_gap(np.minimum(to_low, to_high))
        intersects = (
            (level.size[box_idx] > 0)
            & (near_chord <= max_chord)
            & (near_gap <= max_gap)
        )
        contained = intersects & (far_chord <= max_chord) & (far_gap <= max_gap)

        count += np.bincount(
            probe_idx, level.size[box_idx] * (contained & ~counted), len(probes)
        )
        chord, gap = _squared_chord_and_time_gap(
            level.member[box_idx[contained]] - probes[probe_idx[contained]]
        )
        np.minimum.at(min_chord, probe_idx[contained], chord)
        np.minimum.at(min_gap, probe_idx[contained], gap)

        should_expand = intersects & (
            ~contained
            | (near_chord < min_chord[probe_idx])
            | (near_gap < min_gap[probe_idx])
        )
        probe_idx = np.repeat(probe_idx[should_expand], 2)
        counted = np.repeat(contained[should_expand], 2)
        box_idx = (2 * box_idx[should_expand, None] + [0, 1]).ravel()
    return np.column_stack([count, min_chord, min_gap])


def _squared_chord_and_time_gap(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x, y, z, seconds = offsets.T
    return x * x + y * y + z * z, np.abs(seconds)
