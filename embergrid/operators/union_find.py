"""Vectorised union-find for bounded subgraphs processed within a single Spark task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing `a[i]` and `b[i]`, where `root` maps each index to the minimum index in its set."""
    while True:
        a, b = root[a], root[b]
        is_disjoint = a != b
        if not is_disjoint.any():
            return root
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent


def label_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert edges (a, b) to (vertex, component) rows, labelling each connected component by its minimum vertex."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    vertices, vertex_indices = np.unique(
        np.concatenate(edges, axis=1), return_inverse=True
    )
    root = union_sets(np.arange(len(vertices)), *vertex_indices.reshape(2, -1))
    yield pa.record_batch({"vertex": vertices, "component": vertices[root]})


def label_blocks(
    batches: Iterator[pa.RecordBatch], steps: Sequence[int], slots: int
) -> Iterator[pa.RecordBatch]:
    """Add `piece`, the minimum node ID of each row's connected component within its block.

    Input must be sorted by `block` and `slot`. Two rows are adjacent if their slots differ by one of `steps`.
    """
    for table in _iter_complete_blocks(batches):
        block_ids = table["block"].to_numpy()
        flat_index = (
            np.cumsum(np.diff(block_ids, prepend=block_ids[0]) != 0) * slots
            + table["slot"].to_numpy()
        )
        root = np.searchsorted(flat_index, flat_index)
        for step in steps:
            candidates = np.minimum(
                np.searchsorted(flat_index, flat_index + step), len(flat_index) - 1
            )
            matched_rows = np.flatnonzero(flat_index[candidates] == flat_index + step)
            root = union_sets(root, matched_rows, candidates[matched_rows])
        node_ids = table["node"].to_numpy()
        min_ids = node_ids.copy()
        np.minimum.at(min_ids, root, node_ids)
        yield from table.drop_columns(["block", "slot"]).append_column(
            "piece", pa.array(min_ids[root])
        ).to_batches()


def _iter_complete_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches on block boundaries, buffering at most one incomplete block at a time."""
    buffer = []
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
        if last_block_start or (
            buffer and buffer[-1]["block"][0].as_py() != block_ids[-1]
        ):
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, last_block_start)]
            ).combine_chunks()
            buffer = []
        buffer.append(batch.slice(last_block_start))
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
