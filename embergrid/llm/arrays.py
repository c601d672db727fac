"""Vectorized NumPy and Arrow helpers for processing a record batch as flat arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers: the 64-bit golden ratio constant and the two SplitMix64 finalizer constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so any subset of bits is a well-distributed hash."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def shifted_views(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield `width` views, where view i holds element i of every sliding window of that width."""
    n_windows = max(len(values) - width + 1, 0)
    return (values[offset : offset + n_windows] for offset in range(width))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` 64-bit hashes."""
    first_view, *other_views = shifted_views(values, width)
    hashes = first_view.copy()
    for view in other_views:
        hashes *= _GOLDEN_GAMMA
        hashes += view
    return mix64(hashes)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of a string array. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a UTF-8 data buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = BATCH_BYTES, row_overhead: int = 0
) -> Iterator[slice]:
    """Split `texts` at row boundaries into slices of about `max_bytes`, counting `row_overhead` extra bytes per row.

    Releases unused Arrow pool memory from earlier batches first. A reused Python worker would otherwise retain
    it across jobs, on top of NumPy's allocations.
    """
    pa.default_memory_pool().release_unused()
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_overhead
    )
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column, which drives a task's memory usage."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    )
