"""Vectorized NumPy helpers for processing batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd 64-bit constant nearest to the golden ratio's fractional part, and the two SplitMix64 multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element `i` holds the eight bytes starting at offset `i`."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within the run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(counts)[run_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def remove_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove byte ranges from `data`. The ranges must be disjoint and in ascending order."""
    return b"".join(
        data[start:stop]
        for start, stop in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )


def slices(sizes, max_total: int, max_count: int) -> Iterator[slice]:
    """Yield consecutive slices bounded by item count and total size. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(offsets) - 1:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_count)
        yield slice(start, stop)
        start = stop


def to_list_array(sizes, values) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
