"""NumPy helpers shared by the operators' executor-side code."""

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal rows."""
    bounds = np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))
    return bounds[:-1], bounds[1:]


def consecutive_run_ids(values: np.ndarray) -> np.ndarray:
    """Return IDs that are constant within each run of consecutive integers (gaps and islands)."""
    return values - np.arange(len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    product = values * _ODD_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty sorted array, returning each query's insertion index and whether it was found."""
    indices = np.searchsorted(sorted_values, queries)
    return (
        indices,
        sorted_values[np.minimum(indices, len(sorted_values) - 1)] == queries,
    )
