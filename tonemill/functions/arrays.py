"""Conversions between Arrow list arrays and NumPy, for code that runs inside tasks."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array) -> np.ndarray:
    """View a non-empty array of equally long lists as a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def from_matrix(
    matrix: np.ndarray, nulls: pa.BooleanArray | None = None
) -> pa.ListArray:
    """Turn each row of a matrix into a list, or into null where ``nulls`` is true."""
    rows, width = matrix.shape
    return split_by_lengths(matrix.ravel(), np.full(rows, width), nulls)


def flatten_with_lengths(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Split lists into all their values, end to end, and the length of each list."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def split_by_lengths(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    nulls: pa.BooleanArray | None = None,
) -> pa.ListArray:
    """Cut consecutive values into lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=nulls)


def starts(lengths: np.ndarray) -> np.ndarray:
    """Where each list begins among the values."""
    return np.cumsum(lengths) - lengths


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """For every value, its position within its own list."""
    return np.arange(lengths.sum()) - np.repeat(starts(lengths), lengths)


def filter_values(lists: pa.ListArray, keep: np.ndarray) -> pa.ListArray:
    """Filter inside the lists, given one flag per value. Null lists become empty."""
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return _regroup(lists, lists.flatten().filter(keep), kept_before)


def flat_map(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Replace each value by the values that ``expand`` lists for it. Null lists become empty.

    ``expand`` sees every distinct value once, which saves most of the work on natural text.
    """
    distinct = lists.flatten().dictionary_encode()
    expanded = expand(distinct.dictionary).take(distinct.indices)
    return _regroup(lists, expanded.values, expanded.offsets.to_numpy())


def sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and for each a row with its sum in every column.

    Keys are small whole numbers, such as token indexes, so they are counted and not sorted.
    """
    occurs = np.bincount(keys) > 0
    places = (np.cumsum(occurs) - 1).take(keys)
    return np.flatnonzero(occurs), np.array([np.bincount(places, x) for x in columns]).T


def _regroup(
    lists: pa.ListArray, values: pa.Array, values_before: np.ndarray
) -> pa.ListArray:
    """Give each list the new values that came from its old ones."""
    bounds = np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.ListArray.from_arrays(pa.array(values_before[bounds], pa.int32()), values)
