"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to at most ``limit``; a larger row is a run of its own."""
    ends, first = np.cumsum(sizes), 0
    while first < len(ends):
        stop = max(
            first + 1,
            int(
                np.searchsorted(ends, ends[first] - sizes[first] + limit, side="right")
            ),
        )
        yield slice(first, stop)
        first = stop


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the offsets that bound each list in them."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def iter_lists(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of a column one by one, as views of its values."""
    values, offsets = flatten_lists(lists)
    return (
        values[first:stop]
        for first, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    )


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """A column with one list for each of some arrays."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )


def concat_ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges with these first values and lengths, one range after the other."""
    return np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
