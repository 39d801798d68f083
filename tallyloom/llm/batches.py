"""Array helpers for executor-side code, and utilities that resize Arrow batches for NumPy processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values with `combine`, in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to `max_bytes` of `column` data. A slice may exceed the limit by one row."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, end in pairwise(
            find_run_bounds((np.cumsum(lengths) - lengths) // max_bytes)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `key` into tables that end at the first group boundary at or after `target_rows` rows."""
    pending, num_pending_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = find_run_bounds(keys)[int(keys[0] == last_key) : -1]
        offset = 0
        while (
            index := np.searchsorted(
                group_starts, offset + target_rows - num_pending_rows
            )
        ) < len(group_starts):
            yield pa.Table.from_batches(
                [*pending, batch.slice(offset, group_starts[index] - offset)]
            )
            pending = []
            num_pending_rows = 0
            offset = group_starts[index]
        pending.append(batch.slice(offset))
        num_pending_rows = num_pending_rows + len(batch) - offset
        last_key = keys[-1]
    if pending:
        yield pa.Table.from_batches(pending)
