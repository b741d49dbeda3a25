"""Helpers for ragged arrays, stored as flat values plus offsets so that NumPy can vectorize over a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start .. start + length - 1`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and per-list ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-list lengths of an Arrow list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    ), lengths.to_numpy().astype(np.int64)


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(mark_run_starts(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
