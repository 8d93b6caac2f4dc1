"""Helpers for ragged arrays, stored as a flat values array plus list offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position within that list."""
    parents = parent_indices(lengths)
    return parents, np.arange(len(parents)) - lengths_to_offsets(lengths)[parents]


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack non-null numeric lists as rows, zero-padded to ``width`` (default: longest list)."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[parent_indices_and_positions(lengths)] = values
    return matrix


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy Arrow string array from the bytes in ``data`` and their offsets."""
    offsets_buf = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buf, pa.py_buffer(data)
    )
