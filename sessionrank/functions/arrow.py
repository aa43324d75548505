"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray

_MAX_DENSE_CELLS = 2**22


def flatten_values(list_column: ListColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array in row order."""
    return pc.list_flatten(list_column).to_numpy(zero_copy_only=False)


def list_lengths(list_column: ListColumn) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(list_column).fill_null(0).to_numpy()


def parent_row_indices(list_column: ListColumn) -> np.ndarray:
    """Return the parent row index of each element returned by ``flatten_values``."""
    return np.repeat(np.arange(len(list_column)), list_lengths(list_column))


def to_dense(
    indices: ListColumn, width: int, values: ListColumn | None = None, dtype=np.float64
) -> np.ndarray:
    """Build a dense matrix from each row's sparse ``indices`` and ``values``. Values default to 1."""
    matrix = np.zeros((len(indices), width), dtype)
    matrix[parent_row_indices(indices), flatten_values(indices)] = (
        1 if values is None else flatten_values(values)
    )
    return matrix


def unpack_bits(words: ListColumn, width: int) -> np.ndarray:
    """Unpack lists of 64-bit words into a binary matrix with ``width`` columns. A list may encode several rows."""
    packed = np.ascontiguousarray(flatten_values(words), "<i8").reshape(
        -1, max(1, -(-width // 64))
    )
    return np.unpackbits(
        packed.view(np.uint8), axis=1, count=width, bitorder="little"
    ).astype(np.float32)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of a binary matrix into 64-bit words, in the format read by ``unpack_bits``."""
    packed = np.zeros((len(bits), 8 * max(1, -(-bits.shape[1] // 64))), np.uint8)
    packed[:, : -(-bits.shape[1] // 8)] = np.packbits(bits, axis=1, bitorder="little")
    return packed.view("<i8")


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def where(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices where a 2-D mask is true. Several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))


def to_sparse(matrix: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the ascending column indices and the values of each row's non-zero entries."""
    rows, columns = where(matrix != 0)
    lengths = np.bincount(rows, minlength=len(matrix))
    return to_list_array(columns.astype(np.int32), lengths), to_list_array(
        matrix[rows, columns], lengths
    )


def to_tensor(sequences: ListColumn, length: int, width: int) -> np.ndarray:
    """Convert sequences of index lists to a right-padded multi-hot tensor of shape ``(rows, length, width)``."""
    steps = pc.list_flatten(sequences)
    row_indices = parent_row_indices(sequences)
    positions = np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
    step_indices = parent_row_indices(steps)
    tensor = np.zeros((len(sequences), length, width), np.float32)
    tensor[
        row_indices[step_indices], positions[step_indices], flatten_values(steps)
    ] = 1
    return tensor


def normalise_over_time(tensor: np.ndarray) -> np.ndarray:
    """L2-normalise each property of a binary tensor along the time axis. Absent properties remain zero."""
    return tensor / np.sqrt(np.maximum(tensor.sum(axis=1, keepdims=True), 1))


def split_batches_by_cells(
    batches: Iterable[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the dense representation of each stays within a few dozen megabytes."""
    max_rows = max(1, _MAX_DENSE_CELLS // max(cells_per_row, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
