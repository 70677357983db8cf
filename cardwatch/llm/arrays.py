"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits using the SplitMix64 output function."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split rows into contiguous slices, each smaller than ``budget`` excluding its last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // budget, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SparseRows(NamedTuple):
    """A sparse matrix of ``height`` rows in coordinate (COO) format, sorted by row, then column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(
        cls,
        height: int,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray | None = None,
    ) -> "SparseRows":
        """Build a matrix by summing ``values`` per cell, or counting entries if none are given."""
        width = int(columns.max(initial=0)) + 1
        if values is None:
            flat_indices, sums = np.unique(rows * width + columns, return_counts=True)
        else:
            flat_indices, inverse = np.unique(
                rows * width + columns, return_inverse=True
            )
            sums = np.bincount(inverse, values)
        return cls(height, *np.divmod(flat_indices, width), sums)

    @property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.bincount(self.rows, minlength=self.height)

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Return a matrix containing only the entries selected by ``mask``."""
        return SparseRows(
            self.height, self.rows[mask], self.columns[mask], self.values[mask]
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return a matrix containing the given rows, in the given order."""
        starts = np.searchsorted(self.rows, rows)
        lengths = np.searchsorted(self.rows, rows, "right") - starts
        indices = concat_ranges(starts, lengths)
        return SparseRows(
            len(rows),
            parent_row_indices(lengths),
            self.columns[indices],
            self.values[indices],
        )

    def normalized(self) -> "SparseRows":
        """Return a matrix with each row scaled to unit L2 norm."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2, self.height))
        return self._replace(values=self.values / norms[self.rows])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)
