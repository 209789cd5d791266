"""Ragged arrays stored as flat values and offsets, so tasks can vectorise NumPy operations over a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: np.dtype | str = "u1") -> Self:
        """View the bytes of an Arrow string or binary array as ``dtype`` values. The array must not contain nulls."""
        is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
            strings.type
        )
        _, offsets, data = strings.buffers()
        if not len(strings):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
            strings.offset :
        ][: len(strings) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]).astype(np.int64) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return ranges(np.zeros(len(self), np.int64), self.lengths).values

    def take(self, row_indices: np.ndarray) -> "Ragged":
        value_indices = ranges(
            self.starts.take(row_indices), self.lengths.take(row_indices)
        )
        return Ragged(self.values.take(value_indices.values), value_indices.offsets)

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate with the rows of ``other``, casting them to this array's dtype."""
        values = np.concatenate([self.values, other.values.astype(self.values.dtype)])
        return Ragged(
            values, np.concatenate([self.starts, other.offsets + len(self.values)])
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the contents of the ``table`` row at that index."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``terms``, which has one entry per value."""
        non_empty = self.lengths > 0
        totals = np.zeros((len(self), *terms.shape[1:]), terms.dtype)
        totals[non_empty] = np.add.reduceat(terms, self.starts[non_empty])
        return totals

    def view(self, dtype: str) -> "Ragged":
        """Reinterpret the values as another dtype with the same item size."""
        return Ragged(self.values.view(dtype), self.offsets)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Return a ragged array whose row ``i`` holds ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return Ragged(values, offsets)
