"""Ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Conversions to Arrow share memory."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary column that has no nulls."""
        column = _combine_chunks(column.cast(pa.large_binary()))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric list column that has no nulls."""
        column = _combine_chunks(column)
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    def view(self, dtype: np.dtype | type | str) -> "Ragged":
        """Reinterpret the underlying bytes as ``dtype``, rescaling the offsets."""
        values = self.values.view(dtype)
        return Ragged(values, self.offsets * self.values.itemsize // values.itemsize)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``amounts``, which is aligned with ``values``."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(amounts, np.int64))
        nonempty = self.lengths() > 0
        totals[nonempty] = np.add.reduceat(
            amounts, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping each in its original row."""
        return Ragged.of_lengths(self.values[mask], self.sums(mask))

    def with_last(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged.of_lengths(values, self.lengths() + 1)

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        content, offsets = self.view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
