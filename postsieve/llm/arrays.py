"""Executor-side helpers for converting string and list arrays between Arrow and NumPy."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from postsieve.functions.sliced import sizes_of
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_lengths(values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return Ragged(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @staticmethod
    def from_lists(lists: pa.Array) -> "Ragged":
        """Convert an Arrow list array. Nulls become empty rows."""
        return Ragged.from_lengths(lists.flatten().to_numpy(), sizes_of(lists))

    @staticmethod
    def from_bytes(strings: pa.Array, dtype: str = "u1") -> "Ragged":
        """Reinterpret the bytes of a string or binary array as ``dtype`` values. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged.from_lengths(self.values[expand_spans(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        prefix_sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(self.values)])
        return np.diff(prefix_sums[self.offsets])

    def sorted(self) -> "Ragged":
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return Ragged(values, self.offsets)

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        sorted_rows = self.sorted()
        return sorted_rows.where(
            mark_run_starts(sorted_rows.values, sorted_rows.owners)
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start .. start + length - 1`` of all spans."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - ends + lengths, lengths
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def get_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given a mask from ``mark_run_starts``."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))


def mark_duplicates(values: np.ndarray) -> np.ndarray:
    """Return a mask of all elements whose value occurs more than once."""
    order = values.argsort()
    is_run_start = mark_run_starts(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    mixed = first * golden_ratio
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= golden_ratio
    mixed ^= mixed >> np.uint64(29)
    return mixed


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], names=list(fields)
    )
