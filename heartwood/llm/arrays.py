"""Small NumPy and Arrow idioms for the code that runs inside tasks."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-spread unsigned 64-bit hash of each integer. Different integers get different hashes."""
    mixed = values.astype(np.uint64) + _SPLITMIX[0]
    mixed = (mixed ^ (mixed >> 30)) * _SPLITMIX[1]
    mixed = (mixed ^ (mixed >> 27)) * _SPLITMIX[2]
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some consecutive stretches starts, and last where all end."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several stretches, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which no column changes."""
    changes = np.zeros(len(columns[0]), dtype=bool)
    changes[:1] = True
    for values in columns:
        changes[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and each value's place among them. Only distinct values are sorted."""
    encoded = pa.array(values).dictionary_encode()
    distinct, places = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, places[encoded.indices.to_numpy()]


def lookup_indices(
    values: np.ndarray | pa.Array, among: np.ndarray | pa.Array
) -> np.ndarray:
    """Each value's place among some distinct values, or -1."""
    value_set = among if isinstance(among, pa.Array) else pa.array(among)
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def scatter_sum(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The exact sum of the integers that fall on each of ``size`` places."""
    totals = np.zeros(size, dtype=np.int64)
    np.add.at(totals, places, values.astype(np.int64, copy=False))
    return totals


class Ragged(NamedTuple):
    """A list of integers per row, as the lists' lengths and all their values in a row."""

    lengths: np.ndarray
    values: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """The bytes of each string or binary value; none for a null."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if len(strings) == 0:
            return cls(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint8))
        _, offsets, content = strings.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.diff(offsets),
            np.frombuffer(content, dtype=np.uint8)[offsets[0] : offsets[-1]],
        )

    @classmethod
    def cut(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """One row for each stretch of the values. Stretches may overlap."""
        return cls(lengths, values[concat_ranges(starts, lengths)])

    @classmethod
    def interleave(cls, *parts: tuple[np.ndarray, "Ragged"]) -> "Ragged":
        """The rows of several parts, each given with its row numbers, in the order of those numbers."""
        numbers, lists = zip(*parts)
        joined = cls(*(np.concatenate(field) for field in zip(*lists)))
        return joined.take(np.argsort(np.concatenate(numbers), kind="stable"))

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in that order."""
        return Ragged.cut(
            self.values, lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )

    def regroup(self, counts: np.ndarray) -> "Ragged":
        """Consecutive rows joined into one, so many at a time."""
        return Ragged(
            np.diff(lengths_to_offsets(self.lengths)[lengths_to_offsets(counts)]),
            self.values,
        )

    def to_binary(self) -> pa.Array:
        """Each row's values as they lie in memory."""
        offsets = lengths_to_offsets(self.lengths) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.lengths), buffers
        ).cast(pa.binary())
