"""Ragged NumPy arrays stored as flat values and offsets, with Arrow and Spark interop helpers."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**18


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by ``starts``, ``lengths`` and ``step`` into one array."""
    offsets = offsets_of(lengths)
    values = np.repeat(starts - step * offsets[:-1], lengths)
    values += np.arange(0, step * offsets[-1], step)
    return values


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    order = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[order]))
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. The lists must be non-null."""
    return pc.list_flatten(lists).to_numpy(), offsets_of(
        pc.list_value_length(lists).to_numpy()
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``slice_bytes`` to bound memory use."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    boundaries = run_offsets(offsets_of(lengths)[:-1] // slice_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one small slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)("text")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition; plain pickle stores classes by reference."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
