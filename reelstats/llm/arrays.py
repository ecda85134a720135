"""NumPy helpers for the ragged arrays that tasks work on, and their bridge to Spark columns.

A ragged array is a flat array plus *offsets*: segment ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text, or elements of arrays, that a task works on at a time.
SLICE_SIZE = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of segments with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of segments with these lengths, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    operation: np.ufunc,
    values: np.ndarray,
    offsets: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """``operation`` over each segment; an empty segment gives zero."""
    filled = offsets[1:] > offsets[:-1]
    reduced = np.zeros((len(filled), *values.shape[1:]), dtype or values.dtype)
    reduced[filled] = operation.reduceat(
        values[: offsets[-1]], offsets[:-1][filled], dtype=dtype
    )
    return reduced


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive runs of items that cost at most ``budget``; a dearer item is a run alone."""
    spent, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(spent, spent[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The position of each of ``keys`` in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    positions = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == keys, positions, -1)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and how often each occurs."""
    return np.unique(keys, return_counts=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as Arrow structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_value_sizes(values: pa.Array) -> np.ndarray:
    """The bytes of each text or the elements of each list; null has none."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def concat_utf8_bytes(texts: pa.Array) -> bytes:
    """The UTF-8 of all texts, one after the other; null has none."""
    present = texts.drop_null().cast(pa.binary())
    return pc.binary_join(to_list_array(present, [0, len(present)]), b"")[0].as_py()


def apply_arrow_udf(
    function: Callable[..., pa.Array], result: str, *columns: Column | str
) -> Column:
    """A column of type ``result`` that ``function`` computes from Arrow arrays of ``columns``.

    The function gets whole rows, in slices of about ``SLICE_SIZE`` by the first column, so its
    working memory depends on the longest row and not on the size of a partition.
    """

    def apply(*arrays: pa.Array) -> pa.Array:
        parts = slice_by_budget(get_value_sizes(arrays[0]), SLICE_SIZE)
        return pa.concat_arrays(
            [function(*(array[part] for array in arrays)) for part in parts]
        )

    apply.__name__ = function.__name__
    return arrow_udf(apply, result)(*columns)
