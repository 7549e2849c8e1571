"""Running NumPy code over texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A task works on about this much text at once, plus at most one longer text.
SLICE_BYTES = 4 << 20


def batch_udf(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """A column function that applies `function`, which gives one value per row, to `slices` of its input."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch, slice_bytes))

    return arrow_udf(apply, returns)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Strings or binaries in even runs of about `slice_bytes`, with null as empty. No value is cut."""
    values = values.fill_null("")
    *starts, size = sizes_to_offsets(pc.binary_length(values).to_numpy() + 1)
    for start, stop in iter_run_bounds(
        np.array(starts) * round(size / slice_bytes) // max(size, 1)
    ):
        yield values[start:stop]


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and stop of each run of equal values."""
    starts = run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end: where each begins, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end: the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end: each element's position in its own list."""
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, end to end and not copied, and the offsets of the values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of `values`, cut into one binary for each of the `sizes`."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns as one array of structs."""
    return pa.record_batch(fields).to_struct_array()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    return mix64(first * 0x9E3779B97F4A7C15 + second)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class EncodedWords(NamedTuple):
    """The words of several texts, end to end, as `codes` into the `distinct` ones; `sizes` is per text."""

    distinct: pa.Array
    codes: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    filled = pc.not_equal(lists.flatten(), "")
    words = lists.flatten().filter(filled).dictionary_encode()
    sizes = np.bincount(
        lists.value_parent_indices().filter(filled).to_numpy(), minlength=len(texts)
    )
    return EncodedWords(words.dictionary, words.indices.to_numpy(), sizes)
