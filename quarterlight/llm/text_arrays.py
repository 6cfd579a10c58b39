"""Vectorized NumPy helpers for byte- and word-level processing of text batches within tasks."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15
# Bytes hashed at a time, sized so that the prefix sums fit in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 15


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


_IS_WORD_BYTE = byte_class(rb"[a-zA-Z0-9\x80-\xFF]")


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each below ``target_size`` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(*bounds)
        for bounds in pairwise(run_bounds(offsets // target_size).tolist())
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about ``size`` bytes in ``column``, never splitting a value."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch[row_slice]


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and the offsets that delimit each value."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``values`` at ``bounds`` into an Arrow binary array; the inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return a 64-bit hash of each ``values[start:end]``, in O(1) per span using prefix sums."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros_like(powers)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    # The two factors cancel the power at the span's start, making the hash position-independent.
    aligned = (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts]
    return mix64(aligned * pow(_HASH_BASE, -len(values), 1 << 64))


def value_hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    data, offsets = flat_bytes(values)
    hashes = np.empty(len(values), np.uint64)
    for chunk in slice_by_size(np.diff(offsets), _HASH_CHUNK_BYTES):
        bounds = offsets[chunk.start : chunk.stop + 1]
        rel_bounds = bounds - bounds[0]
        hashes[chunk] = span_hashes(
            data[bounds[0] : bounds[-1]], rel_bounds[:-1], rel_bounds[1:]
        )
    return hashes


class Words(NamedTuple):
    """Word spans for a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return value_hashes(self.strings())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = binary_slices(self.data, edges).view(pa.string())
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def append_separator(
    values: pa.Array | pa.ChunkedArray, separator: str
) -> pa.Array | pa.ChunkedArray:
    """Append ``separator`` to each text."""
    return pc.binary_join_element_wise(
        values, pa.scalar(separator, values.type), pa.scalar("", values.type)
    )


def find_words(texts: pa.Array | pa.ChunkedArray, is_word_byte: np.ndarray) -> Words:
    """Find runs of bytes in a ``byte_class``, which must exclude newline (the text separator)."""
    data, offsets = flat_bytes(append_separator(texts, "\n"))
    edges = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase words: runs of ASCII letters, digits and non-ASCII characters."""
    return find_words(pc.utf8_lower(texts), _IS_WORD_BYTE)
