"""Vectorized helpers for processing text as flat byte arrays within a task: batching, word splitting and hashing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

# Byte class lookup table that makes split_words split on whitespace.
NOT_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Flattened word spans and hashes for a batch of texts. Text ``i`` maps to ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of up to about ``size`` bytes of ``text``, to bound memory use."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 64)
        num_blocks = math.ceil(cumulative_bytes[-1] / size)
        for start, end in pairwise(
            [
                *find_run_starts(
                    (cumulative_bytes - 1) * num_blocks // cumulative_bytes[-1]
                ),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, with the total length as the last offset."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value."""
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds, which must cover the whole array. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(first * GOLDEN + second)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit integer starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) * 8
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks &= _LOW_BYTES[
        np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    ]
    hash_sums = segment_sums(
        mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN),
        lengths_to_offsets(chunk_counts),
    )
    return mix64(hash_sums + lengths.astype(np.uint64))


def split_words(
    data: np.ndarray, offsets: np.ndarray, class_table: bytes = NOT_WHITESPACE
) -> Words:
    """Find and hash words, defined as maximal runs of same-class bytes within a text. Class 0 marks delimiters."""
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    return Words(
        starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    )
