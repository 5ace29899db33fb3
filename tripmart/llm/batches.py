"""Ragged array helpers for executors. Rows are flat values plus offsets: row i is values[offsets[i]:offsets[i + 1]]."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class DictionaryEncodedWords(NamedTuple):
    """Tokenized texts, stored as indices into a dictionary of distinct UTF-8 words."""

    spellings: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    boundaries = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in order, in small batches to limit memory use. Individual texts are never split."""
    return (
        texts[batch_slice]
        for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy())
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    values = values.cast(pa.large_binary())
    _, raw_offsets, data = values.buffers()
    return (
        np.frombuffer(
            data,
            np.uint8,
            offsets[-1],
            np.frombuffer(raw_offsets, np.int64)[values.offset],
        ),
        offsets,
    )


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    vocabulary = (
        encoded.dictionary.cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return DictionaryEncodedWords(
        vocabulary,
        codes[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64).view(np.int64)
