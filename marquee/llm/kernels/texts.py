"""Helpers for flattening text columns into byte arrays and tokenizing them into 64-bit word hashes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Texts = pa.Array | pa.ChunkedArray

# Sized so that the arrays built from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

WHITESPACE = b" \t\n\x0b\x0c\r"
# Lookup tables that mark which byte values are word characters.
NOT_WHITESPACE = bytes(value not in WHITESPACE for value in range(256))
LETTER_OR_DIGIT = bytes(value >= 128 or chr(value).isalnum() for value in range(256))

# Mask n keeps the first n bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Tokenized words for a batch of texts. Text ``i`` spans the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def slice_by_bytes(texts: Texts, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` without splitting a text. An empty text counts as one byte."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        byte_offsets = lengths_to_offsets(
            np.asarray(pc.binary_length(chunk).fill_null(0)) + 1
        )[:-1]
        for start, end in pairwise(
            [*run_starts(byte_offsets // target_bytes), len(chunk)]
        ):
            yield chunk[start:end]


def flatten_column(
    column: Texts, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into a ``dtype`` array and row offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column, which Spark transfers with no per-element work. Inverse of :func:`flatten_column`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_with_padding(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, then apply :func:`flatten_column`."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return flatten_column(
        pc.binary_join_element_wise(
            prefix, texts.cast(pa.large_binary()), suffix, separator
        )
    )


def tokenize_words(texts: pa.Array, alphabet: bytes = NOT_WHITESPACE) -> Words:
    """Split texts into maximal runs of ``alphabet`` bytes and return each word's hash, first eight bytes and length."""
    data, offsets = flatten_with_padding(texts, b"", b" ")
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.tobytes().translate(alphabet), bool), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = byte_windows(data)
    heads = windows[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads) + GOLDEN * lengths.view(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        windows[starts[word_idx] + tail_offsets]
        & BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(tails) + tail_offsets.view(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return Words(hashes, heads, lengths, np.searchsorted(starts, offsets))


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte sliding window starting at each position as a little-endian integer."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_1
    mixed ^= mixed >> 27
    mixed *= MIX_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
