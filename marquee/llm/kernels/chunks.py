"""Tokenize a block of texts, encoding each distinct word only once.

The byte-level BPE split pattern always starts a match at the last whitespace character before a visible one,
regardless of what precedes it. Texts can therefore be split there and the chunks encoded independently, in any order.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marquee.llm.kernels.texts import (
    WHITESPACE,
    to_binary_column,
    lengths_to_offsets,
    flatten_column,
)

BLOCK_BYTES = 18 << 20
CHUNKS_PER_STRING = 256

# UTF-8 lead bytes of non-ASCII whitespace. Never split before a character that might be whitespace.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
SPACE, DOUBTFUL, VISIBLE = range(3)
BYTE_CLASSES = bytes(
    (
        SPACE
        if value in WHITESPACE
        else DOUBTFUL if value < 32 or value in UNICODE_SPACE_LEAD_BYTES else VISIBLE
    )
    for value in range(256)
)


def encode_by_chunks(
    texts: pa.Array,
    encode: Callable[[list[str]], np.ndarray],
    token_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and the offsets that delimit each text.

    ``encode`` maps a list of strings to their concatenated ids; ``token_lengths`` holds each token's byte length.
    """
    data, text_offsets = flatten_column(texts)
    is_boundary = np.append(_is_safe_boundary(data), True)
    # Don't split at a text's last byte: the lookahead byte belongs to the next text.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_column(data, chunk_offsets).dictionary_encode()
    first_chunk_indices = np.searchsorted(chunk_offsets, text_offsets)
    del is_boundary, chunk_offsets
    encoded = _encode_distinct(chunks.dictionary, encode, token_lengths).take(
        chunks.indices
    )
    return np.asarray(encoded.values), np.asarray(encoded.offsets)[first_chunk_indices]


def _encode_distinct(
    chunks: pa.Array,
    encode: Callable[[list[str]], np.ndarray],
    token_lengths: np.ndarray,
) -> pa.ListArray:
    """Encode chunks that meet at a safe boundary as one string, then split the ids by chunk using token lengths."""
    data, offsets = flatten_column(chunks)
    can_concat = _is_safe_boundary(data)[offsets[:-1]] & (np.diff(offsets) > 1)
    can_concat[::CHUNKS_PER_STRING] = False
    ids = encode(
        to_binary_column(data, offsets[np.append(~can_concat, True)])
        .cast(pa.string())
        .to_pylist()
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets).astype(
            np.int32
        ),
        ids,
    )


def _is_safe_boundary(data: np.ndarray) -> np.ndarray:
    classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.int8)
    return np.diff(classes, append=np.int8(SPACE)) == VISIBLE - SPACE
