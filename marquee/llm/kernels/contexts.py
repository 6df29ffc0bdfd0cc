"""Count and score the words and byte n-grams in a block of texts."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.kernels.arrays import Batches, elements
from marquee.llm.kernels.counting import (
    HashLookup,
    KeyCounts,
    iter_blocks,
    merge_key_counts,
    count_keys,
    build_totals_lookup,
)
from marquee.llm.kernels.texts import (
    BYTE_PREFIX_MASKS,
    GOLDEN,
    byte_windows,
    flatten_with_padding,
    slice_by_bytes,
    tokenize_words,
)

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end of the text.
BOUNDARY_BYTE = b"\xff"
END_TOKEN = ~GOLDEN
COUNT_BATCH_BYTES = 2 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by an end token, and the offsets that delimit each text."""
    words = tokenize_words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes, words.bounds[1:], END_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram with ``depth`` bytes of context for each byte and end marker, and the per-text offsets.

    Each n-gram is packed into an integer: the highest byte is the predicted one, the lowest the oldest context byte.
    """
    data, offsets = flatten_with_padding(
        pc.ascii_lower(texts), BOUNDARY_BYTE * depth, BOUNDARY_BYTE
    )
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    windows = byte_windows(data) & BYTE_PREFIX_MASKS[depth + 1]
    return windows[within_text].view(np.int64), offsets - depth * np.arange(
        len(offsets)
    )


def count_tokens(block: Batches) -> KeyCounts:
    """Return every distinct token in a block with its count in the training texts."""
    return _count_block_keys(block, tokens)


def count_grams(batches: Batches, depth: int) -> Batches:
    """Yield every distinct n-gram in each block with its count in the training texts."""
    for block_id, block_batches in iter_blocks(batches):
        keys, counts = _count_block_keys(block_batches, partial(grams, depth=depth))
        yield pa.record_batch(
            {
                "block": np.full(len(keys), block_id, np.int32),
                "gram": keys,
                "n": np.int64(counts),
            }
        )


def score(block: pa.Table, answers: pa.Table, depth: int) -> pa.Table:
    """Look up corpus-wide token and n-gram statistics in ``answers`` and aggregate them per text."""
    token_counts = build_totals_lookup(
        answers.filter(answers["keys"].is_valid()), default=0
    )
    gram_bits = HashLookup(
        elements(answers, "grams"), elements(answers, "bits"), default=np.nan
    )
    parts = []
    for texts in slice_by_bytes(block["text"]):
        (token_keys, token_offsets), (gram_keys, gram_offsets) = tokens(texts), grams(
            texts, depth
        )
        counts = token_counts[token_keys]
        stats = {
            "n_tokens": np.diff(token_offsets),
            "n_known": np.add.reduceat(counts > 0, token_offsets[:-1], dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts + 1.0), token_offsets[:-1]),
            "n_bytes": np.diff(gram_offsets) - 1,
            "code_bits": np.add.reduceat(gram_bits[gram_keys], gram_offsets[:-1]),
        }
        parts.append(pa.table(stats))
    return (
        pa.concat_tables(parts)
        .append_column("doc_id", block["doc_id"])
        .append_column("trains", block["trains"])
    )


def _count_block_keys(
    block: Batches, extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> KeyCounts:
    partial_counts = []
    for batch in block:
        for mask, weight in ((batch["trains"], 1), (pc.invert(batch["trains"]), 0)):
            for texts in slice_by_bytes(batch["text"].filter(mask), COUNT_BATCH_BYTES):
                keys, counts = count_keys(extract_keys(texts)[0])
                partial_counts.append((keys, counts * weight))
    return merge_key_counts(partial_counts)
