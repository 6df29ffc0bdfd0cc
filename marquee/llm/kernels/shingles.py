"""TF-IDF vectors of word shingles, their weighted MinHash signatures, and pairwise vector overlap."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.kernels.arrays import Batches, column_to_numpy
from marquee.llm.kernels.counting import KeyCounts, count_keys, build_totals_lookup
from marquee.llm.kernels.texts import (
    GOLDEN,
    lengths_to_offsets,
    flatten_column,
    mix64,
    concat_ranges,
    slice_by_bytes,
    tokenize_words,
)

# Absorbs floating-point error in weight sums, so that a similarity exactly at the threshold still matches.
TOLERANCE = 1e-9
SHINGLES_PER_DRAW = 192

VECTOR_SCHEMA = pa.schema(
    {
        "text_no": pa.int64(),
        "weight": pa.float64(),
        "shared_weight": pa.float64(),
        "keys": pa.binary(),
        "weights": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


def term_frequencies(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, their frequencies, and the per-text offsets.

    A text with fewer than ``width`` words, including an empty one, has a single shingle.
    """
    words = tokenize_words(pc.utf8_lower(texts))
    num_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(num_words, width))
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], num_words)] = words.hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    num_shingles = np.diff(padded_offsets) - width + 1
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], num_shingles)])
    offsets = lengths_to_offsets(num_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    return (
        shingles[starts],
        np.diff(starts, append=len(shingles)),
        np.searchsorted(starts, offsets),
    )


def count_texts(block: Batches, width: int) -> KeyCounts:
    """Compute the document frequency of each shingle within a block."""
    shingle_arrays = (
        term_frequencies(chunk, width)[0]
        for batch in block
        for chunk in slice_by_bytes(batch["text"])
    )
    return count_keys(np.concatenate(list(shingle_arrays)))


def sketch(
    block: pa.Table,
    answers: pa.Table,
    num_texts: int,
    width: int,
    threshold: float,
    bands: int,
    rows: int,
    seed: int,
) -> pa.Table:
    """Compute TF-IDF vectors and LSH buckets for the texts in a block that could have a near duplicate.

    A shingle unique to one text cannot contribute to any overlap, so a vector stores only its shared shingles
    and the total weight of all of them. Texts with less than ``threshold`` of their weight in shared shingles
    cannot match and are skipped. ``answers`` provides the corpus-wide document frequencies.
    """
    doc_freq_lookup = build_totals_lookup(answers, default=1)
    text_numbers = iter(column_to_numpy(block, "text_no").tolist())
    vectors = []
    for chunk in slice_by_bytes(block["text"]):
        keys, term_freqs, offsets = term_frequencies(chunk, width)
        doc_freqs = doc_freq_lookup[keys]
        weights = term_freqs * (
            1 + np.log(num_texts / doc_freqs) / np.log(max(num_texts, 2))
        )
        totals, shared_totals = (
            np.add.reduceat(values, offsets[:-1])
            for values in (weights, weights * (doc_freqs > 1))
        )
        for (start, end), total, shared_total, text_no in zip(
            pairwise(offsets), totals, shared_totals, text_numbers
        ):
            if shared_total >= (threshold - TOLERANCE) * total:
                signature = weighted_samples(
                    keys[start:end], weights[start:end], bands * rows, seed
                )
                buckets = signature.reshape(bands, rows).sum(axis=1).view(np.int64)
                shared_idx = start + np.flatnonzero(doc_freqs[start:end] > 1)
                vector = (
                    text_no,
                    total,
                    shared_total,
                    keys[shared_idx].tobytes(),
                    weights[shared_idx].tobytes(),
                    buckets,
                )
                vectors.append(dict(zip(VECTOR_SCHEMA.names, vector)))
    return pa.Table.from_pylist(vectors, VECTOR_SCHEMA)


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Compute a signature by improved consistent weighted sampling (Ioffe, 2010), with one hash per sample.

    Two vectors agree on a sample with a probability equal to their weighted Jaccard similarity. A shingle's
    random variables are derived by hashing its key, so no lookup table is needed.
    """
    stream_seeds = mix64(
        GOLDEN * np.arange(1, (5 * num_samples + 3) // 4 + 1, dtype=np.uint64)
        + np.uint64(seed)
    )
    sample_idx = np.arange(num_samples)
    min_log_ranks = np.full(num_samples, np.inf, np.float32)
    best_keys = np.zeros(num_samples, np.uint64)
    best_levels = np.zeros(num_samples, np.int64)
    for start in range(0, len(keys), SHINGLES_PER_DRAW):
        batch = slice(start, start + SHINGLES_PER_DRAW)
        random_bits = mix64(keys[batch, None] + stream_seeds).view(np.uint16)[
            :, : 5 * num_samples
        ]
        uniform = ((random_bits + np.float32(0.5)) / np.float32(1 << 16)).reshape(
            -1, 5, num_samples
        )
        step, scale = (
            -np.log(uniform[:, draw] * uniform[:, draw + 1]) for draw in (0, 2)
        )
        phase = uniform[:, 4]
        levels = np.floor(
            np.log(weights[batch, None]).astype(np.float32) / step + phase
        )
        log_ranks = np.log(scale) - step * (levels - phase + 1)
        min_idx = log_ranks.argmin(axis=0)
        improved = np.flatnonzero(log_ranks[min_idx, sample_idx] < min_log_ranks)
        min_log_ranks[improved] = log_ranks[min_idx[improved], improved]
        best_keys[improved], best_levels[improved] = (
            keys[batch][min_idx[improved]],
            levels[min_idx[improved], improved],
        )
    return mix64(
        best_keys + GOLDEN * (best_levels * num_samples + sample_idx).view(np.uint64)
    )


def overlaps(
    keys_a: pa.Array, weights_a: pa.Array, keys_b: pa.Array, weights_b: pa.Array
) -> pa.Array:
    """Return the weighted intersection (sum of element-wise minimums) of each pair of non-empty vectors."""
    intersections = []
    for (keys, weights), (other_keys, other_weights) in zip(
        _decode_sparse_vectors(keys_a, weights_a),
        _decode_sparse_vectors(keys_b, weights_b),
    ):
        positions = other_keys[:-1].searchsorted(keys)
        intersections.append(
            np.minimum(weights, other_weights[positions])[
                other_keys[positions] == keys
            ].sum()
        )
    return pa.array(intersections, pa.float64())


def _decode_sparse_vectors(
    keys: pa.Array, weights: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    (all_keys, offsets), (all_weights, _) = flatten_column(
        keys, np.uint64
    ), flatten_column(weights, np.float64)
    return [
        (all_keys[start:end], all_weights[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
