"""Feature extraction and counterfactual identity-term swapping for the toxicity classifier."""

import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from marquee.kernels.arrays import Batches
from marquee.llm.kernels.counting import merge_key_counts, count_keys
from marquee.llm.kernels.texts import (
    BYTE_PREFIX_MASKS,
    LETTER_OR_DIGIT,
    lengths_to_offsets,
    mix64,
    slice_by_bytes,
    tokenize_words,
)

# Word prefixes of these byte lengths are also features, so that inflections of a word share evidence.
STEM_LENGTHS = range(4, 9)
SENTENCE = re.compile(r"[^.!?\n]+")


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Sparse":
        """Return the transpose of this matrix."""
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each text."""
    words = tokenize_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    num_words = np.diff(words.bounds)
    word_rows = np.repeat(np.arange(len(texts)), num_words)
    rows, hashes = [word_rows], [words.hashes]
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(words.lengths >= length)
        rows.append(word_rows[word_indices])
        hashes.append(mix64(words.heads[word_indices] & BYTE_PREFIX_MASKS[length]))
    return np.concatenate(rows), np.concatenate(hashes), num_words


def count_features(batches: Batches) -> Batches:
    """Yield the document frequency of each ``feature`` per batch and label."""
    for batch in batches:
        for label in pc.unique(batch["toxic"]):
            partial_counts = []
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                rows, hashes, _ = extract_hashed_features(texts)
                partial_counts.append(
                    count_keys(
                        hashes[
                            ~pd.Index(hashes + mix64(rows.view(np.uint64))).duplicated()
                        ]
                    )
                )
            features, counts = merge_key_counts(partial_counts)
            columns = [
                features.view(np.int64),
                pa.repeat(label, len(features)),
                counts.astype(np.int64),
            ]
            yield pa.record_batch(columns, ["feature", "toxic", "texts"])


def encode(texts: pa.Array, vocab: pd.Index) -> Sparse:
    """Vectorize each text as ln(1 + count) for each feature in ``vocab``, followed by ln(1 + word count)."""
    rows, hashes, num_words = extract_hashed_features(texts)
    columns = vocab.get_indexer(hashes.view(np.int64))
    width = len(vocab) + 1
    word_count_indices = np.repeat(np.arange(1, len(texts) + 1) * width - 1, num_words)
    flat_indices, counts = count_keys(
        np.concatenate([(rows * width + columns)[columns >= 0], word_count_indices])
    )
    return Sparse(
        flat_indices // width,
        flat_indices % width,
        np.log1p(counts),
        (len(texts), width),
    )


def vectors(texts: pa.Array, vocab: pd.Index) -> pa.Array:
    """Return the output of :func:`encode` as a struct array with ``columns`` and ``values`` fields."""
    parts = []
    for part in slice_by_bytes(texts):
        encoded = encode(part, vocab)
        offsets = lengths_to_offsets(
            np.bincount(encoded.rows, minlength=len(part))
        ).astype(np.int32)
        fields = [
            pa.ListArray.from_arrays(offsets, arr)
            for arr in (encoded.columns.astype(np.int32), encoded.values)
        ]
        parts.append(pa.StructArray.from_arrays(fields, ["columns", "values"]))
    return pa.concat_arrays(parts)


def predict_toxicity(
    texts: pa.Array, vocab: pd.Index, weights: np.ndarray, bias: float
) -> pa.Array:
    """Return the probability that each text is toxic."""
    return pa.array(
        sigmoid(
            bias
            + np.concatenate(
                [encode(part, vocab) @ weights for part in slice_by_bytes(texts)]
            )
        )
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def counterfactuals(
    batches: Batches, identities: Sequence[Sequence[str]], swaps: int
) -> Batches:
    """Yield up to ``swaps`` counterfactuals per sentence with an identity term, swapping terms within a category."""
    alternatives = {
        term: [*terms[i + 1 :], *terms[:i]]
        for terms in identities
        for i, term in enumerate(terms)
    }
    any_term = "|".join(map(re.escape, alternatives))
    pattern = re.compile(rf"\b(?:{any_term})\b")
    for batch in batches:
        texts, pairs = pc.utf8_lower(batch["text"]), {}
        for text in texts.filter(pc.match_substring_regex(texts, any_term)).to_pylist():
            for sentence in filter(pattern.search, SENTENCE.findall(text)):
                start_index = zlib.crc32(sentence.encode())
                for index in range(start_index, start_index + swaps):
                    pairs[
                        sentence,
                        _swap_identity_terms(sentence, pattern, alternatives, index),
                    ] = None
        if pairs:
            yield pa.record_batch(list(map(list, zip(*pairs))), ["sentence", "swapped"])


def _swap_identity_terms(
    sentence: str, pattern: re.Pattern, alternatives: dict[str, list[str]], index: int
) -> str:
    return pattern.sub(
        lambda match: alternatives[match[0]][index % len(alternatives[match[0]])],
        sentence,
    )
