"""Vectorized byte-pair encoding (BPE) that applies the vocabulary's merges to a batch of words at once."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from marquee.kernels.arrays import positions_within_groups
from marquee.llm.kernels.chunks import BLOCK_BYTES, encode_by_chunks
from marquee.llm.kernels.texts import (
    flatten_column,
    concat_ranges,
    run_starts,
    slice_by_bytes,
)

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NONE = -1


class Vocabulary:
    """BPE tokens ordered by rank, which is also the token id. Two tokens merge if their concatenation is a token."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), NONE], np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NONE`` if the pair cannot be merged."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        token_lengths = np.asarray(pc.binary_length(self.tokens))
        blocks = (
            encode_by_chunks(block, self._encode_strings, token_lengths)
            for block in slice_by_bytes(texts, BLOCK_BYTES)
        )
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, ids) for ids, offsets in blocks]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        return pa.concat_arrays(
            [
                self._decode_lists(ids[start : start + 256])
                for start in range(0, len(ids), 256)
            ]
        )

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        offsets = np.asarray(id_lists.offsets)
        ids = np.asarray(id_lists.values[offsets[0] : offsets[-1]].fill_null(NONE))
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets - offsets[0], tokens, mask=id_lists.is_null()
            ),
            b"",
        )

    def _encode_strings(self, strings: list[str]) -> np.ndarray:
        matches = pa.chunked_array(
            map(PRETOKENIZE_PATTERN.findall, strings), pa.string()
        ).combine_chunks()
        words = matches.cast(pa.binary()).dictionary_encode()
        return np.asarray(
            MergeState(self, words.dictionary).run().take(words.indices).values
        )


class MergeState:
    """Distinct words as doubly linked lists of tokens, with an inverted index from adjacent pairs to their positions.

    Pairs are keyed by the rank of their merged token, so the lowest key is always the next merge.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, self._bounds = flatten_column(words)
        self._vocabulary = vocabulary
        # One extra position is the sentinel node for both ends of every word.
        self._outside = len(data)
        self._tokens = np.append(vocabulary.byte_ids[data], np.int32(NONE))
        self._next = np.arange(1, len(data) + 2, dtype=np.int32)
        self._previous = np.arange(-1, len(data), dtype=np.int32)
        self._next[self._bounds[1:] - 1] = self._previous[self._bounds[:-1]] = (
            self._outside
        )
        self._rank_at = np.full(len(data) + 1, NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._take_whole_words(words)
        self._file_pairs(np.flatnonzero(self._tokens != NONE))

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        for rank, left in self._merges():
            right = self._next[left]
            next_pos = self._next[right]
            self._tokens[left] = rank
            self._tokens[right] = self._rank_at[right] = NONE
            self._next[left], self._previous[next_pos] = next_pos, left
            prev_pos = self._previous[left]
            self._file_pairs(
                np.concatenate(
                    [
                        left,
                        prev_pos[
                            (prev_pos != self._outside)
                            & (self._tokens[prev_pos] != rank)
                        ],
                    ]
                )
            )
        remaining = np.flatnonzero(self._tokens != NONE)
        offsets = np.searchsorted(remaining, self._bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self._tokens[remaining])

    def _take_whole_words(self, words: pa.Array) -> None:
        """Encode words that are already in the vocabulary as single tokens, skipping their merges."""
        ids = np.asarray(pc.index_in(words, self._vocabulary.tokens).fill_null(NONE))
        matched_idx = np.flatnonzero(ids != NONE)
        starts = self._bounds[matched_idx]
        self._tokens[concat_ranges(starts, self._bounds[matched_idx + 1] - starts)] = (
            NONE
        )
        self._tokens[starts], self._next[starts] = ids[matched_idx], self._outside

    def _merges(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each rank with the positions where its merge still applies. Overlapping pairs merge left to right."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._index.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if (self._rank_at[self._next[positions]] == rank).any():
                positions.sort()
                run_ids = np.cumsum(self._rank_at[self._previous[positions]] != rank)
                positions = positions[positions_within_groups(run_ids) % 2 == 0]
            if len(positions):
                yield rank, positions
            if self._due and self._due[0] < rank:
                raise ValueError(
                    f"The ranks are no order of merges: token {self._due[0]} is made from token {rank}"
                )

    def _file_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions``. Stale entries stay in the index and are skipped when popped."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._index:
                heapq.heappush(self._due, rank)
            self._index.setdefault(rank, []).append(positions[start:end])
