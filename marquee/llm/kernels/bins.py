"""Tokenize a shard of documents, split them into pieces and assign the pieces to sequences by online bin packing."""

import json
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marquee.kernels.arrays import Batches
from marquee.llm.kernels.chunks import BLOCK_BYTES, encode_by_chunks
from marquee.llm.kernels.counting import iter_blocks
from marquee.llm.kernels.texts import (
    to_binary_column,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)

SEQUENCES_PER_SHARD = 1 << 32


class BestFitPacker:
    """Online best-fit bin packing with at most ``max_open`` open bins.

    Bit ``n`` of a bitmask is set if some open bin has exactly ``n`` free slots. The best fit for an item is the
    lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int, first_bin_id: int = 0) -> None:
        self.num_open = 0
        self._capacity = capacity
        self._max_open = max_open
        self._new_bins = count(first_bin_id)
        self._free_sizes = 0
        self._bins_by_free_size: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset. Close the fullest bin if ``max_open`` is exceeded."""
        if candidate_mask := self._free_sizes >> length << length:
            bin_id, free_size = self._take_tightest(candidate_mask)
        else:
            bin_id = next(self._new_bins)
            free_size = self._capacity
        if remaining := free_size - length:
            self._bins_by_free_size[remaining].append(bin_id)
            self._free_sizes |= 1 << remaining
            self.num_open += 1
            if self.num_open > self._max_open:
                self._take_tightest(self._free_sizes)
        return bin_id, self._capacity - free_size

    def _take_tightest(self, candidate_mask: int) -> tuple[int, int]:
        free_size = (candidate_mask & -candidate_mask).bit_length() - 1
        bins = self._bins_by_free_size[free_size]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_size
        self.num_open -= 1
        return bins.pop(), free_size


class TextEncoder:
    """A ``tokenizers`` wrapper that adds no special tokens and encodes any in the input as ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_lengths = _byte_lengths(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if self._token_lengths is not None:
            return encode_by_chunks(texts, self._encode_strings, self._token_lengths)
        encoded = [self._encode_strings([text]) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_strings(self, strings: list[str]) -> np.ndarray:
        encodings = (
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0]
            for string in strings
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )


def _byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length for a plain byte-level BPE, whose input can be split into words, else None."""
    pre_tok = config["pre_tokenizer"] or {}
    model = config["model"]
    extras = [
        config["normalizer"],
        pre_tok.get("add_prefix_space"),
        *(
            model.get(setting)
            for setting in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(not token["special"] for token in config["added_tokens"]),
    ]
    if (
        pre_tok.get("type") != "ByteLevel"
        or not pre_tok.get("use_regex")
        or model["type"] != "BPE"
        or any(extras)
    ):
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return lengths if np.count_nonzero(lengths == 1) == 256 else None


def pack_shards(
    batches: Batches, encoder: TextEncoder, capacity: int, eos_id: int, max_open: int
) -> Batches:
    """Yield the packed pieces of each document. Input must be sorted by ``shard``; shards never share a sequence."""
    for shard, shard_batches in iter_blocks(batches, "shard"):
        yield from _pack_shard(
            shard_batches,
            encoder,
            BestFitPacker(capacity, max_open, shard * SEQUENCES_PER_SHARD),
            capacity,
            eos_id,
        )


def _pack_shard(
    batches: Batches,
    encoder: TextEncoder,
    packer: BestFitPacker,
    capacity: int,
    eos_id: int,
) -> Batches:
    for batch in batches:
        row_offset = 0
        for texts in slice_by_bytes(batch["text"], BLOCK_BYTES):
            ids, text_offsets = encoder.encode(texts)
            ids = np.insert(ids, text_offsets[1:], eos_id)
            doc_lengths = np.diff(text_offsets).astype(np.int64) + 1
            num_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), num_pieces)
            piece_indices = concat_ranges(0, num_pieces)
            ends = (
                doc_lengths[doc_indices]
                - (num_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            sequence_ids, offsets = zip(*map(packer.place, lengths.tolist()))
            columns = {
                "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "ids": to_binary_column(
                    ids.astype("<i4", copy=False), lengths_to_offsets(lengths)
                ),
            }
            yield pa.record_batch(columns)
            row_offset += len(texts)
