"""Tests for sequence packing: each token is packed once, sequences have no gaps, and the bitset matches a linear search."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import packing, queries
from marquee.llm.corpus import read_corpus_table, vocabulary_path
from marquee.llm.kernels.bins import SEQUENCES_PER_SHARD, BestFitPacker, TextEncoder
from tests.comparing import rows
from tests.llm import samples


def make_reference_encoder(tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(docs, capacity):
    encode, pieces = make_reference_encoder(), []
    for doc_id, text in rows(docs, "doc_id", "text"):
        ids = np.array([*encode(text), 2], "<u4")
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def sequence_lengths(pieces_df, capacity):
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == length_by_sequence[sequence_id] and offset + length <= capacity
        length_by_sequence[sequence_id] += length
    return length_by_sequence


def test_sample_corpus_meets_packing_efficiency_target(spark, medium_dir):
    pieces_df = queries.packed_sequences(spark, medium_dir)
    expected = expected_pieces(read_corpus_table(spark, medium_dir, "documents"), 1024)
    assert rows(pieces_df, *pieces_df.columns[:5]) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    lengths = sequence_lengths(pieces_df, 1024)
    assert sum(lengths.values()) >= 0.98 * 1024 * len(lengths)


def test_packs_edge_case_rows_across_shards_regardless_of_partitioning(
    odd_docs, no_docs, as_if_huge_corpus
):
    path = vocabulary_path(queries.TOKENIZER_FILE)
    pieces_df = packing.pack_documents(odd_docs, path, capacity=64, open_bins=2)
    assert Counter(
        rows(pieces_df, "doc_id", "piece", "start", "length", "ids")
    ) == Counter(expected_pieces(odd_docs, 64))
    assert rows(pieces_df) == rows(
        packing.pack_documents(odd_docs.repartition(5), path, capacity=64, open_bins=2)
    )
    sequences = packing.assemble_sequences(pieces_df).collect()
    assert {
        row.sequence_id: len(row.ids) // 4 for row in sequences
    } == sequence_lengths(pieces_df, 64)
    assert packing.pack_documents(no_docs, path).isEmpty()


def test_heavily_duplicated_row_is_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 100)
    docs = spark.range(0, 700, numPartitions=20).selectExpr(
        "if(id % 7 = 0, id, NULL) AS doc_id", "'again' AS text"
    )
    pieces_df = packing.pack_documents(docs, vocabulary_path(queries.TOKENIZER_FILE))
    shard_sizes = Counter(
        sequence_id // SEQUENCES_PER_SHARD
        for (sequence_id,) in rows(pieces_df, "sequence_id")
    )
    assert shard_sizes.total() == 700 and max(shard_sizes.values()) < 300


def test_splits_only_documents_exceeding_capacity(spark):
    docs = samples.documents(
        spark, [(num_tokens, " a" * (num_tokens - 1)) for num_tokens in (4, 5, 8)]
    )
    pieces_df = packing.pack_documents(
        docs, vocabulary_path(queries.TOKENIZER_FILE), capacity=4
    )
    assert rows(pieces_df, "doc_id", "start", "length") == [
        (4, 0, 4),
        (5, 0, 1),
        (5, 1, 4),
        (8, 0, 4),
        (8, 4, 4),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    packer, free_capacities, used_by_bin = (
        BestFitPacker(20, max_open_bins),
        [],
        defaultdict(int),
    )
    for length in lengths:
        best_fit_capacity = min(
            (size for size in free_capacities if size >= length), default=20
        )
        if best_fit_capacity < 20:
            free_capacities.remove(best_fit_capacity)
        free_capacities = sorted(
            size for size in [*free_capacities, best_fit_capacity - length] if size
        )[-max_open_bins:]
        bin_id, offset = packer.place(length)
        assert offset == 20 - best_fit_capacity == used_by_bin[
            bin_id
        ] and packer.num_open == len(free_capacities)
        used_by_bin[bin_id] += length


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_deduplicated_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x0c\x1c\x85\xa0\u2003\u3000'a.1é世",
        "  ",
        "'s",
        "The",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    with open(vocabulary_path(name), encoding="utf-8") as tokenizer_file:
        ids, offsets = TextEncoder(tokenizer_file.read()).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(make_reference_encoder(name), texts)
    )
