"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.byte_bpe import BytePairCodec, read_ranks
from marquee.llm.corpus import read_corpus_table, vocabulary_path
from marquee.llm.kernels.merges import PRETOKENIZE_PATTERN, Vocabulary
from tests.comparing import rows
from tests.llm import samples

BYTES = [bytes([value]) for value in range(256)]
CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'a.1=é世😀\x00"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "'ll", "the", "aaaa", "ing", "<|endoftext|>"]


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=[queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    tokens = read_ranks(vocabulary_path(request.param))
    return Vocabulary(tokens), make_reference_encoder(tokens)


def test_sample_corpus_round_trips_without_shuffle(spark, medium_dir):
    encode = make_reference_encoder(read_ranks(vocabulary_path(queries.RANKS_FILE)))
    expected = []
    for doc_id, text in rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        ids = encode(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.token_round_trip(spark, medium_dir)
    assert "Exchange" not in samples.get_physical_plan(result_df)
    assert rows(result_df) == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=8,
    )
)
@example(["", "a\n\n", "b", " ", "c"])
def test_edge_case_texts_match_tiktoken_and_round_trip(encoders, texts):
    vocabulary, encode = encoders
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [encode(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_assigned_unicode_characters_match_tiktoken(encoders):
    vocabulary, encode = encoders
    excluded_categories = ("Cn", "Co", "Cs")
    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in excluded_categories
    ]
    texts = [
        f"a {char}'s {char} {char}1"
        for char in assigned_chars[:14_000] + assigned_chars[14_000::40]
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encode(text) for text in texts
    ]


def test_codec_handles_edge_case_and_empty_inputs(spark, odd_docs, no_docs):
    path = vocabulary_path(queries.RANKS_FILE)
    codec = BytePairCodec(path)
    encode = make_reference_encoder(read_ranks(path))
    encoded_df = odd_docs.select("text", codec.encode("text").alias("ids"))
    for text, ids, decoded in encoded_df.select("*", codec.decode("ids")).collect():
        assert (ids, decoded) == (encode(text or ""), (text or "").encode())
    assert no_docs.select(codec.encode("text")).isEmpty()
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None],), ([-1],), ([50_256],), ([64],)], "ids array<int>"
    )
    decoded = ids_df.coalesce(1).select(codec.decode("ids")).collect()
    assert [row[0] for row in decoded] == [None, b"", None, None, None, b"a"]


def test_overlapping_pairs_merge_left_to_right():
    tokens = [*BYTES, b"aa", b"ab", b"aaaa", b"abab", b"aaa"]
    texts = [
        unit * count + suffix
        for unit in ("a", "ab", "aab")
        for count in range(12)
        for suffix in ("", "b")
    ]
    assert Vocabulary(tokens).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(tokens), texts)
    )


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary(BYTES[1:])
    with pytest.raises(ValueError, match="no order of merges"):
        Vocabulary([*BYTES, b"abc", b"ab"]).encode(pa.array(["abcd"]))
