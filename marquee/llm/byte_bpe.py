"""Byte-level BPE encoding and decoding, with merges applied in bulk across the corpus.

Instead of encoding words one at a time, each block of the corpus is deduplicated to its distinct words, and an
inverted index maps each token pair to its positions in them. Each merge is then applied once, in rank order, at all
its positions, and only the adjacent pairs are reindexed. A word's token ids do not depend on other words, so the
blocks need no shuffle and produce the same result as a single pass over the whole corpus.
"""

import base64
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from marquee.llm.corpus import sanitize_text
from marquee.llm.kernels.merges import Vocabulary

# Limit the vocabulary size, since it is sent to every executor.
MAX_TOKENS = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """Read a rank file's tokens in rank order. Each line has a Base64-encoded token and its zero-based rank."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(lines))) or len(tokens) > MAX_TOKENS:
        raise ValueError(
            f"{path} must number at most {MAX_TOKENS:,} tokens from 0, without gaps or repeats"
        )
    return [tokens[rank] for rank in range(len(tokens))]


class BytePairCodec:
    """Column functions for the vocabulary in the rank file at ``path``. Rows are processed independently."""

    def __init__(self, path: str) -> None:
        self._vocabulary = Vocabulary(read_ranks(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids, with no special tokens. Null or empty text gives an empty array."""
        vocabulary = self._vocabulary

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.encode(texts)

        # Mark as nondeterministic so that Spark does not re-evaluate the UDF for each reference to the ids.
        return encode.asNondeterministic()(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode(token_ids: pa.Array) -> pa.Array:
            return vocabulary.decode(token_ids)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a text's token ``ids`` and the bytes ``decoded`` from them, using one Python worker instead of two."""
        vocabulary = self._vocabulary

        @arrow_udf("ids array<int>, decoded binary")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = vocabulary.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return round_trip.asNondeterministic()(sanitize_text(text))
