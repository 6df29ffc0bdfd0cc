"""Identifiers, plain and disguised. Every address and number here is made up for the tests."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import personal_data, queries
from marquee.llm.corpus import read_corpus_table
from marquee.llm.kernels import identifiers
from tests.comparing import rows
from tests.llm import samples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+-_ ()é\n0",
    *(
        "1",
        "25",
        "256",
        "4111",
        "4111111111111111",
        "1.2.3.4",
        "+4930",
        "ann@x.org",
        ".com",
        "de",
    ),
    *(
        " at ",
        " AT ",
        "[at]",
        " dot ",
        "(.)",
        "one",
        "Two ",
        "un",
        "plus ",
        "４",
        "о",
        "\u200b",
        "＠",
        "😀",
    ),
]
mixed_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def find_reference_spans(text):
    """Return the spans of unobfuscated identifiers using a naive reference implementation."""

    def is_valid(kind, candidate):
        reversed_digits = re.sub("[^0-9]", "", candidate)[::-1]
        luhn_sum = sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed_digits)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return {
            "card": 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(reversed_digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_sample_corpus_matches_reference(spark, medium_dir):
    expected = []
    for doc_id, text in rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert rows(queries.personal_data(spark, medium_dir)) == expected


@settings(max_examples=1500, deadline=None)
@given(mixed_texts)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = identifiers.find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert identifiers.spans_of(pa.array([text])).to_pylist() == [
        [span._asdict() for span in spans]
    ]
    assert not identifiers.find_spans(identifiers.redact(text))


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "ann [at] example [dot] com"),
        ("email", "ann dot lee at mail dot example dot org"),
        ("email", "ann AT example DOT com"),
        ("email", "ann.lee at example.com"),
        ("email", "ana arroba ejemplo punto es"),
        ("email", "аnn＠ехаmрlе．соm"),
        ("email", "a\u200bnn@exa\xadmple\u200d.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("card", "four one one one 1111 1111 one, one, one, one"),
        ("card", "４１１１\xa0𝟏𝟏𝟏𝟏–١١١١ ①①①①"),
        ("phone", "plus one five five five 010 zero one two three"),
        ("phone", "+49 drei null eins zwei drei vier FÜNF sechs"),
        ("phone", "+1 555 оnеtwothree 4567"),
    ],
)
def test_detects_obfuscated_identifier_at_original_offsets(kind, disguise):
    text = f"😀 seven\u200b eight [dot] write: {disguise}; nine (at) last"
    assert [
        (span.kind, text[span.start : span.end])
        for span in identifiers.find_spans(text)
    ] == [(kind, disguise)]
    assert identifiers.redact(text) == text.replace(disguise, f"[{kind.upper()}]")


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for one or two hints.",
        "We laughed at the dot com boom at this point.",
        "Buy 2 @ 3.50, plus 20 more.",
        "Это обычный текст о погоде.",
        "4111 1111 1111 1112 and 256.1.1.1",
    ],
)
def test_no_false_positives_in_text_without_pii(text):
    assert identifiers.find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "1 ", "a@", "a.", "+1 ", "one", "one ", "x at ", " dot x", "о"],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    identifiers.find_spans(f"@ {unit * 60_000}z")
    assert time.process_time() - start_time < 5


def test_redaction_changes_only_texts_with_identifiers(spark, no_docs):
    pii_row = (8, "Mail jоhn@example.com, pay 4111111111111111 192.0.2.1 now", "a")
    docs = samples.with_conflicting_columns(
        samples.documents(spark, [*samples.make_edge_case_rows(), pii_row])
    )
    expected_df = samples.documents(
        spark,
        [*samples.make_edge_case_rows(), (8, "Mail [EMAIL], pay [CARD] [IP] now", "a")],
    )
    assert rows(personal_data.redact_identifiers(docs)) == rows(
        samples.with_conflicting_columns(expected_df)
    )
    spans_df = docs.select(
        "doc_id", personal_data.identifier_spans("text").alias("found")
    )
    assert rows(spans_df.filter("found IS NULL OR size(found) > 0"), "doc_id") == [(8,)]
    assert personal_data.redact_identifiers(no_docs).isEmpty()
