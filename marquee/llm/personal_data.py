"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

A chain of transducers strips invisible characters and normalises homoglyphs, spelled-out digits and obfuscated
forms of "@", "." and "+". Each transducer tracks character offsets, so a match in the normalised text is reported
and redacted at its position in the original text. No shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from marquee.llm.corpus import with_text
from marquee.llm.kernels import identifiers


def identifier_spans(text: Column | str) -> Column:
    """Return the PII spans in ``text`` as an array of ``kind``, ``start``, ``end`` and ``disguised`` structs.

    Offsets are 0-based code point positions, and ``end`` is exclusive. Spans are sorted by kind (email, ip, card,
    phone), then by position. Matches found without normalisation are always reported unchanged, even inside a longer
    obfuscated span. Null or empty text returns an empty array. Runs in time linear in the text length.
    """
    spans_udf = arrow_udf(
        identifiers.spans_of,
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>",
    )
    return spans_udf(make_valid_utf8(text))


def redact_identifiers(docs: DataFrame) -> DataFrame:
    """Replace each PII span in the ``text`` column with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    All rows and columns are preserved, including duplicate rows. Null text and text without PII are unchanged.
    """
    return with_text(
        docs, arrow_udf(identifiers.redacted, "string")(make_valid_utf8("text"))
    )
