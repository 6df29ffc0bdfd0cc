"""Detect personal identifiers (PII) in both the original text and a deobfuscated copy."""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex


class Span(NamedTuple):
    """A detected identifier covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int
    disguised: bool


SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The pattern and validator for each kind. (*SKIP) skips a whole run of characters on the first failure, since every
# later start in the run would fail too. This avoids quadratic time on very long words.
DETECTORS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
}
KINDS = tuple(DETECTORS)

# Cyrillic and Greek letters and some symbols, paired by position with their ASCII lookalikes.
CONFUSABLES = (
    "АВЕКМНОРСТХаеорсухѕіјԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυı−。",
    "ABEKMHOPCTXaeopcyxsijdABEZHIKMNOPTYXaivopui-.",
)
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
# Common words that only count as digits next to another spelled-out digit.
AMBIGUOUS_DIGITS = {"oh", "null", "un", "uno"}
# A bare "at" is only treated as part of an email address if the domain ends in one of these.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|uk|us|ca|au|eu|de|fr|es|it|nl|ch|ru|jp|cn|br"
)

_DIGIT = "|".join(sorted(DIGITS, key=len, reverse=True))
_CLEAR_DIGIT = "|".join(name for name in DIGITS if name not in AMBIGUOUS_DIGITS)
_UNUSUAL_CHAR = r"[^\x00-\x7f\xc0-\xff]"
_OBFUSCATED_AT = r" ?[\[({<] ?(?:at|arroba|arobase|@) ?[\])}>] ?|_at_| (?:arroba|arobase|@) |&#64;|%40"
_OBFUSCATED_DOT = (
    r" ?[\[({<] ?(?:dot|punkt|point|punto|\.) ?[\])}>] ?|_dot_| (?:dot|punkt|punto) "
)
_DOMAIN = rf"(?!the )(?:[a-z0-9-]{{1,63}}+(?:\.|{_OBFUSCATED_DOT})){{1,6}}(?:{TOP_LEVEL_DOMAINS})\b"
# In prose, "at" often precedes a website. Only match it if it is uppercase, the local part is not a plain word,
# or the following dot is also obfuscated.
_BARE_AT = (
    r"(?:(?-i: AT )| at (?<=[a-z](?:[._][a-z0-9]{1,30}|[0-9]{1,10}) at )"
    rf"| at (?=[a-z0-9.-]{{1,63}}+(?:{_OBFUSCATED_DOT})))(?={_DOMAIN})"
)
# Every identifier contains some form of digit or at sign. This RE2 pattern rules out most texts in one fast pass.
PREFILTER_PATTERN = (
    rf"[0-9@]|{_UNUSUAL_CHAR}|(?i:{_OBFUSCATED_AT}|(?:\.|{_OBFUSCATED_DOT})(?:{TOP_LEVEL_DOMAINS})\b"
    rf"|(?:^|[^a-z])(?:{_DIGIT})*(?:{_CLEAR_DIGIT})(?:{_DIGIT})*(?:[^a-z]|$))"
)
DIGIT_NAME = regex.compile(_DIGIT)
NAMED_DOMAIN = regex.compile(r"(?r)\.[A-Za-z]{2,}")


class Alignment:
    """Maps character offsets in a rewritten text back to the source text."""

    def __init__(self) -> None:
        self._edits: list[tuple[int, int, int, int]] = []
        self._growth = 0

    def record(self, source_start: int, source_end: int, length: int) -> None:
        """Record that a source span was replaced by ``length`` characters. Edits must be recorded left to right."""
        if length != source_end - source_start:
            start = source_start + self._growth
            self._edits.append((start, start + length, source_start, source_end))
            self._growth = start + length - source_end

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``[start, end)`` in the rewritten text to its source span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        index = bisect_right(self._edits, position, key=itemgetter(0))
        _, end, source_start, source_end = (
            self._edits[index - 1] if index else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


class Transducer(NamedTuple):
    """Rewrites every match of ``pattern``. A length-preserving rewrite must map characters one to one."""

    pattern: regex.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment to ``text``."""
        alignment = Alignment()

        def replace(match: regex.Match) -> str:
            rewritten = self.rewrite(match[0])
            alignment.record(*match.span(), len(rewritten))
            return rewritten

        return self.pattern.sub(replace, text), alignment


def _build_homoglyph_map() -> dict[int, str]:
    """Build a translation table from homoglyphs in the first two Unicode planes to single ASCII characters."""
    table = {}
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        if category == "Nd":
            table[character] = str(unicodedata.digit(character))
        elif category == "Pd":
            table[character] = "-"
        elif (
            len(normalised := unicodedata.normalize("NFKC", character)) == 1
            and normalised.isascii()
        ):
            table[character] = normalised
    return str.maketrans(table | dict(zip(*CONFUSABLES, strict=True)))


def _words_to_digits(run: str) -> str:
    names = DIGIT_NAME.findall(run.lower())
    return (
        run
        if AMBIGUOUS_DIGITS.issuperset(names)
        else "".join(DIGITS[name] for name in names)
    )


HOMOGLYPHS = _build_homoglyph_map()
TRANSDUCERS = (
    Transducer(regex.compile(r"\p{Cf}+"), lambda _: ""),
    Transducer(
        regex.compile(f"{_UNUSUAL_CHAR}+"), lambda run: run.translate(HOMOGLYPHS)
    ),
    Transducer(
        regex.compile(
            rf"(?i)(?<!\p{{L}})(?:{_DIGIT})(?:(?:,? |-)?(?:{_DIGIT}))*(?!\p{{L}})"
        ),
        _words_to_digits,
    ),
    Transducer(regex.compile(f"(?i){_OBFUSCATED_AT}|{_BARE_AT}"), lambda _: "@"),
    Transducer(regex.compile(f"(?i){_OBFUSCATED_DOT}"), lambda _: "."),
    Transducer(regex.compile(r"(?i)\bplus ?(?=[0-9])"), lambda _: "+"),
)


def find_spans(text: str) -> list[Span]:
    """Return the spans of plain and obfuscated identifiers, sorted by kind and then position."""
    is_obfuscated = dict.fromkeys(_detect_identifiers(text), False)
    normalised, alignments = text, []
    for transducer in TRANSDUCERS:
        normalised, alignment = transducer.apply(normalised)
        alignments.append(alignment)
    for kind, start, end in (
        _detect_identifiers(normalised) if normalised != text else ()
    ):
        # Require an alphabetic TLD so that a price such as "2 @ 3.50" is not reported as an email address.
        if kind != "email" or NAMED_DOMAIN.match(normalised, start, end):
            for alignment in reversed(alignments):
                start, end = alignment.source_span(start, end)
            is_obfuscated.setdefault((kind, start, end), True)
    spans = [
        Span(*span_key, obfuscated) for span_key, obfuscated in is_obfuscated.items()
    ]
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def redact(text: str) -> str:
    """Replace every identifier with its kind in brackets. Overlapping spans share the first span's placeholder.

    Redacting one identifier can expose an adjacent one, such as a card number joined to an address, so the
    result is rescanned until none remain.
    """
    while spans := find_spans(text):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
    return text


def spans_of(texts: pa.Array) -> pa.Array:
    """Apply :func:`find_spans` to a column. Null texts produce an empty list."""
    return pa.array(
        [find_spans(text) if text else [] for text in _prefilter_texts(texts)],
        SPANS_TYPE,
    )


def redacted(texts: pa.Array) -> pa.Array:
    """Apply :func:`redact` to a column, preserving nulls."""
    return pc.coalesce(
        pa.array(
            [text and redact(text) for text in _prefilter_texts(texts)], texts.type
        ),
        texts,
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return (
        texts[row].as_py() if is_candidate else None
        for row, is_candidate in enumerate(candidate_mask)
    )


def _detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in DETECTORS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
