"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their score. Documents are processed independently, so there is no shuffle.
"""

import ipaddress
from collections.abc import Callable, Sequence
from string import digits
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from tenantlens.llm.corpus import sanitized_text, with_struct_fields

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.3
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)
# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_LETTERS = regex.compile(r"\p{L}+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_RESULT_TYPE = pa.struct(
    {"pii_spans": pa.list_(_SPAN_TYPE), "redacted_text": pa.string()}
)


class Span(NamedTuple):
    """A PII match from code point offset `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII.

    Texts that contain none of the characters in `clues` are skipped. Matches of a `secondary`
    recognizer are dropped if they overlap a span from an earlier recognizer.
    """

    kind: str
    pattern: str
    clues: str
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str
    secondary: bool = False


def passes_luhn(number: str) -> bool:
    """Validate the Luhn checksum of a payment card number, ignoring separators."""
    values = [int(digit) for digit in reversed(_extract_digits(number))]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return sum(map(bool, address.split(":"))) >= 3


def _is_valid_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon teléfono telephone téléphone"
)
_IP_CONTEXT_WORDS = "address client host ip ipv server"
# Patterns for the part of an IBAN after the check digits. The country determines the length, so a
# trailing bank code or amount is not included in the match. Other countries are matched greedily.
_IBAN_BODY_PATTERNS = [
    *(
        f"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ),
    "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]

# The lookbehinds keep each search linear by preventing retries from inside a failed match.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))"
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues="@",
        confirm=bool,
        score=0.9,
        supporting_words="contact correo courriel email mail",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        clues=digits,
        confirm=_is_ipv4,
        score=0.8,
        supporting_words=_IP_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        clues=digits,
        confirm=lambda value: 16 <= len(_extract_digits(value)) <= 19
        and passes_luhn(value),
        score=0.9,
        supporting_words=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clues="+",
        confirm=lambda value: 8 <= len(_extract_digits(value)) <= 15,
        score=0.8,
        supporting_words=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        pattern=rf"[A-Z](?<!\w.)[A-Z][0-9][0-9](?:{'|'.join(_IBAN_BODY_PATTERNS)})\b",
        clues=digits,
        confirm=passes_mod_97,
        score=0.9,
        supporting_words="account bank compte cuenta iban konto",
    ),
    Recognizer(
        kind="short_card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        clues=digits,
        confirm=lambda value: 13 <= len(_extract_digits(value)) <= 15
        and passes_luhn(value),
        score=0.4,
        supporting_words=_CARD_CONTEXT_WORDS,
        secondary=True,
    ),
    # A card number next to other digits, such as its expiry date or security code.
    Recognizer(
        kind="embedded_card",
        pattern=r"[2-6](?<![0-9]{2})[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        clues=digits,
        confirm=passes_luhn,
        score=0.4,
        supporting_words=_CARD_CONTEXT_WORDS,
        secondary=True,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clues="-",
        confirm=_is_valid_ssn,
        score=0.4,
        supporting_words="security social ssn taxpayer",
        secondary=True,
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?:\([0-9]{3}\) ?|[0-9](?<![\w-].)[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        clues=digits,
        confirm=lambda value: len(set(_extract_digits(value))) > 1,
        score=0.3,
        supporting_words=_PHONE_CONTEXT_WORDS,
        secondary=True,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        clues=":",
        confirm=_is_ipv6,
        score=0.7,
        supporting_words=_IP_CONTEXT_WORDS,
        secondary=True,
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Detect PII in `text` and add `pii_spans` (kind, start, end, score) and `redacted_text`.

    Spans are ordered by recognizer, then start offset. Spans of the same kind never overlap; spans
    of different kinds may, and are redacted together. At the default `min_score`, a validated
    email, ip, card, phone or iban is always reported, regardless of context.

    Texts are never truncated. A null or empty text has no spans and an empty `redacted_text`.
    Rows are processed independently, so duplicate rows get the same result and empty input gives
    empty output. Existing columns with the same names as the output columns are overwritten.
    """

    @arrow_udf(from_arrow_schema(pa.schema(_RESULT_TYPE)))
    def scan_batch(texts: pa.Array) -> pa.Array:
        matchers = [
            (regex.compile(recognizer.pattern).finditer, recognizer)
            for recognizer in recognizers
        ]

        def detect_and_redact(text: str) -> tuple[list[Span], str]:
            spans = _find_spans(text, matchers, min_score)
            return spans, _redact(text, spans)

        return pa.array(
            [detect_and_redact(text.as_py()) for text in texts], _RESULT_TYPE
        )

    return with_struct_fields(docs, scan_batch(sanitized_text()))


def _find_spans(
    text: str, matchers: list[tuple[Callable, Recognizer]], min_score: float
) -> list[Span]:
    spans = []
    covered = bytearray(len(text))
    for find_matches, recognizer in matchers:
        if not any(character in text for character in recognizer.clues):
            continue
        for match in find_matches(text):
            start, end = match.span()
            if (
                not recognizer.confirm(match[0])
                or recognizer.secondary
                and any(covered[start:end])
            ):
                continue
            score = _score_in_context(text, start, end, recognizer)
            if score >= min_score:
                spans.append(Span(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _score_in_context(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    left_context = text[max(0, start - CONTEXT_CHARACTERS) : start]
    context_words = set(
        _LETTERS.findall(
            f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
        )
    )
    has_positive = not context_words.isdisjoint(recognizer.supporting_words.split())
    has_negative = not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    score = (
        recognizer.score
        + CONTEXT_BOOST * has_positive
        - NEGATIVE_CONTEXT_PENALTY * has_negative
    )
    return min(1.0, round(score, 2))


def _redact(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders like <EMAIL>, merging overlaps under the first span's kind."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
