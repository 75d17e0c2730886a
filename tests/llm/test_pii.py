"""Test PII detection and redaction. All addresses, accounts and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from tenantlens.llm.jobs import BASE_KINDS, personal_data
from tenantlens.llm.pii import detect_pii, passes_luhn, passes_mod_97
from tests.llm.samples import EDGE_CASE_ROWS, documents


def reference_pii_spans(text):
    def is_luhn_valid(digits):
        doubled = "".join(
            str(int(digit) << n % 2) for n, digit in enumerate(digits[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, _: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_findings(spark, texts, **options):
    rows = detect_pii(documents(spark, enumerate(texts)), **options).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_checksums():
    assert passes_luhn("4111 1111 1111 1111") and not passes_luhn("4111 1111 1111 1112")
    assert passes_mod_97("GB82 WEST 1234 5698 7654 32")
    assert not passes_mod_97("GB83 WEST 1234 5698 7654 32")


def test_job_matches_reference_patterns(spark, corpus_dir, corpus):
    rows = {row.doc_id: row for row in personal_data(spark, corpus_dir).collect()}
    assert len(rows) == len(corpus)
    for doc in corpus:
        spans, row = reference_pii_spans(doc["text"]), rows[doc["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans == serialized
        assert Counter({kind: row[f"n_{kind}"] for kind in BASE_KINDS}) == Counter(
            kind for kind, _, _ in spans
        )


def test_linear_time_patterns_match_reference_on_random_input(spark):
    rng = random.Random(1)
    fragments = [
        *"@.+-_ ()a1é🙂٣",
        "b.c",
        "@x.y",
        "255",
        "256",
        "007",
        ".1.2",
        " order ",
        "+44 20 79",
    ]
    fragments += ["4111111111111111", "4111-1111 1111-1111", "\n"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    assert {kind for text in texts for kind, _, _ in reference_pii_spans(text)} == set(
        BASE_KINDS
    )
    for text, row in zip(texts, collect_findings(spark, texts), strict=True):
        assert [
            span[:3] for span in row.pii_spans if span.kind in BASE_KINDS
        ] == reference_pii_spans(text)


def test_redaction_depends_on_validators_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": "pay to <IBAN> today",
        "pay to GB83WEST12345698765432 today": "pay to GB83WEST12345698765432 today",
        "my SSN is 219-09-9999.": "my SSN is <SSN>.",
        "part 219-09-9999": "part 219-09-9999",
        "ssn 000-09-9999": "ssn 000-09-9999",
        "amex 3782 822463 10005": "amex <SHORT_CARD>",
        "amex order 3782 822463 10005": "amex order 3782 822463 10005",
        "call (202) 555-0143": "call <LOCAL_PHONE>",
        "call +1 (202) 555-0143": "call <PHONE>",
        "at 2001:db8::8a2e:370:7334 since 12:30:45": "at <IPV6> since 12:30:45",
        "🙂 root@10.0.0.1 🙂": "🙂 <EMAIL> 🙂",
    }
    assert {
        row.text: row.redacted_text for row in collect_findings(spark, expected)
    } == expected


def test_detects_ibans_and_cards_with_trailing_tokens(spark):
    expected = {
        "BE68 5390 0754 7034 BIC GKCCBEBB": "<IBAN> BIC GKCCBEBB",
        "BE68539007547034 250 EUR": "<IBAN> 250 EUR",
        "BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332": "<IBAN> <IBAN>",
        "SO21 1000 0010 0100 0100 141 today": "<IBAN> today",
        "card 4111 1111 1111 1111 12/29": "card <EMBEDDED_CARD> 12/29",
        "visa 4111111111111111 737": "visa <EMBEDDED_CARD> 737",
        "card 4111111111111111 5555555555554444": "card <EMBEDDED_CARD> <EMBEDDED_CARD>",
        "card 4111 1111 1111 1111": "card <CARD>",
        "card 4111 1111 1111 1112 12/29": "card 4111 1111 1111 1112 12/29",
        "rows 4111 1111 1111 1111 1200": "rows 4111 1111 1111 1111 1200",
    }
    assert {
        row.text: row.redacted_text for row in collect_findings(spark, expected)
    } == expected


def test_context_adjusts_confidence_score(spark):
    texts = ["version 10.2.3.4", "see 10.2.3.4", "server 10.2.3.4"]
    assert [row.pii_spans[0].score for row in collect_findings(spark, texts)] == [
        0.5,
        0.8,
        1.0,
    ]
    assert [
        len(row.pii_spans) for row in collect_findings(spark, texts, min_score=0.6)
    ] == [0, 1, 1]


def test_detects_pii_after_long_repetitive_prefix(spark):
    suffix = " me@mail.example 0.0.0." + "0" * 5000
    texts = [
        fragment * 300_000 + suffix for fragment in ("a", "1", "a.", "1 ", "+1", "f:")
    ]
    for row in collect_findings(spark, texts):
        assert [span.kind for span in row.pii_spans] == ["email", "ip"]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = detect_pii(documents(spark, EDGE_CASE_ROWS, clashing=True)).collect()
    assert [
        (row.doc_id, row.redacted_text, row.pii_spans, row.spans) for row in rows
    ] == [(doc_id, text or "", [], "extra") for doc_id, text in EDGE_CASE_ROWS]
    assert collect_findings(spark, []) == []
