"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic or published examples."""

import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, samples
from tillworks.llm.pii import (
    HIGH_CONFIDENCE_KINDS,
    find_personal_data,
    detect_pii,
    redact_personal_data,
    redact_text,
)

FRAGMENTS = [
    *"@@..--  +()_aZé\n019",
    "255",
    "256",
    "007",
    "1.2.",
    "a@b.c",
    "4111 1111 1111 1111",
    "+1 555 0100",
    "٣",
]


def extract_pii_matches(text):
    return [(kind, text[start:end]) for kind, start, end, _ in detect_pii(text)]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_high_confidence_findings_match_brute_force(text):
    high_confidence_findings = [
        finding[:3]
        for finding in detect_pii(text)
        if finding.kind in HIGH_CONFIDENCE_KINDS
    ]

    assert high_confidence_findings == brute_force.find_high_confidence_pii(text)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("pay 4111-1111-1111-1111 now", [("card", "4111-1111-1111-1111")]),
        ("pay 4111-1111-1111-1112 now", []),
        ("to GB82WEST12345698765432.", [("iban", "GB82WEST12345698765432")]),
        (
            "to GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to GB83WEST12345698765432.", []),
        (
            "at 2001:db8::8a2e:370:7334, 10.0.0.256",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
        ("at 2024:10:15", []),
        ("My SSN is 123-45-6789.", [("ssn", "123-45-6789")]),
        ("My SSN is 000-45-6789.", []),
        ("Part 123-45-6789", []),
        ("Call (202) 555-0100 today", [("local_phone", "(202) 555-0100")]),
        ("Call +1 (202) 555-0100 today", [("phone", "+1 (202) 555-0100")]),
        ("Call about order 202-555-0100", []),
        (
            'API_KEY = "0a1b2c3d4e5f6a7b8c9d0e1f"',
            [("secret", "0a1b2c3d4e5f6a7b8c9d0e1f")],
        ),
        ('commit = "0a1b2c3d4e5f6a7b8c9d0e1f"', []),
    ],
)
def test_validates_matches_by_checksum_and_context(text, wanted):
    assert extract_pii_matches(text) == wanted


def test_context_adjusts_score_without_dropping_high_confidence_findings():
    scores = [
        detect_pii(f"{word} 10.1.2.3")[0].score for word in ("version", "see", "server")
    ]

    assert scores == [0.25, 0.6, 0.95]


def test_overlapping_findings_are_redacted_together():
    assert redact_text("a 1.2.3.4@example.com, b 10.0.0.1") == "a <EMAIL>, b <IP>"


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "@a-", "A1", "=a", "f:"]
)
def test_scans_long_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()

    assert extract_pii_matches(unit * 200_000 + " x me@example.com")[0] == (
        "email",
        "me@example.com",
    )
    assert time.process_time() - start_time < 20


def test_detection_and_redaction_on_edge_cases(spark):
    docs = [
        *samples.make_edge_case_corpus(),
        (7, "🙂 me@example.com"),
        (7, "🙂 me@example.com"),
    ]
    df = samples.with_conflicting_columns(
        samples.create_documents_df(spark, docs).selectExpr("*", "1 AS pii_spans")
    )

    result = find_personal_data(df)

    assert samples.counted(result, "pii_spans") == {
        ((),): len(docs) - 2,
        ((("email", 2, 16, 0.9),),): 2,
    }
    samples.assert_conflicting_columns_preserved(result)
    expected = [*docs[:-2], (7, "🙂 <EMAIL>"), (7, "🙂 <EMAIL>")]
    assert samples.counted(redact_personal_data(df), "doc_id", "text") == Counter(
        expected
    )
    assert find_personal_data(samples.create_documents_df(spark, [])).collect() == []
