"""Test PII handling against a pure Python reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from rowsieve.llm import queries
from rowsieve.llm.pii import find_pii, redact_pii
from tests.llm.corpora import documents, make_edge_case_documents, read_document_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    collect_sorted_rows,
)


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(digit_values):
    weighted = (
        n * (1 + position % 2) for position, n in enumerate(reversed(digit_values))
    )
    return sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(digits(v)) <= 19 and is_luhn_valid(digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, *texts):
    rows = records(find_pii(documents(spark, enumerate(texts))).select("doc_id", "pii"))
    return [row["pii"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_base_spans_match_reference_in_any_context(spark):
    rng = random.Random(9)
    fragments = [
        *"0159..--  ++@@()_%aZé😀\n",
        "255",
        "256",
        "0001",
        "1.2.3",
        "a@b.c",
        "order ",
        "4111 1111",
    ]
    fragments += ["4111111111111111", "+1 (555) 010-9999", "10.0.0.1", "00000000"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)]
    for text, spans in zip(texts, collect_pii_spans(spark, *texts)):
        base_spans = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_DETECTORS
        ]
        assert base_spans == reference_pii_spans(text)
        for s in spans:
            span_bytes = text.encode()[s["byte_start"] : s["byte_end"]]
            assert span_bytes.decode() == text[s["start"] : s["end"]]


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "DE89370400440532013000": ["iban"],
        "amex 378282246310005": ["short_card"],
        "amex 378282246310006": [],
        "item 378282246310005": [],
        "call (555) 010-9999": ["local_phone"],
        "lot 555-010-9999": [],
        "SIN: 046 454 286": ["ca_sin"],
        "SIN: 046 454 287": [],
        "using 046 454 286": [],
        "078-05-1120": ["us_ssn"],
        "invoice 078-05-1120": [],
        "ssn 666-05-1120": [],
    }
    assert [
        [s["kind"] for s in spans] for spans in collect_pii_spans(spark, *cases)
    ] == [*cases.values()]


def test_context_adjusts_confidence_score(spark):
    spans_per_text = collect_pii_spans(
        spark,
        "version 1.2.3.4",
        "at 1.2.3.4",
        "1.2.3.4 is the host",
        f"host{' ' * 50}1.2.3.4",
    )
    assert [spans[0]["score"] for spans in spans_per_text] == pytest.approx(
        [0.5, 0.7, 1.0, 0.7]
    )


def test_handles_long_runs_and_many_spans(spark):
    runs = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        "+1" + " " * 99_999,
    ]
    *spans_per_run, email_spans = collect_pii_spans(spark, *runs, "é a@b.cd" * 20_000)
    assert [len(spans) for spans in spans_per_run] == [0, 0, 0, 1, 0]
    assert [span["start"] for span in email_spans] == [*range(2, 160_000, 8)]


def test_redaction_replaces_all_spans_and_preserves_other_text(spark):
    cases = {
        "😀 ann@example.com, é 10.0.0.1": "😀 <EMAIL>, é <IP>",
        "x@10.0.0.1.example or +1 555.010.99.99!": "<EMAIL><IP> or <PHONE>!",
        "4111-1111-1111-1111": "<CARD>",
        "no 300.1.1.1 here": "no 300.1.1.1 here",
    }
    redacted_df = redact_pii(documents(spark, enumerate(cases)))
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        *enumerate(cases.values())
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_rows_without_pii_are_unchanged(spark, rows):
    docs_df = documents(spark, rows)
    assert_same_rows(
        collect_sorted_rows(redact_pii(docs_df)), collect_sorted_rows(docs_df)
    )


def test_query_reports_pii_without_python_udfs_or_shuffle(spark, medium):
    expected = []
    for doc_id, text in read_document_rows(medium):
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = queries.personal_data(spark, medium)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
