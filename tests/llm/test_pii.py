"""Tests for PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    kept_own_columns,
    create_documents_df,
    physical_plan,
    uses_python_udf,
    stored,
    with_clashing_columns,
)
from tests.support import create_df, records, collect_sorted_tuples
from tillwatch.llm.pii import PiiDetector
from tillwatch.llm.queries import personal_data

CARD_NUMBER = "4111111111111111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def check_report(report, texts):
    assert len(report) == len(texts)
    for row in report:
        spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
            for match in re.finditer(pattern, texts[row["doc_id"]] or "")
            if is_valid(match[0])
        ]
        assert row["spans"].startswith(",".join(spans)), texts[row["doc_id"]]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RECOGNIZERS
        )
    assert all(
        sum(row[f"n_{kind}"] for row in report) for kind in REFERENCE_RECOGNIZERS
    )


def test_sample_matches_reference_without_udf_or_shuffle(spark, data_dir):
    report = personal_data(spark, data_dir)
    check_report(
        records(report),
        {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")},
    )
    assert not uses_python_udf(report) and "Exchange" not in physical_plan(report)


def test_concatenated_fragments_match_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.-+ (_%1\n🙂é",
        "a@b.c",
        "ab",
        CARD_NUMBER,
        "4111 1111",
        "1.2.3",
        "255",
        "256",
        "0000000000007",
        "+49 30 1234",
        " order ",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(1500))]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    check_report(records(personal_data(spark, str(tmp_path))), texts)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        f"x {CARD_NUMBER}": [("card", CARD_NUMBER, 0.85)],
        f"VISA: {CARD_NUMBER}": [("card", CARD_NUMBER, 1.0)],
        f"order {CARD_NUMBER}": [("card", CARD_NUMBER, 0.55)],
        f"discard {CARD_NUMBER}": [("card", CARD_NUMBER, 0.85)],
        "card 4111111111111112": [],
        f"{CARD_NUMBER} 12/29": [("other_card", CARD_NUMBER, 0.5)],
        "3782 822463 10005 (Amex)": [("other_card", "3782 822463 10005", 0.8)],
        "tracking 378282246310005": [],
        "IBAN DE89 3704 0044 0532 0130 00 BIC": [
            ("iban", "DE89 3704 0044 0532 0130 00", 1.0)
        ],
        "GB82WEST12345698765432": [("iban", "GB82WEST12345698765432", 0.75)],
        "IBAN GB83WEST12345698765432": [],
        "Teléfono (555) 555-0100": [("local_phone", "(555) 555-0100", 0.6)],
        "555-555-0100": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        f"SSN{' ' * 41}123-45-6789": [],
        "SSN 666-45-6789": [],
    }
    for row in records(PiiDetector().annotate(create_documents_df(spark, list(cases)))):
        actual = [
            (span["kind"], row["text"][span["start"] : span["end"]], span["score"])
            for span in row["pii_spans"]
        ]
        assert actual == cases[row["text"]]


def test_redaction_handles_overlaps_nulls_and_duplicate_rows(spark):
    cases = [
        (None, "🙂 a@b.org﻿, 10.0.0.1", "🙂 [EMAIL]﻿, [IP]"),
        (1, f"{CARD_NUMBER}@b.org!", "[EMAIL]!"),
        (1, f"{CARD_NUMBER}@b.org!", "[EMAIL]!"),
        (2, "+1 555 555 0100@b.org or not", "[PHONE] or not"),
        (3, "nothing in version 4.0", "nothing in version 4.0"),
        (4, "", ""),
        (5, None, None),
    ]
    docs = with_clashing_columns(
        create_df(spark, [case[:2] for case in cases], DOCS_SCHEMA),
        "pii_spans",
        "x",
        "y",
    )
    redacted = PiiDetector().redact(docs)
    assert collect_sorted_tuples(redacted, "doc_id", "text") == [
        case[::2] for case in cases
    ]
    assert redacted.columns == docs.columns and all(
        map(kept_own_columns, records(redacted))
    )
    assert PiiDetector().annotate(docs).columns == docs.columns
    assert PiiDetector().redact(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "unit, marks", [("a", 0), ("7", 0), ("1 ", 0), ("é a@b.c ", 30_000)]
)
def test_redaction_handles_long_character_runs_and_many_spans(spark, unit, marks):
    text = f"{unit * (marks or 400_000)}; +1, 1.2 and z@{'b.' * 50_000}c"
    [(redacted,)] = collect_sorted_tuples(
        PiiDetector().redact(create_documents_df(spark, [text])), "text"
    )
    assert redacted.count("[") == marks + 1 and redacted.endswith("and [EMAIL]")
