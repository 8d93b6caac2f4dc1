"""Test Spark-native PII detection against a Python regex reference. All PII here is synthetic."""

import hashlib
import random
import re

from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, read_table_rows, table
from tests.support import assert_same_rows, get_physical_plan
from tickmart.llm import queries
from tickmart.llm.personal_data import find_personal_data, redact_personal_data

CARD_NUMBER = "4111111111111111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts):
    result_df = find_personal_data(
        table(spark, f"{TEXT_SCHEMA}, pii_spans int", enumerate(texts))
    )
    return [row.pii_spans for row in result_df.select("pii_spans").collect()]


def test_base_spans_match_reference_on_fuzzed_input(spark):
    fragments = [
        *" .-+@_(é🙂\n0",
        "a@b.c",
        "1.2",
        "255.",
        "256.",
        "007",
        CARD_NUMBER,
        "+1 (222) 555-0100",
    ]
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=25)) for _ in range(600)
    ]
    actual = [
        [(s.kind, s.start, s.end) for s in spans if s.base]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]


def test_additional_spans_depend_on_checksums_and_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.9)],
        "IBAN DE89370400440532013000.": [("iban", 1.0)],
        "DE89370400440532013001": [],
        "222-555-0100": [],
        "Call 222-555-0100": [("local_phone", 0.65)],
        "ssn 123-45-6789": [("ssn", 0.85)],
        "order 123-45-6789 or 666-45-6789": [],
        "routing 123456780": [("bank_routing", 0.55)],
        "routing 123456789": [],
        "at 2001:db8::1, 12:30:45": [("ipv6", 0.6)],
        f"{CARD_NUMBER} (Visa)": [("card", 1.0)],
        f"{CARD_NUMBER} 123456": [("grouped_card", 0.6)],
        "4111111111111112": [],
        "version 1.2.3.4": [("ip", 0.25)],
    }
    actual = [
        [(s.kind, round(s.score, 2)) for s in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_context_window_extends_past_adjacent_match(spark):
    # These numbers are synthetic test data.
    cases = {
        "Call 222-555-0100 or 222-555-0199": "Call <LOCAL_PHONE> or <LOCAL_PHONE>",
        "222-555-0100 222-555-0199 (fax)": "<LOCAL_PHONE> <LOCAL_PHONE> (fax)",
        "routing 123456780, 123456780": "routing <BANK_ROUTING>, <BANK_ROUTING>",
        "order 123-45-6789 or 123-45-6780": "order 123-45-6789 or 123-45-6780",
    }
    redacted_df = redact_personal_data(table(spark, TEXT_SCHEMA, enumerate(cases)))
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_context_window_size_is_independent_of_offset(spark):
    # These numbers are synthetic test data.
    phone_numbers = "222-555-0100, 222-555-0199"
    cases = {
        f"call{' ' * 22}{phone_numbers}": 2,
        f"call{' ' * 23}{phone_numbers}": 1,
        f"{phone_numbers}{' ' * 3}fax": 2,
        f"{phone_numbers}{' ' * 4}fax": 1,
    }
    offsets = [0, *range(980, 1030), 2040]
    actual = collect_pii_spans(
        spark, ["🙂" * offset + text for offset in offsets for text in cases]
    )
    assert [len(spans) for spans in actual] == [*cases.values()] * len(offsets)


def test_redaction_handles_overlapping_spans_many_matches_and_no_matches(spark):
    redactions = {
        "🙂 a@b.org, 10.0.0.1.": "🙂 <EMAIL>, <IP>.",
        f"x{CARD_NUMBER}@b.org": "<EMAIL>",
        f"+1 (222) 555-0100 {CARD_NUMBER}": "<AREA_CODE_PHONE> <GROUPED_CARD>",
        "é" * 3000 + " é a@b.org" * 20_000: "é" * 3000 + " é <EMAIL>" * 20_000,
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "@" + "a." * 100_000,
    ]
    rows = [(1, text, -1) for text in [*redactions, *clean_texts]]
    expected = [(1, text, len(text)) for text in redactions.values()] + rows[
        len(redactions) :
    ]
    assert_same_rows(
        redact_personal_data(table(spark, f"{TEXT_SCHEMA}, n_chars long", rows)),
        expected,
    )


def test_query_matches_reference_without_udfs_or_shuffle(spark, small_folder):
    expected = []
    for row in read_table_rows(small_folder, "documents"):
        spans = find_reference_spans(row["text"])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )
    result_df = queries.personal_data_spans(spark, small_folder)
    assert_same_rows(result_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
