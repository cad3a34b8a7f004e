"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from riskloom.llm import queries
from riskloom.llm.personal_data import find_personal_data, redact_personal_data
from tests.frames import collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, spans_by_text


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(card_number):
    reversed_digits = extract_digits(card_number)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
}


def find_spans_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_parsers_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        *"@@...++- ()aZ_é\n\N{GRINNING FACE}٣",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "x.org",
    ]
    fragments += ["4111", "4111 1111 1111 1111", "+1 (555) 010-", "a@b.c"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(8000)]
    rows = [
        *enumerate([*texts, "1.2.3." + "0" * 3000 + "4", "1." * 30_000]),
        *edge_case_rows(),
    ]
    result_df = find_personal_data(documents(spark, rows, "personal_data"))
    assert result_df.count() == len(rows)
    detected_kinds = set()
    for text, spans in spans_by_text(result_df, "personal_data").items():
        assert [
            span for span in spans if span[0] in REFERENCE_PATTERNS
        ] == find_spans_by_regex(text), text
        detected_kinds.update(span[0] for span in spans)
    assert detected_kinds >= REFERENCE_PATTERNS.keys()


def test_detects_additional_pii_from_context_keywords_and_formats(spark):
    cases = {
        "IBAN: GB82 WEST 1234 5698 7654 32 is mine": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "IBAN: GB83 WEST 1234 5698 7654 32": [],
        "Account no.: 12-345678, thanks": [("account", "12-345678")],
        "SSN 123-45-6789 but ssn 666-45-6789": [("ssn", "123-45-6789")],
        "Tel. (030) 555 0199.": [("local_phone", "(030) 555 0199")],
        "the hotel 555 0199 00": [],
        "ftp://ann:pw@host/ and http://host/a@b": [("login", "ann:pw")],
        "at [2001:DB8::7] since 12:30:45, std::abc": [("ipv6", "2001:DB8::7")],
    }
    actual = spans_by_text(
        find_personal_data(documents(spark, enumerate(cases))), "personal_data"
    )
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in actual.items()
    } == cases


def test_redaction_merges_overlapping_spans(spark):
    cases = {
        "\N{GRINNING FACE} a@10.0.0.1\ufeff or b@c.de": "\N{GRINNING FACE} #\ufeff or #",
        "+1 555 010 0199 calls": "# calls",
        "nothing here": "nothing here",
        None: None,
    }
    redacted_df = redact_personal_data(documents(spark, enumerate(cases)), mask="#")
    assert collect_sorted_rows(redacted_df) == list(enumerate(cases.values()))


def test_query_reports_counts_and_digest(spark, data_dir):
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans = find_spans_by_regex(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert collect_sorted_rows(
        queries.personal_data(spark, data_dir).drop("spans")
    ) == sorted(expected)
