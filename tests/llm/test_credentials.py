"""Tests for secret detection and redaction. All keys, passwords and hosts are fake."""

import random
import re

from riskloom.llm import credentials
from riskloom.llm.credentials import find_secrets, redact_secrets
from tests.frames import collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, spans_by_text

ASSIGNMENT_REGEX = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_REGEX, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
KEY_ID = "AKIA" + "MADEUP00" * 2
RANDOM = "MadeUp0Value" * 3


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_patterns_match_reference_regexes(spark):
    rng = random.Random(6)
    parts = [
        *"=:\"' \né\N{GRINNING FACE}",
        "token=",
        "Secret",
        "API_KEY: ",
        "apikey",
        "passwd",
    ]
    parts += [
        "AKIA",
        "AKIA01234567",
        "0123456789abcdef",
        "0123456789012345",
        "xyz",
        "\n\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(3000)]
    dense_text = "é token=0123456789 " * 5000
    rows = [
        *enumerate(texts),
        (None, dense_text),
        (None, dense_text),
        (1, "token:12345678"),
        *edge_case_rows(),
    ]
    actual = find_secrets(documents(spark, rows, "secrets", "start", "kind")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            tuple(span) for span in row.secrets if span.kind in REFERENCE_PATTERNS
        ] == find_spans_by_regex(row.text)
    assert {
        span.kind for row in actual for span in row.secrets
    } >= REFERENCE_PATTERNS.keys()


def test_weak_candidates_require_nearby_counterpart(spark):
    cases = {
        f"alone {RANDOM}": [],
        "user=ann host=db.invalid": [],
        f"{RANDOM} pwd=tiny1": [],
        f"{KEY_ID}\n{RANDOM}": ["access", "random"],
        f"{KEY_ID}\n\n{RANDOM}": ["access"],
        f"{KEY_ID}{' ' * 40}{RANDOM}": ["access", "random"],
        f"{RANDOM}{' ' * 41}{KEY_ID}": ["access"],
        "user=ann\npwd=tiny1\nhost=db.invalid": ["account", "password", "host"],
        "[one]\nuser=ann\n[two]\npwd=tiny1": [],
        "mysql://ann:tiny1@db.invalid/x": ["url_login", "url"],
        f"https://docs.invalid/page?id={RANDOM}": [],
    }
    actual = spans_by_text(
        find_secrets(documents(spark, enumerate(cases)), reach=40), "secrets"
    )
    assert {
        text: [span[0] for span in spans] for text, spans in actual.items()
    } == cases


def test_redaction_uses_no_python_udfs(spark, monkeypatch, capsys):
    monkeypatch.setattr(credentials, "working_table", lambda df: df)
    cases = {
        f"é token = {'ab12' * 10} end": "é # end",
        "user=ann": "user=ann",
        None: None,
    }
    redacted = redact_secrets(documents(spark, enumerate(cases)), mask="#")
    assert collect_sorted_rows(redacted) == list(enumerate(cases.values()))
    redacted.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def brute_force_linked_spans(text, max_gap):
    matches = [
        (*match.span(), pattern)
        for pattern in credentials._PATTERNS
        for match in re.finditer(pattern.regex, text, re.ASCII)
        if re.search(pattern.check, match.group())
    ]
    scope_boundaries = [
        start for start, _, pattern in matches if pattern.part == "scope"
    ]
    candidates = [candidate for candidate in matches if candidate[2].part != "scope"]

    def are_linked(a, b):
        gap = max(a[0] - b[1], b[0] - a[1])
        return (
            (a[2].part == "secret") != (b[2].part == "secret")
            and not any(
                min(a[0], b[0]) < offset <= max(a[0], b[0])
                for offset in scope_boundaries
            )
            and (
                0 <= gap <= max_gap
                or (gap < 0 and "url_login" in (a[2].kind, b[2].kind))
            )
        )

    confirmed = [
        a
        for a in candidates
        if a[2].strong or any(are_linked(a, b) for b in candidates)
    ]
    return sorted(
        ((pattern.kind, *span) for *span, pattern in confirmed),
        key=lambda span: span[1],
    )


def test_linking_matches_pairwise_brute_force(spark):
    rng = random.Random(31)
    parts = [
        KEY_ID,
        RANDOM,
        "user=ann",
        "pwd=tiny1",
        "host=db.invalid",
        "token=0123456789",
    ]
    parts += [
        "ftp://ann:tiny1@db.invalid",
        "https://docs.invalid/?id=",
        "\n\n",
        "\n[part]\n",
    ]
    parts += [
        "\n",
        " ",
        " ",
        " é ",
        " and so on ",
        " " * 19,
        " " * 20,
        " " * 21,
        "0a" * 16,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    actual = spans_by_text(
        find_secrets(documents(spark, enumerate(texts)), reach=20), "secrets"
    )
    assert actual == {text: brute_force_linked_spans(text, 20) for text in texts}
    assert {span[0] for spans in actual.values() for span in spans} == set(
        credentials.KINDS
    )
