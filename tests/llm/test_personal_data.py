"""Tests for PII seed detection (against reference regexes), bootstrapping and redaction. All PII is synthetic."""

import random
import re

from tests.comparing import assert_rows
from tests.llm.corpora import make_documents, edge_case_rows
from tickwarden.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)

SEEDS_ONLY = BootstrapSettings(min_confidence=1.1)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_seed_spans(text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redact_text(text):
    parts, offset = [], 0
    for kind, start, end in find_seed_spans(text):
        parts += [text[offset:start], f"[{kind.upper()}]"] if start >= offset else []
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def make_adversarial_rows():
    rng = random.Random(0)
    parts = [
        "a@b.example",
        "_x@",
        "10.0.0.1",
        "0255.1.",
        "256",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) ",
    ]
    parts += ["555-0100", ".", " ", " ", "-", "+", "@", "é😀", "\n", "7"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(400)]
    return [*enumerate([*texts, "😀 10.0.0.1, " * 700]), *edge_case_rows()]


def test_seed_spans_match_reference_regexes(spark):
    rows = make_adversarial_rows()
    result = find_personal_data(make_documents(spark, rows), SEEDS_ONLY)
    assert sorted(
        map(
            str,
            (
                (row.doc_id, [tuple(span) for span in row.spans])
                for row in result.collect()
            ),
        )
    ) == sorted(str((doc_id, find_seed_spans(text or ""))) for doc_id, text in rows)


def test_redaction_merges_overlapping_spans_and_preserves_rows_and_columns(spark):
    rows = make_adversarial_rows()
    docs = make_documents(spark, rows + rows[:20])
    result = redact_personal_data(docs, SEEDS_ONLY)
    assert result.columns == docs.columns
    expected = [
        (doc_id, text and redact_text(text), "theirs")
        for doc_id, text in rows + rows[:20]
    ]
    assert_rows(result.select("doc_id", "text", "spans"), expected)


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 100_000,
        "1.2.3.4, " * 30_000,
    ]
    result = find_personal_data(make_documents(spark, enumerate(texts)), SEEDS_ONLY)
    assert_rows(
        result.selectExpr("doc_id", "size(spans)"),
        [(0, 0), (1, 0), (2, 0), (3, 1), (4, 30_000)],
    )


def test_bootstrapping_iteratively_learns_patterns_and_identifiers(spark):
    texts = [f"so ring me: +1 555 010 {1000 + i}" for i in range(60)]
    texts += [
        f"{context} 555-01{i:02}"
        for i in range(12)
        for context in ("so ring me:", "my desk")
    ]
    texts += [f"see model AB-12{i:03}" for i in range(20)] + [
        "see model a@b.example"
    ] * 50
    test_texts = [
        "my desk 555-9999",
        "ring me: 2024-03-04",
        "ring me: 4111111111111112",
        "ring me: later",
        "lot 555-0101",
    ]
    docs = make_documents(spark, [*enumerate(test_texts), *enumerate(texts, 100)])

    def find_docs_with_identifiers(settings):
        rows = find_personal_data(docs, settings).collect()
        return {
            row.doc_id
            for row in rows
            if any(span.kind == "identifier" for span in row.spans)
        }

    assert find_docs_with_identifiers(BootstrapSettings(iterations=1)) == set(
        range(160, 184, 2)
    )
    assert find_docs_with_identifiers(BootstrapSettings()) == {0, *range(160, 184)}
    assert {
        row.pattern
        for row in learn_patterns(docs, BootstrapSettings(iterations=1)).collect()
    } == {"me: _", "ring me: _"}


def test_empty_input_returns_empty_result(spark):
    assert redact_personal_data(make_documents(spark, [])).count() == 0
