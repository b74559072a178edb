"""Tests for substring deduplication against a brute-force reference that counts every window."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpora import make_documents, edge_case_rows, prose
from tickwarden.llm.suffix_dedup import (
    remove_repeated_substrings,
    find_repeated_windows,
)
from tickwarden.llm.text import TextBatch


def count_windows(texts, length):
    return Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = count_windows(texts, length)
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("a\x00b", max_size=60) | st.text("a", max_size=60), max_size=5),
    st.integers(1, 30),
)
def test_repeated_windows_match_brute_force(texts, length):
    window_counts = count_windows(texts, length)
    expected = [
        window_counts[text[i : i + length]] > 1
        for text in texts
        for i in range(len(text))
    ]
    assert (
        find_repeated_windows(
            TextBatch.of(pa.array(texts, pa.string())), length
        ).tolist()
        == expected
    )


def test_handles_boundary_lengths_overlaps_and_edge_case_rows(spark):
    rng = random.Random(0)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdef", k=size)) for size in (400, 399, 400)
    )
    passage = prose(rng, 200)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text,
        split_text[:200],
        split_text[200:],
        "é" * 201,
    ]
    texts += [f"{prose(rng, 9000)} {passage} x {passage}", "z" * 400]
    texts += [
        f"{prose(rng, 50)} {passage[rng.randrange(500) : -rng.randrange(1, 500)]} {i}"
        for i in range(30)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_rows(
        remove_repeated_substrings(make_documents(spark, rows)),
        brute_force_dedup(rows, 400),
    )


@pytest.mark.parametrize(("length", "bucket_segments"), [(24, 2), (1, 1024), (7, 1)])
def test_splitting_skewed_buckets_does_not_change_result(
    spark, length, bucket_segments
):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, 20))) for _ in range(12)]
    rows = [(i, "".join(rng.choices(phrases, k=rng.randint(0, 8)))) for i in range(150)]
    assert_rows(
        remove_repeated_substrings(
            make_documents(spark, rows), length, bucket_segments
        ),
        brute_force_dedup(rows, length),
    )


def test_removes_all_bytes_of_duplicate_rows_in_skewed_bucket(spark):
    rng = random.Random(0)
    footer = "".join(rng.choices("abcdef", k=390))
    rows = [
        (i, "".join(rng.choices("abcdef", k=40)) + footer) for i in range(10_000)
    ] * 2
    assert_rows(
        remove_repeated_substrings(make_documents(spark, rows)),
        [(i, 430, 430, [(0, 430)], b"") for i, _ in rows],
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).count() == 0
