"""Tests for the quality metrics against a pure-Python reference, and the calibrated regression on held-out texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.llm.corpora import (
    WORDS,
    make_documents,
    make_quality_examples,
    make_labelled_documents,
    edge_case_rows,
    prose,
)
from tickwarden.llm.quality_rules import (
    apply_quality_rules,
    fit_calibration,
    train_ngram_model,
)
from tickwarden.llm.training import BaseRate, sigmoid

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(
        *make_labelled_documents(
            spark,
            [*make_quality_examples(random.Random(0), 60), (None, 0), ("", None)],
            "quality",
        )
    )


def test_metrics_match_python_reference(spark, model):
    rng = random.Random(1)
    fragments = ["a", "A", "é😀", "#", "<|>", " ", " ", "\n", "\n", "\r", "\t"]
    rows = [
        *enumerate(
            "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)
        ),
        *edge_case_rows(),
    ]
    result = apply_quality_rules(make_documents(spark, rows), model)
    assert_rows(
        result.select(METRIC_COLUMNS),
        [(doc_id, *compute_metrics(text or "")) for doc_id, text in rows],
    )
    assert result.filter(
        "NOT probability BETWEEN 0 AND 1 OR kept AND base_failed"
    ).isEmpty()


def test_text_exactly_at_threshold_passes(spark):
    word_lists = [
        WORDS[:49],
        WORDS[:50],
        WORDS[:45] + WORDS[:15],
        WORDS[:44] + WORDS[:15],
    ]
    result = apply_quality_rules(
        make_documents(spark, enumerate(map(" ".join, word_lists))), BaseRate(0.5)
    )
    expected = [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]
    assert_rows(result.select("doc_id", "base_failed", "kept"), expected)


def test_model_rejects_low_quality_text_that_passes_base_rules(spark, model):
    text = prose(random.Random(2), 100)
    result = apply_quality_rules(
        make_documents(spark, [(1, text), (2, text.replace(" ", "### | "))]), model
    )
    assert_rows(
        result.select("doc_id", "base_failed", "kept"),
        [(1, False, True), (2, False, False)],
    )


def test_classifies_held_out_texts(model):
    texts, labels = zip(*make_quality_examples(random.Random(3), 100))
    assert ((model.score(pa.array(texts)) >= 0.5) == labels).mean() >= 0.98


def test_calibration_recovers_true_coefficients_from_weighted_sample():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 40_000)
    labels = (rng.random(len(margins)) < sigmoid(0.5 * margins + 1)).astype(int)
    sample_mask = (labels == 0) | (rng.random(len(labels)) < 0.25)
    coefficients = fit_calibration(
        margins[sample_mask],
        labels[sample_mask],
        np.where(labels[sample_mask], 4.0, 1.0),
    )
    assert coefficients == pytest.approx((0.5, 1.0), abs=0.05)


def test_empty_input_returns_empty_result(spark):
    docs, labels = make_labelled_documents(spark, [], "quality")
    assert apply_quality_rules(docs, train_ngram_model(docs, labels)).count() == 0
