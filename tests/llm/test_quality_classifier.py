"""Tests for the document quality classifier, which uses multiple-instance learning."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_results_equal
from tests.llm.corpora import (
    make_documents,
    make_quality_examples,
    junk,
    make_labelled_documents,
    edge_case_rows,
    prose,
)
from tests.llm.gradients import assert_gradient
from tickwarden.llm.quality_classifier import (
    AttentionPass,
    PassageBags,
    drop_low_quality,
    score_quality,
    train_quality,
)


def make_partly_corrupted_text(rng):
    return f"{prose(rng, rng.randint(0, 500))} {junk(rng, 70)} {prose(rng, rng.randint(0, 500))}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    long_examples = [
        example
        for _ in range(60)
        for example in (
            (make_partly_corrupted_text(rng), 0),
            (prose(rng, rng.randint(1, 1000)), 1),
        )
    ]
    return train_quality(
        *make_labelled_documents(
            spark,
            [*make_quality_examples(rng, 40), *long_examples, ("", None)],
            "quality",
        )
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        "encoder": (3, 4),
        "encoder_bias": 3,
        "content": (2, 3),
        "gate": (2, 3),
        "query": 2,
        "output": 3,
    }
    weights = {
        name: rng.standard_normal(shape)
        for name, shape in (shapes | {"output_bias": 1}).items()
    }
    bags = PassageBags(rng.standard_normal((6, 4)), np.array([0, 1, 4, 6]))
    upstream_grad = np.array([0.5, -1.0, 2.0])
    gradients = AttentionPass(weights, bags).gradients(upstream_grad)
    for name, values in weights.items():
        assert_gradient(
            lambda: AttentionPass(weights, bags).logits @ upstream_grad,
            values,
            gradients[name],
        )


def test_classifies_held_out_texts(model):
    rng = random.Random(1)
    texts, labels = zip(
        *make_quality_examples(rng, 50),
        *[(make_partly_corrupted_text(rng), 0) for _ in range(50)],
    )
    assert ((model.score(pa.array(texts)) >= 0.3) == labels).mean() >= 0.98


def test_attention_peaks_on_corrupted_final_passage(model):
    rng = random.Random(2)
    forward_pass = AttentionPass(
        model.weights,
        PassageBags.of(pa.array([f"{prose(rng, 640)} {prose(rng, 64).upper()}!!"])),
    )
    assert len(forward_pass.attention) == 11 and forward_pass.attention.argmax() == 10
    assert forward_pass.attention.sum() == pytest.approx(1)


def test_batch_scores_match_single_row_scores_on_edge_cases(spark, model):
    scored = score_quality(make_documents(spark, edge_case_rows()), model).collect()
    assert len(scored) == len(edge_case_rows())
    for row in scored:
        assert 0 <= row.score <= 1
        assert row.score == pytest.approx(
            model.score(pa.array([row.text or ""]))[0], abs=1e-4
        )


def test_drops_low_quality_rows_and_preserves_columns(spark, model):
    docs = make_documents(
        spark,
        enumerate(text for text, _ in make_quality_examples(random.Random(3), 10)),
    )
    assert_results_equal(drop_low_quality(docs, model), docs.filter("doc_id % 2 = 0"))


def test_drops_no_rows_without_labels(spark):
    docs, labels = make_labelled_documents(spark, [("a", None)], "quality")
    assert drop_low_quality(docs, train_quality(docs, labels)).count() == 1
    assert (
        score_quality(docs.limit(0), train_quality(docs.limit(0), labels)).count() == 0
    )
