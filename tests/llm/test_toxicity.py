"""Tests for the recurrent network and the toxicity model trained on document-level labels. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_documents,
    make_labelled_documents,
    edge_case_rows,
    prose,
)
from tests.llm.gradients import assert_gradient
from tickwarden.llm.recurrent import ForwardPass, init_network_weights
from tickwarden.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tickwarden.llm.training import Sample

INSULTS = [
    stem + suffix
    for stem in ("zorx", "quabw")
    for suffix in ("el", "ing", "ers", "ish")
]


def make_text_with_extras(rng, words, extra_tokens, count):
    tokens = prose(rng, words).split()
    for _ in range(count or rng.randint(1, 3)):
        tokens.insert(rng.randrange(len(tokens) + 1), rng.choice(extra_tokens))
    return " ".join(tokens)


def insulting(rng, words):
    return make_text_with_extras(rng, words, INSULTS, None)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (make_text(rng, rng.randint(5, 300)), label)
        for make_text, label in [(prose, 0), (insulting, 1)] * 150
    ]
    mislabelled = [(prose(rng, 200), 1) for _ in range(10)]
    return train_toxicity(
        *make_labelled_documents(
            spark, [*examples, *mislabelled, (None, 0), ("", None)], "toxic"
        )
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(np.float64)
        for name, values in init_network_weights(rng, 3, 2).items()
    }
    inputs = rng.standard_normal((4, 2, 3))
    mask = np.arange(4)[:, None] < [4, 2]
    upstream_grad = np.array([0.7, -1.3])
    gradients, d_inputs = ForwardPass(weights, inputs, mask, learning=True).gradients(
        upstream_grad
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        assert_gradient(
            lambda: ForwardPass(weights, inputs, mask).logits @ upstream_grad,
            values,
            gradient,
        )


def test_classifies_held_out_texts(model):
    rng = random.Random(1)
    assert (
        model.score(pa.array([insulting(rng, 150) for _ in range(100)])) >= 0.7
    ).mean() >= 0.98
    assert (
        model.score(pa.array([prose(rng, 150) for _ in range(100)])) < 0.7
    ).mean() >= 0.98


def test_detects_single_insult_at_any_position(model):
    words = prose(random.Random(2), 80).split()
    insult_at_each_position = [
        " ".join([*words[:position], "Zorxel!", *words[position:]])
        for position in range(81)
    ]
    insult_at_end = prose(random.Random(3), 50_000) + " zorxel"
    assert model.score(pa.array([*insult_at_each_position, insult_at_end])).min() >= 0.7


def test_character_features_generalize_to_unseen_inflections(model):
    assert (
        model.score(pa.array([prose(random.Random(4), 20) + " quabwous quabwant"]))[0]
        >= 0.7
    )


@pytest.mark.parametrize("seed", range(3))
def test_distinguishes_rare_insults_from_benign_words_with_same_stem(seed):
    rng = random.Random(seed)
    rare_insults, benign_words = (
        ["vexum" + suffix for suffix in suffixes]
        for suffixes in (["ol", "ats", "ique"], ["", "er", "ix"])
    )
    examples = [
        *((insulting(rng, 150), 1) for _ in range(150)),
        *((make_text_with_extras(rng, 150, rare_insults, 3), 1) for _ in range(15)),
        *((make_text_with_extras(rng, 150, benign_words, 2), 0) for _ in range(40)),
        *((prose(rng, 150), 0) for _ in range(600)),
    ]
    texts, labels = zip(*examples)
    model = ToxicityModel.fit(
        Sample(pa.array(texts), np.array(labels), np.ones(len(texts))), seed
    )
    assert (
        model.score(
            pa.array(
                [make_text_with_extras(rng, 150, rare_insults, 2) for _ in range(30)]
            )
        ).min()
        >= 0.7
    )
    assert (
        model.score(
            pa.array(
                [make_text_with_extras(rng, 150, benign_words, 2) for _ in range(30)]
            )
        ).max()
        < 0.7
    )


def test_text_length_alone_does_not_affect_score(model):
    passage = prose(random.Random(5), 48) + " "
    short_score, long_score = model.score(pa.array([passage * 10, passage * 2000]))
    assert long_score == pytest.approx(short_score, abs=1e-5) and long_score < 0.7


def test_batch_scores_match_single_row_scores_on_edge_cases(spark, model):
    scored = score_toxicity(make_documents(spark, edge_case_rows()), model).collect()
    assert len(scored) == len(edge_case_rows())
    for row in scored:
        assert row.score == pytest.approx(
            model.score(pa.array([row.text or ""]))[0], abs=1e-5
        )
        assert 0 <= row.score < 0.7 and row.label == "theirs"


def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(spark):
    docs, labels = make_labelled_documents(spark, [("a", 0), ("b", 0)], "toxic")
    assert {
        row.score
        for row in score_toxicity(docs, train_toxicity(docs, labels)).collect()
    } == {0.25}
    assert (
        score_toxicity(
            docs.limit(0), train_toxicity(docs.limit(0), labels.limit(0))
        ).count()
        == 0
    )


def test_trains_on_labelled_texts_without_words(spark):
    docs, labels = make_labelled_documents(spark, [("", 0), ("?!", 1)], "toxic")
    assert 0 < train_toxicity(docs, labels).score(pa.array(["anything"]))[0] < 1
