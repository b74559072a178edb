"""Tests for exchange clustering and the class bigram model, using a synthetic grammar."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.comparing import assert_rows, assert_results_equal
from tests.llm.corpora import WORDS, make_documents, edge_case_rows
from tickwarden.llm.class_model import (
    ClassModelSettings,
    score_with_class_model,
    train_class_model,
)
from tickwarden.llm.word_classes import (
    count_class_bigrams,
    fit_exchange_clusters,
    log_likelihood,
)

PARTS_OF_SPEECH = [WORDS[:4], WORDS[4:14], WORDS[14:20]]
SMALL_SETTINGS = ClassModelSettings(classes=6, own_words=20)


def make_sentences(rng, count):
    return " ".join(
        rng.choice(pos_words) for _ in range(count) for pos_words in PARTS_OF_SPEECH
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), b" "]


def test_exchange_clustering_converges_to_local_optimum():
    rng = np.random.default_rng(0)
    bigrams = rng.poisson(rng.gamma(0.3, 10, (15, 15))).astype(float)
    classes = fit_exchange_clusters(bigrams, 4, sweeps=50)
    best_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 4))
    for word, target_class in np.ndindex(14, 3):
        candidate_classes = np.where(
            np.arange(15) == word + 1, target_class + 1, classes
        )
        assert (
            log_likelihood(count_class_bigrams(bigrams, candidate_classes, 4))
            <= best_log_likelihood + 1e-6
        )


def test_model_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(0)
    corpus = make_documents(spark, [(i, make_sentences(rng, 20)) for i in range(100)])
    model = train_class_model(corpus, replace(SMALL_SETTINGS, classes=4))
    classes = {row.word: row.word_class for row in model.word_classes().collect()}
    assert sorted(
        [*{classes[word] for word in pos_words}] for pos_words in PARTS_OF_SPEECH
    ) == [[1], [2], [3]]
    text = make_sentences(rng, 30)
    held_out = make_documents(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    original_row, reversed_row = (
        score_with_class_model(held_out, model).orderBy("doc_id").collect()
    )
    assert (
        reversed_row.score
        < reversed_row.base_score
        == pytest.approx(original_row.base_score)
    )
    assert original_row.score > original_row.base_score
    assert original_row.perplexity == pytest.approx((4 * 10 * 6) ** (1 / 3), rel=0.1)


def test_counts_match_reference_and_broadcast_scores_match_join(spark):
    train_rows = edge_case_rows(100)
    test_rows = [*edge_case_rows(200), (1, "Unseen WORDS éÉ")]
    token_counts = Counter(token for _, text in train_rows for token in tokens(text))
    broadcast_scores, join_scores = (
        score_with_class_model(
            make_documents(spark, test_rows),
            train_class_model(make_documents(spark, train_rows), settings),
        )
        for settings in (SMALL_SETTINGS, replace(SMALL_SETTINGS, shipped_words=0))
    )

    def compute_expected(doc_tokens):
        base_score = sum(
            math.log10(
                (token_counts[token] + 1)
                / (token_counts.total() + len(token_counts) + 1)
            )
            for token in doc_tokens
        )
        return (
            len(doc_tokens),
            sum(token in token_counts for token in doc_tokens),
            base_score,
        )

    assert_rows(
        join_scores.drop("score", "perplexity"),
        [(doc_id, *compute_expected(tokens(text))) for doc_id, text in test_rows],
    )
    assert_results_equal(broadcast_scores, join_scores)


def test_next_token_probabilities_sum_to_one(spark):
    model = train_class_model(make_documents(spark, edge_case_rows()), SMALL_SETTINGS)
    tables = model.tables
    weights = np.bincount(
        tables.classes[: len(tables.unseen)], tables.unseen, SMALL_SETTINGS.classes
    )
    weights[0] = 1
    for rank, row in enumerate(
        sorted(
            model.word_classes().collect(), key=lambda row: (-row["count"], row.word)
        )
    ):
        weights[row.word_class] += row["count"] - SMALL_SETTINGS.discount * (
            rank >= SMALL_SETTINGS.own_words
        )
    np.testing.assert_allclose(10**tables.steps @ weights, 1)


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_class_model(make_documents(spark, []))
    row = score_with_class_model(make_documents(spark, [(1, "a b")]), model).first()
    assert (model.tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert score_with_class_model(make_documents(spark, []), model).count() == 0
