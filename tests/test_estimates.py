"""Test approximate and ML queries against exact values and holdout labels."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.building import time_at, make_event, frame
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_results_equal,
    run_sql,
    collect_tuples,
)
from tickwarden.models.abuse import score_holdout_orders
from tickwarden.models.peers import assign_peer_groups
from tickwarden.operators.profiles import LATENCY_PERCENTILES, estimate_active_accounts
from tickwarden.plans import audits, audits_sql, learning, learning_sql
from tickwarden.sources.raw import RawData
from tickwarden.sources.schemas import ORDER_LABELS


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = {
        symbol: counts
        for symbol, *counts in collect_tuples(
            run_sql(audits_sql.EXACT_ACTIVE_ACCOUNTS, folder)
        )
    }
    estimated = {
        symbol: counts
        for symbol, *counts in collect_tuples(
            audits.approx_active_accounts(spark, folder)
        )
    }
    assert estimated.keys() == exact.keys()
    for symbol, (row_count, *distinct_counts) in exact.items():
        assert estimated[symbol] == [
            row_count,
            *[pytest.approx(count, rel=0.05, abs=1) for count in distinct_counts],
        ]


def test_distinct_counts_ignore_duplicates_and_row_order(spark, sample_folder):
    events = RawData(spark, sample_folder).order_events()
    shuffled = events.union(events).repartition(7)
    assert_results_equal(
        estimate_active_accounts(shuffled).drop("raw_rows"),
        estimate_active_accounts(events).drop("raw_rows"),
    )


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = dict(collect_tuples(run_sql(audits_sql.SORTED_CANCEL_LATENCIES, folder)))
    estimated = collect_tuples(audits.approx_cancel_latency_quantiles(spark, folder))
    assert {row[0]: row[1] for row in estimated} == {
        symbol: len(latencies) for symbol, latencies in exact.items()
    }
    for symbol, count, *values in estimated:
        assert values == sorted(values)
        for percentile, value in zip(LATENCY_PERCENTILES, values, strict=True):
            ranks = range(
                bisect_left(exact[symbol], value) + 1,
                bisect_right(exact[symbol], value) + 1,
            )
            assert any(
                abs(rank - percentile * count / 100) <= 0.01 * count + 1
                for rank in ranks
            )


def test_abuse_classifier_meets_holdout_auc_threshold(spark, sample_folder):
    scores = learning.abuse_classifier(spark, sample_folder).toArrow().to_pandas()
    holdout = run_sql(learning_sql.LATER_ORDERS_WITH_LABELS, sample_folder).to_pandas()
    assert sorted(scores.order_id) == sorted(holdout.order_id)
    assert scores.abuse_score.between(0, 1).all()

    labelled = pd.merge(scores, holdout.dropna())
    ranks = labelled.abuse_score.rank()[labelled.label == "abuse"]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(labelled) - len(ranks))
    assert auc >= 0.9


def score_with_labels(spark, labels):
    orders = {
        "early quick": (0, 0.1),
        "early slow": (0, 30),
        "late quick": (900, 0.1),
        "late slow": (900, 30),
    }
    events = [
        make_event(
            order_id, event_type, start + delay, quantity=5000, account_id=order_id
        )
        for order_id, (start, latency) in orders.items()
        for event_type, delay in (("NEW", 0), ("CANCEL", latency))
    ]
    labels_df = frame(
        spark,
        [{"order_id": order_id, "label": label} for order_id, label in labels.items()],
        ORDER_LABELS,
    )
    return dict(
        collect_tuples(
            score_holdout_orders(frame(spark, events), labels_df, time_at(900))
        )
    )


def test_holdout_labels_do_not_leak_into_scores(spark):
    train_labels = {"early quick": "abuse", "early slow": "normal"}
    scores = score_with_labels(spark, train_labels)
    assert scores["late quick"] > 0.5 > scores["late slow"]
    assert (
        score_with_labels(
            spark, train_labels | {"late quick": "normal", "late slow": "abuse"}
        )
        == scores
    )


@pytest.mark.parametrize("label, score", [(None, 0.5), ("normal", 0.0), ("abuse", 1.0)])
def test_orders_are_scored_even_if_a_class_is_missing(spark, label, score):
    assert score_with_labels(spark, {"early quick": label} if label else {}) == {
        "late quick": score,
        "late slow": score,
    }


def squared_distances(points, groups):
    centroids = np.array(
        [points[groups == group].mean(axis=0) for group in np.unique(groups)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_peer_groups_converge_with_inertia_near_best_kmeans_restart(spark, folder):
    result = learning.account_peer_groups(spark, folder).toArrow()
    assert_matches_sql(
        result.drop_columns("peer_group"), learning_sql.TRADING_STYLES, folder
    )
    features = np.column_stack([result["cancel_ratio"], result["log_size"]])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    groups = result["peer_group"].to_numpy()
    assert set(groups) == {0, 1, 2}
    distances = squared_distances(points, groups)
    assert (distances.argmin(axis=1) == groups).mean() >= 0.95

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 3, replace=False)
        trial_distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(30):
            trial_distances = squared_distances(points, trial_distances.argmin(axis=1))
        return trial_distances.min(axis=1).sum()

    assert distances[np.arange(len(points)), groups].sum() <= 1.25 * min(
        map(compute_kmeans_inertia, range(200))
    )


@pytest.mark.parametrize(
    "sizes", [[], [100], [100, 100, 900], [100] * 300 + [200, 900]]
)
def test_up_to_three_distinct_styles_get_separate_peer_groups(spark, sizes):
    events = [
        make_event("O", "NEW", 0, account_id=str(i), quantity=size)
        for i, size in enumerate(sizes)
    ]
    grouped = assign_peer_groups(
        frame(
            spark,
            [*events, make_event("O", "NEW", 0, account_id="sizeless", quantity=0)],
        )
    )
    assert_rows(
        grouped.groupBy("peer_group").count().select("count"),
        [(count,) for count in Counter(sizes).values()],
    )
