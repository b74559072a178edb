"""Test connected components, order chains and trade rings against brute-force Python implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from tests.building import START, make_event, frame
from tests.comparing import assert_rows
from tickwarden.operators import rings
from tickwarden.operators.chains import find_chain_roots
from tickwarden.operators.components import connected_components
from tickwarden.operators.rings import detect_trade_rings
from tickwarden.session import create_local_df


def brute_force_components(edges) -> dict:
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    for src, dst in edges:
        merged = {labels.get(src), labels.get(dst)}
        labels = {
            node: min(merged) if label in merged else label
            for node, label in labels.items()
        }
    return labels


def walk_to_root(order_id, parents) -> tuple:
    for depth in range(len(parents) + 1):
        if parents.get(order_id) is None:
            return order_id, depth
        order_id = parents[order_id]
    return None, None


def brute_force_rings(fills) -> list[tuple]:
    def trade_key(fill):
        return (
            fill["symbol"],
            fill["price"],
            fill["quantity"],
            (fill["event_time"] - START).total_seconds() // 10,
        )

    buckets_by_pair = defaultdict(set)
    for buy, sell in permutations(fills, 2):
        if (
            (buy["side"], sell["side"]) == ("BUY", "SELL")
            and trade_key(buy) == trade_key(sell)
            and None not in trade_key(buy)
        ):
            buckets_by_pair[tuple(sorted((buy["account_id"], sell["account_id"])))].add(
                trade_key(buy)[-1]
            )
    ring_by_account = brute_force_components(
        [pair for pair, buckets in buckets_by_pair.items() if len(buckets) > 1]
    )
    ring_sizes = Counter(ring_by_account.values())
    return [
        (account, ring, ring_sizes[ring]) for account, ring in ring_by_account.items()
    ]


def test_connected_components_of_long_path_star_and_random_edges(spark, either_route):
    rng = Random(0)
    path = rng.sample(range(40), 40)
    random_edges = [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(30)
    ]
    edges = [
        *zip(path, path[1:]),
        *[(150, leaf) for leaf in range(100, 170)],
        *random_edges,
        (999, 999),
    ]
    components = connected_components(
        create_local_df(spark, edges * 2, "one int, other int"), "one", "other"
    )
    assert_rows(components, brute_force_components(edges).items())


def test_chains_resolve_to_root_unless_they_reach_a_cycle(spark, either_route):
    parents = {
        **{f"long {i}": f"long {i + 1}" for i in range(150)},
        **{f"fan {i}": "long 70" for i in range(60)},
        **{f"cycle {i}": f"cycle {(i + 1) % 8}" for i in range(8)},
        "tail": "cycle 3",
        "itself": "itself",
        "alone": None,
    }
    events = [
        make_event(order_id, "NEW", 0, parent_order_id=parent_id)
        for order_id, parent_id in parents.items()
    ]
    conflicting_events = [
        make_event("fan 1", "FILL", 1),
        make_event("fan 2", "FILL", 1, parent_order_id="sorts later"),
    ]
    expected = [(order_id, *walk_to_root(order_id, parents)) for order_id in parents]
    assert_rows(find_chain_roots(frame(spark, events + conflicting_events)), expected)


@pytest.mark.parametrize("most_accounts, most_fills", [(9, 20), (40, 70)])
def test_rings_match_brute_force(spark, most_accounts, most_fills):
    """Use many small markets with disjoint accounts to cover both high-activity accounts and many-participant trades."""
    rng = Random(0)

    def generate_fills(symbol):
        num_accounts = rng.randint(2, most_accounts)
        num_buckets = rng.randint(2, 5)
        return [
            make_event(
                "O",
                "FILL",
                10 * rng.randrange(num_buckets) + rng.random(),
                account_id=f"{symbol}/{rng.randrange(num_accounts)}",
                symbol=symbol,
                side=rng.choice(["BUY", "SELL", "BUY", "SELL", "sell"]),
                quantity=rng.choice([100, 100, 100, 100, 200, None]),
            )
            for _ in range(rng.randint(4, most_fills))
        ]

    markets = [generate_fills(str(i)) for i in range(600)]
    expected = [member for fills in markets for member in brute_force_rings(fills)]
    assert len(expected) > 100
    assert_rows(
        detect_trade_rings(frame(spark, [fill for fills in markets for fill in fills])),
        expected,
    )


def test_single_trade_with_many_participants_does_not_link_accounts(
    spark, either_route
):
    def make_fills(seconds, accounts):
        return [
            make_event(
                "O",
                "FILL",
                seconds,
                account_id=f"A{account}",
                side=["BUY", "SELL"][account % 2],
            )
            for account in accounts
        ]

    fills = [
        *make_fills(0, range(500)),
        *make_fills(10, [3, 4, 6]),
        *make_fills(20, [7, 9]),
    ]
    assert_rows(
        detect_trade_rings(frame(spark, fills)),
        [("A3", "A3", 3), ("A4", "A3", 3), ("A6", "A3", 3)],
    )


@pytest.mark.parametrize(
    "small, large",
    [((100, 6), (900, 6)), ((30, 30), (90, 90))],
    ids=["crowded", "square"],
)
def test_ring_detection_scales_linearly_with_fills_in_dense_market(
    spark, monkeypatch, small, large
):
    """Every account takes a random side in every trade, so 9x the fills would produce 27x or 81x the pairs."""
    row_counts, rng = [], Random(0)
    for name in ("materialize", "_met_twice"):
        original = getattr(rings, name)
        monkeypatch.setattr(
            rings,
            name,
            lambda df, original=original: row_counts.append(df.count()) or original(df),
        )

    def count_processed_rows(num_accounts, num_trades):
        row_counts.clear()
        fills = [
            make_event(
                "O",
                "FILL",
                10 * trade,
                account_id=f"A{account}",
                side=rng.choice(["BUY", "SELL"]),
            )
            for account in range(num_accounts)
            for trade in range(num_trades)
        ]
        assert_rows(
            detect_trade_rings(frame(spark, fills)),
            [(f"A{account}", "A0", num_accounts) for account in range(num_accounts)],
        )
        return sum(row_counts)

    assert count_processed_rows(*large) <= 12 * count_processed_rows(*small)
