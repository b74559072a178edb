"""Detect wash-trading rings: accounts that repeatedly take opposite sides of identical trades.

A trade is identified by symbol, price, quantity and time bucket. Two accounts are linked if they take opposite sides
of two trades in different buckets, and a ring is a connected component of the resulting graph.

Joining every buyer of a popular trade to every seller would be quadratic. Two steps avoid this without missing any
ring:

1. Each account is compared only with the most active account on the other side of each trade. The most active one
   that it matches in two buckets becomes its anchor. Accounts that share an anchor, such as frequent traders in a
   liquid market, are already connected and are never compared with each other.
2. Any remaining link is a 4-cycle of two accounts and two trades, which only needs to be found from its highest-degree
   vertex (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985). This avoids expanding a popular
   trade for each of its low-activity accounts, or a market maker's history for each of its small trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    when,
)

from tickwarden.functions.clock import bucket_start
from tickwarden.functions.events import BUY, FILL, SELL, is_type, on_side
from tickwarden.operators.components import connected_components
from tickwarden.operators.merging import union_by_name
from tickwarden.operators.skew import SkewAwareGroups
from tickwarden.operators.timelines import filter_valid_times
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.scratch import materialize

_TRADE_KEY = ("bucket_start", "symbol", "price", "quantity")


def detect_trade_rings(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each linked account with its ring ID (the minimum account ID in the ring) and ring size."""
    participants = materialize(
        _filter_repeat_participants(
            materialize(get_trade_participants(events, settings))
        )
    )
    anchors = materialize(_find_anchors(participants))
    cross_anchor_trades = materialize(
        _filter_cross_anchor_trades(participants, anchors)
    )
    links = union_by_name(
        anchors,
        _find_links_by_account(cross_anchor_trades),
        _find_links_by_trade(cross_anchor_trades),
    )
    members = connected_components(links, "account_id", "partner").toDF(
        "account_id", "ring_id"
    )
    return SkewAwareGroups.of(members, "ring_id").totals(ring_size=count("*")).rows()


def get_trade_participants(
    events: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Return the distinct participants (account and side) of trades that have both sides and multiple accounts."""
    fills = events.filter(is_type(FILL) & col("side").isin(BUY, SELL))
    participants = (
        fills.filter("price IS NOT NULL AND quantity IS NOT NULL")
        .withColumn(
            "bucket_start", bucket_start("event_time", settings.wash_window_sec)
        )
        .select(*extra_cols, "account_id", on_side(BUY).alias("buys"), *_TRADE_KEY)
    )
    two_sided = _filter_opposing_accounts(
        SkewAwareGroups.of(
            filter_valid_times(participants, "bucket_start"),
            *_TRADE_KEY,
            like=participants,
        )
    )
    return two_sided.unique(["account_id", "buys", *extra_cols]).rows()


def _filter_repeat_participants(participants: DataFrame) -> DataFrame:
    """Keep accounts that trade in more than one bucket, adding each account's row count as ``account_size``."""
    accounts = SkewAwareGroups.of(participants, "account_id").totals(
        earliest=F.min("bucket_start"),
        latest=F.max("bucket_start"),
        account_size=count("*"),
    )
    return accounts.rows().filter("earliest < latest").drop("earliest", "latest")


def _find_anchors(participants: DataFrame) -> DataFrame:
    """Return each account's anchor as ``partner``, if it has one that is more active than itself."""
    is_buy = col("buys")
    activity_rank = struct("account_size", "account_id")
    trades = SkewAwareGroups.of(participants, *_TRADE_KEY).totals(
        buyer=F.max(when(is_buy, activity_rank)),
        seller=F.max(when(~is_buy, activity_rank)),
    )
    pairs = trades.rows().withColumn(
        "partner", when(is_buy, col("seller")).otherwise(col("buyer"))
    )
    links = _met_twice(pairs.filter(col("partner") > activity_rank))
    return links.groupBy("account_id").agg(
        F.max("partner")["account_id"].alias("partner")
    )


def _filter_cross_anchor_trades(
    participants: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Keep trades with ``outsiders``: participants whose anchor differs from that of the most active participant."""
    with_anchors = SkewAwareGroups.of(participants, "account_id").lookup(anchors).rows()
    anchor = coalesce("partner", "account_id")
    return (
        SkewAwareGroups.of(with_anchors, *_TRADE_KEY, like=participants)
        .totals(lead=max_by(anchor, struct("account_size", "account_id")))
        .transform(
            lambda df: df.select(
                *participants.columns, (anchor != col("lead")).alias("is_outsider")
            )
        )
        .totals(outsiders=count_if("is_outsider"))
        .rows()
        .filter("outsiders > 0")
    )


def _find_links_by_account(participants: DataFrame) -> DataFrame:
    """Find links whose highest-degree vertex is an account with the same partner in two lower-degree trades."""
    partners = participants.selectExpr(
        *_TRADE_KEY,
        "NOT buys AS buys",
        "is_outsider AS seeks",
        "account_id AS partner",
        "account_size AS partner_size",
    )
    # The ``seeks`` join key restricts matches to pairs with at least one outsider.
    keyed = participants.withColumn(
        "seeks", expr("explode(if(is_outsider, array(true, false), array(true)))")
    )
    pairs = keyed.filter("outsiders < account_size").join(
        partners, [*_TRADE_KEY, "buys", "seeks"]
    )
    return _met_twice(pairs.filter("partner_size <= account_size"))


def _find_links_by_trade(participants: DataFrame) -> DataFrame:
    """Find links whose highest-degree vertex is a trade with lower-degree accounts that share a second trade.

    Accounts are grouped by whether they keep or switch sides in the second trade. Within a group, every buyer is linked
    to every seller, so linking each account to the minimum account ID gives the same components with far fewer edges.
    """
    trade = struct(*_TRADE_KEY, "outsiders")
    second_trades = participants.select(
        "account_id", trade.alias("second"), col("buys").alias("buys_too")
    )
    trade_pairs = (
        participants.filter("outsiders >= account_size")
        .join(second_trades, "account_id")
        .filter("second.bucket_start != bucket_start AND second.outsiders <= outsiders")
        .select(
            *_TRADE_KEY,
            "second",
            expr("buys = buys_too AS keeps_side"),
            "account_id",
            "buys",
        )
    )
    two_sided = _filter_opposing_accounts(
        SkewAwareGroups.of(
            materialize(trade_pairs), *_TRADE_KEY, "second", "keeps_side"
        )
    )
    return (
        two_sided.totals(partner=F.min("account_id"))
        .rows()
        .select("account_id", "partner")
    )


def _met_twice(pairs: DataFrame) -> DataFrame:
    """Return the (account, partner) pairs that occur in more than one bucket."""
    has_multiple_buckets = (F.min("bucket_start") < F.max("bucket_start")).alias(
        "again"
    )
    return (
        pairs.groupBy("account_id", "partner")
        .agg(has_multiple_buckets)
        .filter("again")
        .drop("again")
    )


def _filter_opposing_accounts(groups: SkewAwareGroups) -> SkewAwareGroups:
    """Keep the groups in which different accounts take opposite sides."""
    return groups.having(
        expr("any_buys AND NOT all_buy AND least < greatest"),
        any_buys=F.max("buys"),
        all_buy=F.min("buys"),
        least=F.min("account_id"),
        greatest=F.max("account_id"),
    )
