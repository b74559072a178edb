"""Test every deterministic query against its DuckDB reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tickwarden.operators.skew import HOT_ROWS_SETTING
from tickwarden.plans import (
    audits,
    audits_sql,
    corrections,
    corrections_sql,
    dashboards,
    dashboards_sql,
    layers,
    layers_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    market,
    market_sql,
    serving,
    serving_sql,
    surveillance,
    surveillance_sql,
)

STATEMENTS = {
    layers.batch_run_all_layers: layers_sql.SIZES_AFTER_ONE_RUN,
    layers.batch_rerun_after_stop: layers_sql.SIZES_AFTER_A_RERUN,
    layers.conform_bar_downloads: layers_sql.DOWNLOADED_BARS,
    layers.price_history_backfill: layers_sql.BACKFILLED_BARS,
    layers.bronze_market: layers_sql.TYPED_BARS,
    layers.bronze_orders: layers_sql.TYPED_EVENTS,
    layers.silver_market: layers_sql.CLEAN_BARS,
    layers.silver_orders: layers_sql.SEQUENCED_EVENTS,
    layers.silver_securities: layers_sql.SECURITIES_AFTER_LATEST_SNAPSHOT,
    layers.securities_history_replay: layers_sql.SECURITIES_AFTER_ALL_SNAPSHOTS,
    layers.gold_market_analytics: layers_sql.MARKET_ANALYTICS,
    layers.gold_fills: layers_sql.FILLS,
    layers.gold_surveillance_alerts: layers_sql.SCORED_ALERTS,
    layers.incremental_silver_orders: layers_sql.CHANGES_OF_SECOND_LANDING,
    layers.incremental_surveillance_alerts: layers_sql.SCORED_ALERTS,
    layers.incremental_order_deliveries: layers_sql.OUTCOMES_OF_ALL_DELIVERIES,
    surveillance.detect_spoofing: surveillance_sql.SPOOFED_ORDERS,
    surveillance.spoofing_with_opposite_fill: surveillance_sql.SUSPECTS_WITH_OPPOSITE_FILLS,
    surveillance.detect_wash_trades: surveillance_sql.WASH_TRADE_ORDERS,
    surveillance.wash_trades_by_distance: surveillance_sql.FILLS_WITH_COUNTERPARTS,
    surveillance.detect_rapid_ordering: surveillance_sql.RAPID_ORDERS,
    surveillance.rapid_order_bursts: surveillance_sql.BURSTS,
    surveillance.rapid_ordering_trailing: surveillance_sql.TRAILING_BURSTS,
    surveillance.order_burst_sessions: surveillance_sql.BURST_SESSIONS,
    surveillance.layering_price_ladders: surveillance_sql.PRICE_LADDERS,
    surveillance.alerts_scored_in_pandas: layers_sql.SCORED_ALERTS,
    surveillance.order_chain_roots: surveillance_sql.CHAIN_ROOTS,
    surveillance.matched_trade_rings: surveillance_sql.TRADE_RINGS,
    surveillance.detection_precision_recall: surveillance_sql.DETECTION_QUALITY,
    surveillance.detection_errors: surveillance_sql.DETECTION_ERRORS,
    surveillance.spoofing_threshold_sweep: surveillance_sql.SPOOFING_QUALITY_GRID,
    surveillance.wash_window_sweep: surveillance_sql.WASH_QUALITY_BY_WIDTH,
    surveillance.rapid_window_sweep: surveillance_sql.BURST_QUALITY_GRID,
    audits.quality_gate_report: audits_sql.QUALITY_CHECK_RESULTS,
    audits.cross_table_integrity: audits_sql.REFERENTIAL_INTEGRITY_CHECKS,
    audits.orphan_order_events: audits_sql.ORPHAN_EVENTS,
    audits.order_lifecycle_violations: audits_sql.LIFECYCLE_VIOLATIONS,
    audits.order_layer_reconciliation: audits_sql.ROWS_BY_BOOKING_DAY,
    audits.missing_bar_days: audits_sql.BAR_GAPS,
    audits.bar_revisions: audits_sql.RESTATED_BARS,
    audits.securities_master_audit: audits_sql.HISTORY_INTEGRITY_CHECKS,
    audits.symbol_skew_profile: audits_sql.SYMBOL_SKEW,
    audits.approx_hot_account_symbols: audits_sql.HOT_ACCOUNT_SYMBOLS,
    corrections.apply_trade_corrections: corrections_sql.CORRECTED_FILLS,
    corrections.fills_as_of_version: corrections_sql.FILLS_AT_THIRD_VERSION,
    corrections.fills_version_history: corrections_sql.VERSION_HISTORY,
    corrections.fills_compact_history: corrections_sql.COMPACTED_HISTORY,
    corrections.correction_audit_trail: corrections_sql.AUDIT_TRAIL,
    corrections.wash_alerts_after_busts: corrections_sql.RECHECKED_WASH_ALERTS,
    market.daily_ohlcv_rollup: market_sql.DAILY_OHLCV,
    market.intraday_rolling_analytics: market_sql.INTRADAY_MEASURES,
    market.iterative_return_outliers: market_sql.ITERATIVE_OUTLIERS,
    market.incremental_market_analytics: market_sql.REFRESHED_MEASURES,
    market.executed_vwap_vs_market: market_sql.EXECUTIONS_VS_MARKET,
    market.fills_vs_prevailing_bar: market_sql.FILLS_VS_PREVAILING_BAR,
    market.fills_point_in_time_securities: market_sql.FILLS_WITH_AS_OF_SECURITY,
    dashboards.alert_volume_by_pattern: dashboards_sql.ALERT_VOLUME,
    dashboards.top_flagged_accounts: dashboards_sql.TOP_ACCOUNTS,
    dashboards.top_severity_alerts: dashboards_sql.TOP_ALERTS,
    dashboards.risk_score_distribution: dashboards_sql.SCORE_DISTRIBUTION,
    dashboards.alert_detail: dashboards_sql.DATED_ALERTS,
    dashboards.alert_daily_trend: dashboards_sql.DAILY_ALERT_TREND,
    dashboards.alerts_on_outlier_days: dashboards_sql.ALERTS_ON_OUTLIERS,
    dashboards.symbol_trend: dashboards_sql.SYMBOL_TREND,
    dashboards.sector_volatility_latest: dashboards_sql.LATEST_SECTOR_VOLATILITY,
    dashboards.busted_trades_by_symbol: dashboards_sql.BUSTED_TRADES,
    dashboards.order_lifecycle_summary: dashboards_sql.LIFECYCLE_SUMMARY,
    dashboards.account_daily_activity: dashboards_sql.DAILY_ACTIVITY,
    dashboards.account_net_positions: dashboards_sql.NET_POSITIONS,
    serving.register_serving_tables: serving_sql.SERVED_TABLE_SIZES,
    serving.warehouse_upsert: serving_sql.WAREHOUSE_AFTER_TWO_LOADS,
    serving.daily_symbol_summary: serving_sql.DAILY_SUMMARY,
    live.stream_order_counts: live_sql.LIVE_COUNTS,
    live.stream_order_counts_restart: live_sql.LIVE_COUNTS,
    live.order_counts_backfill: live_sql.HISTORICAL_COUNTS,
    live.stream_late_arrivals: live_sql.LATE_ARRIVALS,
    live.stream_dedup_events: live_sql.DISTINCT_LIVE_EVENTS,
    live.stream_activity_sessions: live_sql.ACTIVITY_SESSIONS,
    live.stream_order_status: live_sql.ORDER_STATUS,
    live.stream_spoofing_alerts: live_sql.LIVE_SPOOFING,
    live.stream_wash_trade_alerts: live_sql.LIVE_WASH_TRADES,
    live.stream_rapid_order_bursts: live_sql.LIVE_BURSTS,
    live.stream_sector_turnover: live_sql.SECTOR_TURNOVER,
    live.stream_trade_corrections: live_sql.EFFECTIVE_CORRECTIONS,
    live.stream_feed_to_gold: live_sql.ORDER_OUTCOMES,
    learning.volatility_forecast_model: learning_sql.VOLATILITY_FIT,
}

ORDERED_QUERIES = {
    dashboards.alert_volume_by_pattern,
    dashboards.top_flagged_accounts,
    dashboards.top_severity_alerts,
    dashboards.symbol_trend,
    dashboards.sector_volatility_latest,
    dashboards.busted_trades_by_symbol,
}

# Results must not depend on the hot key threshold, partitioning, join strategy, session time zone or ANSI mode.
NON_DEFAULT_SPARK_CONF = {
    HOT_ROWS_SETTING: "8",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}

SCENARIOS = {
    "sample": ("sample_folder", {}),
    "awkward": ("awkward_folder", {}),
    "unusual": ("awkward_folder", NON_DEFAULT_SPARK_CONF),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def results(request, spark) -> Iterator[tuple[str, dict]]:
    """Yield the data folder and a future per selected query. Queries run concurrently, as each leaves most cores idle."""
    fixture_name, spark_conf = SCENARIOS[request.param]
    folder = request.getfixturevalue(fixture_name)
    session = spark.newSession()
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["results"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield folder, {
        query: pool.submit(lambda query_fn: query_fn(session, folder).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(results, query):
    folder, futures = results
    result = futures[query].result()
    assert_matches_sql(
        result, STATEMENTS[query], folder, ordered=query in ORDERED_QUERIES
    )
    assert result.num_rows, "the tables give this query nothing to find"
