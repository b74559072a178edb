"""DuckDB reference SQL for the analyst reports and dashboard queries."""

from tickwarden.plans.common_sql import WITH_COMMON, sequenced_events_sql

ALERT_VOLUME = f"{WITH_COMMON} SELECT pattern, count(*) AS alert_count FROM alerts GROUP BY ALL ORDER BY 2 DESC, 1"

TOP_ACCOUNTS = f"""{WITH_COMMON}
SELECT account_id, count(*) AS alert_count, list(DISTINCT pattern ORDER BY pattern) AS patterns
FROM alerts GROUP BY ALL ORDER BY alert_count DESC, account_id LIMIT 20
"""

TOP_ALERTS = f"""{WITH_COMMON}
SELECT (row_number() OVER worst_first)::INTEGER AS alert_rank,
    order_id, pattern, account_id, symbol, risk_score, latency_ms, order_count
FROM alerts
WINDOW worst_first AS (ORDER BY round(risk_score, 9) DESC, order_id, pattern, account_id, symbol, latency_ms)
ORDER BY alert_rank LIMIT 50
"""

SCORE_DISTRIBUTION = f"""{WITH_COMMON}
SELECT pattern, band, count(*) AS alert_count, count(*) / sum(count(*)) OVER (PARTITION BY pattern) AS pattern_share
FROM (
    SELECT pattern, list_max([low FOR low IN [70, 75, 80, 85, 90, 95] IF low <= round(100 * risk_score, 7)]) AS band
    FROM alerts
)
GROUP BY pattern, band
"""

DATED_ALERTS = f"""{WITH_COMMON}
SELECT order_id, account_id, symbol, pattern, risk_score, latency_ms, order_count, dt FROM dated_alerts
"""

DAILY_ALERT_TREND = f"""{WITH_COMMON}
SELECT dt, pattern, symbol, count(*) AS alert_count, count(DISTINCT account_id) AS account_count,
    avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score
FROM dated_alerts GROUP BY ALL
"""

ALERTS_ON_OUTLIERS = f"""{WITH_COMMON}
SELECT symbol, dt, daily_return, count(pattern) AS alert_count, count(DISTINCT account_id) AS account_count,
    max(risk_score) AS max_risk_score
FROM moves LEFT JOIN dated_alerts USING (symbol, dt) WHERE is_outlier GROUP BY ALL
"""

SYMBOL_TREND = f"""{WITH_COMMON}
SELECT dt, close, vwap, volatility, spread_proxy FROM measures WHERE symbol = 'XQZETA' ORDER BY dt
"""

LATEST_SECTOR_VOLATILITY = f"""{WITH_COMMON}
SELECT sector, avg(volatility) AS avg_volatility, avg(spread_proxy) AS avg_spread
FROM analytics WHERE dt = (SELECT max(dt) FROM clean_bars) GROUP BY ALL ORDER BY avg_volatility DESC, sector NULLS FIRST
"""

BUSTED_TRADES = f"""{WITH_COMMON}
SELECT symbol, count(*) AS busted_count, sum(quantity)::BIGINT AS busted_quantity
FROM final_fills WHERE is_busted GROUP BY ALL ORDER BY busted_count DESC, symbol
"""

LIFECYCLE_SUMMARY = f"""{WITH_COMMON}
SELECT order_id, arg_min(account_id, sequence_no) AS account_id, arg_min(symbol, sequence_no) AS symbol,
    min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
    count(*) FILTER (event_type = 'MODIFY') AS modify_count,
    coalesce(sum(quantity) FILTER (event_type = 'FILL'), 0)::BIGINT AS filled_quantity,
    sum(price * quantity) FILTER (is_valued) / sum(quantity) FILTER (is_valued) AS avg_fill_price, final_status
FROM (
    SELECT *, event_type = 'FILL' AND price IS NOT NULL AND quantity > 0 AS is_valued
    FROM {sequenced_events_sql("distinct_events")}
)
GROUP BY order_id, final_status
"""

DAILY_ACTIVITY = f"""{WITH_COMMON}
SELECT account_id, dt, count(*) FILTER (event_type = 'NEW') AS new_count,
    count(*) FILTER (event_type = 'MODIFY') AS modify_count, count(*) FILTER (event_type = 'CANCEL') AS cancel_count,
    count(*) FILTER (event_type = 'FILL') AS fill_count, count(DISTINCT symbol) AS symbol_count,
    (count(*) - fill_count) / nullif(fill_count, 0) AS order_to_trade_ratio
FROM distinct_events WHERE dt IS NOT NULL AND event_type IN ('NEW', 'MODIFY', 'CANCEL', 'FILL')
GROUP BY account_id, dt
"""

NET_POSITIONS = f"""{WITH_COMMON}
SELECT *, (sum(bought - sold) OVER (PARTITION BY account_id, symbol ORDER BY dt))::BIGINT AS net_position
FROM (
    SELECT account_id, symbol, dt,
        sum(if(side = 'BUY', quantity, 0))::BIGINT AS bought, sum(if(side = 'SELL', quantity, 0))::BIGINT AS sold
    FROM final_fills WHERE NOT is_busted AND quantity IS NOT NULL AND dt IS NOT NULL AND side IN ('BUY', 'SELL')
    GROUP BY ALL
)
"""
