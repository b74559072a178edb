"""DuckDB SQL queries for the expected contents of the serving tables."""

from tickwarden.plans.common_sql import (
    WITH_COMMON,
    latest_fetches_sql,
    rolling_measures_sql,
)

_FIRST_FETCHES = "(FROM typed_bars WHERE fetched_at < '2024-03-01 00:00:00Z')"

SERVED_TABLE_SIZES = f"""{WITH_COMMON}
SELECT 'fills' AS table_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
    count(*) FILTER (is_busted) AS busted_count
FROM final_fills
UNION ALL SELECT 'market_analytics', count(*), count(DISTINCT symbol), NULL FROM clean_bars
UNION ALL SELECT 'surveillance_alerts', count(*), count(DISTINCT symbol), NULL FROM alerts
UNION ALL SELECT 'orders', count(*), count(DISTINCT symbol), NULL FROM distinct_events
"""

WAREHOUSE_AFTER_TWO_LOADS = f"""{WITH_COMMON}
SELECT dt, symbol, close, volume, vwap, volatility
FROM (
    SELECT *, 1 AS load_no FROM {rolling_measures_sql(latest_fetches_sql(_FIRST_FETCHES))}
    UNION ALL
    SELECT *, 2 FROM measures WHERE dt >= '2024-02-15'
)
WHERE length(symbol) <= 16 QUALIFY load_no = max(load_no) OVER (PARTITION BY dt, symbol)
"""

DAILY_SUMMARY = (
    f"{WITH_COMMON} SELECT dt, symbol, vwap, volatility AS vol FROM measures"
)
