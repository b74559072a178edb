"""DuckDB SQL queries for the expected market and execution metrics."""

from tickwarden.plans.common_sql import WITH_COMMON, rolling_measures_sql

DAILY_OHLCV = f"""{WITH_COMMON}
SELECT symbol, (bar_time AT TIME ZONE 'UTC')::DATE AS dt, first(open ORDER BY bar_time) AS open, max(high) AS high,
    min(low) AS low, last(close ORDER BY bar_time) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM clean_intraday GROUP BY ALL
"""

INTRADAY_MEASURES = f"""{WITH_COMMON}
SELECT symbol, bar_time, close, log_return, vwap, volatility, spread_proxy FROM {rolling_measures_sql("clean_intraday", "bar_time")}
"""

ITERATIVE_OUTLIERS = f"""{WITH_COMMON},
tests AS (
    SELECT symbol, dt, daily_return, 1 AS flagged_round, is_outlier FROM moves WHERE daily_return IS NOT NULL
    UNION ALL
    SELECT symbol, dt, daily_return, flagged_round + 1,
        coalesce(abs(daily_return) > 3 * stddev_samp(daily_return) OVER (PARTITION BY symbol), false)
    FROM (FROM tests QUALIFY bool_or(is_outlier) OVER (PARTITION BY symbol)) WHERE NOT is_outlier
)
SELECT * EXCLUDE (is_outlier) FROM tests WHERE is_outlier
"""

REFRESHED_MEASURES = f"""{WITH_COMMON}
SELECT symbol, dt, close, volume, vwap, volatility FROM measures
QUALIFY max(fetched_at) OVER (PARTITION BY symbol ORDER BY dt ROWS 20 PRECEDING) >= '2024-03-25 00:00:00Z'
"""

EXECUTIONS_VS_MARKET = f"""{WITH_COMMON}
SELECT symbol, dt, count(*) AS fill_count, sum(quantity)::BIGINT AS executed_quantity,
    sum(price * quantity) / sum(quantity) AS executed_vwap, close AS market_close,
    sum(quantity) / nullif(volume, 0) AS participation,
    if(close IS NULL, NULL, count(*) FILTER (price < low OR price > high)) AS off_range_fills
FROM final_fills LEFT JOIN clean_bars USING (symbol, dt)
WHERE NOT is_busted AND price IS NOT NULL AND quantity > 0 AND dt IS NOT NULL
GROUP BY symbol, dt, close, volume
"""

FILLS_VS_PREVAILING_BAR = f"""{WITH_COMMON}
SELECT event_id, symbol, event_time, price, bar_time, close AS bar_close,
    10000 * (price - close) / nullif(close, 0) AS deviation_bps
FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM fills WHERE price IS NOT NULL)
JOIN (SELECT *, (bar_time AT TIME ZONE 'UTC')::DATE AS day FROM clean_intraday) USING (symbol, day)
WHERE bar_time + INTERVAL 5 MINUTE <= event_time
QUALIFY bar_time = max(bar_time) OVER (PARTITION BY event_id)
"""

FILLS_WITH_AS_OF_SECURITY = f"""{WITH_COMMON}
SELECT event_id, fills.symbol, dt, valid_from, name, sector, status
FROM fills LEFT JOIN securities_master held
    ON held.symbol = fills.symbol AND valid_from <= dt AND dt < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC) = 1
"""
