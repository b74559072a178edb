"""DuckDB SQL queries for the model outputs that can be computed exactly."""

from tickwarden.plans.common_sql import WITH_COMMON

LATER_ORDERS_WITH_LABELS = f"""{WITH_COMMON}
SELECT order_id, label
FROM (SELECT order_id FROM timed GROUP BY ALL HAVING min(event_time) >= '2024-03-20 00:00:00Z')
LEFT JOIN order_labels USING (order_id)
"""

TRADING_STYLES = f"""{WITH_COMMON}
SELECT account_id, count(*) FILTER (event_type = 'CANCEL') / count(*) FILTER (event_type = 'NEW') AS cancel_ratio,
    avg(CASE WHEN event_type = 'NEW' AND quantity > 0 THEN ln(quantity) END) AS log_size
FROM distinct_events GROUP BY ALL HAVING log_size IS NOT NULL
"""

VOLATILITY_FIT = f"""{WITH_COMMON}
SELECT sector, count(*) AS sample_count, if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM (SELECT sector, volatility AS x, abs(lead(log_return) OVER (PARTITION BY symbol ORDER BY dt)) AS y FROM analytics)
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY sector
"""
