"""DuckDB reference SQL for the data quality checks and profiling queries."""

from tickwarden.plans.common_sql import WITH_COMMON, millis_between_sql

_WITH_ORPHANS = f"""{WITH_COMMON},
orphans AS (FROM distinct_events WHERE order_id NOT IN (SELECT order_id FROM order_events WHERE event_type = 'NEW'))
"""

QUALITY_CHECK_RESULTS = f"""{_WITH_ORPHANS},
null_counts AS (
    SELECT 'market_bars.' || name AS subject, value AS observed
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (fetched_at))) FROM typed_bars) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_events.' || name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (parent_order_id))) FROM typed_events) ON COLUMNS(*))
)
SELECT 'no_nulls' AS check_name, subject, observed, observed = 0 AS passed FROM null_counts
UNION ALL SELECT 'non_empty', 'market_bars', count(*), count(*) > 0 FROM market_bars
UNION ALL SELECT 'non_empty', 'order_events', count(*), count(*) > 0 FROM order_events
UNION ALL SELECT 'has_new_parent', 'order_events', count(*), count(*) = 0 FROM orphans
"""

REFERENTIAL_INTEGRITY_CHECKS = """
SELECT *, observed = 0 AS passed
FROM (
    SELECT 'known_in_securities_master' AS check_name, 'order_events.symbol' AS subject, count(*) AS observed
    FROM order_events ANTI JOIN securities_master USING (symbol)
    UNION ALL
    SELECT 'known_in_market_bars', 'order_events.symbol', count(*)
    FROM order_events ANTI JOIN market_bars USING (symbol)
    UNION ALL
    SELECT 'known_in_securities_master', 'market_bars.symbol', count(*)
    FROM market_bars ANTI JOIN securities_master USING (symbol)
    UNION ALL
    SELECT 'known_in_order_events', 'order_labels.order_id', count(*)
    FROM order_labels ANTI JOIN order_events USING (order_id)
    UNION ALL
    SELECT 'known_in_order_events', 'trade_corrections.event_id', count(*)
    FROM trade_corrections ANTI JOIN order_events USING (event_id)
)
"""

ORPHAN_EVENTS = f"""{_WITH_ORPHANS}
SELECT event_id, order_id, account_id, symbol, event_type, event_time, dt FROM orphans
"""

LIFECYCLE_VIOLATIONS = f"""{_WITH_ORPHANS},
earliest AS (SELECT order_id, event_type AS kind, min(event_time) AS since FROM timed GROUP BY ALL),
offences AS (
    SELECT order_id, 'missing_new' AS violation FROM orphans
    UNION ALL
    SELECT order_id, 'repeated_new' FROM distinct_events WHERE event_type = 'NEW'
    QUALIFY row_number() OVER (PARTITION BY order_id) > 1
    UNION ALL
    SELECT order_id, 'before_new' FROM timed JOIN earliest USING (order_id) WHERE kind = 'NEW' AND event_time < since
    UNION ALL
    SELECT order_id, 'after_cancel' FROM timed JOIN earliest USING (order_id)
    WHERE kind = 'CANCEL' AND event_time > since
    UNION ALL
    SELECT order_id, 'unknown_type' FROM distinct_events WHERE event_type NOT IN ('NEW', 'MODIFY', 'CANCEL', 'FILL')
)
SELECT order_id, violation, count(*) AS event_count FROM offences GROUP BY ALL
"""

ROWS_BY_BOOKING_DAY = f"""{WITH_COMMON}
SELECT dt, count(*) AS raw_rows, count(*) - count(DISTINCT event_id) AS repeated_rows,
    count(DISTINCT event_id) AS silver_rows,
    count(DISTINCT event_id) FILTER (event_type = 'FILL') AS fill_rows,
    count(DISTINCT event_id) FILTER (event_time IS NULL) AS unreadable_time_rows,
    count(DISTINCT event_id) FILTER ((event_time AT TIME ZONE 'UTC')::DATE < dt) AS late_rows
FROM typed_events GROUP BY dt
"""

BAR_GAPS = f"""{WITH_COMMON}
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missing_days
FROM (SELECT symbol, dt, lead(dt) OVER (PARTITION BY symbol ORDER BY dt) AS next_dt FROM clean_bars)
JOIN (SELECT DISTINCT dt AS day FROM clean_bars) ON day > dt AND day < next_dt
GROUP BY symbol, dt
"""

RESTATED_BARS = f"""{WITH_COMMON}
SELECT symbol, dt, fetched_at, lag(close) OVER fetches AS old_close, close AS new_close,
    lag(volume) OVER fetches AS old_volume, volume AS new_volume
FROM (SELECT DISTINCT * FROM typed_bars WHERE dt IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL)
WINDOW fetches AS (PARTITION BY symbol, dt ORDER BY fetched_at)
QUALIFY old_close <> new_close OR old_volume <> new_volume
"""

HISTORY_INTEGRITY_CHECKS = """
SELECT *, current_count = 1 AND overlap_count = 0 AND gap_count = 0 AS is_sound
FROM (
    SELECT symbol, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
        count(*) FILTER (coalesce(valid_to, 'infinity') > next_from) AS overlap_count,
        count(*) FILTER (valid_to < next_from) AS gap_count
    FROM (SELECT *, lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS next_from FROM securities_master)
    GROUP BY symbol
)
"""

SYMBOL_SKEW = f"""{WITH_COMMON}
SELECT symbol, sum(size)::BIGINT AS event_count, sum(size) / sum(sum(size)) OVER () AS share,
    count(DISTINCT account_id) AS account_count, max(size) AS largest_group,
    (rank() OVER (ORDER BY sum(size) DESC))::INTEGER AS size_rank
FROM (SELECT symbol, account_id, bucket_start, count(*) AS size FROM traffic GROUP BY ALL) GROUP BY symbol
"""

# Exact reference values for the three approximate queries.
EXACT_ACTIVE_ACCOUNTS = """
SELECT symbol, count(*), count(DISTINCT account_id), count(DISTINCT order_id) FROM order_events GROUP BY symbol
"""

SORTED_CANCEL_LATENCIES = f"""{WITH_COMMON}
SELECT symbol, list(latency_ms ORDER BY latency_ms)
FROM (
    SELECT first(symbol ORDER BY event_time, symbol) FILTER (event_type = 'NEW') AS symbol,
        {millis_between_sql("min(event_time) FILTER (event_type = 'NEW')", "min(event_time) FILTER (event_type = 'CANCEL')")}
            AS latency_ms
    FROM timed GROUP BY order_id
)
WHERE latency_ms IS NOT NULL GROUP BY symbol
"""

HOT_ACCOUNT_SYMBOLS = """
SELECT account_id, symbol, count(*) AS approx_rows FROM order_events
GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM order_events)
"""
