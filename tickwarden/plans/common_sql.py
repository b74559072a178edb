"""Shared CTEs and SQL builders for the DuckDB reference queries. Raw tables are referenced by their original names."""

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d:\d\d)"


def iso_date_sql(expr: str) -> str:
    """Build an expression that parses ``expr`` as an ISO date, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE}') THEN try_cast({expr} AS DATE) END"


def bucket_start_sql(width_sec: int | str) -> str:
    """Build an expression for the start of an event's epoch-aligned time bucket."""
    return f"to_timestamp(floor(epoch(date_trunc('second', event_time)) / {width_sec}) * {width_sec})"


def latest_fetches_sql(bars: str, time_column: str = "dt") -> str:
    """Build a subquery that deduplicates ``bars`` to the latest valid fetch per symbol and ``time_column``."""
    return f"""(
        SELECT * FROM {bars} WHERE {time_column} IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, {time_column} ORDER BY fetched_at DESC) = 1
    )"""


def rolling_measures_sql(clean_bars: str, time_column: str = "dt") -> str:
    """Build a subquery that adds rolling VWAP, rolling volatility and a spread proxy to ``clean_bars``."""
    return f"""(
        SELECT *, sum(close * volume) OVER recent / nullif(sum(volume) OVER recent, 0) AS vwap,
            stddev_samp(log_return) OVER recent AS volatility, (high - low) / nullif(close, 0) AS spread_proxy
        FROM (
            SELECT *, CASE WHEN close / nullif(prev_close, 0) > 0 THEN ln(close / prev_close) END AS log_return
            FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY {time_column}) AS prev_close FROM {clean_bars})
        )
        WINDOW recent AS (PARTITION BY symbol ORDER BY {time_column} ROWS 19 PRECEDING)
    )"""


def sequenced_events_sql(events: str) -> str:
    """Build a subquery that adds a per-order sequence number and final order status to deduplicated ``events``."""
    return f"""(
        SELECT *, (row_number() OVER life)::INTEGER AS sequence_no,
            last_value(if(event_type IN ('FILL', 'CANCEL'), event_type, 'OPEN')) OVER life AS final_status
        FROM {events}
        WINDOW life AS (
            PARTITION BY order_id ORDER BY event_time NULLS FIRST, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        )
    )"""


def wash_fills_sql(fills: str) -> str:
    """Build a subquery that selects the ``fills`` that are part of a wash trade."""
    return f"""(
        SELECT *, {bucket_start_sql(10)} AS bucket_start FROM {fills} WHERE price IS NOT NULL AND event_time IS NOT NULL
        WINDOW level AS (PARTITION BY account_id, symbol, price, {bucket_start_sql(10)})
        QUALIFY bool_or(side = 'BUY') OVER level AND bool_or(side = 'SELL') OVER level
    )"""


def sessionize_sql(events: str) -> str:
    """Build a subquery that assigns session numbers to ``events`` per account and symbol."""
    return f"""(
        SELECT *, count(*) FILTER (quiet_ms > 45000) OVER (PARTITION BY account_id, symbol ORDER BY event_time)
            AS session_no
        FROM (
            SELECT *, {millis_between_sql("lag(event_time) OVER own", "event_time")} AS quiet_ms FROM {events}
            WINDOW own AS (PARTITION BY account_id, symbol ORDER BY event_time)
        )
    )"""


def millis_between_sql(start: str, end: str) -> str:
    """Build an expression for the fractional milliseconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1000)"


TYPED_ORDER_LOG = f"""
    SELECT * REPLACE (
        CASE
            WHEN regexp_full_match(event_time, '{_DATE}{_TIME}') THEN try_cast(event_time || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(event_time, '{_DATE}{_TIME}{_OFFSET}') THEN try_cast(event_time AS TIMESTAMPTZ)
        END AS event_time,
        {iso_date_sql("dt")} AS dt
    )
    FROM order_events
"""
_BOOKED_FEED = "SELECT * EXCLUDE (file_no), event_time::DATE AS dt, NULL AS parent_order_id FROM order_stream"

_DERIVED_CTES = f"""
distinct_events AS (SELECT DISTINCT * FROM typed_events),
timed AS (SELECT * FROM distinct_events WHERE event_time IS NOT NULL),
traffic AS (SELECT *, {bucket_start_sql(45)} AS bucket_start FROM timed WHERE event_type IN ('NEW', 'CANCEL')),
cancellations AS (
    SELECT placed.*, {millis_between_sql("placed.event_time", "pulled.event_time")} AS latency_ms
    FROM timed placed JOIN timed pulled USING (order_id)
    WHERE placed.event_type = 'NEW' AND pulled.event_type = 'CANCEL'
),
fills AS (
    SELECT * EXCLUDE (event_type, parent_order_id), false AS is_busted FROM distinct_events WHERE event_type = 'FILL'
),
spoofed AS (
    SELECT order_id, account_id, symbol, latency_ms, 'spoofing' AS pattern
    FROM cancellations WHERE quantity >= 2000 AND latency_ms <= 500
),
wash_orders AS (SELECT DISTINCT order_id, account_id, symbol, 'wash_trade' AS pattern FROM {wash_fills_sql("fills")}),
rapid_orders AS (
    SELECT order_id, account_id, symbol, max(size) AS order_count, 'rapid_ordering' AS pattern
    FROM (SELECT *, count(*) OVER (PARTITION BY account_id, symbol, bucket_start) AS size FROM traffic)
    WHERE size > 6 GROUP BY ALL
),
alerts AS (
    SELECT order_id, account_id, symbol, pattern, latency_ms, order_count,
        CASE pattern
            WHEN 'spoofing' THEN 0.7 + 0.3 * least(1, 1 - latency_ms / 500)
            WHEN 'wash_trade' THEN 0.9
            ELSE 0.7 + 0.3 * least(1, (order_count - 6) / 6)
        END AS risk_score
    FROM (FROM spoofed UNION ALL BY NAME FROM wash_orders UNION ALL BY NAME FROM rapid_orders)
),
dated_alerts AS (
    SELECT *, (SELECT min(dt) FROM typed_events own WHERE own.order_id = alerts.order_id) AS dt FROM alerts
),
batch_corrections AS (
    SELECT *, (dense_rank() OVER (ORDER BY batch_no))::INTEGER AS version FROM trade_corrections
    QUALIFY row_number() OVER (PARTITION BY event_id, batch_no ORDER BY correction_id DESC) = 1
),
fill_versions AS (
    SELECT *, 0 AS version, NULL::BIGINT AS correction_id FROM fills
    UNION ALL BY NAME
    SELECT fills.* EXCLUDE (quantity, is_busted), fix.quantity, fix.is_busted, fix.version, fix.correction_id
    FROM fills JOIN batch_corrections fix USING (event_id)
),
final_fills AS (FROM fill_versions QUALIFY version = max(version) OVER (PARTITION BY event_id)),
typed_bars AS (SELECT * REPLACE ({iso_date_sql("dt")} AS dt) FROM market_bars),
clean_bars AS {latest_fetches_sql("typed_bars")},
clean_intraday AS {latest_fetches_sql("intraday_bars", "bar_time")},
measures AS {rolling_measures_sql("clean_bars")},
moves AS (
    SELECT *,
        coalesce(abs(daily_return) > 3 * stddev_samp(daily_return) OVER (PARTITION BY symbol), false) AS is_outlier
    FROM (SELECT *, (close - prev_close) / nullif(prev_close, 0) AS daily_return FROM measures)
),
current_securities AS (
    SELECT symbol, name, sector FROM securities_master WHERE is_current
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY symbol)
),
analytics AS (FROM measures LEFT JOIN current_securities USING (symbol)),
live AS (SELECT DISTINCT * FROM order_stream WHERE event_time IS NOT NULL)
"""


def build_common_ctes(events_sql: str) -> str:
    """Build the WITH clause of shared CTEs, using ``events_sql`` as the typed order log."""
    return f"WITH RECURSIVE typed_events AS ({events_sql}), {_DERIVED_CTES}"


WITH_COMMON = build_common_ctes(TYPED_ORDER_LOG)
WITH_FEED_AS_LOG = build_common_ctes(_BOOKED_FEED)

OUTCOMES_BY_ORDER = f"""
SELECT order_id, count(final_status) AS event_count, max(final_status) AS final_status, count(is_busted) AS fill_count,
    count(*) FILTER (pattern = 'spoofing') AS spoofing_alerts, count(*) FILTER (pattern = 'wash_trade') AS wash_alerts,
    count(*) FILTER (pattern = 'rapid_ordering') AS rapid_alerts, max(risk_score) AS max_risk_score
FROM (FROM {sequenced_events_sql("distinct_events")} UNION ALL BY NAME FROM fills UNION ALL BY NAME FROM alerts) GROUP BY order_id
"""
