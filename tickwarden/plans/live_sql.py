"""DuckDB SQL queries for the expected results of the streaming jobs."""

from tickwarden.plans.common_sql import (
    OUTCOMES_BY_ORDER,
    WITH_COMMON,
    WITH_FEED_AS_LOG,
    bucket_start_sql,
    sessionize_sql,
    millis_between_sql,
    sequenced_events_sql,
    wash_fills_sql,
)


def _sliding_counts_sql(events: str) -> str:
    return f"""
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, symbol, count(*) AS event_count
    FROM (
        SELECT symbol, unnest([{bucket_start_sql(30)}, {bucket_start_sql(30)} - INTERVAL 30 SECOND]) AS window_start
        FROM {events} WHERE event_time IS NOT NULL
    )
    GROUP BY ALL
    """


_MAX_PRIOR_EVENT_TIME = (
    "(SELECT max(event_time) FROM live earlier WHERE earlier.file_no < live.file_no)"
)
_WITH_LATE = f"""{WITH_COMMON},
late AS (
    FROM (SELECT event_id, symbol, event_time, file_no, {millis_between_sql("event_time", _MAX_PRIOR_EVENT_TIME)} AS lateness_ms FROM live)
    WHERE lateness_ms >= 600000
)
"""

LIVE_COUNTS = _sliding_counts_sql("order_stream")

ON_TIME_LIVE_COUNTS = _WITH_LATE + _sliding_counts_sql(
    "(FROM order_stream ANTI JOIN late USING (event_id))"
)

HISTORICAL_COUNTS = WITH_COMMON + _sliding_counts_sql("timed")

LATE_ARRIVALS = f"{_WITH_LATE} FROM late"

DISTINCT_LIVE_EVENTS = f"{WITH_COMMON} SELECT * EXCLUDE (file_no) FROM live"

ACTIVITY_SESSIONS = f"""{WITH_COMMON}
SELECT account_id, symbol, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
    count(*) FILTER (event_type = 'CANCEL') AS cancel_count
FROM {sessionize_sql("live")} GROUP BY account_id, symbol, session_no
"""

ORDER_STATUS = f"""{WITH_COMMON}
SELECT order_id, max(event_time) AS last_time, final_status, count(*) AS event_count,
    coalesce(sum(quantity) FILTER (event_type = 'FILL'), 0)::BIGINT AS filled_quantity
FROM {sequenced_events_sql("live")} GROUP BY ALL
"""

LIVE_SPOOFING = f"""{WITH_COMMON}
SELECT placed.event_id AS new_event_id, pulled.event_id AS cancel_event_id, order_id, placed.account_id, placed.symbol,
    {millis_between_sql("placed.event_time", "pulled.event_time")} AS latency_ms,
    0.7 + 0.3 * least(1, 1 - latency_ms / 500) AS risk_score
FROM live placed JOIN live pulled USING (order_id)
WHERE placed.event_type = 'NEW' AND placed.quantity >= 2000 AND pulled.event_type = 'CANCEL'
    AND latency_ms BETWEEN -600000 AND 500
"""

LIVE_WASH_TRADES = f"""{WITH_COMMON}
SELECT DISTINCT order_id, account_id, symbol, bucket_start, price, 0.9::DOUBLE AS risk_score
FROM {wash_fills_sql("(FROM live WHERE event_type = 'FILL')")}
"""

LIVE_BURSTS = f"""{WITH_COMMON}
SELECT account_id, symbol, {bucket_start_sql(45)} AS bucket_start, count(*) AS order_count,
    0.7 + 0.3 * least(1, (count(*) - 6) / 6) AS risk_score
FROM live WHERE event_type IN ('NEW', 'CANCEL') GROUP BY ALL HAVING count(*) > 6
"""

SECTOR_TURNOVER = f"""{WITH_COMMON}
SELECT {bucket_start_sql(60)} AS minute_start, sector, count(*) AS fill_count, sum(live.quantity)::BIGINT AS quantity,
    sum(price * live.quantity) AS turnover
FROM live LEFT JOIN current_securities USING (symbol)
WHERE event_type = 'FILL' AND price IS NOT NULL AND live.quantity IS NOT NULL GROUP BY ALL
"""

EFFECTIVE_CORRECTIONS = f"""{WITH_COMMON}
SELECT event_id, symbol, quantity, is_busted, correction_id FROM final_fills WHERE version > 0
"""

ORDER_OUTCOMES = WITH_FEED_AS_LOG + OUTCOMES_BY_ORDER
