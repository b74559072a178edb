"""DuckDB SQL queries for the expected detector results, computed by pairwise comparison."""

from tickwarden.plans.common_sql import (
    WITH_COMMON,
    bucket_start_sql,
    sessionize_sql,
    millis_between_sql,
)


def _precision_recall_sql(param_grid: str, predicted: str, actual: str) -> str:
    """Build a precision and recall query per row of ``param_grid``, from predicted and actual positive subqueries."""
    return f"""
    SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
    FROM (
        SELECT *,
            (SELECT count(*) FROM ({predicted} INTERSECT {actual})) AS tp,
            (SELECT count(*) FROM ({predicted} EXCEPT {actual})) AS fp,
            (SELECT count(*) FROM ({actual} EXCEPT {predicted})) AS fn
        FROM {param_grid}
    )
    """


_DETECTORS = """(VALUES ('spoofing', 'spoofing'), ('wash_trade', 'wash_trade'), ('rapid_ordering', 'layering'))
    AS detectors(alert_pattern, truth_pattern)"""
_OPPOSITE_SIDES = "list_sort([one.side, other.side]) = ['BUY', 'SELL']"
_TIME_DIFF_MS = millis_between_sql("one.event_time", "other.event_time")

SPOOFED_ORDERS = f"{WITH_COMMON} FROM spoofed"

SUSPECTS_WITH_OPPOSITE_FILLS = f"""{WITH_COMMON}
SELECT one.event_id, one.order_id, account_id, symbol, one.latency_ms,
    count(*) AS opposite_fills, coalesce(sum(other.quantity), 0)::BIGINT AS opposite_quantity
FROM (SELECT * EXCLUDE (latency_ms), min(latency_ms) AS latency_ms FROM cancellations GROUP BY ALL) one
JOIN fills other USING (account_id, symbol)
WHERE one.quantity >= 2000 AND one.latency_ms <= 500 AND one.order_id <> other.order_id
    AND {_OPPOSITE_SIDES} AND {_TIME_DIFF_MS} BETWEEN 0 AND 10000
GROUP BY ALL
"""

WASH_TRADE_ORDERS = f"{WITH_COMMON} FROM wash_orders"

FILLS_WITH_COUNTERPARTS = f"""{WITH_COMMON}
SELECT one.event_id, one.order_id, account_id, symbol, count(*) AS counterpart_count, min(abs({_TIME_DIFF_MS})) AS gap_ms
FROM fills one JOIN fills other USING (account_id, symbol, price)
WHERE {_OPPOSITE_SIDES} AND abs({_TIME_DIFF_MS}) <= 10000
GROUP BY ALL
"""

RAPID_ORDERS = f"{WITH_COMMON} FROM rapid_orders"

BURSTS = f"""{WITH_COMMON}
SELECT account_id, symbol, bucket_start, count(*) AS order_count FROM traffic GROUP BY ALL HAVING count(*) > 6
"""

TRAILING_BURSTS = f"""{WITH_COMMON}
SELECT event_id, order_id, account_id, symbol, event_time,
    count(*) OVER (PARTITION BY account_id, symbol ORDER BY epoch_us(event_time) RANGE 44999999 PRECEDING)
        AS trailing_count
FROM traffic QUALIFY trailing_count > 6
"""

BURST_SESSIONS = f"""{WITH_COMMON}
SELECT account_id, symbol, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
    count(*) FILTER (event_type = 'CANCEL') AS cancel_count, count(DISTINCT order_id) AS distinct_orders
FROM {sessionize_sql("traffic")} GROUP BY account_id, symbol, session_no HAVING count(*) > 6
"""

PRICE_LADDERS = f"""{WITH_COMMON}
SELECT account_id, symbol, side, bucket_start, count(*) AS layer_count, count(DISTINCT price) AS price_levels,
    min(price) AS low_price, max(price) AS high_price, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM traffic
WHERE price IS NOT NULL
    AND event_id IN (SELECT event_id FROM cancellations WHERE latency_ms BETWEEN 0 AND 10000)
    AND order_id NOT IN (SELECT order_id FROM timed WHERE event_type = 'FILL')
GROUP BY ALL HAVING price_levels >= 4
"""

CHAIN_ROOTS = """
WITH RECURSIVE parents AS (SELECT order_id, min(parent_order_id) AS parent FROM order_events GROUP BY ALL),
descent AS (
    SELECT id AS order_id, id AS root_order_id, 0 AS depth
    FROM (
        SELECT coalesce(parent, order_id) AS id FROM parents
        EXCEPT SELECT order_id FROM parents WHERE parent IS NOT NULL
    )
    UNION ALL
    SELECT parents.order_id, root_order_id, depth + 1 FROM descent JOIN parents ON parents.parent = descent.order_id
)
SELECT order_id, root_order_id, depth FROM parents LEFT JOIN descent USING (order_id)
"""

TRADE_RINGS = f"""{WITH_COMMON},
trades AS (SELECT *, {bucket_start_sql(10)} AS bucket_start FROM fills),
links AS (
    SELECT one.account_id, other.account_id AS partner
    FROM trades one JOIN trades other USING (symbol, price, quantity, bucket_start)
    WHERE {_OPPOSITE_SIDES} AND one.account_id <> other.account_id
    GROUP BY ALL HAVING count(DISTINCT bucket_start) >= 2
),
reach AS (
    SELECT account_id, account_id AS reached FROM links
    UNION
    SELECT reach.account_id, links.partner FROM reach JOIN links ON links.account_id = reach.reached
)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size
FROM (SELECT account_id, min(reached) AS ring_id FROM reach GROUP BY ALL)
"""

DETECTION_QUALITY = WITH_COMMON + _precision_recall_sql(
    _DETECTORS,
    "SELECT order_id FROM alerts WHERE pattern = alert_pattern",
    "SELECT order_id FROM order_labels WHERE pattern = truth_pattern",
)

DETECTION_ERRORS = f"""{WITH_COMMON},
flagged AS (SELECT order_id, pattern AS alert_pattern, max(risk_score) AS risk_score FROM alerts GROUP BY ALL),
abusive AS (SELECT order_id, alert_pattern FROM order_labels JOIN {_DETECTORS} ON pattern = truth_pattern)
SELECT order_id, alert_pattern, error, risk_score, label, pattern AS labelled_pattern
FROM (
    SELECT *, 'false_alarm' AS error FROM flagged ANTI JOIN abusive USING (order_id, alert_pattern)
    UNION ALL BY NAME
    SELECT *, 'missed' AS error FROM abusive ANTI JOIN flagged USING (order_id, alert_pattern)
)
LEFT JOIN order_labels USING (order_id)
"""

SPOOFING_QUALITY_GRID = WITH_COMMON + _precision_recall_sql(
    """(SELECT cancel_ms, unnest([1000, 2000, 5000]) AS min_quantity
    FROM unnest([100, 250, 500, 1000, 2000]) t(cancel_ms))""",
    "SELECT order_id FROM cancellations WHERE quantity >= min_quantity AND latency_ms <= cancel_ms",
    "SELECT order_id FROM order_labels WHERE pattern = 'spoofing'",
)

WASH_QUALITY_BY_WIDTH = f"""{WITH_COMMON},
legs AS (
    SELECT *, {bucket_start_sql("width")} AS bucket_start FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60]) AS width FROM fills)
),
two_sided AS (
    FROM legs WHERE price IS NOT NULL AND event_time IS NOT NULL
    WINDOW level AS (PARTITION BY account_id, symbol, price, width, bucket_start)
    QUALIFY bool_or(side = 'BUY') OVER level AND bool_or(side = 'SELL') OVER level
)
""" + _precision_recall_sql(
    "unnest([1, 2, 5, 10, 30, 60]) t(window_sec)",
    "SELECT order_id FROM two_sided WHERE width = window_sec",
    "SELECT order_id FROM order_labels WHERE pattern = 'wash_trade'",
)

BURST_QUALITY_GRID = f"""{WITH_COMMON},
sized AS (
    SELECT order_id, width, count(*) OVER (PARTITION BY account_id, symbol, width, {bucket_start_sql("width")}) AS size
    FROM (SELECT *, unnest([10, 30, 45, 60]) AS width FROM traffic)
)
""" + _precision_recall_sql(
    "(SELECT window_sec, unnest([4, 6, 8]) AS count_threshold FROM unnest([10, 30, 45, 60]) t(window_sec))",
    "SELECT order_id FROM sized WHERE width = window_sec AND size > count_threshold",
    "SELECT order_id FROM order_labels WHERE pattern = 'layering'",
)
