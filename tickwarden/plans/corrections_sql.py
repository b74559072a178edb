"""DuckDB reference SQL for the trade correction queries."""

from tickwarden.plans.common_sql import WITH_COMMON, wash_fills_sql

_WITH_VERSIONS = f"""{WITH_COMMON},
versions AS (SELECT version, batch_no FROM batch_corrections UNION SELECT 0, NULL),
snapshots AS (
    SELECT versions.version, written.* EXCLUDE (version)
    FROM versions JOIN fill_versions written ON written.version <= versions.version
    QUALIFY written.version = max(written.version) OVER (PARTITION BY versions.version, event_id)
),
third AS (FROM snapshots WHERE version = (SELECT least(3, max(version)) FROM versions))
"""

CORRECTED_FILLS = (
    f"{WITH_COMMON} SELECT * EXCLUDE (version, correction_id) FROM final_fills"
)

FILLS_AT_THIRD_VERSION = f"""{_WITH_VERSIONS}
SELECT event_id, order_id, account_id, symbol, side, price, quantity, is_busted FROM third
"""

VERSION_HISTORY = f"""{_WITH_VERSIONS}
SELECT version, if(version = 0, 'WRITE', 'MERGE') AS operation, batch_no,
    (SELECT count(*) FROM fill_versions WHERE version = versions.version) AS rows_written,
    (SELECT count(*) FROM batch_corrections ANTI JOIN fills USING (event_id) WHERE version = versions.version)
        AS rows_unmatched,
    (SELECT count(*) FROM snapshots WHERE version = versions.version AND is_busted) AS busted_rows
FROM versions
"""

COMPACTED_HISTORY = f"""{_WITH_VERSIONS}
SELECT event_id, version, quantity, is_busted FROM third
UNION ALL
SELECT event_id, version, quantity, is_busted FROM fill_versions WHERE version > 3
"""

AUDIT_TRAIL = f"""{_WITH_VERSIONS}
SELECT fix.event_id, fix.batch_no, fix.correction_id, fix.reason, now.event_id IS NOT NULL AS "matched",
    was.quantity AS quantity_before, was.is_busted AS busted_before,
    now.quantity AS quantity_after, now.is_busted AS busted_after
FROM batch_corrections fix
LEFT JOIN snapshots was ON was.event_id = fix.event_id AND was.version = fix.version - 1
LEFT JOIN snapshots now ON now.event_id = fix.event_id AND now.version = fix.version
"""

RECHECKED_WASH_ALERTS = f"""{WITH_COMMON}
SELECT order_id, account_id, symbol, count(standing.event_id) > 0 AS still_flagged
FROM wash_orders
LEFT JOIN {wash_fills_sql("(FROM final_fills WHERE NOT is_busted)")} standing USING (order_id, account_id, symbol)
GROUP BY ALL
"""
