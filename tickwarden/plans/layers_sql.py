"""DuckDB SQL queries for the expected contents of the curated tables."""

from tickwarden.plans.common_sql import (
    OUTCOMES_BY_ORDER,
    TYPED_ORDER_LOG,
    WITH_COMMON,
    iso_date_sql,
    rolling_measures_sql,
    sequenced_events_sql,
    build_common_ctes,
)

_WHITESPACE = r"E' \t\r\n\f'"


def merged_securities_sql(snapshots: str) -> str:
    """Build CTEs, ending in ``securities``, that apply ``snapshots`` in date order as SCD Type 2 merges."""
    return f""",
    snapshots AS (SELECT DISTINCT *, dense_rank() OVER (ORDER BY as_of) AS step FROM {snapshots}),
    states AS (
        SELECT 0::BIGINT AS step, * FROM securities_master
        UNION ALL (
            WITH state AS (FROM states),
            next_step AS (SELECT DISTINCT step FROM snapshots WHERE step = (SELECT max(step) + 1 FROM state)),
            held AS (FROM state WHERE is_current QUALIFY valid_from = max(valid_from) OVER (PARTITION BY symbol)),
            changed AS (
                SELECT fresh.* FROM snapshots fresh SEMI JOIN next_step USING (step) LEFT JOIN held USING (symbol)
                WHERE held.symbol IS NULL OR fresh.name IS DISTINCT FROM held.name
                    OR fresh.sector IS DISTINCT FROM held.sector OR fresh.status IS DISTINCT FROM held.status
            )
            SELECT state.step + 1, symbol, state.name, state.sector, state.status, valid_from,
                if(is_current AND as_of IS NOT NULL, as_of, valid_to), is_current AND as_of IS NULL
            FROM state LEFT JOIN changed USING (symbol) WHERE EXISTS (FROM next_step)
            UNION ALL
            SELECT step, symbol, name, sector, status, as_of, NULL, true FROM changed
        )
    ),
    securities AS (SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT max(step) FROM states))
    """


def _table_sizes_sql(landings: int) -> str:
    cte_by_table = {
        "bronze_market": "typed_bars",
        "bronze_orders": "typed_events",
        "silver_market": "clean_bars",
        "silver_orders": "distinct_events",
        "silver_securities": "securities",
        "gold_market_analytics": "clean_bars",
        "gold_fills": "fills",
        "gold_surveillance_alerts": "alerts",
    }
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, {landings if name.startswith("bronze") else 1} * count(*) AS row_count,
        count(DISTINCT symbol) AS symbol_count FROM {cte}"""
        for name, cte in cte_by_table.items()
    )


def _field_sql(position: str) -> str:
    return f"trim(fields[{position}], {_WHITESPACE})"


def _numeric_field_sql(
    name: str, pattern: str = r"[+-]?(\d+\.?\d*|\.\d+)", sql_type: str = "DOUBLE"
) -> str:
    field = _field_sql(f"list_position(names, '{name}')")
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {sql_type}) END AS {name}"


_WITH_LATEST_SNAPSHOT = WITH_COMMON + merged_securities_sql(
    "(FROM securities_feed WHERE as_of = (SELECT max(as_of) FROM securities_feed))"
)
_DELIVERED_LOG = "(FROM order_deliveries QUALIFY delivery_no = min(delivery_no) OVER (PARTITION BY event_id))"
_DOWNLOAD_DATE = _field_sql(
    "coalesce(list_position(names, 'date'), list_position(names, 'datetime'))"
)
_DOWNLOAD_VOLUME = _numeric_field_sql("volume", r"[+-]?\d+", "BIGINT")

SIZES_AFTER_ONE_RUN = _WITH_LATEST_SNAPSHOT + _table_sizes_sql(landings=1)

SIZES_AFTER_A_RERUN = _WITH_LATEST_SNAPSHOT + _table_sizes_sql(landings=2)

DOWNLOADED_BARS = f"""
WITH split AS (SELECT download_id, symbol, string_split(body, chr(10)) AS lines FROM bar_downloads),
numbered AS (
    SELECT download_id, symbol, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no,
        [replace(lower(trim(name, {_WHITESPACE})), ' ', '_') FOR name IN string_split(lines[1], ',')] AS names
    FROM split
)
SELECT download_id, line_no, symbol, {iso_date_sql(f"left({_DOWNLOAD_DATE}, 10)")} AS dt,
    {", ".join(_numeric_field_sql(name) for name in ("open", "high", "low", "close", "adj_close"))}, {_DOWNLOAD_VOLUME}
FROM (SELECT *, string_split(line, ',') AS fields FROM numbered WHERE line_no > 1 AND trim(line, {_WHITESPACE}) <> '')
"""

BACKFILLED_BARS = f"""{WITH_COMMON},
extended AS (
    FROM (
        FROM typed_bars UNION ALL BY NAME
        SELECT bars.*, fetched_at FROM ({DOWNLOADED_BARS}) bars JOIN bar_downloads USING (download_id)
    )
    WHERE dt IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, dt ORDER BY fetched_at DESC, download_id DESC NULLS FIRST, line_no DESC)
)
SELECT symbol, dt, close, volume, daily_return,
    coalesce(abs(daily_return) > 3 * stddev_samp(daily_return) OVER (PARTITION BY symbol), false) AS is_outlier,
    vwap, volatility, spread_proxy, sector
FROM (SELECT *, (close - prev_close) / nullif(prev_close, 0) AS daily_return FROM {rolling_measures_sql("extended")})
LEFT JOIN current_securities USING (symbol)
"""

TYPED_BARS = f"{WITH_COMMON} FROM typed_bars"

TYPED_EVENTS = f"{WITH_COMMON} FROM typed_events"

CLEAN_BARS = f"{WITH_COMMON} SELECT symbol, dt, open, high, low, close, volume, daily_return, is_outlier FROM moves"

SEQUENCED_EVENTS = f"{WITH_COMMON} FROM {sequenced_events_sql('distinct_events')}"

SECURITIES_AFTER_LATEST_SNAPSHOT = f"{_WITH_LATEST_SNAPSHOT} FROM securities"

SECURITIES_AFTER_ALL_SNAPSHOTS = (
    f"{WITH_COMMON} {merged_securities_sql('securities_feed')} FROM securities"
)

MARKET_ANALYTICS = f"""{WITH_COMMON}
SELECT symbol, dt, open, high, low, close, volume, vwap, prev_close, log_return, volatility, spread_proxy, name, sector
FROM analytics
"""

FILLS = f"{WITH_COMMON} FROM fills"

SCORED_ALERTS = f"{WITH_COMMON} FROM alerts"

OUTCOMES_OF_ALL_DELIVERIES = (
    build_common_ctes(TYPED_ORDER_LOG.replace("order_events", _DELIVERED_LOG))
    + OUTCOMES_BY_ORDER
)

CHANGES_OF_SECOND_LANDING = f"""{WITH_COMMON}
SELECT event_id, now.order_id, now.sequence_no, now.final_status,
    if(was.sequence_no IS NULL, 'insert', 'update') AS change_type
FROM {sequenced_events_sql("distinct_events")} now
LEFT JOIN {sequenced_events_sql("(FROM distinct_events WHERE dt < '2024-03-18')")} was USING (event_id)
WHERE now.sequence_no IS DISTINCT FROM was.sequence_no OR now.final_status <> was.final_status
"""
