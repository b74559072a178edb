"""Small synthetic raw tables with edge cases and deliberately malformed data.

Rows combine a few accounts, symbols and prices with coarse-grained timestamps, so ties, boundary values and skewed
keys are far more common than in a realistic log.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from tests.building import deliver

# The last two accounts sort differently in code point order and UTF-16 order.
ACCOUNTS = ("A1", "A2", "a1", "A1 ", "\uff21", "\U0001d400")
SYMBOLS = ("XQZETA", "xqzeta", "A-SYMBOL-OF-21-LETTERS", "")
INVALID_DATES = (
    "",
    "n/a",
    "2024-02-30",
    "12/03/2024",
    "2024-3-4",
    "2024-03-04 ",
    "2024",
)
INVALID_TIMESTAMPS = (
    *INVALID_DATES,
    "2024-03-04",
    "2024-03-04T25:00:00",
    "2024-03-04T10:00",
    "2024-03-04T10:00:00 UTC",
)

_FOLLOW_UP_EVENT_WEIGHTS = {
    "FILL": 8,
    "CANCEL": 10,
    "MODIFY": 2,
    "NEW": 1,
    "fill": 1,
    "NEW ": 1,
}
_SESSION_TIMES = [
    datetime(2024, 3, day, 23, 59, tzinfo=timezone.utc) for day in (15, 19, 27)
]
_LIVE_START = datetime(2024, 4, 1, 9, 39, 30, tzinfo=timezone.utc)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all raw tables to ``folder`` and return its path."""
    rng = Random(seed)
    events = _order_events(rng)
    tables = {
        "order_events": _with_duplicates(rng, events),
        "order_labels": _labels(rng, events),
        "order_stream": _with_duplicates(rng, _order_stream(rng)),
        "trade_corrections": _with_duplicates(rng, _corrections(rng, events)),
        "market_bars": _with_duplicates(rng, _market_bars(rng)),
        "intraday_bars": _with_duplicates(rng, _intraday_bars(rng)),
        "bar_downloads": _downloads(),
        "securities_master": _securities_master(rng),
        "securities_feed": _with_duplicates(rng, _securities_feed(rng)),
        "order_deliveries": [
            _event_for_delivery(event, rng.randint(1, 3))
            for event in _with_duplicates(rng, events)
        ],
    }
    for table, rows in tables.items():
        deliver(folder, table, rows[::2])
        deliver(folder, table, rows[1::2])
    return str(folder)


def _event_for_delivery(event: dict, delivery_no: int) -> dict:
    """Assign an event to a delivery. The last delivery marks all events as fills, so it can conflict with earlier ones."""
    return (
        event
        | {"delivery_no": delivery_no}
        | ({"event_type": "FILL"} if delivery_no == 3 else {})
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows


def _order_lifecycles(
    rng: Random, start_times: list[datetime], num_orders: int
) -> list[dict]:
    """Generate skewed events: 20% share an order ID, and another 20% share an account, symbol, price and time bucket."""
    events = []
    for i in range(num_orders):
        is_hot_key = i % 5 == 1
        placed_at = rng.choice(start_times) + timedelta(
            milliseconds=2500 * rng.randrange(60)
        )
        order = {
            "order_id": "BUSY" if i % 5 == 2 else f"O{i}",
            "account_id": ACCOUNTS[0] if is_hot_key else rng.choice(ACCOUNTS),
            "symbol": (
                SYMBOLS[0] if is_hot_key else rng.choices(SYMBOLS, (8, 1, 1, 1))[0]
            ),
            "side": rng.choices(("BUY", "SELL", "buy"), (10, 8, 1))[0],
            "price": (
                10.0
                if is_hot_key
                else rng.choice((10.0, 10.0, 10.5, 11.0, 11.5, 12.0, 0.0, None))
            ),
        }
        follow_up_types = rng.choices(
            list(_FOLLOW_UP_EVENT_WEIGHTS),
            list(_FOLLOW_UP_EVENT_WEIGHTS.values()),
            k=rng.randrange(4),
        )
        for event_type in ["NEW"] * (rng.random() < 0.93) + follow_up_types:
            delay_us = (
                0
                if event_type == "NEW"
                else rng.choice((0, 100, 500, 500.001, 2000, 10_000, 45_000, -250))
                * 1000
            )
            base_time = (
                start_times[-1] + timedelta(seconds=rng.randrange(8))
                if is_hot_key
                else placed_at
            )
            events.append(
                order
                | {
                    "event_id": f"{rng.choice(ACCOUNTS)}-{len(events)}",
                    "event_type": event_type,
                    "quantity": rng.choice((100, 100, 100, 1999, 2000, 5000, 0, None)),
                    "event_time": base_time + timedelta(microseconds=delay_us),
                }
            )
    return events


def _layering_orders(rng: Random) -> list[dict]:
    """Generate orders at several price levels, most of them cancelled within the detection window."""
    return [
        {
            "event_id": f"{event_type}-{i}",
            "order_id": f"LAYER{i}",
            "account_id": ACCOUNTS[i % 6],
            "symbol": SYMBOLS[0],
            "event_type": event_type,
            "side": "SELL",
            "price": rng.choice((13.0, 13.5, 14.0, 14.5, 15.0, None)),
            "quantity": rng.choice((100, None)),
            "event_time": _SESSION_TIMES[0] + timedelta(seconds=delay),
        }
        for i in range(90)
        for event_type, delay in (
            ("NEW", 0),
            ("CANCEL", rng.choice((0, 3, 3, 10, 10.000001, -1))),
        )
    ]


def _order_events(rng: Random) -> list[dict]:
    events = _order_lifecycles(rng, _SESSION_TIMES, 600) + _layering_orders(rng)
    for event in events:
        event_time = event["event_time"]
        is_malformed = rng.random() < 0.03
        offset_iso = event_time.astimezone(
            timezone(timedelta(hours=-5, minutes=-30))
        ).isoformat()
        naive_iso = event_time.replace(tzinfo=None).isoformat(rng.choice("T "))
        booking_date = event_time.date() + timedelta(days=rng.choice((0, 0, 0, 3)))
        event["event_time"] = rng.choice(
            INVALID_TIMESTAMPS
            if is_malformed
            else (naive_iso, naive_iso + "Z", offset_iso)
        )
        event["dt"] = rng.choice(INVALID_DATES) if rng.random() < 0.03 else booking_date
        event["parent_order_id"] = rng.choice(
            (None, None, "BUSY", f"O{rng.randrange(620)}", f"O{rng.randrange(9)}")
        )
    return events


def _order_stream(rng: Random) -> list[dict]:
    events = _order_lifecycles(
        rng, [_LIVE_START + timedelta(minutes=10 * step) for step in range(3)], 300
    )
    for event in events:
        file_index = max(
            (event["event_time"] - _LIVE_START) // timedelta(minutes=10), 0
        )
        event["file_no"] = file_index + rng.choice((1, 1, 1, 3))
        if rng.random() < 0.03:
            event["event_time"] = None
    return events


def _labels(rng: Random, events: list[dict]) -> list[dict]:
    order_ids = sorted({event["order_id"] for event in events})[10:] + ["NEVER-SEEN"]
    patterns = rng.choices(
        (None, "spoofing", "wash_trade", "layering", "Spoofing"), k=len(order_ids)
    )
    return [
        {
            "order_id": order_id,
            "label": "abuse" if pattern else "normal",
            "pattern": pattern,
        }
        for order_id, pattern in zip(order_ids, patterns)
    ]


def _corrections(rng: Random, events: list[dict]) -> list[dict]:
    target_ids = [
        event["event_id"] for event in events if event["event_type"] in ("FILL", "fill")
    ][::2] + ["UNKNOWN"]
    return [
        {
            "correction_id": i,
            "batch_no": rng.choice((-1, 2, 3, 7, 40)),
            "event_id": target_ids[0] if i % 3 == 0 else rng.choice(target_ids),
            "quantity": rng.choice((0, 50, 100, None)),
            "is_busted": rng.random() < 0.5,
            "reason": rng.choice(("keyed wrongly", None)),
        }
        for i in range(400)
    ]


def _bar(rng: Random, fetched_at: datetime) -> dict:
    close = rng.choices(
        (round(rng.uniform(10, 11), 2), 14.0, 90.0, 0.0, -1.0, None),
        (90, 2, 1, 1, 1, 3),
    )[0]
    prices = {
        name: rng.choice((10.0, 10.5, 11.5, None)) for name in ("open", "high", "low")
    }
    volume = rng.choices((100, 700, 0, None), (9, 9, 2, 1))[0]
    return prices | {"close": close, "volume": volume, "fetched_at": fetched_at}


def _market_bars(rng: Random) -> list[dict]:
    close_times = [
        datetime(2024, 1, 20, 21, tzinfo=timezone.utc) + timedelta(days=i)
        for i in range(72)
    ]
    fetches = [
        (symbol, close_time, delay)
        for symbol in (*SYMBOLS[:3], "UNTRADED")
        for close_time in close_times
        for delay in rng.choices(([0], [], [0, 9], [30]), (16, 2, 2, 1))[0]
    ]
    refetches = [(SYMBOLS[0], close_times[5], 100 + delay) for delay in range(40)]
    bars = [
        _bar(rng, close_time + timedelta(days=delay))
        | {"symbol": symbol, "dt": close_time.date()}
        for symbol, close_time, delay in [
            *fetches,
            *refetches,
            ("ONE-BAR", close_times[0], 0),
        ]
    ]
    return bars + [
        _bar(rng, close_times[0]) | {"symbol": SYMBOLS[0], "dt": invalid_date}
        for invalid_date in INVALID_DATES
    ]


def _intraday_bars(rng: Random) -> list[dict]:
    return [
        _bar(rng, session_time + timedelta(days=delay))
        | {"symbol": symbol, "bar_time": session_time + timedelta(seconds=30 * step)}
        for symbol in SYMBOLS[:2]
        for session_time in _SESSION_TIMES[1:]
        for step in range(-25, 5)
        for delay in rng.choice(([1], [1], [1, 2], []))
    ]


def _downloads() -> list[dict]:
    bodies = [
        "Date,Open,High,Low,Close,Adj Close,Volume\n2023-01-03,1,2.5,.5,2.,1.9,100\n2023-01-03,1,2.5,.5,2.,1.9,100\n",
        " VOLUME , close,Datetime,Extra\r\n\r\n7,-3.5,2023-01-03 23:30:00-05:00,x\r\n \r\n1.0,1e3,2023-02-30\r\n8",
        "datetime,date,open\n2023-01-05,2023-01-04, 4 \n2023-01-06,,null\n,,,,,\n-,n/a,NaN",
        "no,known,field\n1,2,3",
        "Date,Close\r\n",
        "Date,Close",
        "",
        None,
    ]
    return [
        {
            "download_id": i,
            "symbol": SYMBOLS[i % 2],
            "fetched_at": _SESSION_TIMES[0],
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _security_attributes(rng: Random) -> dict:
    return {
        "name": "Acme",
        "sector": rng.choice(("Energy", "energy", None)),
        "status": rng.choice(("Energy", None)),
    }


def _securities_master(rng: Random) -> list[dict]:
    start_dates = [date(2024, 3, day) for day in (1, 16, 19, 27)]
    valid_row = {
        "symbol": SYMBOLS[2],
        "sector": "Banking",
        "valid_from": start_dates[0],
        "is_current": True,
    }
    return [valid_row] + [
        _security_attributes(rng)
        | {
            "symbol": symbol,
            "valid_from": start,
            "valid_to": rng.choice(
                (None, start + timedelta(days=3), start + timedelta(days=15))
            ),
            "is_current": rng.random() < 0.6,
        }
        for symbol in (*SYMBOLS[:2], "UNTRADED", *(f"L{i}" for i in range(20)))
        for start in rng.sample(start_dates, rng.randint(1, 4))
    ]


def _securities_feed(rng: Random) -> list[dict]:
    return [
        _security_attributes(rng) | {"symbol": symbol, "as_of": date(2024, 4, day)}
        for symbol in (*SYMBOLS, *(f"L{i}" for i in range(5, 25)))
        for day in rng.sample((1, 8, 15, 22), 3)
    ]
