"""Thresholds and flags shared by all jobs and operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date, datetime, timezone

from tickwarden.sources.schemas import SECURITIES_LIST

_BOOLEAN_STRINGS = {"true": True, "false": False}
_POSITIVE_FIELDS = (
    "vwap_window",
    "volatility_window",
    "bar_length_sec",
    "spoof_cancel_ms",
    "opposite_fill_sec",
    "wash_window_sec",
    "rapid_window_sec",
    "rapid_count",
    "count_window_sec",
    "count_slide_sec",
)


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. The defaults suit daily equity bars and a typical order log."""

    # Market analytics. Rolling window sizes are in bars and include the current bar.
    vwap_window: int = 20
    volatility_window: int = 20
    outlier_deviations: float = 3.0
    bar_length_sec: int = 300

    # Spoofing: an order of at least this size, cancelled within this time.
    spoof_cancel_ms: float = 500.0
    spoof_min_quantity: int = 2000
    opposite_fill_sec: int = 10

    # Wash trades: an account buys and sells at the same price within this window.
    wash_window_sec: int = 10

    # Rapid ordering: strictly more than this many placements and cancellations within this window.
    rapid_window_sec: int = 45
    rapid_count: int = 6

    # Layering: orders at this many price levels or more, each cancelled unfilled within this time.
    ladder_levels: int = 4
    ladder_cancel_sec: int = 10

    # Alerts scoring below this threshold are dropped.
    alert_threshold: float = 0.7

    # Whether a failed data quality check stops the job or is only reported.
    fail_on_error: bool = True

    # Whether conflicting corrections without sequence numbers stop the job or are only reported.
    fail_on_conflict: bool = True

    # Undated securities as (symbol, name, sector, status) rows, and their effective date.
    securities: tuple[tuple[str | None, ...], ...] = ()
    run_date: date | None = None

    # Streaming: the allowed lateness, and the duration and slide interval of the count windows.
    lateness_sec: int = 600
    count_window_sec: int = 60
    count_slide_sec: int = 30

    # Minimum number of previous versions of the fills table that a stream retains.
    audit_versions: int = 200

    def __post_init__(self) -> None:
        for name in _POSITIVE_FIELDS:
            if getattr(self, name) <= 0:
                raise ValueError(
                    f"setting {name} must be positive, not {getattr(self, name)}"
                )
        if self.count_slide_sec > self.count_window_sec:
            raise ValueError("setting count_slide_sec must not exceed count_window_sec")

    @property
    def spoof_cancel_us(self) -> int:
        """The spoofing time limit in whole microseconds, the resolution of event times."""
        return round(self.spoof_cancel_ms * 1000)

    @property
    def run_day(self) -> date:
        """The configured ``run_date``, defaulting to the current UTC date."""
        return self.run_date or datetime.now(timezone.utc).date()

    def override(self, values: Mapping[str, object]) -> Settings:
        """Return a copy with ``values`` applied. Strings, such as CLI arguments, are parsed to the field's type."""
        field_types = {field.name: type(field.default) for field in fields(self)} | {
            "run_date": date
        }
        unknown = sorted(set(values) - set(field_types))
        if unknown:
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        return replace(
            self,
            **{
                name: parse_value(name, value, field_types[name])
                for name, value in values.items()
            },
        )


def parse_value(name: str, value: object, target_type: type) -> object:
    """Convert ``value``, which may be a string, to ``target_type``. Naive datetimes are treated as UTC."""
    try:
        if target_type is tuple:
            return tuple(
                (symbol, *map(attrs.get, list(SECURITIES_LIST)[1:]))
                for symbol, attrs in value.items()
            )
        if target_type is datetime:
            timestamp = datetime.fromisoformat(str(value))
            return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
        if target_type is date:
            return date.fromisoformat(str(value))
        return (
            _BOOLEAN_STRINGS[str(value).lower()]
            if target_type is bool
            else target_type(str(value))
        )
    except (AttributeError, KeyError, ValueError):
        expected = (
            "a table by symbol"
            if target_type is tuple
            else f"a value of type {target_type.__name__}"
        )
        raise ValueError(f"{name} needs {expected}, not {value!r}") from None


DEFAULTS = Settings()
REPORT_ONLY = Settings(fail_on_error=False)
