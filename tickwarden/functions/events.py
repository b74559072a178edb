"""Constants and column expressions for order events. Matching is exact: ``fill`` or ``NEW `` is an unknown type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

NEW = "NEW"
MODIFY = "MODIFY"
CANCEL = "CANCEL"
FILL = "FILL"
EVENT_TYPES = (NEW, MODIFY, CANCEL, FILL)

BUY = "BUY"
SELL = "SELL"

OPEN = "OPEN"

# Null (missing or unparseable) timestamps sort first, and ties are broken by event ID.
EVENT_ORDER = ("event_time", "event_id")


def is_type(*event_types: str) -> Column:
    """Return whether the event type is one of ``event_types``."""
    return col("event_type").isin(*event_types)


def has_event_time() -> Column:
    """Return whether the event has a valid (non-null) timestamp."""
    return col("event_time").isNotNull()


def on_side(side: str) -> Column:
    """Return whether the event is on the given ``side`` of the order book."""
    return col("side") == side


def opposite_side() -> Column:
    """Return SELL for BUY, BUY for SELL, and null for any other side."""
    return when(on_side(BUY), SELL).when(on_side(SELL), BUY)


def final_status(last_event_type: Column) -> Column:
    """Return the order status: ``last_event_type`` if it is FILL or CANCEL, otherwise OPEN."""
    return when(last_event_type.isin(FILL, CANCEL), last_event_type).otherwise(OPEN)


def total(amount: Column) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))
