"""Column expressions for time buckets, windows and dates over epoch milliseconds.

All calculations use integer arithmetic, so results are independent of the session time zone, and
even centuries of clock skew cannot overflow a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
BATCH_MS = 5_000
WATERMARK_DELAY_MS = 2 * MINUTE_MS

# Inclusive range from the start of year 1900 to the end of year 9999.
VALID_TIME_RANGE_MS = (-2_208_988_800_000, 253_402_300_799_999)
_MIN_LONG = -(2**63)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def truncating_divide(value: Column | str, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", _to_column(value), lit(divisor))


def bucket(epoch_ms: Column | str = "event_ms", width_ms: int = SECOND_MS) -> Column:
    """Return the time bucket index. Bucket 0 spans both sides of the epoch."""
    return truncating_divide(epoch_ms, width_ms)


def subtract_duration(epoch_ms: Column | str, duration_ms: Column | int) -> Column:
    """Subtract a duration, clamping at the minimum long (the producers' sentinel for "unknown")."""
    overflows = _to_column(epoch_ms) < lit(duration_ms) + _MIN_LONG
    return when(overflows, _MIN_LONG).otherwise(_to_column(epoch_ms) - duration_ms)


def window_start(epoch_ms: Column | str, width_ms: Column | int) -> Column:
    """Floor a time to a multiple of the window width, including times before the epoch."""
    return subtract_duration(epoch_ms, pmod(_to_column(epoch_ms), lit(width_ms)))


def window_index(epoch_ms: Column | str, width_ms: int) -> Column:
    """Return the index of the tumbling window containing the given time."""
    return truncating_divide(epoch_ms, width_ms) - (
        _to_column(epoch_ms) % width_ms < 0
    ).cast("int")


def arrival_ms() -> Column:
    """Return ``arrived_at`` as integer epoch milliseconds."""
    return unix_millis("arrived_at")


def batch_no(width_ms: int = BATCH_MS) -> Column:
    """Return the delivery batch number for a record's arrival time."""
    return window_index(arrival_ms(), width_ms)


def is_not_future_event() -> Column:
    """Return true if the event time is at or before the arrival time."""
    return col("event_ms") <= arrival_ms()


def on_time(delay_ms: int) -> Column:
    """Return true if a record arrived between 0 and ``delay_ms`` after its event time, inclusive."""
    return col("event_ms").between(arrival_ms() - delay_ms, arrival_ms())


def ms_to_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1900 to 9999."""
    return timestamp_millis(
        when(_to_column(epoch_ms).between(*VALID_TIME_RANGE_MS), _to_column(epoch_ms))
    )


def ms_to_utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1900 to 9999."""
    valid_ms = when(
        _to_column(epoch_ms).between(*VALID_TIME_RANGE_MS), _to_column(epoch_ms)
    )
    return date_from_unix_date(window_index(valid_ms, DAY_MS).cast("int"))
