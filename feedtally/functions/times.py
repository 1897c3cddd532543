"""Arithmetic on TIMESTAMP_NTZ columns that store UTC values.

``date_trunc`` and ``date_format`` convert these values through the session time zone, which shifts any that fall in a
DST gap. These helpers use epoch microseconds, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtally.functions.columns import as_column

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The SQL date range, 0001-01-01 to 9999-12-31, in epoch days and epoch microseconds.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
FIRST_MICROS = FIRST_DAY * DAY
LAST_MICROS = (LAST_DAY + 1) * DAY - 1

# The latest timestamp (in the year 294246) that can start a one-year window without overflowing.
MAX_EPOCH_MICROS = 2**63 - 1 - 366 * DAY

# Given a format (only used for string input), Spark converts between TIMESTAMP and TIMESTAMP_NTZ without changing the
# stored microseconds. This is free, whereas casting applies the session time zone and subtraction uses calendar math.
_PLACEHOLDER_FORMAT = "yyyy"

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def to_instant(moment: Column | str) -> Column:
    """Convert ``moment`` to TIMESTAMP, the type used by watermarks and streaming windows."""
    return F.to_timestamp_ltz(moment, F.lit(_PLACEHOLDER_FORMAT))


def from_instant(instant: Column | str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.to_timestamp_ntz(instant, F.lit(_PLACEHOLDER_FORMAT))


def epoch_micros(moment: Column | str) -> Column:
    return F.unix_micros(to_instant(moment))


def from_epoch_micros(micros: Column | str) -> Column:
    return from_instant(F.timestamp_micros(micros))


def floor_to_multiple(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide ``value`` by ``divisor``, rounding toward negative infinity."""
    return F.call_function("div", floor_to_multiple(value, divisor), F.lit(divisor))


def truncate(moment: Column | str, window_micros: int) -> Column:
    """Return the start of the epoch-aligned window of length ``window_micros`` that contains ``moment``."""
    return from_epoch_micros(floor_to_multiple(epoch_micros(moment), window_micros))


def to_date(moment: Column | str) -> Column:
    return as_column(moment).cast("date")


def format_window_bound(moment: Column | str) -> Column:
    """Format a window bound as ``yyyy-MM-dd HH:mm:ss.SSS``. The bound must be a whole second."""
    return F.concat(as_column(moment).cast("string"), F.lit(".000"))


def to_local_time(moment: Column, time_zone: Column | None) -> Column:
    """Convert ``moment`` from UTC to ``time_zone``, or return it unchanged if ``time_zone`` is ``None``."""
    return (
        moment
        if time_zone is None
        else F.convert_timezone(F.lit("UTC"), time_zone, moment)
    )


def format_current_time(time_zone: Column | None = None) -> Column:
    """Format the current time in ``time_zone`` (UTC by default) as ``yyyy-MM-dd HH:mm:ss``."""
    return to_local_time(
        truncate(from_instant(F.current_timestamp()), SECOND), time_zone
    ).cast("string")


def parse_bound(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss.SSS`` timestamp, returning null if it is invalid."""
    return _parse_timestamp_strict(as_column(text), _DATETIME_PATTERN + r"\.\d{3}")


def parse_clock(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return _parse_timestamp_strict(as_column(text), _DATETIME_PATTERN)


def _parse_timestamp_strict(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))
