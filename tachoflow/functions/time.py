"""Time arithmetic on epoch microseconds, so that results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
HALF_DAY = timedelta(hours=12)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
UNDATED = "undated"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer floor division, exact over the full bigint range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp; negative before 1970."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Round the timestamp down to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of the date in UTC."""
    return timestamp_micros(unix_date(day) * to_micros(DAY))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def shift_time(
    timestamp: Column | str, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Shift the timestamp by a multiple of the duration, unaffected by daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(to_micros(duration)).cast("long") * multiplier
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from start to end."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from start to end, with microsecond precision."""
    return micros_between(start, end) / to_micros(SECOND)


def period_label(timestamp: Column | str, period: timedelta = DAY) -> Column:
    """Return the timestamp's partition label: `2025-03-10`, `2025-03-10T1300` for sub-day periods, or `undated`."""
    start = floor_time(timestamp, period)
    label = utc_day(start).cast("string")
    if period < DAY:
        hhmm = utc_hour_of_day(start) * 100 + pmod(period_index(start, MINUTE), lit(60))
        label = concat(label, lit("T"), lpad(hhmm.cast("string"), 4, "0"))
    return coalesce(label, lit(UNDATED))


def period_start(label: str) -> int:
    """Return the start of the labeled period in epoch microseconds. The label must not be `undated`."""
    day, _, hhmm = label.partition("T")
    return parse_micros(f"{day}T{hhmm[:2]}:{hhmm[2:]}" if hhmm else day)


def parse_micros(text: str) -> int:
    """Parse ISO-8601 UTC text to epoch microseconds, which unlike `datetime` fit extreme years from faulty clocks."""
    return int(
        np.datetime64(text.removeprefix("+").removesuffix("Z"), "us").astype(np.int64)
    )
