"""Date and time helpers. All timestamps are `timestamp_ntz` in UTC, regardless of the session time zone.

Spark's `date_trunc` and `timestamp_diff` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, make_dt_interval, unix_micros, when

EPOCH = datetime(1970, 1, 1)

# Reject year 0000, which is not a valid calendar year although Spark's cast accepts it.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(sep=' ')}'")


def strict_date(text: Column) -> Column:
    """Parse `text` as a date, returning null unless it is a valid date in exactly yyyy-MM-dd format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def start_of_day(day: Column) -> Column:
    """Return the timestamp at 00:00 on `day`."""
    return day.cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    return start_of_day(time.cast("date")) + make_dt_interval(hours=hour(time))


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp, such as a file's modification time, to `timestamp_ntz` in UTC."""
    return timestamp_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        instant
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return _exact_seconds(start, end).cast("double") / 3600


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, after truncating both to millisecond precision."""
    return (_epoch_millis(end) - _epoch_millis(start)) / 1000


def _epoch_millis(time: Column) -> Column:
    return floor(_exact_seconds(timestamp_literal(EPOCH), time) * 1000).cast("bigint")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
