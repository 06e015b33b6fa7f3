"""UTC date and time helpers implemented with epoch arithmetic.

These expressions are independent of the session time zone, so results are the same on any cluster.
They are also several times cheaper per row than a time-zone-aware cast.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def as_utc(value: dt.date) -> dt.datetime:
    """Convert to a UTC datetime. Dates become midnight; naive datetimes are assumed to be UTC."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time.min)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def timestamp_lit(value: dt.date) -> Column:
    """Create a timestamp literal, converting the value with `as_utc`."""
    return lit(as_utc(value))


def to_epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor(unix_seconds(ts) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return timestamp_micros(epoch_hour * MICROS_PER_HOUR)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(to_epoch_hour(ts), lit(HOURS_PER_DAY)).cast("int")


def to_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY))


def to_month_start(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(to_date(ts), "month")


def to_year(ts: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return year(to_date(ts))


def to_month_index(day: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_micros(unix_date(day) * (HOURS_PER_DAY * MICROS_PER_HOUR))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add a number of hours to a timestamp."""
    return timestamp_micros(unix_micros(ts) + hours * MICROS_PER_HOUR)


def hours_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the fractional hours from `start_ts` to `end_ts`."""
    return (unix_micros(end_ts) - unix_micros(start_ts)) / MICROS_PER_HOUR


def is_whole_hour(ts: Column | str) -> Column:
    """Check whether a timestamp falls exactly on the hour."""
    return unix_micros(ts) % MICROS_PER_HOUR == 0


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def span_covers(
    first_ts: Column | str,
    last_ts: Column | str,
    first_day: Column | str,
    last_day: Column | str,
) -> Column:
    """Check whether the hours `first_ts` to `last_ts`, inclusive, fully cover the date range."""
    covers_start = hours_between(first_ts, midnight(first_day)) >= 0
    return covers_start & (
        hours_between(midnight(last_day), last_ts) >= HOURS_PER_DAY - 1
    )


def month_sequence(first_day: Column | str, last_day: Column | str) -> Column:
    """Return the start date of each month in an inclusive range; null if the months are reversed."""
    month_diff = to_month_index(last_day) - to_month_index(first_day)
    first_month = trunc(first_day, "month")
    months = transform(
        sequence(lit(0), month_diff), lambda offset: add_months(first_month, offset)
    )
    return when(month_diff >= 0, months)
