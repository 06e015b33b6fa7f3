"""Reporting periods relative to a job's run time."""

import datetime as dt

from wattledger.functions.utc import as_utc

_ONE_DAY = dt.timedelta(days=1)


def last_calendar_year(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """Return the first and last day of the last complete calendar year."""
    year = as_utc(as_of).year - 1
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def last_twelve_months(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """Return the first and last day of the last twelve complete months."""
    month_start = as_utc(as_of).date().replace(day=1)
    return month_start.replace(year=month_start.year - 1), month_start - _ONE_DAY


def last_full_day(as_of: dt.datetime) -> dt.date:
    """Return the last complete UTC day."""
    return as_utc(as_of).date() - _ONE_DAY
