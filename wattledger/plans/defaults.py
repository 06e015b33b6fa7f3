"""Default reporting dates for the predefined queries.

The dates are fixed rather than read from the system clock, so query results are reproducible.
"""

import datetime as dt

# The cutoff of the stored history, and the time of the next incremental load from the feeds.
AS_OF = dt.datetime(2026, 3, 28, tzinfo=dt.timezone.utc)
APPEND_TIME = dt.datetime(2026, 4, 4, 9, 7, tzinfo=dt.timezone.utc)

# The reporting year, and the start of the comparison year.
YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2025, 12, 31)
PRIOR_YEAR_START = dt.date(2024, 1, 1)

# Four weeks before the cutoff, so that forecasts can be backtested against actuals.
FORECAST_START = AS_OF - dt.timedelta(weeks=4)
