"""Per-site energy aggregation, the first step of almost every query.

Readings are aggregated before any join. Map-side partial aggregation means only totals are
shuffled, and every site reduces to one row per period even if it has thousands of meters. The size
of a per-site window partition is therefore bounded by the number of calendar periods.
"""

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    call_function,
    col,
    expr,
    last_day,
    lit,
    trunc,
)

from wattledger.functions import utc
from wattledger.functions.energy import round_half_up
from wattledger.sources.schemas import PARTITION_COLUMN

ENERGY = ("electricity_kwh", "gas_kwh")
TONNES = ("scope1_tco2e", "scope2_tco2e", "total_tco2e")
DEGREE_HOURS = ("heating_degree_hours", "cooling_degree_hours")

# The aggregate function used to roll each column up to a coarser grain.
_MERGE_AGGREGATES = {
    **dict.fromkeys((*TONNES, *ENERGY, "n_readings", "n_uncovered", "n_hours"), "sum"),
    **dict.fromkeys((*DEGREE_HOURS, "temp_sum", "n_temps"), "sum"),
    "first_ts": "min",
    "last_ts": "max",
    "hour_mask": "bit_or",
    "is_counted": "bool_and",
}


def filter_period(
    df: DataFrame,
    ts_col: str,
    start: dt.date | None,
    end: dt.date | None,
    facility: str | None = None,
) -> DataFrame:
    """Filter rows to the dates `start` through `end` inclusive, and optionally to one `facility`.

    A bound of None leaves that side open. The timestamp column is compared directly to allow
    predicate pushdown. For stored tables, partition pruning skips months outside the period.
    """
    df = df.where(_is_in_date_range(df, ts_col, start, end))
    return df if facility is None else df.where(col("facility_id") == facility)


def filter_months(df: DataFrame, ts_col: str, months: DataFrame) -> DataFrame:
    """Filter rows like `filter_period`, keeping the months in the `month` column of `months`."""
    periods: list[list[dt.date]] = []
    # Safe to collect: there is at most one row per calendar month.
    for month_start, month_end in sorted(
        months.select("month", last_day("month")).distinct().collect()
    ):
        if periods and (month_start - periods[-1][1]).days == 1:
            periods[-1][1] = month_end
        else:
            periods.append([month_start, month_end])
    conditions = (_is_in_date_range(df, ts_col, *period) for period in periods)
    return df.where(reduce(operator.or_, conditions, lit(False)))


def hour_mask(ts_col: str = "reading_ts") -> Column:
    """Return a bitmask aggregate in which bit `h` is set if any row falls in hour `h` of the day.

    Grouped by day, this replaces a distinct count of timestamps and avoids shuffling them.
    """
    return bit_or(call_function("shiftleft", lit(1), utc.hour_of_day(ts_col)))


def energy_totals(readings: DataFrame, **keys: Column) -> DataFrame:
    """Sum readings by site and any additional grouping `keys`. A sum with no values is null.

    The `paired_` sums cover only readings that have both fuels.
    """
    return readings.groupBy(
        "facility_id", *(key.alias(name) for name, key in keys.items())
    ).agg(
        expr("sum(electricity_kwh) AS electricity_kwh"),
        expr("sum(gas_kwh) AS gas_kwh"),
        expr(
            "sum(electricity_kwh) FILTER (WHERE gas_kwh IS NOT NULL) AS paired_electricity_kwh"
        ),
        expr(
            "sum(gas_kwh) FILTER (WHERE electricity_kwh IS NOT NULL) AS paired_gas_kwh"
        ),
        expr("count(*) AS n_readings"),
        expr("min(reading_ts) AS first_ts"),
        expr("max(reading_ts) AS last_ts"),
        hour_mask().alias("hour_mask"),
    )


def merge_aggregates(totals: DataFrame) -> list[Column]:
    """Return the roll-up aggregate expressions for the measures present in `totals`."""
    columns = totals.columns
    return [
        expr(f"{agg_fn}({name}) AS {name}")
        for name, agg_fn in _MERGE_AGGREGATES.items()
        if name in columns
    ]


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll totals up to the coarser grain defined by `keys`."""
    return totals.groupBy(*keys).agg(*merge_aggregates(totals))


def mark_full_months(monthly_totals: DataFrame) -> DataFrame:
    """Add `is_full` and `in_full_year` to monthly totals.

    A site's span runs from its first reading to an hour after its last. A period is full if it
    falls entirely within that span.
    """
    site_window = Window.partitionBy("facility_id")
    span = F.min("first_ts").over(site_window), F.max("last_ts").over(site_window)
    year_start = trunc("month", "year")
    return monthly_totals.withColumns(
        {
            "is_full": utc.span_covers(*span, "month", last_day("month")),
            "in_full_year": utc.span_covers(
                *span, year_start, last_day(add_months(year_start, 11))
            ),
        }
    )


def site_months(readings: DataFrame) -> DataFrame:
    """Return unrounded totals per site and month, with full months flagged."""
    return mark_full_months(
        energy_totals(readings, month=utc.to_month_start("reading_ts"))
    )


def site_spans(monthly_totals: DataFrame) -> DataFrame:
    """Return each site's reading count, time range, and latest full month and year.

    `monthly_totals` must have the flags added by `mark_full_months`.
    """
    return monthly_totals.groupBy("facility_id").agg(
        expr("sum(n_readings) AS n_readings"),
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
        expr("max(month) FILTER (WHERE is_full) AS last_full_month"),
        expr("max(year(month)) FILTER (WHERE in_full_year) AS last_full_year"),
    )


def monthly_energy(
    readings: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    facility: str | None = None,
) -> DataFrame:
    """Sum electricity and gas per site and month. Boundary months include only days in range."""
    period_readings = filter_period(readings, "reading_ts", start, end, facility)
    return energy_totals(
        period_readings, month=utc.to_month_start("reading_ts")
    ).select(
        "facility_id",
        "month",
        *(round_half_up(column, 1).alias(column) for column in ENERGY),
    )


def _is_in_date_range(
    df: DataFrame, ts_col: str, start: dt.date | None, end: dt.date | None
) -> Column:
    ts_filters = []
    partition_filters = []
    partition_col = col(PARTITION_COLUMN)
    if start is not None:
        ts_filters.append(col(ts_col) >= utc.timestamp_lit(start))
        partition_filters.append(partition_col >= start.replace(day=1))
    if end is not None:
        ts_filters.append(
            col(ts_col) <= utc.timestamp_lit(dt.datetime.combine(end, dt.time.max))
        )
        partition_filters.append(partition_col <= end)
    filters = (
        ts_filters + partition_filters if PARTITION_COLUMN in df.columns else ts_filters
    )
    return reduce(operator.and_, filters, lit(True))
