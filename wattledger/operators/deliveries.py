"""Validation and deduplication rules for the hourly meter and weather feeds.

Rows with the same `delivery_id` are duplicates. An hour may also be redelivered under a new id, as
a correction.
"""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from wattledger.functions import utc
from wattledger.functions.energy import (
    READING_SOURCES,
    has_negative_value,
    round_half_up,
    normalize_source,
)
from wattledger.operators.prefilter import likely_matches
from wattledger.operators.totals import filter_months, filter_period
from wattledger.operators.weather import with_degree_hours
from wattledger.portfolio import Portfolio
from wattledger.sources.merges import deduplicate_by_key, find_existing_keys
from wattledger.sources.namespace import Namespace, StoredTable
from wattledger.sources.schemas import SCHEMAS
from wattledger.sources.workspace import materialize

ARRIVAL_ORDER = ("received_ts", "delivery_id")

# A delivery is late if it arrives more than this many hours after the start of its hour.
LATE_HOURS = 2


@dataclass(frozen=True)
class Feed:
    """A feed, its target table and that table's key columns.

    `complete` derives the target columns that deliveries don't include.
    """

    name: str
    table: str
    series: tuple[str, ...]
    ts: str
    complete: Callable[[DataFrame], DataFrame] = lambda deliveries: deliveries

    @property
    def key(self) -> list[str]:
        """The key columns, which identify one hour of one meter or city."""
        return [*self.series, self.ts]

    def well_keyed(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries with non-null key columns and a timestamp on the hour."""
        return deliveries.dropna(subset=self.key).where(utc.is_whole_hour(self.ts))

    def usable(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries with a valid key and a timestamp no later than `received_ts`."""
        return self.well_keyed(deliveries).where(f"{self.ts} <= received_ts")

    def latest_rows(self, deliveries: DataFrame) -> DataFrame:
        """Return the latest delivery for each key, in the target table's schema."""
        latest = deduplicate_by_key(deliveries, self.key, ARRIVAL_ORDER)
        return self.complete(latest).select(*SCHEMAS[self.table])

    def stored_keys(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the distinct keys of the materialized `incoming` rows that exist in `stored`.

        Rows whose timestamp isn't stored for any meter or city can't match, so they are
        prefiltered to avoid saturating the bitmap in `find_existing_keys`.
        """
        candidate_keys = likely_matches(
            incoming.select(*self.key), stored.select(self.ts)
        )
        return find_existing_keys(stored, materialize(candidate_keys), self.key)

    def stored_in(self, namespace: Namespace, name: str | None = None) -> StoredTable:
        """Return the target table, or the table `name` with the same partitioning."""
        return namespace.table(
            name or self.table, namespace.period_of(utc.to_date(self.ts))
        )


READINGS = Feed(
    "reading_feed", "energy_readings", ("facility_id", "meter_id"), "reading_ts"
)
WEATHER = Feed("weather_feed", "weather", ("city",), "weather_ts", with_degree_hours)
FEEDS = (WEATHER, READINGS)


def delay_hours() -> Column:
    """Return the hours between a meter delivery's reading timestamp and its arrival."""
    return utc.hours_between("reading_ts", "received_ts")


def validate_deliveries(deliveries: DataFrame, facilities: DataFrame) -> DataFrame:
    """Deduplicate meter deliveries and add `verdict`, `is_late` and `n_copies`.

    The verdict is `ok` or the first failed check. Late arrival alone doesn't fail validation.
    """
    verdict = (
        when(
            expr(" OR ".join(f"{column} IS NULL" for column in READINGS.key)),
            "missing_key",
        )
        .when(isnull("is_listed"), "unknown_facility")
        .when(~utc.is_whole_hour("reading_ts"), "off_hour")
        .when(expr("reading_ts > received_ts"), "future")
        .when(expr("electricity_kwh IS NULL AND gas_kwh IS NULL"), "no_values")
        .when(has_negative_value(), "negative")
        .when(normalize_source().isin(*READING_SOURCES), "ok")
        .otherwise("bad_source")
    )
    return (
        deliveries.groupBy(*deliveries.columns)
        .agg(count("*").alias("n_copies"))
        .join(
            facilities.selectExpr("facility_id", "true AS is_listed"),
            "facility_id",
            "left",
        )
        .select(
            *deliveries.columns,
            verdict.alias("verdict"),
            (delay_hours() > LATE_HOURS).alias("is_late"),
            "n_copies",
        )
    )


def late_reading_impact(
    deliveries: DataFrame, portfolio: Portfolio, through: dt.date
) -> DataFrame:
    """Preview how merging a feed would change the tonnes reported for the days up to `through`.

    Returns one row per site and year affected by late deliveries, with `n_late_hours`,
    `reported_tco2e` and `revised_tco2e`. This is a dry run: nothing is merged.
    """
    late_deliveries = filter_period(
        READINGS.usable(deliveries), "reading_ts", None, through
    )
    late = materialize(READINGS.latest_rows(late_deliveries))
    stored = filter_period(portfolio.readings, "reading_ts", None, through)
    affected_months = late.select(utc.to_month_start("reading_ts").alias("month"))
    candidates = likely_matches(
        filter_months(stored, "reading_ts", affected_months), late.select(READINGS.key)
    )
    dfs_by_role = {
        "stored": stored,
        "replaced": candidates.join(late, READINGS.key, "semi"),
        "late": late,
    }
    tagged_dfs = (
        df.select(*late.columns, lit(role).alias("role"))
        for role, df in dfs_by_role.items()
    )
    combined = reduce(DataFrame.union, tagged_dfs)
    totals = portfolio.emission_totals(
        combined, year=utc.to_year("reading_ts"), role=col("role")
    )

    def sum_tonnes(role: str) -> Column:
        return expr(f"zeroifnull(sum(total_tco2e) FILTER (WHERE role = '{role}'))")

    revised_tonnes = sum_tonnes("stored") - sum_tonnes("replaced") + sum_tonnes("late")
    return (
        totals.where("is_counted")
        .groupBy("facility_id", "year")
        .agg(
            expr("sum(n_readings) FILTER (WHERE role = 'late') AS n_late_hours"),
            round_half_up(sum_tonnes("stored"), 3).alias("reported_tco2e"),
            round_half_up(revised_tonnes, 3).alias("revised_tco2e"),
        )
        .where("n_late_hours > 0")
    )


def delivered_degree_hours(deliveries: DataFrame) -> DataFrame:
    """Deduplicate temperature deliveries and add heating and cooling degree-hours."""
    columns = "delivery_id", "city", "weather_ts", "temp_c"
    return with_degree_hours(deliveries.select(*columns).distinct())
