"""A portfolio's input tables and the aggregates shared across its analyses."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.functions import utc
from wattledger.operators import factors, totals
from wattledger.sources.readers import read_table
from wattledger.sources.schemas import conform_to_schema
from wattledger.sources.workspace import materialize

_COUNTS = ("n_readings", "n_uncovered")
_MEASURES = (
    *totals.TONNES,
    *totals.ENERGY,
    *_COUNTS,
    "first_ts",
    "last_ts",
    "is_counted",
)


class Portfolio:
    """A snapshot of a portfolio's tables, each loaded lazily on first use.

    With `dated_factors`, emissions use the factor version in `factor_history` that was valid on
    each reading's date instead of the current factor in `emission_factors`. Dates with no valid
    version fall back to the current factor, so a gap is never mistaken for a reduction; totals
    count those readings in `n_uncovered`. A total with no factor in either table isn't counted.
    """

    def __init__(
        self, table_reader: Callable[[str], DataFrame], dated_factors: bool = False
    ):
        self.table = cache(table_reader)
        self.dated_factors = dated_factors

    @classmethod
    def load(
        cls, spark: SparkSession, source: str, dated_factors: bool = False
    ) -> Portfolio:
        """Load a portfolio from a catalog namespace or a folder of Parquet tables."""
        return cls(partial(read_table, spark, source), dated_factors)

    @classmethod
    def of(cls, dated_factors: bool = False, **tables: DataFrame) -> Portfolio:
        """Build a portfolio from DataFrames keyed by table name."""
        return cls(lambda name: conform_to_schema(tables[name], name), dated_factors)

    @property
    def readings(self) -> DataFrame:
        """Energy readings, one row per meter and hour."""
        return self.table("energy_readings")

    @property
    def weather(self) -> DataFrame:
        """Weather observations, one row per city and hour."""
        return self.table("weather")

    @property
    def facilities(self) -> DataFrame:
        """The facility dimension table, one row per site."""
        return self.table("facilities")

    @property
    def targets(self) -> DataFrame:
        """Site-level and organisation-level reduction targets."""
        return self.table("targets")

    @cached_property
    def months(self) -> DataFrame:
        """Energy and emissions per site and month, materialized so readings are scanned once."""
        return materialize(totals.mark_full_months(self.monthly_totals(self.readings)))

    @cached_property
    def spans(self) -> DataFrame:
        """The time range covered by each site's readings."""
        return materialize(totals.site_spans(self.months))

    def with_factors(self, df: DataFrame) -> DataFrame:
        """Add each row's grid region and its current electricity and gas emission factors."""
        with_region_df = factors.with_region(df, self.facilities)
        return factors.with_factors(with_region_df, self.table("emission_factors"))

    def with_dated_factors(self, df: DataFrame) -> DataFrame:
        """Add each row's grid region and the electricity and gas factors valid on `factor_day`."""
        daily_factors_df = materialize(
            factors.resolve_daily_factors(self.table("factor_history"), df)
        )
        return factors.with_dated_factors(
            factors.with_region(df, self.facilities), daily_factors_df
        )

    def emission_totals(
        self, readings_df: DataFrame, **group_keys: Column
    ) -> DataFrame:
        """Aggregate readings into unrounded energy and emissions by site and `group_keys`.

        Emissions are linear in energy, so factors are joined after aggregation, not per reading.
        """
        if not self.dated_factors:
            energy_df = totals.energy_totals(readings_df, **group_keys).withColumn(
                "n_uncovered", lit(0)
            )
            return factors.with_tonnes(self.with_factors(energy_df))
        daily_df = totals.energy_totals(
            readings_df, factor_day=utc.to_date("reading_ts"), **group_keys
        )
        with_factors_df = factors.fill_missing_factors(
            self.with_dated_factors(daily_df), self.table("emission_factors")
        )
        return totals.merge_totals(
            factors.with_tonnes(with_factors_df), "facility_id", *group_keys
        )

    def daily_totals(self, readings_df: DataFrame) -> DataFrame:
        """Compute `emission_totals` per site and day."""
        daily_df = self.emission_totals(readings_df, day=utc.to_date("reading_ts"))
        return daily_df.select("facility_id", "day", *_MEASURES)

    def monthly_totals(self, readings_df: DataFrame) -> DataFrame:
        """Compute `emission_totals` per site and month."""
        monthly_df = self.emission_totals(
            readings_df, month=utc.to_month_start("reading_ts")
        )
        return monthly_df.select("facility_id", "month", *_MEASURES)

    def only(self, facility: str | None) -> Portfolio:
        """Filter the portfolio to one site and its city, or return it unchanged for None."""

        def read_filtered(name: str) -> DataFrame:
            if name == "weather":
                facility_row = read_filtered("facilities").first()
                return self.weather.where(
                    col("city") == (facility_row and facility_row.city)
                )
            if name in ("energy_readings", "facilities"):
                return self.table(name).where(col("facility_id") == facility)
            return self.table(name)

        return (
            self if facility is None else Portfolio(read_filtered, self.dated_factors)
        )

    def with_months(self, monthly_df: DataFrame) -> Portfolio:
        """Return a copy that uses precomputed `monthly_totals` to avoid scanning the readings."""
        portfolio = self.replacing()
        portfolio.months = materialize(totals.mark_full_months(monthly_df))
        return portfolio

    def replacing(self, **overrides: DataFrame) -> Portfolio:
        """Return a copy with the given tables replaced."""
        return Portfolio(
            lambda name: overrides[name] if name in overrides else self.table(name),
            self.dated_factors,
        )
