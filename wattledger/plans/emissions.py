"""Queries for emissions by reading, site, period and organisational level."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import emissions
from wattledger.plans.defaults import YEAR_END, YEAR_START
from wattledger.portfolio import Portfolio


def reading_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Return the audit ledger: each included reading with its emission factors and kg by scope."""
    return emissions.reading_emissions(Portfolio.load(spark, source))


def reading_emissions_dated(spark: SparkSession, source: str) -> DataFrame:
    """Join each reading to the factor versions valid on its date, flagging unmatched readings."""
    return emissions.reading_emissions_dated(Portfolio.load(spark, source))


def period_emissions(
    spark: SparkSession,
    source: str,
    *,
    start: dt.date = YEAR_START,
    end: dt.date = YEAR_END,
    facility: str | None = None,
) -> DataFrame:
    """Return each site's emissions in tonnes by scope and its energy use for a period."""
    return emissions.period_emissions(
        Portfolio.load(spark, source).only(facility), start, end
    )


def emissions_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each site's emissions and energy by calendar month, quarter and year."""
    return emissions.emissions_by_period(Portfolio.load(spark, source))


def restate_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Restate each site's annual emissions using effective-dated factors instead of static ones."""
    return emissions.restate_emissions(Portfolio.load(spark, source))


def emissions_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up annual emissions by grid region, city and building type, with a grand total."""
    return emissions.emissions_rollup(Portfolio.load(spark, source))


def emissions_intensity_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark each site's emissions per square metre and reported hour within its type."""
    return emissions.emissions_intensity_benchmark(Portfolio.load(spark, source))
