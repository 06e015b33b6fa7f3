"""Coverage and data quality checks for the stored readings."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.loads import HISTORY_START
from wattledger.jobs.reporting import write_reconciliation
from wattledger.operators import coverage, quality
from wattledger.operators.totals import site_months, site_spans
from wattledger.periods import last_full_day
from wattledger.plans.defaults import AS_OF
from wattledger.plans.scratch import run_in_scratch_namespace
from wattledger.portfolio import Portfolio
from wattledger.sources.readers import read_table


def feed_status(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Report each site's reading date range, complete periods and whether its feed is stale."""
    portfolio = Portfolio.load(spark, source)
    spans = site_spans(site_months(portfolio.readings))
    return coverage.feed_status(
        portfolio.facilities.select("facility_id"), spans, as_of
    )


def missing_hours(
    spark: SparkSession,
    source: str,
    *,
    start: dt.date = HISTORY_START,
    as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Find each gap of consecutive hours in which a site has no readings."""
    portfolio = Portfolio.load(spark, source)
    end = last_full_day(as_of)
    return coverage.missing_hours(portfolio.readings, portfolio.facilities, start, end)


def approx_meter_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct meters and site-hours per grid region and period."""
    portfolio = Portfolio.load(spark, source)
    return coverage.approx_meter_coverage(portfolio.readings, portfolio.facilities)


def reconcile_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each site's baseline year: no negatives, scopes sum to total, baseline matches."""
    return run_in_scratch_namespace(spark, source, write_reconciliation)


def dropped_readings_audit(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the readings excluded from emissions totals, by site and reason."""
    return quality.dropped_readings_audit(Portfolio.load(spark, source))


def reading_quality_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Report coverage, estimates, nulls, negatives, duplicates and conflicts per site and month."""
    return quality.reading_quality_by_month(
        read_table(spark, source, "energy_readings")
    )


def stuck_meters(spark: SparkSession, source: str) -> DataFrame:
    """Find meters that reported the same electricity value for twelve hours or more."""
    return quality.stuck_meters(read_table(spark, source, "energy_readings"))


def fill_short_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Impute readings for gaps of up to six hours."""
    return quality.fill_short_gaps(read_table(spark, source, "energy_readings"))
