"""Queries for loading and maintaining the stored tables."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import loads, maintenance
from wattledger.operators import deliveries
from wattledger.operators.deliveries import READINGS, WEATHER
from wattledger.plans.defaults import APPEND_TIME, AS_OF, YEAR_END
from wattledger.plans.scratch import run_in_scratch_namespace
from wattledger.portfolio import Portfolio
from wattledger.sources.namespace import Namespace, scratch_namespace


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Scan the five main tables with their fixed schemas and return a summary of each."""
    return loads.summarize_tables(spark, source)


def seed_load(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Build the five stored tables from the full history and return a summary of each."""
    return run_in_scratch_namespace(
        spark, source, partial(loads.run_load, "seed", now=as_of)
    )


def append_load(
    spark: SparkSession, source: str, *, as_of: dt.datetime = APPEND_TIME
) -> DataFrame:
    """Append new feed rows to copies of the readings and weather tables, and return row counts."""

    def job(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
        loads.overwrite_tables(portfolio, namespace, [READINGS.table, WEATHER.table])
        return loads.run_load("append", portfolio, namespace, as_of)

    return run_in_scratch_namespace(spark, source, job)


def append_new(
    spark: SparkSession, source: str, *, as_of: dt.datetime = APPEND_TIME
) -> DataFrame:
    """Append like `append_load`, but with a separate high-water mark for each meter and city."""

    def job(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
        loads.overwrite_tables(portfolio, namespace, [READINGS.table, WEATHER.table])
        return loads.append_feeds(portfolio, namespace, as_of, per_series=True)

    return run_in_scratch_namespace(spark, source, job)


def baseline_targets(spark: SparkSession, source: str) -> DataFrame:
    """Write a targets table with measured baselines for each site and the organisation."""
    return run_in_scratch_namespace(spark, source, loads.rebuild_targets)


def validate_reading_feed(spark: SparkSession, source: str) -> DataFrame:
    """Accept or quarantine each meter feed record, and return the validation results."""

    def job(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
        reading_feed = portfolio.table("reading_feed")
        validated = maintenance.validate_reading_feed(
            reading_feed, portfolio.facilities, namespace
        )
        return validated.select("delivery_id", "verdict", "is_late", "n_copies")

    return run_in_scratch_namespace(spark, source, job)


def late_reading_impact(
    spark: SparkSession, source: str, *, end: dt.date = YEAR_END
) -> DataFrame:
    """Compute how late-arriving and corrected readings would change previously reported years."""
    portfolio = Portfolio.load(spark, source)
    return deliveries.late_reading_impact(
        portfolio.table("reading_feed"), portfolio, end
    )


def merge_late_readings(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the meter feed into a copy of the readings, and return totals per site and month."""

    def job(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
        loads.overwrite_tables(portfolio, namespace, [READINGS.table])
        return maintenance.merge_late_readings(
            portfolio.table("reading_feed"), namespace
        )

    return run_in_scratch_namespace(spark, source, job)


def refresh_monthly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Write monthly energy totals, then update them from the meter feed in daily batches."""

    def job(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
        reading_feed = portfolio.table("reading_feed")
        return maintenance.refresh_monthly_totals(
            portfolio.readings, reading_feed, namespace
        )

    return run_in_scratch_namespace(spark, source, job)


def repair_repeated_weather(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate a copy of the weather table to one row per city and hour."""
    with scratch_namespace(spark) as namespace:
        loads.overwrite_tables(
            Portfolio.load(spark, source), namespace, [WEATHER.table]
        )
        return maintenance.deduplicate_weather(namespace)
