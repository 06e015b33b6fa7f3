"""Queries for sites, energy use and weather."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import deliveries, facilities, hourly, totals, usage, weather
from wattledger.plans.defaults import PRIOR_YEAR_START, YEAR_END, YEAR_START
from wattledger.portfolio import Portfolio
from wattledger.sources.readers import read_table
from wattledger.sources.schemas import SCHEMAS


def list_facilities(spark: SparkSession, source: str) -> DataFrame:
    """List every site with its type, city, grid region and floor area, numbered in ID order."""
    return facilities.list_facilities(read_table(spark, source, "facilities"))


def filter_period(
    spark: SparkSession,
    source: str,
    *,
    start: dt.date = YEAR_START,
    end: dt.date = YEAR_END,
    facility: str | None = None,
) -> DataFrame:
    """Return the raw readings within a date range."""
    readings = read_table(spark, source, "energy_readings")
    period_readings = totals.filter_period(readings, "reading_ts", start, end, facility)
    return period_readings.select(*SCHEMAS["energy_readings"])


def monthly_energy(
    spark: SparkSession,
    source: str,
    *,
    start: dt.date = PRIOR_YEAR_START,
    end: dt.date = YEAR_END,
    facility: str | None = None,
) -> DataFrame:
    """Return each site's monthly electricity and gas totals."""
    return totals.monthly_energy(
        read_table(spark, source, "energy_readings"), start, end, facility
    )


def monthly_weather(
    spark: SparkSession,
    source: str,
    *,
    start: dt.date = PRIOR_YEAR_START,
    end: dt.date = YEAR_END,
    facility: str | None = None,
) -> DataFrame:
    """Return the monthly mean temperature and degree-hours of each site's city."""
    portfolio = Portfolio.load(spark, source).only(facility)
    return weather.monthly_weather(portfolio.weather, portfolio.facilities, start, end)


def facility_weather(
    spark: SparkSession,
    source: str,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
    facility: str | None = None,
) -> DataFrame:
    """Return the hourly weather of each site's city, by default for the full history."""
    portfolio = Portfolio.load(spark, source).only(facility)
    period_weather = totals.filter_period(portfolio.weather, "weather_ts", start, end)
    return weather.facility_weather(period_weather, portfolio.facilities)


def degree_hours(spark: SparkSession, source: str) -> DataFrame:
    """Compute heating and cooling degree-hours for each temperature in the weather feed."""
    return deliveries.delivered_degree_hours(read_table(spark, source, "weather_feed"))


def hourly_energy_weather(spark: SparkSession, source: str) -> DataFrame:
    """Join each site's hourly energy use to its city's weather for the same hour."""
    portfolio = Portfolio.load(spark, source)
    return hourly.hourly_energy_weather(
        portfolio.readings, portfolio.weather, portfolio.facilities
    )


def weekly_load_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each site's typical electricity load by year and hour of the week."""
    return usage.weekly_load_profile(read_table(spark, source, "energy_readings"))


def off_hours_energy(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly electricity use of offices and warehouses outside working hours."""
    portfolio = Portfolio.load(spark, source)
    return usage.off_hours_energy(portfolio.readings, portfolio.facilities)


def peak_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return each site's monthly peak hour and its coincident load at the portfolio peak."""
    return usage.peak_demand(read_table(spark, source, "energy_readings"))


def approx_load_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate percentiles of meter readings per site, fuel and year."""
    return usage.approx_load_percentiles(read_table(spark, source, "energy_readings"))
