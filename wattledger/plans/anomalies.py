"""Queries for year-over-year comparisons and energy anomaly diagnosis."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import anomalies
from wattledger.operators.totals import site_months
from wattledger.portfolio import Portfolio
from wattledger.sources.readers import read_table


def yoy_energy(spark: SparkSession, source: str) -> DataFrame:
    """Compare each site's monthly use of each fuel with the same month a year earlier."""
    return anomalies.yoy_energy(_read_site_months(spark, source))


def yoy_weather(spark: SparkSession, source: str) -> DataFrame:
    """Compare each fuel's weather driver year over year, and flag whether it was flat."""
    portfolio = Portfolio.load(spark, source)
    return anomalies.yoy_weather(portfolio.weather, portfolio.facilities)


def flag_months(spark: SparkSession, source: str) -> DataFrame:
    """Flag months that are well above the prior year or deviate from adjacent months."""
    return anomalies.flag_months(_read_site_months(spark, source))


def anomaly_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group anomalous months into episodes: bounded spikes, open spikes and persistent drifts."""
    return anomalies.anomaly_episodes(_read_site_months(spark, source))


def diagnose_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Whether weather, an equipment fault or load growth explains each episode, and how surely."""
    portfolio = Portfolio.load(spark, source)
    months = site_months(portfolio.readings)
    episodes = anomalies.diagnose_anomalies(
        months, portfolio.weather, portfolio.facilities
    )
    return episodes.drop("has_ended")


def daily_fault_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return the start and end date of each surge in a site's electricity use."""
    return anomalies.daily_fault_windows(read_table(spark, source, "energy_readings"))


def _read_site_months(spark: SparkSession, source: str) -> DataFrame:
    return site_months(read_table(spark, source, "energy_readings"))
