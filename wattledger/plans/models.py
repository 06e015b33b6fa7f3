"""Queries that run the statistical models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.models import (
    base_load,
    change_points,
    facility_type,
    hourly_profile,
    load_shapes,
    planning,
    weather_response,
)
from wattledger.plans.defaults import FORECAST_START, PRIOR_YEAR_START, YEAR_START
from wattledger.portfolio import Portfolio
from wattledger.sources.readers import read_table


def robust_base_load(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each meter's yearly night-time base load, trimming outliers."""
    return base_load.robust_base_load(read_table(spark, source, "energy_readings"))


def load_change_points(spark: SparkSession, source: str) -> DataFrame:
    """Split each site's history at change points into segments of stable electricity use."""
    return change_points.load_change_points(
        read_table(spark, source, "energy_readings")
    )


def load_shape_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group sites into four clusters by their daily electricity load shape."""
    return load_shapes.load_shape_clusters(read_table(spark, source, "energy_readings"))


def infer_facility_type(spark: SparkSession, source: str) -> DataFrame:
    """Predict each site's building type from its usage, and return it with the listed type."""
    portfolio = Portfolio.load(spark, source)
    return facility_type.infer_facility_type(portfolio.readings, portfolio.facilities)


def allocate_org_target(spark: SparkSession, source: str) -> DataFrame:
    """Allocate the organisation's reduction target, with larger cuts for high-intensity sites."""
    return planning.allocate_org_target(Portfolio.load(spark, source))


def target_year_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project each site's seasonal trend to its target year and compare it with the target."""
    return planning.target_year_projection(Portfolio.load(spark, source))


def weather_response_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each site's weather-independent load and energy per degree-hour, by fuel."""
    return weather_response.weather_response_model(*_read_hourly_inputs(spark, source))


def weather_normalized_savings(spark: SparkSession, source: str) -> DataFrame:
    """Compare each site's actual annual use with the prediction of its baseline-year model."""
    years = PRIOR_YEAR_START.year, YEAR_START.year
    return weather_response.weather_normalized_savings(
        *_read_hourly_inputs(spark, source), *years
    )


def heating_balance_point(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the outdoor temperature below which each site starts heating."""
    return weather_response.heating_balance_point(*_read_hourly_inputs(spark, source))


def hourly_energy_forecast(
    spark: SparkSession, source: str, *, as_of: dt.datetime = FORECAST_START
) -> DataFrame:
    """Forecast each active meter's hourly electricity use for the next four weeks."""
    return hourly_profile.hourly_energy_forecast(
        *_read_hourly_inputs(spark, source), as_of
    )


def hourly_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score for each site-hour, adjusted for calendar and weather effects."""
    return hourly_profile.hourly_anomaly_scores(*_read_hourly_inputs(spark, source))


def learned_fault_windows(spark: SparkSession, source: str) -> DataFrame:
    """Detect periods of sustained excess use of either fuel, even in a site's first year."""
    return hourly_profile.learned_fault_windows(*_read_hourly_inputs(spark, source))


def _read_hourly_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    portfolio = Portfolio.load(spark, source)
    return portfolio.readings, portfolio.weather, portfolio.facilities
