"""Streaming jobs that process all available data in their source folder and then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.deliveries import READINGS, WEATHER
from wattledger.operators.totals import ENERGY
from wattledger.plans.scratch import run_in_scratch_namespace
from wattledger.portfolio import Portfolio
from wattledger.sources.merges import BATCH_COLUMN
from wattledger.sources.namespace import Namespace
from wattledger.streaming import emissions, loads, monitors
from wattledger.streaming.catalog import start_named_stream


def stream_append(spark: SparkSession, source: str) -> DataFrame:
    """Load both feeds, deduplicated by meter-hour and city-hour, and return the loaded records."""
    return _run_streams_to_completion(
        spark, source, [READINGS.table, WEATHER.table], _get_loaded_records
    )


def stream_upsert_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest delivered reading for each meter-hour."""
    latest_df = _read_stream_output(spark, source, loads.LATEST_READINGS)
    return latest_df.select(
        *READINGS.key, *ENERGY, "source", "delivery_id", "received_ts"
    )


def stream_energy_weather(spark: SparkSession, source: str) -> DataFrame:
    """Join live meter deliveries to live temperatures on city and hour."""
    return _read_stream_output(spark, source, loads.ENERGY_WEATHER_PAIRS)


def stream_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Return daily emissions per site, updated incrementally from a stream of readings."""
    return _read_stream_output(spark, source, emissions.DAILY_EMISSIONS)


def stream_target_progress(spark: SparkSession, source: str) -> DataFrame:
    """Return each site's target progress, with its trailing year updated from the live feed."""
    return _read_stream_output(spark, source, emissions.LIVE_PROGRESS)


def stream_feed_status(spark: SparkSession, source: str) -> DataFrame:
    """Return the sites whose live feed is silent, stale or late."""
    return _read_stream_output(spark, source, monitors.LIVE_FEED_STATUS)


def stream_spike_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return active alerts for live site-days well above the same weekday a year earlier."""
    return _read_stream_output(spark, source, monitors.SPIKE_ALERTS)


def stream_guard_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the live calls that silently returned no data, per day and function."""
    return _read_stream_output(spark, source, monitors.GUARD_COUNTS)


def _run_streams_to_completion(
    spark: SparkSession,
    source: str,
    tables: list[str],
    read_result: Callable[[Namespace], DataFrame],
) -> DataFrame:
    def run_streams(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
        queries = [
            start_named_stream(table, source, portfolio, namespace) for table in tables
        ]
        for query in queries:
            query.awaitTermination()
        return read_result(namespace).drop(BATCH_COLUMN)

    return run_in_scratch_namespace(spark, source, run_streams)


def _read_stream_output(spark: SparkSession, source: str, table: str) -> DataFrame:
    return _run_streams_to_completion(
        spark, source, [table], lambda namespace: namespace.read(table)
    )


def _get_loaded_records(namespace: Namespace) -> DataFrame:
    readings_df = namespace.read(READINGS.table).selectExpr(
        f"'{READINGS.table}'",
        "facility_id",
        "meter_id",
        "reading_ts",
        "electricity_kwh",
    )
    weather_df = namespace.read(WEATHER.table).selectExpr(
        f"'{WEATHER.table}'", "city", "''", "weather_ts", "temp_c"
    )
    columns = "table_name", "place", "meter_id", "hour_ts", "landed_value"
    return readings_df.union(weather_df).toDF(*columns)
