"""Streaming ingestion of the meter reading and weather feeds."""

import datetime as dt
import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions import utc
from wattledger.operators.deliveries import ARRIVAL_ORDER, READINGS, Feed
from wattledger.operators.totals import ENERGY
from wattledger.session import run_concurrently
from wattledger.sources.merges import (
    BATCH_COLUMN,
    record_first_seen,
    insert_missing,
    upsert,
)
from wattledger.sources.namespace import Namespace
from wattledger.streaming.runner import start_stream

LATEST_READINGS = "latest_readings"
ENERGY_WEATHER_PAIRS = "energy_weather_pairs"

_PAIR_KEY = ("reading_delivery_id", "weather_delivery_id")


def stream_append(
    deliveries: DataFrame, feed: Feed, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Append a feed to its table, deduplicated by meter-hour or city-hour, with no late cutoff."""
    table = feed.stored_in(namespace)

    def process_batch(batch: DataFrame, _: int) -> None:
        insert_missing(table, feed.latest_rows(batch), feed.key)

    return start_stream(
        feed.usable(deliveries), namespace, feed.table, process_batch, every
    )


def stream_upsert_readings(
    deliveries: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Upsert each meter-hour's latest delivery into `latest_readings`.

    Deliveries are ordered by arrival time, not by the order in which they are read.
    """
    table = READINGS.stored_in(namespace, LATEST_READINGS)

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert(table, batch, READINGS.key, ARRIVAL_ORDER)

    return start_stream(
        READINGS.usable(deliveries), namespace, LATEST_READINGS, process_batch, every
    )


def stream_energy_weather(
    reading_deliveries: DataFrame,
    weather_deliveries: DataFrame,
    facilities: DataFrame,
    namespace: Namespace,
    max_hours_apart: int = 48,
    every: str | None = None,
) -> StreamingQuery:
    """Join meter and weather deliveries on city and hour, appending to `energy_weather_pairs`.

    Matching deliveries must have arrived within `max_hours_apart` of each other. Both sides are
    stored in state tables partitioned by arrival date, so each batch scans only nearby partitions.
    """
    readings = namespace.table("paired_readings", utc.to_date("reading_received_ts"))
    weather = namespace.table("paired_weather", utc.to_date("weather_received_ts"))
    pairs = namespace.table(
        ENERGY_WEATHER_PAIRS, namespace.period_of(utc.to_date("reading_ts"))
    )
    join_feeds = partial(
        pair_deliveries, facilities=facilities, max_hours_apart=max_hours_apart
    )
    max_days = math.ceil(max_hours_apart / utc.HOURS_PER_DAY)

    def expand_dates(days: set[dt.date]) -> set[dt.date]:
        return {
            day + dt.timedelta(days=n)
            for day in days
            for n in range(-max_days, max_days + 1)
        }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        meters = batch.select("reading.*").dropna(subset="reading_ts")
        temperatures = batch.select("weather.*").dropna(subset="reading_ts")
        new_readings, new_weather = run_concurrently(
            batch.sparkSession,
            lambda: record_first_seen(
                readings, meters, ["reading_delivery_id"], batch_id
            ),
            lambda: record_first_seen(
                weather, temperatures, ["weather_delivery_id"], batch_id
            ),
        )
        nearby_weather = weather.read(
            expand_dates(readings.partitions_of(new_readings))
        )
        nearby_readings = readings.read(
            expand_dates(weather.partitions_of(new_weather))
        )
        matched_df = join_feeds(new_readings, nearby_weather).unionByName(
            join_feeds(nearby_readings.where(col(BATCH_COLUMN) < batch_id), new_weather)
        )
        insert_missing(pairs, matched_df, _PAIR_KEY)

    # Read both feeds in one query so that the three tables have a single writer.
    combined_df = reading_deliveries.selectExpr(
        "struct(delivery_id AS reading_delivery_id, received_ts AS reading_received_ts, "
        "facility_id, meter_id, reading_ts, electricity_kwh, gas_kwh) AS reading"
    ).unionByName(
        weather_deliveries.selectExpr(
            "struct(delivery_id AS weather_delivery_id, received_ts AS weather_received_ts, "
            "city, weather_ts AS reading_ts, temp_c) AS weather"
        ),
        allowMissingColumns=True,
    )
    return start_stream(
        combined_df, namespace, ENERGY_WEATHER_PAIRS, process_batch, every
    )


def pair_deliveries(
    meters: DataFrame,
    temperatures: DataFrame,
    facilities: DataFrame,
    max_hours_apart: int,
) -> DataFrame:
    """Join meter and weather deliveries on city and hour to build `energy_weather_pairs` rows."""
    hours_apart = F.abs(utc.hours_between("reading_received_ts", "weather_received_ts"))
    return (
        meters.join(facilities.select("facility_id", "city"), "facility_id")
        .join(temperatures, ["city", "reading_ts"])
        .where(hours_apart <= max_hours_apart)
        .select(*_PAIR_KEY, *READINGS.key, *ENERGY, "temp_c")
    )
