"""Registry of streaming jobs, keyed by output table name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.deliveries import READINGS, WEATHER
from wattledger.portfolio import Portfolio
from wattledger.sources.namespace import Namespace
from wattledger.sources.readers import read_stream
from wattledger.streaming import emissions, loads, monitors


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's start function, source tables and factory for its static arguments."""

    start: Callable[..., StreamingQuery]
    follows: list[str]
    standing: Callable[[Portfolio], list] = lambda _: []


STREAMS = {
    READINGS.table: StreamJob(
        loads.stream_append, ["reading_feed"], lambda _: [READINGS]
    ),
    WEATHER.table: StreamJob(
        loads.stream_append, ["weather_feed"], lambda _: [WEATHER]
    ),
    loads.LATEST_READINGS: StreamJob(loads.stream_upsert_readings, ["reading_feed"]),
    loads.ENERGY_WEATHER_PAIRS: StreamJob(
        loads.stream_energy_weather,
        ["reading_feed", "weather_feed"],
        lambda p: [p.facilities],
    ),
    emissions.DAILY_EMISSIONS: StreamJob(
        emissions.stream_emissions, ["energy_readings"], lambda p: [p]
    ),
    emissions.LIVE_PROGRESS: StreamJob(
        emissions.stream_target_progress, ["reading_feed"], lambda p: [p]
    ),
    monitors.LIVE_FEED_STATUS: StreamJob(
        monitors.stream_feed_status, ["reading_feed"], lambda p: [p.facilities]
    ),
    monitors.SPIKE_ALERTS: StreamJob(
        monitors.stream_spike_alerts, ["reading_feed"], lambda p: [p.readings]
    ),
    monitors.GUARD_COUNTS: StreamJob(monitors.stream_guard_counts, ["tool_calls"]),
}


def start_named_stream(
    table: str,
    folder: str,
    portfolio: Portfolio,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming job that updates `table` from the files arriving in `folder`."""
    job = STREAMS[table]
    streams = [read_stream(namespace.spark, folder, source) for source in job.follows]
    return job.start(*streams, *job.standing(portfolio), namespace, every=every)
