"""Streaming monitors for feed health, consumption spikes and tool call results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions import utc
from wattledger.operators.anomalies import YOY_LAG_DAYS, daily_loads, filter_spike_days
from wattledger.operators.call_log import inspect_calls
from wattledger.operators.coverage import STALE_HOURS
from wattledger.operators.deliveries import (
    ARRIVAL_ORDER,
    LATE_HOURS,
    READINGS,
    delay_hours,
)
from wattledger.sources.merges import (
    accumulate_totals,
    record_first_seen,
    replace_keys,
    upsert,
)
from wattledger.sources.namespace import Namespace
from wattledger.sources.workspace import materialize
from wattledger.streaming.runner import start_stream

LIVE_FEED_STATUS = "live_feed_status"
SPIKE_ALERTS = "spike_alerts"
GUARD_COUNTS = "guard_counts"


def stream_feed_status(
    deliveries: DataFrame,
    facilities: DataFrame,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Track which sites in `facilities` are `silent`, `stale` or late in `live_feed_status`.

    Staleness is measured against the latest arrival across the whole feed, not wall-clock time.
    """
    seen = namespace.table("feed_status_deliveries", utc.to_date("received_ts"))
    stats = namespace.table("feed_status_tallies")
    status = namespace.table(LIVE_FEED_STATUS)
    max_aggs = dict.fromkeys(("last_ts", "max_delay_hours", "last_received_ts"), F.max)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = record_first_seen(seen, batch, ["delivery_id"], batch_id)
        accumulate_totals(
            stats,
            _aggregate_delivery_stats(new_df),
            ["facility_id"],
            batch_id,
            max_aggs,
        )
        status.overwrite_partitions(_build_feed_status(stats.read(), facilities))

    input_df = deliveries.select(
        "delivery_id", "received_ts", "facility_id", "reading_ts"
    )
    return start_stream(input_df, namespace, LIVE_FEED_STATUS, process_batch, every)


def stream_spike_alerts(
    deliveries: DataFrame,
    history: DataFrame,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Update `spike_alerts` with site-days whose electricity use is well above the prior year's.

    A day is re-evaluated whenever a delivery affects it, so a correction can retract an alert.
    Each batch reads prior-year loads and rewrites alerts only for the affected months.
    """
    latest_readings = READINGS.stored_in(namespace, "spike_alert_readings")
    alerts = namespace.table(SPIKE_ALERTS, namespace.period_of(col("day")))
    join_keys = ["facility_id", "day"]
    shifted_loads = daily_loads(history).select(
        "facility_id",
        date_add("day", YOY_LAG_DAYS).alias("day"),
        col("mean_kwh").alias("prior_mean_kwh"),
    )
    baseline_df = materialize(
        shifted_loads.withColumn("period", alerts.partition), by="period"
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert(latest_readings, batch, READINGS.key, ARRIVAL_ORDER)
        days = batch.select("facility_id", utc.to_date("reading_ts").alias("day"))
        affected_keys = materialize(days.distinct())
        periods = alerts.partitions_of(affected_keys)
        live_df = materialize(
            daily_loads(latest_readings.read(periods)).join(affected_keys, join_keys)
        )
        prior_df = baseline_df.where(col("period").isin(*periods)).drop("period")
        replace_keys(
            alerts,
            affected_keys,
            materialize(filter_spike_days(live_df.join(prior_df, join_keys))),
        )

    input_df = READINGS.usable(deliveries).select(
        *READINGS.key, *ARRIVAL_ORDER, "electricity_kwh"
    )
    return start_stream(input_df, namespace, SPIKE_ALERTS, process_batch, every)


def stream_guard_counts(
    calls: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Count calls that silently returned no data, per day and tool, in `guard_counts`."""
    seen = namespace.table("guarded_calls", namespace.period_of(col("day")))
    counts = namespace.table(GUARD_COUNTS)
    group_keys = ["day", "tool_name"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = record_first_seen(seen, batch, ["call_id"], batch_id)
        daily_counts = new_df.groupBy(*group_keys).agg(
            count("*").alias("n_calls"),
            count_if("all_zero").alias("n_all_zero"),
            count_if("empty_result").alias("n_empty"),
            count_if("future_window").alias("n_future"),
        )
        accumulate_totals(counts, daily_counts, group_keys, batch_id)

    return start_stream(
        inspect_calls(calls), namespace, GUARD_COUNTS, process_batch, every
    )


def _aggregate_delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Aggregate per-site statistics, excluding deliveries received before their reading hour.

    All deliveries contribute to `last_received_ts`, the reference time for staleness.
    """
    delay = when(isnotnull("facility_id"), delay_hours())
    is_valid = delay >= 0
    return deliveries.groupBy(
        coalesce("facility_id", lit("")).alias("facility_id")
    ).agg(
        count_if(is_valid).alias("n_deliveries"),
        count_if(delay > LATE_HOURS).alias("n_late"),
        F.max(when(is_valid, col("reading_ts"))).alias("last_ts"),
        F.max(when(is_valid, delay)).alias("max_delay_hours"),
        F.max("received_ts").alias("last_received_ts"),
    )


def _build_feed_status(stats: DataFrame, facilities: DataFrame) -> DataFrame:
    latest_arrival_ts = stats.agg(F.max("last_received_ts")).scalar()
    status = (
        when(isnull("last_ts"), "silent")
        .when(utc.hours_between("last_ts", latest_arrival_ts) > STALE_HOURS, "stale")
        .otherwise("ok")
    )
    return facilities.join(stats, "facility_id", "left").select(
        "facility_id",
        zeroifnull("n_deliveries").alias("n_deliveries"),
        zeroifnull("n_late").alias("n_late"),
        "last_ts",
        "max_delay_hours",
        status.alias("status"),
    )
