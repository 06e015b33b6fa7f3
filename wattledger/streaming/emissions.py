"""Streaming jobs that incrementally update emissions and target progress."""

import itertools
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions import utc
from wattledger.operators.deliveries import ARRIVAL_ORDER, READINGS
from wattledger.operators.emissions import daily_emissions
from wattledger.operators.targets import (
    VERDICT_COLUMNS,
    daily_hourly_arrays,
    site_progress,
    trailing_from_days,
)
from wattledger.operators.totals import ENERGY
from wattledger.portfolio import Portfolio
from wattledger.sources.merges import accumulate_totals, replace_keys, upsert
from wattledger.sources.namespace import SITE_BUCKETS, Namespace, site_bucket
from wattledger.sources.workspace import materialize
from wattledger.streaming.runner import start_stream

DAILY_EMISSIONS = "daily_emissions"
LIVE_PROGRESS = "live_progress"


def stream_emissions(
    readings: DataFrame,
    portfolio: Portfolio,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate streamed readings into `daily_emissions` as unrounded totals per site and day."""
    table = namespace.table(DAILY_EMISSIONS, namespace.period_of(col("day")))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        accumulate_totals(
            table, daily_emissions(portfolio, batch), ["facility_id", "day"], batch_id
        )

    input_df = readings.select("facility_id", "reading_ts", *ENERGY)
    return start_stream(input_df, namespace, DAILY_EMISSIONS, process_batch, every)


def stream_target_progress(
    deliveries: DataFrame,
    history: Portfolio,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Update `live_progress`, advancing each site's trailing-year window as new readings arrive.

    A site's `history` is extended with the latest delivery for each hour after it ends. Each run
    aggregates history into site-days once, and its first batch recomputes all sites because history
    may have grown since the previous run. Later batches do not rescan history: they aggregate only
    the affected site-days, and read and rewrite only the affected sites' buckets.
    """
    readings = READINGS.stored_in(namespace, "live_progress_readings")
    live_days = namespace.site_table("live_progress_days")
    progress = namespace.site_table(LIVE_PROGRESS)
    bucketed = daily_hourly_arrays(history.readings).withColumn("bucket", site_bucket())
    history_days = materialize(bucketed, by="bucket")
    end_times = history_days.groupBy("facility_id", "bucket").agg(
        F.max("last_ts").alias("last_ts")
    )
    history_end_times = materialize(end_times, by="bucket")
    batch_counter = itertools.count()

    def filter_buckets(df: DataFrame, buckets: Collection[int]) -> DataFrame:
        return df.where(col("bucket").isin(*buckets)).drop("bucket")

    def filter_after_history(df: DataFrame, buckets: Collection[int]) -> DataFrame:
        joined = df.join(
            filter_buckets(history_end_times, buckets), "facility_id", "left"
        )
        return joined.where("last_ts IS NULL OR reading_ts > last_ts").select(
            *df.columns
        )

    def read_all_days(buckets: Collection[int]) -> DataFrame:
        return filter_buckets(history_days, buckets).unionByName(
            live_days.read(buckets)
        )

    def compute_progress(days: DataFrame) -> DataFrame:
        progress_df = site_progress(history, trailing_from_days(history, days))
        return progress_df.selectExpr(
            "facility_id", "as_of_ts AS latest_ts", *VERDICT_COLUMNS
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        is_first_batch = next(batch_counter) == 0
        buckets = (
            range(SITE_BUCKETS) if is_first_batch else progress.partitions_of(batch)
        )
        new_df = materialize(filter_after_history(batch, buckets))
        upsert(readings, new_df, READINGS.key, ARRIVAL_ORDER)
        if is_first_batch:
            live_days.overwrite(
                daily_hourly_arrays(filter_after_history(readings.read(), buckets))
            )
            progress.overwrite(compute_progress(read_all_days(buckets)))
            return
        day = utc.to_date("reading_ts").alias("day")
        affected_keys = materialize(new_df.select("facility_id", day).distinct())
        hourly_df = (
            readings.neighbours_of(new_df)
            .select("*", day)
            .join(affected_keys, affected_keys.columns, "semi")
        )
        days = materialize(
            daily_hourly_arrays(filter_after_history(hourly_df, buckets))
        )
        replace_keys(live_days, days.select("facility_id", "block"), days)
        sites = affected_keys.select("facility_id")
        progress_df = materialize(
            compute_progress(read_all_days(buckets).join(sites, "facility_id", "semi"))
        )
        replace_keys(progress, sites, progress_df)

    return start_stream(
        READINGS.usable(deliveries), namespace, LIVE_PROGRESS, process_batch, every
    )
