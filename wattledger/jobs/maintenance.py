"""Table maintenance jobs: feed validation, late-data upserts, deduplication and compaction."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, min_by

from wattledger.functions import utc
from wattledger.functions.energy import round_half_up
from wattledger.operators.deliveries import (
    ARRIVAL_ORDER,
    FEEDS,
    READINGS,
    WEATHER,
    validate_deliveries,
)
from wattledger.operators.totals import ENERGY, energy_totals
from wattledger.operators.weather import deduplicate_hours
from wattledger.session import run_concurrently
from wattledger.sources.merges import (
    deduplicate_by_key,
    replace_keys,
    split_anti_join,
    anti_join,
)
from wattledger.sources.namespace import Namespace
from wattledger.sources.schemas import SCHEMAS
from wattledger.sources.workspace import materialize

_SITE_MONTH_KEY = ["facility_id", "month"]


def validate_reading_feed(
    deliveries: DataFrame, facilities: DataFrame, namespace: Namespace
) -> DataFrame:
    """Split a feed into `accepted_deliveries` and `quarantined_deliveries` and return their union.

    Each delivery is written once to exactly one of the tables. Both are overwritten on every run.
    """
    validated_df = materialize(validate_deliveries(deliveries, facilities))
    accepted_table = namespace.table("accepted_deliveries")
    quarantine_table = namespace.table("quarantined_deliveries")
    run_concurrently(
        namespace.spark,
        lambda: accepted_table.overwrite(validated_df.where("verdict = 'ok'")),
        lambda: quarantine_table.overwrite(validated_df.where("verdict != 'ok'")),
    )
    return accepted_table.read().unionByName(quarantine_table.read())


def merge_late_readings(deliveries: DataFrame, namespace: Namespace) -> DataFrame:
    """Upsert late and corrected deliveries, which appends skip, into the stored readings.

    The latest delivery for a meter-hour replaces all stored rows with that key. Only partitions
    with replaced rows are rewritten. Returns totals and insert/replace counts per site and month.
    """
    table = READINGS.stored_in(namespace)
    latest_df = materialize(READINGS.latest_rows(READINGS.usable(deliveries)))
    matched_keys = READINGS.stored_keys(table.neighbours_of(latest_df), latest_df)
    month = utc.to_month_start("reading_ts")
    change_counts = materialize(
        latest_df.join(
            matched_keys.withColumn("is_stored", lit(True)), READINGS.key, "left"
        )
        .groupBy("facility_id", month.alias("month"))
        .agg(
            expr("count_if(is_stored IS NULL) AS n_inserted"),
            expr("count(is_stored) AS n_replaced"),
        )
    )
    replace_keys(table, matched_keys, latest_df)
    return (
        energy_totals(table.read(), month=month)
        .join(change_counts, _SITE_MONTH_KEY, "left")
        .selectExpr(
            *_SITE_MONTH_KEY,
            "n_readings AS n_rows",
            "n_inserted",
            "n_replaced",
            *ENERGY,
        )
        .fillna(0, ["n_inserted", "n_replaced"])
    )


def deduplicate_weather(namespace: Namespace) -> DataFrame:
    """Deduplicate the stored weather by city and hour, and return a copy of the result.

    A retried load writes duplicate hours, which inflates every degree-hour total.
    """
    table = WEATHER.stored_in(namespace)
    deduplicated_df = materialize(deduplicate_hours(table.read()))
    table.rewrite(deduplicated_df.select(*SCHEMAS[WEATHER.table]))
    return deduplicated_df


def compact_month(namespace: Namespace, month: dt.date) -> None:
    """Compact the small files written by hourly loads for one month of readings and weather.

    Each output file covers one range of meters or cities. This enables file skipping on lookups
    and lets a task aggregate all of a meter's hours in the file before the shuffle.
    """
    for feed in FEEDS:
        table = feed.stored_in(namespace)
        table.compact(table.partitions(months=[month]), feed.key)


def refresh_monthly_totals(
    history: DataFrame, deliveries: DataFrame, namespace: Namespace
) -> DataFrame:
    """Incrementally refresh `monthly_energy`, one arrival date at a time, and return it.

    The table is initialized from `history`. A meter-hour missing from history is added from its
    first usable delivery and recorded in a ledger at the end of the run. Each daily batch
    overwrites only the affected month partitions. These are recomputed from history, the ledger
    and the batches so far, never from the table itself, so reprocessing a day is idempotent.

    History may change between runs, e.g. through the hourly append. The affected months are then
    recomputed too, excluding stored hours that are already in the ledger.
    """
    snapshot_table = namespace.table("monthly_energy_history")
    totals_table = namespace.table("monthly_energy", col("month"))
    ledger = READINGS.stored_in(namespace, "monthly_energy_additions")
    existing_keys = history.select(*READINGS.key)
    if ledger.has_files():
        ledger_keys = ledger.read().select(*READINGS.key)
        existing_keys = existing_keys.unionByName(ledger_keys)
        history = _anti_join_keys(history, ledger_keys)
    base_totals = history_totals = materialize(
        _aggregate_monthly_energy(history, is_added=False)
    )
    if ledger.has_files():
        base_totals = materialize(
            history_totals.unionByName(_aggregate_monthly_energy(ledger.read()))
        )

    def sum_totals(partial_totals: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column) for column in (*ENERGY, "n_readings", "n_added")
        )
        return partial_totals.groupBy(*_SITE_MONTH_KEY).agg(*sums)

    if not (snapshot_table.exists() and totals_table.exists()):
        totals_table.overwrite(sum_totals(base_totals))
        snapshot_table.rewrite(history_totals)
    elif not (
        changed_months := materialize(
            _find_changed_months(snapshot_table.read(), history_totals)
        )
    ).isEmpty():
        replace_keys(
            totals_table,
            changed_months,
            materialize(sum_totals(base_totals.join(changed_months, "month"))),
        )
        snapshot_table.rewrite(history_totals)

    usable_df = READINGS.usable(deliveries)
    earliest_df = materialize(
        deduplicate_by_key(usable_df, READINGS.key, ARRIVAL_ORDER, min_by)
    )
    new_df = materialize(
        anti_join(earliest_df, READINGS.stored_keys(existing_keys, earliest_df))
    )
    daily_deltas = materialize(
        _aggregate_monthly_energy(new_df, arrival=utc.to_date("received_ts"))
    )
    # Only one row per arrival date is collected to the driver.
    for day, months in sorted(
        daily_deltas.groupBy("arrival").agg(collect_set("month")).collect()
    ):
        deltas_to_date = daily_deltas.where(col("arrival") <= day).drop("arrival")
        affected_totals = base_totals.unionByName(deltas_to_date).where(
            col("month").isin(months)
        )
        totals_table.overwrite_partitions(sum_totals(affected_totals))
    ledger.append(new_df)
    return totals_table.read()


def _anti_join_keys(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join like `anti_join`, but shuffle only the readings that may match a key."""
    return DataFrame.union(*split_anti_join(readings, keys))


def _find_changed_months(before: DataFrame, now: DataFrame) -> DataFrame:
    metrics = (*(round_half_up(column, 3) for column in ENERGY), "n_readings")
    version_counts = before.unionByName(now).groupBy(*_SITE_MONTH_KEY, *metrics).count()
    return version_counts.where("count = 1").select("month").distinct()


def _aggregate_monthly_energy(
    readings: DataFrame, is_added: bool = True, **group_keys: Column
) -> DataFrame:
    totals = energy_totals(
        readings, month=utc.to_month_start("reading_ts"), **group_keys
    )
    n_added = col("n_readings") * int(is_added)
    return totals.select(
        *_SITE_MONTH_KEY, *group_keys, *ENERGY, "n_readings", n_added.alias("n_added")
    )
