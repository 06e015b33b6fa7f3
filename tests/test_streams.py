"""Tests that streams produce the same final table regardless of batching, ordering or failures."""

import random
import uuid
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tests.physical_plans import measured
from tests.tables import (
    create_arrow_table,
    at,
    factor_row,
    collect_by_key,
    on,
    create_portfolio,
    reading,
    collect_sorted_tuples,
)
from wattledger import Namespace, Portfolio
from wattledger.operators.deliveries import READINGS
from wattledger.sources.namespace import scratch_namespace
from wattledger.streaming.catalog import STREAMS, start_named_stream

# Maps each stream's output table to the reference SQL that defines its expected final contents.
REFERENCE_SQL_NAMES = {
    "latest_readings": "stream_upsert_readings",
    "energy_weather_pairs": "stream_energy_weather",
    "daily_emissions": "stream_emissions",
    "live_progress": "stream_target_progress",
    "live_feed_status": "stream_feed_status",
    "spike_alerts": "stream_spike_alerts",
    "guard_counts": "stream_guard_counts",
}


@dataclass
class StreamHarness:
    """Writes input files to a folder and runs one streaming query on them."""

    table: str
    folder: Path
    portfolio: Portfolio
    namespace: Namespace

    def deliver(self, feed, rows):
        """Add a file to the feed by atomic rename, so a running stream never reads a partial file."""
        temp_file = self.folder / uuid.uuid4().hex
        input_dir = self.folder / f"{feed}.parquet"
        pq.write_table(create_arrow_table(feed, rows), temp_file)
        input_dir.mkdir(exist_ok=True)
        temp_file.rename(input_dir / temp_file.name)

    def start(self, every=None):
        folder = str(self.folder)
        return start_named_stream(
            self.table, folder, self.portfolio, self.namespace, every
        )

    def catch_up(self):
        self.start().awaitTermination()
        return self.namespace.read(self.table)

    def forget_commit(self, batch_id):
        """Delete a batch's commit log entry to simulate a crash between its last write and commit."""
        (
            self.namespace.location / f"_checkpoints/{self.table}/commits/{batch_id}"
        ).remove()


def run_with_faults(harness, tables, stopping):
    """Stream the rows in three random batches, injecting a mid-batch failure and a replay."""
    batches_by_feed = {}
    for feed in STREAMS[harness.table].follows:
        rows = random.Random(1).sample(tables[feed], len(tables[feed]))
        batches_by_feed[feed] = [rows[i::3] for i in range(3)]

    def deliver_batch(index):
        for feed, batches in batches_by_feed.items():
            harness.deliver(feed, batches[index])

    deliver_batch(0)
    harness.catch_up()
    deliver_batch(1)
    with stopping(f"{harness.namespace.name}.{harness.table}"):
        harness.catch_up()
    harness.catch_up()
    harness.forget_commit(1)
    harness.catch_up()
    deliver_batch(2)
    return harness.catch_up()


@pytest.fixture(scope="module")
def final_tables(
    spark, odd_tables, odd_folder, tmp_path_factory, stopping, side_by_side
):
    def run_stream(name):
        table, _, partitioning = name.partition(" ")
        portfolio = Portfolio.load(spark, odd_folder)
        input_dir = tmp_path_factory.mktemp(table)
        with scratch_namespace(spark, daily=partitioning == "daily") as namespace:
            harness = StreamHarness(table, input_dir, portfolio, namespace)
            return run_with_faults(harness, odd_tables, stopping).toArrow()

    return side_by_side(run_stream)


@pytest.mark.parametrize(
    "name", ["live_progress daily", "spike_alerts daily", *REFERENCE_SQL_NAMES]
)
def test_stream_matches_reference_sql_after_faults(final_tables, odd_folder, name):
    expected = run_reference_sql(odd_folder, REFERENCE_SQL_NAMES[name.split()[0]])
    assert_same_rows(
        final_tables[name].result().select(expected.column_names), expected
    )


def test_each_meter_hour_is_written_exactly_once_from_a_single_delivery(
    spark, odd_tables, odd_folder, tmp_path, namespace, stopping
):
    harness = StreamHarness(
        "energy_readings", tmp_path, create_portfolio(spark), namespace
    )
    columns = [
        "facility_id",
        "meter_id",
        "reading_ts",
        "electricity_kwh",
        "gas_kwh",
        "source",
    ]
    written_rows = collect_sorted_tuples(
        run_with_faults(harness, odd_tables, stopping), *columns
    )
    valid_deliveries = run_reference_sql(odd_folder, "usable_deliveries").select(
        columns
    )
    delivered_rows = {tuple(row.values()) for row in valid_deliveries.to_pylist()}
    assert [row[:3] for row in written_rows] == sorted(
        {row[:3] for row in delivered_rows}
    )
    assert set(written_rows) <= delivered_rows


def test_correction_retracts_alert_in_running_stream(spark, tmp_path, namespace):
    history = create_portfolio(
        spark, energy_readings=[reading("2025-03-31 09:00", "A", 10.0)]
    )
    harness = StreamHarness("spike_alerts", tmp_path, history, namespace)
    query = harness.start(every="100 milliseconds")

    def deliver_and_get_alerts(delivery_id, received_time, kwh):
        row = (
            delivery_id,
            at(f"2026-03-30 {received_time}"),
            *reading("2026-03-30 09:00", "A", kwh),
        )
        harness.deliver("reading_feed", [row])
        query.processAllAvailable()
        return collect_sorted_tuples(namespace.read("spike_alerts"), "day", "ratio")

    try:
        assert deliver_and_get_alerts(1, "10:05", 13.0) == [(on("2026-03-30"), 1.3)]
        assert deliver_and_get_alerts(2, "12:05", 12.9) == []
        assert deliver_and_get_alerts(3, "11:05", 50.0) == []
    finally:
        query.stop()


def test_reading_arriving_years_late_is_not_dropped(spark, tmp_path, namespace):
    harness = StreamHarness(
        "energy_readings", tmp_path, create_portfolio(spark), namespace
    )
    for i, hour in enumerate(["2026-03-30 09:00", "2021-01-01 06:00"]):
        harness.deliver("reading_feed", [(i, at("2026-03-30 12:00"), *reading(hour))])
        assert harness.catch_up().count() == i + 1


def test_stream_applies_emission_factors_by_effective_date(spark, tmp_path, namespace):
    versions = [
        factor_row("R", "electricity", 0.5),
        factor_row("R", "electricity", 0.1, "2026-04-01"),
    ]
    portfolio = create_portfolio(
        spark, True, factor_history=[*versions, factor_row("R", "gas", 0.2)]
    )
    harness = StreamHarness("daily_emissions", tmp_path, portfolio, namespace)
    for day in ("2026-03-31", "2026-04-01"):
        harness.deliver("energy_readings", [reading(day, "A", 1000.0, 0.0)])
        totals = harness.catch_up()
    assert collect_by_key(totals, "day", "total_tco2e") == {
        on("2026-03-31"): 0.5,
        on("2026-04-01"): 0.1,
    }


def test_streamed_hours_already_in_history_are_not_double_counted(
    spark, tmp_path, namespace
):
    rows = [reading(f"2026-03-30 0{hour}", "A", 2000.0, 0.0) for hour in range(3)]
    target = ("facility", "A", 2024, 10.0, 2030, 45.0)
    for n_stored in (1, 2):
        history = create_portfolio(
            spark, energy_readings=rows[:n_stored], targets=[target]
        )
        harness = StreamHarness("live_progress", tmp_path, history, namespace)
        harness.deliver(
            "reading_feed", [(n_stored, at("2026-03-30 12:00"), *rows[n_stored])]
        )
        assert collect_sorted_tuples(harness.catch_up(), "current_12mo_tco2e") == [
            (n_stored + 1,)
        ]


@pytest.mark.parametrize("table", ["live_progress", "spike_alerts"])
def test_later_micro_batches_read_incrementally_and_match_reference_sql(
    spark, sample_folder, tmp_path, namespace, table
):
    harness = StreamHarness(
        table, tmp_path, Portfolio.load(spark, sample_folder), namespace
    )
    feed = harness.portfolio.table("reading_feed")
    [latest_row] = collect_sorted_tuples(
        READINGS.usable(feed).orderBy("reading_ts", ascending=False).limit(1)
    )
    other_rows = [row for row in collect_sorted_tuples(feed) if row != latest_row]
    query = harness.start(every="100 milliseconds")
    try:
        for batch in (other_rows[::2], other_rows[1::2], [latest_row]):
            with measured(spark) as metrics:
                harness.deliver("reading_feed", batch)
                query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < metrics.rows_read < 0.05 * harness.portfolio.readings.count()
    expected = run_reference_sql(sample_folder, REFERENCE_SQL_NAMES[table])
    assert_same_rows(
        namespace.read(table).toArrow().select(expected.column_names), expected
    )
