"""Idempotency and failure recovery of the load and maintenance jobs."""

import pytest
from pyspark.sql.functions import expr, input_file_name

from tests.comparison import assert_same_rows, run_reference_sql
from tests.tables import (
    at,
    create_df,
    collect_by_key,
    on,
    create_portfolio,
    reading,
    collect_sorted_tuples,
    weather_row,
)
from wattledger import Portfolio
from wattledger.jobs import loads, maintenance, reporting
from wattledger.operators.deliveries import (
    FEEDS,
    READINGS,
    WEATHER,
    late_reading_impact,
)
from wattledger.operators.emissions import period_emissions
from wattledger.sources.namespace import StoredTable, scratch_namespace

SEEDED = at("2025-01-01 02:00")
NOW = at("2025-01-01 05:07")


def delivery_row(delivery_id, received_time, row):
    return (delivery_id, at(f"2025-01-01 {received_time}"), *row)


@pytest.fixture
def inputs(spark):
    timestamps = ["2023-12-31 23:00", "2024-06-01", "2024-06-01", "2025-01-01 00:00"]
    return create_portfolio(
        spark,
        energy_readings=[reading(ts, "A", 1000.0, 0.0) for ts in timestamps],
        weather=[
            weather_row(f"2025-01-01 0{hour}:00", "Town", 10.0) for hour in (1, 2)
        ],
        targets=[("facility", "A", 1999, 123.0, 2001, 42.0)],
        reading_feed=[
            delivery_row(1, "01:05", reading("2025-01-01 00:00", "A", 1.0)),
            delivery_row(3, "02:05", reading("2025-01-01 01:00", "A", 2.0)),
            delivery_row(2, "03:05", reading("2025-01-01 01:00", "A", 4.0)),
            delivery_row(4, "05:08", reading("2025-01-01 04:00", "A", 8.0)),
            delivery_row(5, "05:05", reading("2025-01-01 05:00", "A", 16.0)),
            delivery_row(6, "05:05", reading("2024-06-01 00:00", "A", 32.0)),
            delivery_row(7, "05:05", reading("2024-06-01 00:00", "B", 64.0)),
        ],
        weather_feed=[
            delivery_row(hour, "04:05", (at(f"2025-01-01 0{hour}:00"), "Town", 25.0))
            for hour in (1, 3)
        ],
    )


@pytest.fixture
def seeded(inputs, namespace):
    loads.seed_tables(inputs, namespace, SEEDED)
    return namespace


def test_unknown_mode_raises(inputs, namespace):
    with pytest.raises(ValueError, match="Unknown mode 'refresh'"):
        loads.run_load("refresh", inputs, namespace, NOW)


def test_interrupted_seed_reports_missing_tables_and_recovers_on_rerun(
    spark, inputs, namespace, stopping
):
    for table in ("facilities", "weather"):
        namespace.table(table).overwrite(spark.range(9))
    with stopping("energy_readings"):
        loads.run_load("seed", inputs, namespace, SEEDED)
    counts = collect_by_key(
        loads.summarize_tables(spark, namespace.name), "table_name", "n_rows"
    )
    assert (counts["facilities"], counts["energy_readings"]) == (1, None)

    for _ in range(2):
        report = loads.run_load("seed", inputs, namespace, SEEDED)
        assert collect_by_key(report, "table_name", "n_rows") == {
            "facilities": 1,
            "emission_factors": 2,
            "targets": 2,
            "weather": 1,
            "energy_readings": 3,
        }
    assert collect_sorted_tuples(namespace.read("targets")) == [
        ("facility", "A", 2024, 1.0, 2030, 42.0),
        ("org", None, 2024, 1.0, 2030, 50.0),
    ]


def test_seeding_namespace_from_itself_raises_without_data_loss(spark, seeded):
    for source in (seeded.name, str(seeded.location)):
        with pytest.raises(ValueError, match="from itself"):
            loads.seed_tables(Portfolio.load(spark, source), seeded, SEEDED)
    assert seeded.read("facilities").count() == 1


def test_targets_can_be_rebuilt_in_place(spark, seeded):
    before = collect_sorted_tuples(seeded.read("targets"))
    assert (
        collect_sorted_tuples(
            loads.rebuild_targets(Portfolio.load(spark, seeded.name), seeded)
        )
        == before
    )


def test_append_interrupted_between_tables_reruns_without_duplicates(
    inputs, seeded, stopping
):
    def run_append():
        report = loads.run_load("append", inputs, seeded, NOW)
        return collect_by_key(
            report, "table_name", "rows_added", "rows_after", "added_sum"
        )

    with stopping("energy_readings"):
        run_append()
    assert run_append() == {"weather": (0, 2, 0.0), "energy_readings": (1, 4, 4.0)}
    assert collect_sorted_tuples(seeded.read("weather"))[-1] == (
        at("2025-01-01 03:00"),
        "Town",
        25.0,
        0.0,
        3.0,
    )

    files = [sorted(seeded.read(feed.table).inputFiles()) for feed in FEEDS]
    assert run_append() == {"weather": (0, 2, 0.0), "energy_readings": (0, 4, 0.0)}
    assert files == [sorted(seeded.read(feed.table).inputFiles()) for feed in FEEDS]


def test_append_recovers_from_partial_write(inputs, seeded, monkeypatch):
    original_write = StoredTable._write
    as_of = at("2025-01-01 06:30")

    def write_last_hour_then_fail(table, df, *args):
        original_write(table, df.where("electricity_kwh = 16"), *args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(StoredTable, "_write", write_last_hour_then_fail)
        loads.append_new(READINGS, inputs, seeded, as_of)
    for _ in range(2):
        loads.append_new(READINGS, inputs, seeded, as_of)
        appended_df = seeded.read("energy_readings").where("electricity_kwh < 1000")
        assert collect_sorted_tuples(appended_df, "electricity_kwh") == [
            (4.0,),
            (8.0,),
            (16.0,),
        ]


def test_append_to_empty_table_backfills_full_history(inputs, namespace):
    report = loads.append_new(READINGS, inputs, namespace, NOW)
    assert collect_sorted_tuples(report, "rows_before", "rows_added", "added_sum") == [
        (0, 4, 101.0)
    ]


def test_history_start_is_ignored_for_non_empty_table(inputs, seeded):
    report = loads.append_new(
        READINGS, inputs, seeded, NOW, history_start=on("2026-01-01")
    )
    assert collect_sorted_tuples(report, "rows_added") == [(1,)]


def test_per_series_watermark_loads_lagging_meter(inputs, seeded):
    report = loads.append_new(READINGS, inputs, seeded, NOW, per_series=True)
    assert collect_sorted_tuples(report, "rows_added", "added_sum") == [(2, 68.0)]


def test_merge_recovers_from_interruption_and_is_idempotent(inputs, seeded, stopping):
    deliveries = inputs.table("reading_feed")
    with stopping("energy_readings"):
        maintenance.merge_late_readings(deliveries, seeded)
    for _ in range(2):
        maintenance.merge_late_readings(deliveries, seeded)
        values = collect_sorted_tuples(
            seeded.read("energy_readings"), "electricity_kwh"
        )
        assert values == [(1.0,), (4.0,), (8.0,), (16.0,), (32.0,), (64.0,)]


def test_weather_deduplication_keeps_every_hour_after_interruption_and_rerun(
    spark, namespace, stopping
):
    rows = [
        weather_row("2025-01-01", "Town", temp) for temp in (10.0, 10.0, 20.0, None)
    ]
    rows.append(weather_row("2025-02-01", "Town", None))
    WEATHER.stored_in(namespace).overwrite(create_df(spark, "weather", rows))
    with stopping("weather"):
        maintenance.deduplicate_weather(namespace)
    for _ in range(2):
        maintenance.deduplicate_weather(namespace)
        deduplicated = collect_sorted_tuples(namespace.read("weather"))
        assert deduplicated == [weather_row("2025-01-01", "Town", 15.0), rows[-1]]


def test_every_delivery_is_accepted_or_quarantined_once(spark, odd_folder, namespace):
    portfolio = Portfolio.load(spark, odd_folder)
    deliveries = portfolio.table("reading_feed")
    for _ in range(2):
        maintenance.validate_reading_feed(deliveries, portfolio.facilities, namespace)
    accepted = collect_by_key(
        namespace.read("accepted_deliveries"), "delivery_id", "verdict"
    )
    quarantined = collect_by_key(
        namespace.read("quarantined_deliveries"), "delivery_id", "verdict"
    )
    assert (
        set(accepted.values()) == {"ok"}
        and len(set(quarantined.values()) - {"ok"}) == 7
    )
    delivery_ids = collect_sorted_tuples(deliveries.select("delivery_id").distinct())
    assert sorted([*accepted, *quarantined]) == [
        delivery_id for (delivery_id,) in delivery_ids
    ]


@pytest.mark.parametrize(
    "stopped_table", ["monthly_energy", "monthly_energy_additions"]
)
def test_monthly_totals_handle_interruptions_partial_days_and_replays(
    spark, odd_folder, namespace, stopping, stopped_table
):
    portfolio = Portfolio.load(spark, odd_folder)
    deliveries = portfolio.table("reading_feed")
    is_early = expr("received_ts < TIMESTAMP '2026-03-31 20:00:00Z'")

    def refresh(batch_df):
        return maintenance.refresh_monthly_totals(
            portfolio.readings, batch_df, namespace
        )

    refresh(deliveries.where(is_early))
    with stopping(stopped_table):
        refresh(deliveries.where(~is_early))
    refresh(deliveries.where(~is_early))
    expected = run_reference_sql(odd_folder, "refresh_monthly_totals")
    assert_same_rows(refresh(deliveries.where(is_early)).toArrow(), expected)


def test_incremental_refresh_rewrites_only_affected_months(inputs, namespace):
    def refresh(condition):
        deliveries = inputs.table("reading_feed").where(condition)
        totals = maintenance.refresh_monthly_totals(
            inputs.readings, deliveries, namespace
        )
        return set(collect_sorted_tuples(totals, "month", input_file_name()))

    files_before = refresh("false")
    assert {month for month, _ in files_before - refresh("delivery_id = 3")} == {
        on("2025-01-01")
    }


def test_monthly_totals_include_appended_history_without_double_counting(
    inputs, seeded
):
    def refresh(condition):
        history = seeded.read("energy_readings")
        feed = inputs.table("reading_feed")
        totals = maintenance.refresh_monthly_totals(
            history, feed.where(condition), seeded
        )
        january = totals.where("month = '2025-01-01'")
        return collect_sorted_tuples(
            january, "electricity_kwh", "n_readings", "n_added"
        )

    assert refresh("delivery_id = 2") == [(1004.0, 2, 1)]
    loads.append_new(READINGS, inputs, seeded, at("2025-01-01 05:10"))
    assert refresh("false") == [(1012.0, 3, 1)]
    assert refresh("true") == [(1028.0, 4, 2)]


def test_compaction_preserves_rows_and_reduces_file_count(inputs, seeded):
    loads.append_feeds(inputs, seeded, NOW)
    before = seeded.read("energy_readings")
    rows = collect_sorted_tuples(before)
    n_files = len(before.inputFiles())
    maintenance.compact_month(seeded, on("2025-01-15"))
    after = seeded.read("energy_readings")
    assert (collect_sorted_tuples(after), len(after.inputFiles())) == (
        rows,
        n_files - 1,
    )


def test_daily_partitioning_supports_seed_append_merge_and_compaction(spark, inputs):
    with scratch_namespace(spark, daily=True) as daily_namespace:
        loads.seed_tables(
            inputs, daily_namespace, SEEDED, history_start=on("2023-12-01")
        )
        assert collect_sorted_tuples(
            loads.append_new(READINGS, inputs, daily_namespace, NOW), "rows_added"
        ) == [(1,)]
        maintenance.merge_late_readings(inputs.table("reading_feed"), daily_namespace)
        maintenance.compact_month(daily_namespace, on("2023-12-01"))
        table = READINGS.stored_in(daily_namespace)
        values = [
            value for (value,) in collect_sorted_tuples(table.read(), "electricity_kwh")
        ]
        assert values == [1.0, 4.0, 8.0, 16.0, 32.0, 64.0, 1000.0]
        assert table.partitions(months=[on("2023-12-01")]) == {on("2023-12-31")}


def test_late_reading_impact_matches_merge_result(spark, inputs, seeded):
    def load_portfolio():
        return Portfolio.load(spark, str(seeded.location))

    deliveries = inputs.table("reading_feed")
    year_range = (on("2024-01-01"), on("2024-12-31"))
    impact = collect_sorted_tuples(
        late_reading_impact(deliveries, load_portfolio(), year_range[1])
    )
    maintenance.merge_late_readings(deliveries, seeded)
    [(revised_tco2e,)] = collect_sorted_tuples(
        period_emissions(load_portfolio(), *year_range), "total_tco2e"
    )
    assert impact == [("A", 2024, 1, 1.0, revised_tco2e)]


def test_sign_off_keeps_all_approved_versions_without_duplicates(spark, namespace):
    def sign_drafts(approver, site_b_tco2e, facility_id=None):
        drafts = [("A", "DRAFT", None), ("B", "DRAFT", site_b_tco2e)]
        schema = "facility_id string, status string, total_tco2e double"
        namespace.table("facility_reports").overwrite(
            spark.createDataFrame(drafts, schema)
        )
        return reporting.sign_off(
            namespace, "facility_reports", approver, NOW, facility_id
        ).count()

    # The approver names are fictional.
    n_signed = [
        sign_drafts("ana", 1.0, "A"),
        sign_drafts("bo", 1.0),
        sign_drafts("bo", 1.0),
        sign_drafts("cy", 2.0),
    ]
    assert n_signed == [1, 1, 0, 1]
    assert collect_sorted_tuples(namespace.read("final_facility_reports")) == [
        ("A", "FINAL", None, "ana", NOW),
        ("B", "FINAL", 1.0, "bo", NOW),
        ("B", "FINAL", 2.0, "cy", NOW),
    ]
    assert (
        collect_sorted_tuples(namespace.read("facility_reports"), "status")
        == [("DRAFT",)] * 2
    )


def test_quarter_is_official_only_while_all_days_are_approved(spark, namespace):
    def signoff_row(signoff_id, start, end, decision="approved"):
        return signoff_id, NOW, "A", on(start), on(end), decision, None

    def close_quarters(*signoffs):
        rows = [
            reading(day, "A", 2000.0, 0.0) for day in ("2024-01-31", "2024-03-31 23:00")
        ]
        portfolio = create_portfolio(
            spark, energy_readings=rows, report_signoffs=signoffs * 2
        )
        reporting.write_closed_quarters(portfolio, namespace)
        tables = map(namespace.read, ("official_quarters", "quarters_awaiting_signoff"))
        return [
            collect_sorted_tuples(table, "signed_days", "signed_tco2e")
            for table in tables
        ]

    first = signoff_row(1, "2023-01-01", "2024-02-20")
    second = signoff_row(2, "2024-01-31", "2024-03-31")
    assert close_quarters(first) == [[], [(51, 1.0)]]
    assert close_quarters(first, second) == [[(91, 2.0)], []]
    assert close_quarters(
        first, second, signoff_row(3, "2023-01-01", "2024-02-20", None)
    ) == [[], [(61, 2.0)]]
