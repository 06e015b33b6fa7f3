"""Tests against hand-calculated values, independent of the reference SQL."""

import pytest

from tests.steady_portfolio import AS_OF, BASELINE_TCO2E
from tests.tables import (
    at,
    facility,
    factor_row,
    create_df,
    hours,
    collect_by_key,
    on,
    create_portfolio,
    reading,
    collect_sorted_tuples,
    weather_row,
)
from wattledger.models import planning, weather_response
from wattledger.operators import (
    anomalies,
    answers,
    call_log,
    emissions,
    hourly,
    leaderboard,
    quality,
    reports,
    targets,
    usage,
    weather,
)


def assert_rows_close(actual, expected):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert actual == [tuple(map(approx_if_float, row)) for row in expected]


def create_requests_df(spark, *windows):
    rows = [
        (i, site, on(start), on(end)) for i, (site, start, end) in enumerate(windows)
    ]
    schema = "question_id long, facility_id string, start_date date, end_date date"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def two_hours(spark):
    """Two facilities: A has two hours of weather, the first loaded twice; B's city has none."""
    return create_portfolio(
        spark,
        facilities=[facility("A"), facility("B", city="Elsewhere")],
        weather=[
            weather_row("2025-01-31 23:00", "Town", 10.0),
            weather_row("2025-01-31 23:00", "Town", 24.0),
            weather_row("2025-02-01 00:00", "Town", 25.0),
            weather_row("2025-02-01 00:00", "Unused", 0.0),
        ],
        energy_readings=[
            reading("2025-01-31 23:00", "A", 1.0, 2.0),
            reading("2025-01-31 23:00", "A", 4.0, None, meter="M2"),
            reading("2025-01-31 23:00", "B", 8.0, 8.0),
        ],
    )


def test_joins_weather_to_facilities_by_city(two_hours):
    inputs = two_hours.weather, two_hours.facilities
    assert collect_sorted_tuples(
        weather.monthly_weather(*inputs, on("2025-01-01"), on("2025-12-31"))
    ) == [
        ("A", on("2025-01-01"), 17.0, 8.0, 2.0),
        ("A", on("2025-02-01"), 25.0, 0.0, 3.0),
    ]
    hourly_temps = collect_sorted_tuples(
        weather.facility_weather(*inputs), "facility_id", "temp_c"
    )
    assert hourly_temps == [("A", 10.0), ("A", 24.0), ("A", 25.0)]


def test_hourly_join_sums_meters_and_averages_weather(two_hours):
    inputs = two_hours.readings, two_hours.weather, two_hours.facilities
    assert collect_sorted_tuples(
        hourly.hourly_energy_weather(*inputs).drop("reading_ts")
    ) == [
        ("A", 5.0, 2.0, 2, 17.0, 4.0, 1.0),
        ("B", 8.0, 8.0, 1, None, None, None),
    ]


@pytest.fixture
def mondays(spark):
    """09:00 readings: three Mondays and a Saturday for A, and one for B that sets the portfolio peak."""
    kwh_by_day = {
        "2025-01-06": 10.0,
        "2025-01-13": 20.0,
        "2025-01-20": 60.0,
        "2025-01-25": 6.0,
    }
    rows = [reading(f"{day} 09:00", "A", kwh) for day, kwh in kwh_by_day.items()]
    return create_portfolio(
        spark, energy_readings=[*rows, reading("2025-01-13 09:00", "B", 50.0)]
    )


def test_weekly_profile_has_mean_median_and_max_load(mondays):
    profile = usage.weekly_load_profile(mondays.only("A").readings).drop(
        "facility_id", "year"
    )
    assert collect_sorted_tuples(profile) == [
        (1, 9, 3, 30.0, 20.0, 60.0, 1.25),
        (6, 9, 1, 6.0, 6.0, 6.0, 0.25),
    ]


def test_saturday_morning_counts_as_off_hours(mondays):
    result = usage.off_hours_energy(mondays.readings, mondays.facilities)
    assert collect_sorted_tuples(result) == [
        ("A", on("2025-01-01"), 90.0, 6.0, 6 / 96, 6 / 30)
    ]


def test_facility_peak_can_differ_from_portfolio_peak(mondays):
    peaks = usage.peak_demand(mondays.readings)
    assert collect_by_key(
        peaks, "facility_id", "peak_ts", "peak_kwh", "coincident_kwh"
    ) == {
        "A": (at("2025-01-20 09:00"), 60.0, 20.0),
        "B": (at("2025-01-13 09:00"), 50.0, 50.0),
    }


def test_restatement_applies_effective_factor_and_counts_days_without_one(spark):
    portfolio = create_portfolio(
        spark,
        energy_readings=[
            reading(day, "A", 1000.0, None) for day in ("2025-01-01", "2025-12-31")
        ],
        factor_history=[factor_row("R", "electricity", 0.3, "2025-06-01")],
    )
    restated = emissions.restate_emissions(portfolio)
    assert collect_sorted_tuples(restated) == [
        ("A", 2025, "electricity", 2000.0, 1.0, 0.3, 1)
    ]


def test_rollup_gives_equal_facilities_equal_shares(steady):
    cities = emissions.emissions_rollup(steady).where(
        "year = 2024 AND dimension = 'city'"
    )
    assert_rows_close(
        collect_sorted_tuples(cities, "member", "n_sites", "total_tco2e", "share"),
        [("Frostby", 1, BASELINE_TCO2E, 1 / 6), ("Town", 5, 5 * BASELINE_TCO2E, 5 / 6)],
    )


def test_trailing_year_is_8760_hours_ending_at_facility_latest_reading(steady):
    readings = steady.only("STALE").readings
    trailing = targets.trailing_readings(readings, targets.latest_readings(readings))
    assert [ts for (ts,) in collect_sorted_tuples(trailing, "reading_ts")] == hours(
        "2025-02-15", "2026-02-15"
    )


def test_org_progress_uses_sum_of_facility_emissions(steady):
    current_tco2e = 4 * 254.04 + 261.4704 + 201.48
    result = collect_sorted_tuples(
        targets.org_target_progress(steady), *targets.VERDICT_COLUMNS
    )
    assert result == [(round(current_tco2e, 3), 3.2, 16.7, False)]


def test_retrofit_reduces_trailing_emissions_month_by_month(steady):
    history = targets.progress_history(steady.only("GOOD"))
    result = collect_by_key(history, "month", "trailing_tco2e", "on_track", "full_year")
    assert_rows_close(
        [result[on(month)] for month in ("2024-01-01", "2025-01-01", "2025-12-01")],
        [
            (21.576, True, False),
            (254.04 - 744 * 0.006, False, True),
            (201.48, True, True),
        ],
    )


def test_excess_is_attributed_to_facilities_above_target_trajectory(steady):
    result = targets.org_gap_contributors(steady).where("excess_rank IN (1, 5)")
    assert_rows_close(
        collect_sorted_tuples(
            result, "facility_id", "excess_tco2e", "cumulative_share"
        ),
        [("DRIFT", 44.945, 44.945 / (44.945 + 4 * 37.514)), ("STALE", 37.514, 1.0)],
    )


def test_worst_offenders_include_monthly_year_over_year_values(steady):
    january = leaderboard.worst_offenders(steady, AS_OF).where("month = '2026-01-01'")
    assert collect_sorted_tuples(january.drop("month", "gap_pp")) == [
        ("COLD", "electricity", 2, 74400.0, 74400.0, 0.0, 0.0),
        ("COLD", "gas", 2, 37200.0, 55800.0, 7440.0, 11160.0),
        ("DRIFT", "electricity", 1, 78864.0, 76632.0, 0.0, 0.0),
        ("DRIFT", "gas", 1, 37200.0, 37200.0, 7440.0, 7440.0),
    ]


def test_cold_january_is_not_flagged_as_flat_weather_for_gas(steady):
    portfolio = steady.only("COLD")
    january = anomalies.yoy_weather(portfolio.weather, portfolio.facilities).where(
        "month = '2025-01-01'"
    )
    assert collect_by_key(january, "fuel", "weather_change", "is_flat") == {
        "gas": (0.5, False),
        "electricity": (None, True),
    }


def test_counts_data_quality_issues_by_month(spark):
    rows = [
        *[reading("2025-04-01 00:00")] * 2,
        reading("2025-04-01 01:00", electricity=-1.0),
        reading("2025-04-01 01:00", gas=None, source=" Estimate"),
    ]
    quality_df = quality.reading_quality_by_month(
        create_df(spark, "energy_readings", rows)
    )
    assert collect_sorted_tuples(
        quality_df, "n_rows", "n_surplus", "n_estimated", "n_negative", "n_conflicts"
    ) == [(4, 2, 1, 1, 1)]


def test_energy_question_on_stale_feed_includes_latest_full_month(spark, steady):
    windows = ("FLAT", "2025-02-01", "2025-02-28"), (
        "STALE",
        "2026-02-01",
        "2026-02-28",
    )
    result = answers.answer_energy_questions(
        create_requests_df(spark, *windows), steady, AS_OF
    )
    assert collect_sorted_tuples(
        result.drop("question_id", "start_date", "end_date")
    ) == [
        ("FLAT", "ok", 67200.0, 33600.0, None, None, None),
        ("STALE", "stale_feed", 33600.0, 16800.0, on("2026-01-01"), 74400.0, 37200.0),
    ]


def test_target_question_returns_status_or_missing_data_reason(spark, steady):
    windows = (
        (site, "2025-01-01", "2025-01-31") for site in ("GOOD", "FLAT", "EMPTY", None)
    )
    result = answers.answer_target_questions(
        create_requests_df(spark, *windows), steady, AS_OF
    )
    assert collect_by_key(result, "facility_id", "outcome", "gap_pp") == {
        "GOOD": ("on_track", -5.9),
        "FLAT": ("behind", 14.7),
        "EMPTY": ("no_data", None),
        None: ("ask_facility", None),
    }


def test_diagnosis_depends_on_requested_period(spark, steady):
    windows = (
        ("SPIKE", f"{year}-04-01", f"{year}-04-30") for year in (2024, 2025, 2026)
    )
    result = answers.answer_diagnosis_questions(
        create_requests_df(spark, *windows), steady
    )
    assert_rows_close(
        collect_sorted_tuples(result, "question_id", "outcome", "energy_change"),
        [
            (0, "insufficient_history", None),
            (1, "likely_equipment_fault", 0.8 * 47 / 61),
            (2, "clean", None),
        ],
    )


def test_audit_distinguishes_duplicate_records_from_repeated_calls(spark):
    def call_row(call_id, site):
        return (
            call_id,
            at("2026-01-05"),
            "service",
            "query_energy",
            (site, None, None),
            None,
        )

    calls = create_df(
        spark,
        "tool_calls",
        [call_row(1, "A"), call_row(1, "A"), call_row(2, "A"), call_row(3, "Z")],
    )
    audit = call_log.tool_call_audit(calls, create_portfolio(spark).facilities)
    assert collect_sorted_tuples(
        audit, "n_calls", "n_facilities", "n_unknown", "n_repeated"
    ) == [(3, 2, 1, 1)]


def test_findings_use_latest_full_month_per_facility(steady):
    findings = reports.emissions_findings(steady, AS_OF)
    result = collect_by_key(
        findings, "facility_id", "month", "total_tco2e", "data_quality"
    )
    assert result["GOOD"] == (on("2026-05-01"), 17.112, "ok")
    assert result["STALE"] == (on("2026-01-01"), 21.576, "stale")
    assert result["EMPTY"] == (None, None, "no_data")


def test_maintenance_proposal_includes_fault_dates_and_excess_usage(steady):
    columns = (
        "facility_id",
        "first_day",
        "last_day",
        "is_open",
        "excess_kwh",
        "excess_tco2e",
    )
    assert collect_sorted_tuples(reports.maintenance_proposals(steady), *columns) == [
        ("SPIKE", on("2025-03-05"), on("2025-04-20"), False, 47 * 24 * 80.0, 18.048)
    ]


def test_projects_linear_decline_to_target_year(spark):
    months = [(year, month) for year in (2024, 2025) for month in range(1, 13)] + [
        (2026, 1)
    ]
    rows = [reading(f"{y}-{m:02}-01", "A", 2000.0 * (2034 - y), 0.0) for y, m in months]
    target = ("facility", "A", 2024, 120.0, 2030, 50.0)
    portfolio = create_portfolio(spark, energy_readings=rows, targets=[target])
    projection = collect_sorted_tuples(planning.target_year_projection(portfolio))
    assert_rows_close(projection, [("A", -1 / 12, 48.0, 60.0, True)])


def test_weather_normalization_separates_savings_from_mild_weather(spark):
    temp_and_gas_by_day = {
        "2024-01-01": (8.0, 25.0),
        "2024-01-02": (13.0, 15.0),
        "2025-01-01": (16.0, 8.1),
    }
    portfolio = create_portfolio(
        spark,
        energy_readings=[
            reading(day, "A", None, kwh)
            for day, (_, kwh) in temp_and_gas_by_day.items()
        ],
        weather=[
            weather_row(day, "Town", temp)
            for day, (temp, _) in temp_and_gas_by_day.items()
        ],
    )
    shared_inputs = portfolio.weather, portfolio.facilities
    baseline_readings = portfolio.readings.where("gas_kwh > 9")
    model = weather_response.weather_response_model(baseline_readings, *shared_inputs)
    assert_rows_close(collect_sorted_tuples(model), [("A", "gas", 2, 5.0, 2.0, 1.0)])
    savings = weather_response.weather_normalized_savings(
        portfolio.readings, *shared_inputs, 2024, 2025
    )
    assert_rows_close(
        collect_sorted_tuples(savings), [("A", "gas", 1, 8.1, 9.0, 20.0, 0.9)]
    )
