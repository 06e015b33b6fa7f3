"""Edge cases and boundary conditions, each tested on a small dataset."""

import pytest

from tests.tables import (
    HOUR,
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
)
from wattledger.operators import coverage, emissions, quality, targets, totals, weather
from wattledger.periods import last_calendar_year, last_full_day, last_twelve_months

YEAR_RANGE = on("2025-01-01"), on("2025-12-31")


def test_period_includes_full_start_and_end_days(spark):
    timestamps = [
        "2025-01-14 23:00",
        "2025-01-15 00:00",
        "2025-02-10 23:00",
        "2025-02-11 00:00",
    ]
    readings = create_df(
        spark, "energy_readings", [reading(ts, gas=None) for ts in timestamps]
    )
    assert collect_sorted_tuples(
        totals.monthly_energy(readings, on("2025-01-15"), on("2025-02-10"))
    ) == [
        ("A", on("2025-01-01"), 1.0, None),
        ("A", on("2025-02-01"), 1.0, None),
    ]


def test_reading_with_one_null_fuel_counts_in_scope_but_not_total(spark):
    rows = [
        reading("2025-01-01", "A", 1000.0, 1000.0),
        reading("2025-01-02", "A", 1000.0, None),
    ]
    result = emissions.period_emissions(
        create_portfolio(spark, energy_readings=rows), *YEAR_RANGE
    )
    assert collect_sorted_tuples(result) == [("A", 0.2, 1.0, 0.7, 2000.0, 1000.0, 2)]


def test_readings_with_missing_emission_factor_are_dropped_and_audited(spark):
    portfolio = create_portfolio(
        spark,
        energy_readings=[reading("2025-01-01")],
        emission_factors=[factor_row("R", "electricity", 0.5)],
    )
    assert collect_sorted_tuples(
        emissions.period_emissions(portfolio, *YEAR_RANGE), "electricity_kwh"
    ) == [(0.0,)]
    assert collect_by_key(
        quality.dropped_readings_audit(portfolio), "reason", "n_readings"
    ) == {"no_gas_factor": 1}


def test_quarterly_total_is_rounded_after_aggregation(spark):
    rows = [reading(f"2025-0{month}-01", "A", 0.8, 0.0) for month in (1, 2, 3)]
    periods = emissions.emissions_by_period(
        create_portfolio(spark, energy_readings=rows)
    )
    assert set(collect_sorted_tuples(periods, "grain", "total_tco2e")) == {
        ("month", 0.0),
        ("quarter", 0.001),
        ("year", 0.001),
    }


def test_unknown_grain_raises(spark):
    with pytest.raises(ValueError, match="Grains"):
        emissions.emissions_by_period(create_portfolio(spark), ["week"])


def test_dated_factors_respect_effective_dates_and_use_latest_version(spark):
    timestamps = [
        "2025-03-31 23:00",
        "2025-04-01",
        "2025-04-30 23:00",
        "2025-05-01",
        "2025-07-01",
    ]
    portfolio = create_portfolio(
        spark,
        dated_factors=True,
        energy_readings=[reading(ts, "A", 1000.0, 0.0) for ts in timestamps],
        factor_history=[
            factor_row("R", "electricity", 0.5, "2025-01-01", "2025-06-30"),
            factor_row("R", "electricity", 0.1, "2025-04-01", "2025-04-30"),
            factor_row("R", "electricity", 0.3, "2025-04-01", "2025-04-30"),
            factor_row("R", "gas", 0.2),
        ],
    )
    factor_by_ts = collect_by_key(
        emissions.reading_emissions_dated(portfolio), "reading_ts", "electricity_factor"
    )
    assert [factor_by_ts[at(ts)] for ts in timestamps] == [0.5, 0.3, 0.3, 0.5, None]
    assert collect_sorted_tuples(
        emissions.period_emissions(portfolio, *YEAR_RANGE), "total_tco2e"
    ) == [(1.6 + 0.5,)]


def test_missing_dated_factor_does_not_count_as_reduction(spark):
    def collect_progress(**tables):
        days = hours("2025-01-01", "2026-01-01", 24)
        portfolio = create_portfolio(
            spark,
            dated_factors=True,
            energy_readings=[reading(ts, "A", 2000.0, 0.0) for ts in days],
            factor_history=[
                factor_row("R", "electricity", 0.5, valid_to="2025-06-30"),
                factor_row("R", "gas", 0.2),
            ],
            targets=[("facility", "A", 2024, 365.0, 2030, 45.0)],
            **tables,
        )
        columns = (
            "current_12mo_tco2e",
            "pct_reduction_so_far",
            "on_track",
            "n_uncovered",
        )
        return collect_sorted_tuples(targets.site_progress(portfolio), *columns)

    assert collect_progress() == [(365.0, 0.0, False, 184)]
    assert collect_progress(emission_factors=[]) == []


@pytest.mark.parametrize(
    "latest", ["2026-03-15 07:00", "2025-02-28 23:00", "2024-12-31 00:00"]
)
def test_trailing_year_excludes_reading_exactly_365_days_old(spark, latest):
    rows = [
        reading(at(latest) - age_hours * HOUR, "A", kwh, 0.0)
        for age_hours, kwh in [(0, 2000.0), (8759, 20000.0), (8760, 200000.0)]
    ]
    portfolio = create_portfolio(spark, energy_readings=rows)
    assert collect_sorted_tuples(
        targets.trailing_emissions(portfolio), "trailing_tco2e"
    ) == [(11.0,)]
    from_daily_df = targets.trailing_from_days(
        portfolio, targets.daily_hourly_arrays(portfolio.readings)
    )
    assert collect_sorted_tuples(from_daily_df, "trailing_tco2e") == [(11.0,)]


def test_on_track_uses_unrounded_values_and_handles_invalid_targets(spark):
    site_targets = {
        "just behind": (2024, 1000.0, 2030, 45.0),
        "no baseline": (2024, 0.0, 2030, 45.0),
        "no years": (2024, 1000.0, 2024, 45.0),
        "overdue": (2020, 1000.0, 2023, 40.0),
        "on a half": (2025, 1000.0, 2031, 42.9),
    }
    portfolio = create_portfolio(
        spark,
        facilities=[facility(site) for site in site_targets],
        energy_readings=[
            reading("2026-01-01", site, 1_700_200.0, 0.0) for site in site_targets
        ],
        targets=[("facility", site, *target) for site, target in site_targets.items()],
    )
    progress = targets.target_progress(portfolio)
    assert collect_by_key(progress, "facility_id", *targets.VERDICT_COLUMNS[1:]) == {
        "just behind": (15.0, 15.0, False),
        "no baseline": (None, 15.0, None),
        "no years": (15.0, None, None),
        "overdue": (15.0, 80.0, False),
        "on a half": (15.0, 7.2, True),
    }


def test_tied_intensities_share_rank_and_even_group_median_is_interpolated(spark):
    kwh_by_site = {"A": 8.0, "B": 4.0, "C": 4.0, "D": 2.0, "E": 1.0, "F": 0.0}
    portfolio = create_portfolio(
        spark,
        facilities=[facility(site, kind=None, area=500) for site in kwh_by_site],
        energy_readings=[
            reading("2025-01-01", site, kwh, 0.0) for site, kwh in kwh_by_site.items()
        ],
    )
    benchmark = emissions.emissions_intensity_benchmark(portfolio)
    assert collect_by_key(benchmark, "facility_id", "peer_rank") == dict(
        zip(kwh_by_site, [1, 2, 2, 4, 5, 6])
    )
    assert (
        collect_sorted_tuples(benchmark, "n_peers", "peer_median")
        == [(6, pytest.approx(3.0))] * 6
    )


def test_feed_is_stale_after_48_hours_and_needs_8760_hours_of_history(spark):
    as_of = at("2026-03-28")
    age_hours = {"fresh": (48, 48 + 8759), "stale": (49, 20000), "young": (1, 8759)}
    portfolio = create_portfolio(
        spark,
        facilities=[facility(site) for site in age_hours],
        energy_readings=[
            reading(as_of - n * HOUR, site)
            for site in age_hours
            for n in age_hours[site]
        ],
    )
    status = coverage.feed_status(portfolio.facilities, portfolio.spans, as_of)
    assert collect_by_key(status, "facility_id", "status") == {
        "fresh": "ok",
        "stale": "stale",
        "young": "short_history",
    }


def test_coverage_status_and_fallback_outcome_for_each_window_type(spark):
    windows = [
        ("B", "2025-01-01", "2025-01-31", "unknown_facility", "unknown_facility"),
        ("A", "2025-01-31", "2025-01-01", "invalid_window", "fallback"),
        ("A", "2026-03-29", "2026-04-30", "future", "fallback"),
        ("A", "2024-01-01", "2024-12-31", "pre_history", "fallback"),
        ("A", "2025-02-01", "2025-03-11", "stale_feed", "partial"),
        ("A", "2025-01-02", "2025-01-30", "no_data", "fallback"),
        ("A", "2024-12-31", "2025-01-31", "partial", "partial"),
        ("A", "2025-01-01", "2025-03-10", "ok", "ok"),
        ("IDLE", "2025-01-01", "2025-01-31", "no_data", "no_data"),
    ]
    history_bounds = "2025-01-01", "2025-03-10 23:00"
    portfolio = create_portfolio(
        spark,
        facilities=[facility("A"), facility("IDLE")],
        energy_readings=[reading(ts, "A", 2000.0, 0.0) for ts in history_bounds],
        window_requests=[
            (n, None, w[0], on(w[1]), on(w[2])) for n, w in enumerate(windows)
        ],
    )
    requests = portfolio.table("window_requests")
    coverage_df = coverage.window_coverage(
        requests, portfolio.readings, portfolio.facilities, at("2026-03-28")
    )
    emissions_df = coverage.emissions_with_fallback(requests, portfolio)
    assert collect_by_key(coverage_df, "request_id", "status") == {
        n: w[3] for n, w in enumerate(windows)
    }
    assert collect_by_key(emissions_df, "request_id", "outcome") == {
        n: w[4] for n, w in enumerate(windows)
    }
    results = collect_by_key(
        emissions_df, "request_id", "total_tco2e", "fallback_month", "fallback_tco2e"
    )
    assert results[5] == (None, on("2025-01-01"), 1.0)
    assert results[7] == (2.0, None, None)


def test_detects_gaps_at_range_boundaries_and_across_midnight(spark):
    timestamps = [
        *hours("2025-01-01 02:00", "2025-01-01 22:00"),
        at("2025-01-03 01:00"),
    ]
    portfolio = create_portfolio(
        spark, energy_readings=[reading(ts) for ts in timestamps * 2]
    )
    date_range = on("2025-01-01"), on("2025-01-03")
    assert collect_sorted_tuples(
        coverage.missing_hours(portfolio.readings, portfolio.facilities, *date_range)
    ) == [
        ("A", at("2025-01-01 00:00"), at("2025-01-01 01:00"), 2),
        ("A", at("2025-01-01 22:00"), at("2025-01-03 00:00"), 27),
        ("A", at("2025-01-03 02:00"), at("2025-01-03 23:00"), 22),
    ]


def test_interpolates_gaps_of_at_most_six_hours(spark):
    rows = [
        reading("2025-01-01 20:00", "A", 0.0, None),
        reading("2025-01-02 03:00", "A", 6.0),
        reading("2025-01-02 03:00", "A", 8.0),
        reading("2025-01-02 11:00"),
    ]
    filled_df = quality.fill_short_gaps(create_df(spark, "energy_readings", rows))
    assert collect_sorted_tuples(
        filled_df, "reading_ts", "electricity_kwh", "gas_kwh"
    ) == [
        (at("2025-01-01 20:00") + n * HOUR, pytest.approx(n), None) for n in range(1, 7)
    ]


def test_stuck_meter_requires_twelve_consecutive_hours(spark):
    values = [5.0] * 12 + [6.0] * 11 + [None] + [6.0] * 11
    rows = [
        reading(at("2025-01-01 19:00") + n * HOUR, "A", v) for n, v in enumerate(values)
    ]
    assert collect_sorted_tuples(
        quality.stuck_meters(create_df(spark, "energy_readings", rows))
    ) == [("A", "M1", at("2025-01-01 19:00"), at("2025-01-02 06:00"), 12, 5.0)]


def test_degree_hours_are_null_for_null_temperature(spark):
    temperatures = spark.sql(
        "SELECT explode(array(-1.256D, 18, 20, 30.5, NULL)) AS temp_c"
    )
    assert collect_sorted_tuples(weather.with_degree_hours(temperatures)) == [
        (-1.256, 19.26, 0),
        (18, 0, 0),
        (20, 0, 0),
        (30.5, 0, 8.5),
        (None, None, None),
    ]


def test_reporting_periods_use_utc_date():
    december_in_utc = at("2026-01-01 00:30+01:00")
    assert last_calendar_year(december_in_utc) == (on("2024-01-01"), on("2024-12-31"))
    assert last_twelve_months(december_in_utc) == (on("2024-12-01"), on("2025-11-30"))
    assert last_full_day(december_in_utc) == on("2025-12-30")
