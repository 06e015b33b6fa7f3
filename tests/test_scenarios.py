"""Test end-to-end sustainability reporting scenarios on a portfolio with known results."""

import re

import pytest

from tests.comparison import run_reference_sql
from tests.steady_portfolio import AS_OF, BASELINE_TCO2E
from tests.tables import (
    at,
    hours,
    collect_by_key,
    on,
    create_portfolio,
    reading,
    collect_records,
    collect_sorted_tuples,
)
from wattledger import Portfolio
from wattledger.jobs import reporting
from wattledger.operators import (
    anomalies,
    coverage,
    emissions,
    leaderboard,
    reports,
    targets,
)

NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"


def test_baselines_equal_measured_first_year_emissions(steady):
    baselines = collect_by_key(
        targets.baseline_targets(steady), "facility_id", "baseline_tco2e"
    )
    assert baselines.pop("EMPTY") == 0
    assert baselines.pop(None) == pytest.approx(6 * BASELINE_TCO2E)
    assert set(baselines.values()) == {BASELINE_TCO2E}


def test_single_month_emissions_by_scope(steady):
    march = emissions.period_emissions(
        steady.only("SPIKE"), on("2025-03-01"), on("2025-03-31")
    )
    assert collect_sorted_tuples(march) == [
        ("SPIKE", 6.696, 25.248, 31.944, 126240.0, 37200.0, 744)
    ]


def test_future_month_returns_zero_emissions_with_zero_reading_count(steady):
    august = emissions.period_emissions(steady, on("2026-08-01"), on("2026-08-31"))
    assert collect_sorted_tuples(august, "total_tco2e", "n_readings") == [(0.0, 0)] * 7


def test_leaderboard_ranks_drifting_site_first_and_leaves_data_gaps_unranked(steady):
    leaderboard_df = leaderboard.target_leaderboard(
        leaderboard.site_standings(steady, AS_OF)
    )
    columns = "gap_rank", "pct_reduction_so_far", "gap_pp", "on_track", "data_gap"
    assert collect_by_key(leaderboard_df, "facility_id", *columns) == {
        "DRIFT": (1, -2.6, 17.6, False, None),
        "COLD": (2, 0.3, 14.7, False, None),
        "FLAT": (3, 0.3, 14.7, False, None),
        "SPIKE": (4, 0.3, 14.7, False, None),
        "GOOD": (5, 20.9, -5.9, True, None),
        "STALE": (None, 0.3, 14.7, False, "stale"),
        "EMPTY": (None, None, None, None, "no_data"),
    }


def test_only_drifting_site_is_above_baseline(steady):
    assert collect_sorted_tuples(targets.above_baseline(steady)) == [
        ("DRIFT", BASELINE_TCO2E, 261.470, -2.6, 1)
    ]


def test_single_site_progress_matches_full_portfolio_result(steady):
    expected = targets.target_progress(steady).where("facility_id = 'GOOD'")
    assert collect_sorted_tuples(
        targets.target_progress(steady.only("GOOD"))
    ) == collect_sorted_tuples(expected)


def test_feed_status_reports_staleness_and_last_full_month(steady):
    status = coverage.feed_status(steady.facilities, steady.spans, AS_OF)
    actual = collect_by_key(
        status, "facility_id", "status", "last_ts", "last_full_month", "last_full_year"
    )
    assert actual["STALE"] == ("stale", at("2026-02-14 23:00"), on("2026-01-01"), 2025)
    assert actual["FLAT"] == ("ok", at("2026-05-31 23:00"), on("2026-05-01"), 2025)
    assert actual["EMPTY"] == ("no_data", None, None, None)


def test_diagnosis_distinguishes_fault_growth_and_weather(steady):
    actual = anomalies.diagnose_anomalies(
        steady.months, steady.weather, steady.facilities
    )
    assert collect_by_key(
        actual, "facility_id", "fuel", "first_month", "last_month", "diagnosis"
    ) == {
        "SPIKE": (
            "electricity",
            on("2025-03-01"),
            on("2025-04-01"),
            "likely_equipment_fault",
        ),
        "DRIFT": ("electricity", on("2025-01-01"), on("2026-05-01"), "load_growth"),
        "COLD": ("gas", on("2025-01-01"), on("2025-01-01"), "weather_driven"),
    }
    assert collect_sorted_tuples(actual, "confidence") == [("high",)] * 3


def test_leap_year_february_does_not_mask_drift(steady):
    february = anomalies.yoy_energy(steady.months).where(
        "facility_id = 'DRIFT' AND fuel = 'electricity' AND month = '2025-02-01'"
    )
    assert collect_sorted_tuples(february, "ratio", "daily_ratio") == [
        pytest.approx((1.03 * 28 / 29, 1.03))
    ]


def test_anomaly_thresholds_are_configurable(steady):
    strict_thresholds = anomalies.AnomalyThresholds(
        spike_ratio=1.6, neighbour_ratio=2.0, drift_months=18
    )
    episodes = anomalies.anomaly_episodes(steady.months, strict_thresholds)
    assert collect_sorted_tuples(episodes, "facility_id", "last_month") == [
        ("SPIKE", on("2025-03-01"))
    ]


def test_daily_fault_window_has_exact_start_and_end_dates(steady):
    assert collect_sorted_tuples(anomalies.daily_fault_windows(steady.readings)) == [
        ("SPIKE", on("2025-03-05"), on("2025-04-20"), 47, pytest.approx(1.8))
    ]


def test_review_writes_leaderboard_data_gaps_and_summary(steady, namespace):
    review = reporting.write_portfolio_review(steady, namespace, AS_OF)
    flagged = collect_by_key(
        review.where("anomaly IS NOT NULL"), "facility_id", "anomaly"
    )
    assert flagged == {"DRIFT": "load_growth"}
    ranking = [
        row["facility_id"]
        for row in collect_records(namespace.read("review_leaderboard"))
    ]
    assert ranking == ["DRIFT", "COLD", "FLAT", "SPIKE", "GOOD"]
    assert collect_sorted_tuples(namespace.read("review_data_gaps"), "facility_id") == [
        ("EMPTY",),
        ("STALE",),
    ]
    summary_columns = "n_sites", "n_on_track", "n_behind", "n_data_gap", "direction"
    assert collect_sorted_tuples(
        namespace.read("review_summary"), *summary_columns
    ) == [(7, 1, 4, 2, "falling")]


def test_takeaway_is_single_line_and_uses_only_values_from_its_row(steady, namespace):
    rows = collect_records(reporting.write_facility_reports(steady, namespace, AS_OF))
    takeaways = {row["facility_id"]: row["takeaway"] for row in rows}
    for row in rows:
        assert row["status"] == "DRAFT" and "\n" not in row["takeaway"]
        assert {float(n) for n in re.findall(NUMBER_PATTERN, row["takeaway"])} <= set(
            row.values()
        )
    assert "no anomalies" in takeaways["FLAT"]
    assert takeaways["EMPTY"].count("section missing") == 3
    assert "feed is stale" in takeaways["STALE"] and "stale" not in takeaways["FLAT"]


def test_single_site_report_upsert_preserves_other_drafts(steady, namespace):
    before = collect_by_key(
        reporting.write_facility_reports(steady, namespace, AS_OF), "name", "takeaway"
    )
    period_without_full_month = on("2025-03-05"), on("2025-04-20")
    updated_report = reporting.write_facility_reports(
        steady, namespace, AS_OF, "FLAT", period_without_full_month
    )
    [(takeaway,)] = collect_sorted_tuples(updated_report, "takeaway")
    assert "no full month" in takeaway
    after = collect_by_key(namespace.read("facility_reports"), "name", "takeaway")
    assert after == before | {"Head Office": takeaway}


def test_fault_before_missing_month_is_closed_once_usage_returns_to_normal(spark):
    def generate_readings(site, faulty_month):
        for ts in hours("2024-01-01", "2026-01-02", 24):
            if (ts.year, ts.month) != (2025, 3):
                yield reading(
                    ts, site, 900.0 if (ts.year, ts.month) == faulty_month else 100.0
                )

    rows = [*generate_readings("A", (2025, 2)), *generate_readings("B", (2025, 12))]
    portfolio = create_portfolio(spark, energy_readings=rows)
    proposals = reports.maintenance_proposals(portfolio)
    assert collect_sorted_tuples(proposals, "priority", "facility_id", "is_open") == [
        (1, "B", True),
        (2, "A", False),
    ]
    assert (
        "normal again later"
        in reports.narrative_report(portfolio, AS_OF).first().narrative
    )


def test_report_covers_full_months_of_requested_period(steady):
    report = reports.facility_report(
        steady, AS_OF, (on("2026-01-01"), on("2026-03-31"))
    )
    actual = collect_by_key(
        report, "facility_id", "period_end", "total_tco2e", "caveat"
    )
    assert actual["FLAT"] == (on("2026-03-31"), 62.64, None)
    assert actual["STALE"] == (on("2026-01-31"), 21.576, "partial")
    assert actual["EMPTY"] == (None, None, "no_data")


def test_narrative_contains_findings_and_no_other_figures(steady):
    texts = collect_by_key(
        reports.narrative_report(steady, AS_OF), "facility_id", "narrative"
    )
    assert all(
        text.startswith("# DRAFT") and "null" not in text for text in texts.values()
    )
    figures = {float(number) for number in re.findall(r"-?\d+\.\d+", texts["SPIKE"])}
    findings = {272.088, 78.84, 193.248, 438000, 966240, 61.6, 0.3, 15, 14.7}
    assert figures == findings | {
        126240,
        67200,
        37200,
        33600,
        69.7,
        53.3,
        BASELINE_TCO2E,
        45,
    }
    assert "March 2025 (+69.7%), April 2025 (+53.3%)" in texts["SPIKE"]
    assert (
        "March 2025 to April 2025" in texts["SPIKE"]
        and "equipment fault" in texts["SPIKE"]
    )
    assert "changed by +50.0%" in texts["COLD"]
    assert "no anomalies" in texts["FLAT"] and "Data quality" not in texts["FLAT"]
    assert "feed is stale" in texts["STALE"]
    assert (
        texts["EMPTY"].count("Not produced") == 3
        and "no anomalies" not in texts["EMPTY"]
    )


def test_edge_case_site_narratives_contain_only_reference_figures(spark, odd_folder):
    narratives = reports.narrative_report(
        Portfolio.load(spark, odd_folder), at("2026-03-28")
    )
    texts = collect_by_key(narratives, "facility_id", "narrative")
    report, findings, trends, monthly_yoy = (
        run_reference_sql(odd_folder, name)
        .to_pandas()
        .set_index("facility_id")
        .select_dtypes(float)
        for name in (
            "facility_report_figures",
            "energy_findings",
            "trend_figures",
            "yoy_energy",
        )
    )
    latest_emissions = (
        run_reference_sql(odd_folder, "emissions_findings")
        .to_pandas()
        .set_index("facility_id")
    )
    assert set(texts) == set(report.index)
    for site, text in texts.items():
        allowed_figures = {
            *report.loc[site],
            *(100 * findings.loc[site]).round(1),
            latest_emissions.total_tco2e[site],
        }
        allowed_figures |= {
            *trends.loc[site].stack(),
            *(100 * trends.loc[site].stack()).round(1),
        }
        allowed_figures |= {
            *monthly_yoy["pct_change"][monthly_yoy.index == site].round(1)
        }
        assert {
            float(number) for number in re.findall(r"-?\d+\.\d+", text)
        } <= allowed_figures
        assert "null" not in text
    assert "not in the total" in texts["CAMPUS"]


def test_reconciliation_reports_all_checks_when_one_fails(steady, namespace):
    reporting.write_reconciliation(steady, namespace)
    assert collect_by_key(
        namespace.read("reconciliation_summary"), "check", "n_failed", "passed"
    ) == {
        "non_negative": (0, True),
        "scopes_add_up": (0, True),
        "baseline_agrees": (1, False),
        "all": (1, False),
    }


def test_esg_summary_is_draft_and_marks_last_quarter_partial(steady, namespace):
    summary = reporting.write_esg_summary(steady, namespace)
    assert collect_sorted_tuples(summary.where("is_partial"), "quarter_start") == [
        (on("2026-04-01"),)
    ]
    assert collect_sorted_tuples(summary, "status") == [("DRAFT",)] * 10
