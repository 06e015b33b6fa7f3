"""Test models with no SQL equivalent against brute-force results, invariants or held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.odd_portfolio import surge
from tests.tables import (
    HOUR,
    at,
    facility,
    create_df,
    hours,
    collect_by_key,
    on,
    create_portfolio,
    read_pandas,
    reading,
    collect_records,
    collect_sorted_tuples,
    weather_row,
)
from wattledger import Portfolio
from wattledger.models import hourly_profile, planning, weather_response
from wattledger.models.base_load import robust_base_load
from wattledger.models.change_points import load_change_points
from wattledger.models.facility_type import infer_facility_type
from wattledger.models.load_shapes import load_shape_clusters
from wattledger.plans import anomalies, energy, models, quality

CUTOFF = at("2026-02-28")
METER = ["facility_id", "meter_id"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1"])
def sized_folder(request, data_dir):
    return str(data_dir / request.param)


def electricity(folder):
    return read_pandas(folder, "energy_readings").dropna(subset="electricity_kwh")


def to_pandas(df):
    return pd.DataFrame(collect_records(df))


def get_hourly_inputs(portfolio):
    return portfolio.readings, portfolio.weather, portfolio.facilities


def assert_close_rows(actual, expected):
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected)):
        approx_row = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert row == tuple(approx_row)


def sigma_clip(values):
    retained, n_passes = list(values), 0
    while True:
        mean = sum(retained) / len(retained)
        stddev = (sum((value - mean) ** 2 for value in retained) / len(retained)) ** 0.5
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * stddev + 1e-6
        ]
        if inliers == retained:
            return len(values), len(retained), n_passes, mean, max(retained)
        retained, n_passes = inliers, n_passes + 1


def find_reference_segments(weekly_means):
    def squared_error(segment):
        return ((segment - segment.mean()) ** 2).sum()

    levels = weekly_means.to_numpy()
    errors = {
        split: squared_error(levels[:split]) + squared_error(levels[split:])
        for split in range(4, len(levels) - 3)
    }
    if errors:
        split = min(
            split
            for split in errors
            if errors[split] <= min(errors.values()) * (1 + 1e-9)
        )
        if abs(levels[:split].mean() - levels[split:].mean()) > 0.1 * abs(
            levels.mean()
        ):
            return find_reference_segments(
                weekly_means.iloc[:split]
            ) + find_reference_segments(weekly_means.iloc[split:])
    return [
        (
            weekly_means.index[0].date(),
            weekly_means.index[-1].date(),
            len(weekly_means),
            weekly_means.mean(),
        )
    ]


@pytest.mark.parametrize("values_per_task", [100_000, 300])
def test_base_load_matches_reference_sigma_clipping(spark, folder, values_per_task):
    readings = electricity(folder)
    night_readings = readings[readings.reading_ts.dt.hour <= 3]
    groups = night_readings.groupby(
        [*METER, night_readings.reading_ts.dt.year]
    ).electricity_kwh
    actual = robust_base_load(Portfolio.load(spark, folder).readings, values_per_task)
    assert_close_rows(
        collect_sorted_tuples(actual),
        [(*key, *sigma_clip(values)) for key, values in groups],
    )


def test_change_points_match_reference_segmentation(spark, folder):
    expected = []
    for site, readings in electricity(folder).groupby("facility_id"):
        weekly_means = readings.groupby(
            readings.reading_ts.dt.to_period("W").dt.start_time
        ).electricity_kwh.mean()
        expected += [
            (site, *segment) for segment in find_reference_segments(weekly_means)
        ]
    assert_close_rows(
        collect_sorted_tuples(models.load_change_points(spark, folder)), expected
    )


def test_change_point_ties_resolve_to_earliest_split(spark):
    levels = [10.1] * 4 + [15.1] + [20.1] * 4
    rows = [
        reading(at("2025-01-06") + n * 168 * HOUR, "A", kwh)
        for n, kwh in enumerate(levels)
    ]
    actual = load_change_points(create_df(spark, "energy_readings", rows))
    assert collect_sorted_tuples(actual, "first_week", "n_weeks") == [
        (on("2025-01-06"), 4),
        (on("2025-02-03"), 5),
    ]


def test_percentiles_are_within_rank_error(spark, folder):
    readings = read_pandas(folder, "energy_readings")
    values_by_key = {
        (site, fuel, year): values.dropna()
        for fuel in ("electricity", "gas")
        for (site, year), values in readings.groupby(
            ["facility_id", readings.reading_ts.dt.year]
        )[f"{fuel}_kwh"]
        if values.count()
    }
    actual = collect_sorted_tuples(energy.approx_load_percentiles(spark, folder))
    assert [row[:3] for row in actual] == sorted(values_by_key)
    for site, fuel, year, n_values, *quantiles in actual:
        values = values_by_key[site, fuel, year]
        assert n_values == len(values) and quantiles == sorted(quantiles)
        for q, value in zip([0.05, 0.5, 0.95, 0.99], quantiles):
            assert (values < value).mean() <= q + 0.01 and (
                values <= value
            ).mean() >= q - 0.01


def test_meter_coverage_approximates_exact_distinct_counts(spark, folder):
    readings = read_pandas(folder, "energy_readings")
    regions = read_pandas(folder, "facilities").set_index("facility_id").grid_region
    region = readings.facility_id.map(regions).fillna("")
    readings_by_key = {
        (name, grain, period.start_time.date()): group
        for grain in ("month", "quarter", "year")
        for (name, period), group in readings.groupby(
            [region, readings.reading_ts.dt.to_period(grain[0].upper())]
        )
    }
    actual = collect_sorted_tuples(
        quality.approx_meter_coverage(spark, folder).fillna("")
    )
    assert [row[:3] for row in actual] == sorted(readings_by_key)
    for *key, n_readings, n_meters, n_site_hours in actual:
        group = readings_by_key[tuple(key)]
        assert n_readings == len(group)
        assert n_meters == pytest.approx(len(group.drop_duplicates(METER)), rel=0.03)
        assert n_site_hours == len(group.drop_duplicates(["facility_id", "reading_ts"]))


def assert_valid_clusters(clusters, readings, n_clusters):
    """Check IDs, distances and nearest-centroid assignment; return the unexplained variance ratio."""
    means = readings.pivot_table(
        "electricity_kwh", "facility_id", readings.reading_ts.dt.hour
    ).dropna()
    means = means[means.mean(axis=1) > 0]
    shapes = means.div(means.mean(axis=1), axis=0)
    clusters = clusters.set_index("facility_id").sort_index()
    assert list(clusters.index) == list(shapes.index)
    assert list(clusters.cluster_id.drop_duplicates()) == list(range(1, n_clusters + 1))
    centroids = shapes.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(shapes)), clusters.cluster_id - 1]
    assert clusters.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    return (assigned_distances**2).sum() / (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()


def test_clusters_explain_load_shape_variance(spark, sized_folder):
    clusters = to_pandas(models.load_shape_clusters(spark, sized_folder))
    assert assert_valid_clusters(clusters, electricity(sized_folder), 4) <= 0.6


def test_clusters_do_not_depend_on_partitioning(spark, odd_folder):
    readings = Portfolio.load(spark, odd_folder).readings
    clusters = load_shape_clusters(readings)
    assert_valid_clusters(to_pandas(clusters), electricity(odd_folder), 4)
    assert_close_rows(
        collect_sorted_tuples(load_shape_clusters(readings.repartition(7))),
        collect_sorted_tuples(clusters),
    )


def test_clusters_are_scale_invariant(spark):
    site_profiles = {
        "A": (1, 0.1),
        "B": (0, 3.0),
        "C": (1, 0.7),
        "D": (0, 1.1),
        "E": (1, 13.0),
    }
    rows = [
        reading(ts, site, (1 + slope * ts.hour) * scale)
        for site, (slope, scale) in site_profiles.items()
        for ts in hours("2025-01-01", "2025-01-02")
    ]
    clusters = load_shape_clusters(create_df(spark, "energy_readings", rows))
    assert collect_by_key(clusters, "facility_id", "cluster_id") == dict(
        zip(site_profiles, [1, 2, 1, 2, 1])
    )


def test_facility_type_meets_held_out_accuracy_threshold(spark, sized_folder):
    predictions = to_pandas(models.infer_facility_type(spark, sized_folder))
    labelled = predictions.dropna(subset="listed_type")
    assert predictions.predicted_type.notna().all()
    assert (labelled.listed_type == labelled.predicted_type).mean() >= 0.85
    assert (
        predictions.disagrees.sum()
        == (labelled.listed_type != labelled.predicted_type).sum()
    )


def test_wrong_label_does_not_leak_into_its_own_prediction(spark, sample_folder):
    portfolio = Portfolio.load(spark, sample_folder)
    original_predictions = infer_facility_type(portfolio.readings, portfolio.facilities)
    site = (
        original_predictions.where("listed_type = 'office' AND NOT disagrees")
        .first()
        .facility_id
    )
    is_site = col("facility_id") == site
    mislabelled_type = when(is_site, "datacenter").otherwise(col("type"))
    actual = infer_facility_type(
        portfolio.readings, portfolio.facilities.withColumn("type", mislabelled_type)
    )
    assert collect_sorted_tuples(actual.where(is_site)) == [
        (site, "datacenter", "office", True)
    ]


def test_sole_labelled_site_gets_no_prediction(spark):
    portfolio = create_portfolio(
        spark,
        facilities=[facility("A"), facility("B", kind="Office", area=0), facility("C")],
        energy_readings=[
            reading("2025-01-01", site, kwh)
            for site, kwh in zip("ABCD", [1.0, -1.0, None, 1.0])
        ],
    )
    assert collect_sorted_tuples(
        infer_facility_type(portfolio.readings, portfolio.facilities)
    ) == [
        ("A", "office", None, False),
        ("B", None, "office", False),
    ]


def compute_recent_means(readings):
    recent = readings[
        readings.reading_ts.between(CUTOFF - 672 * HOUR, CUTOFF, inclusive="left")
    ]
    return recent.groupby(METER).electricity_kwh.mean().rename("plain_mean")


def test_forecast_halves_error_of_mean_baseline(spark, sized_folder):
    readings = electricity(sized_folder)
    forecast = to_pandas(models.hourly_energy_forecast(spark, sized_folder))
    held_out = readings.merge(forecast.rename(columns={"forecast_ts": "reading_ts"}))
    held_out = held_out.join(compute_recent_means(readings), METER)
    errors = (
        held_out[["forecast_kwh", "plain_mean"]]
        .sub(held_out.electricity_kwh, axis=0)
        .abs()
    )
    assert errors.forecast_kwh.sum() <= 0.5 * errors.plain_mean.sum()


def test_forecast_covers_active_meters_and_ignores_readings_after_cutoff(
    spark, odd_folder
):
    readings, *other_inputs = get_hourly_inputs(Portfolio.load(spark, odd_folder))
    forecast = hourly_profile.hourly_energy_forecast(readings, *other_inputs, CUTOFF)
    actual = collect_sorted_tuples(forecast)
    active_meters = compute_recent_means(electricity(odd_folder)).index
    assert [row[:3] for row in actual] == [
        (*m, CUTOFF + n * HOUR) for m in active_meters for n in range(672)
    ]
    assert all(0 <= row[3] < np.inf for row in actual)
    before_cutoff = readings.where("reading_ts < TIMESTAMP '2026-02-28 00:00:00Z'")
    assert_close_rows(
        collect_sorted_tuples(
            hourly_profile.hourly_energy_forecast(before_cutoff, *other_inputs, CUTOFF)
        ),
        actual,
    )


def test_anomaly_scores_flag_outliers_but_not_cold_or_business_hours(spark):
    rng = random.Random(3)
    timestamps = hours("2025-01-01", "2025-05-01")
    temps = {ts: rng.uniform(5, 17) for ts in timestamps} | {
        at("2025-02-03 04:00"): -10.0
    }
    night_spike_ts = at("2025-03-09 03:00")
    boiler_off_ts = at("2025-01-14 11:00")
    temps[boiler_off_ts] = 5.0

    def make_reading(ts):
        is_high_load = (ts.weekday() < 5 and 8 <= ts.hour < 18) or ts == night_spike_ts
        gas = (
            0.0
            if ts == boiler_off_ts
            else (5 + 2 * (18 - temps[ts])) * rng.uniform(0.95, 1.05)
        )
        return reading(
            ts, "A", (90 if is_high_load else 30) * rng.uniform(0.95, 1.05), gas
        )

    portfolio = create_portfolio(
        spark,
        energy_readings=[
            *map(make_reading, timestamps),
            *(reading(ts, "B", 5.0, 0.0) for ts in timestamps),
        ],
        weather=[weather_row(ts, "Town", temp) for ts, temp in temps.items()],
    )
    scores = hourly_profile.hourly_anomaly_scores(*get_hourly_inputs(portfolio))
    flagged = collect_by_key(
        scores.where("is_anomaly"), "reading_ts", "electricity_score", "gas_score"
    )
    assert set(flagged) == {night_spike_ts, boiler_off_ts}
    assert flagged[night_spike_ts][0] > 4 and flagged[boiler_off_ts][1] < -4


def test_spike_and_long_fault_do_not_cause_outlier_masking(spark):
    rng = random.Random(4)
    fault_hours = set(hours("2025-03-01", "2025-03-19"))
    spike_ts = at("2025-07-01 12:00")
    gas_outlier_ts = at("2025-09-02 01:00")

    def make_reading(ts):
        scale = 100 if ts == spike_ts else 1.6 if ts in fault_hours else 1
        return reading(
            ts, "A", 50 * scale * rng.uniform(0.93, 1.07), 3.0 * (ts == gas_outlier_ts)
        )

    rows = [make_reading(ts) for ts in hours("2025-01-01", "2025-10-01")]
    inputs = get_hourly_inputs(create_portfolio(spark, energy_readings=rows))
    flagged = hourly_profile.hourly_anomaly_scores(*inputs).where("is_anomaly")
    assert {ts for (ts,) in collect_sorted_tuples(flagged, "reading_ts")} == {
        *fault_hours,
        spike_ts,
        gas_outlier_ts,
    }


def test_learned_fault_windows_need_no_prior_year_and_ignore_cold_spells(spark):
    rng = random.Random(5)
    timestamps = hours("2025-01-01", "2025-09-01")
    cold_spell = set(hours("2025-02-01", "2025-02-12"))
    temps = {ts: rng.uniform(5, 17) - 15 * (ts in cold_spell) for ts in timestamps}
    electricity_fault_hours = {
        *hours("2025-03-03", "2025-03-13"),
        *hours("2025-06-01", "2025-06-05"),
    }
    gas_fault_hours = set(hours("2025-04-28", "2025-05-04"))

    def make_reading(ts):
        gas = (5 + 2 * (18 - temps[ts])) * (2 if ts in gas_fault_hours else 1)
        return reading(
            ts,
            "A",
            (80 if ts in electricity_fault_hours else 50) * rng.uniform(0.95, 1.05),
            gas,
        )

    edge_case_rows = [
        reading("2025-03-05", "A", None, None),
        reading("2025-07-07", "A", 9000.0, -400.0),
        reading("2025-07-07", "UNLISTED", 1.0, None),
    ]
    portfolio = create_portfolio(
        spark,
        energy_readings=[*map(make_reading, timestamps), *edge_case_rows],
        weather=[weather_row(ts, "Town", temp) for ts, temp in temps.items()],
    )
    windows = hourly_profile.learned_fault_windows(*get_hourly_inputs(portfolio))
    actual = collect_by_key(windows, "fuel", "first_day", "last_day", "excess_kwh")
    excess_gas = sum(5 + 2 * (18 - temps[ts]) for ts in gas_fault_hours)
    assert actual == {
        "electricity": (
            on("2025-03-03"),
            on("2025-03-12"),
            pytest.approx(240 * 30, rel=0.02),
        ),
        "gas": (
            on("2025-04-28"),
            on("2025-05-03"),
            pytest.approx(excess_gas, rel=0.02),
        ),
    }


def test_anomaly_scores_cover_all_hours_and_flag_faults_with_few_false_positives(
    spark, folder
):
    readings = read_pandas(folder, "energy_readings")
    non_null_readings = readings.dropna(
        subset=["electricity_kwh", "gas_kwh"], how="all"
    )
    scores = models.hourly_anomaly_scores(spark, folder).toArrow().to_pandas()
    assert len(scores) == len(
        non_null_readings.drop_duplicates(["facility_id", "reading_ts"])
    )
    assert np.isfinite(scores.anomaly_score).all()

    days = scores.reading_ts.dt.tz_convert("UTC").dt.date
    in_fault = np.zeros(len(scores), bool)
    for site, first_day, last_day, *_ in collect_sorted_tuples(
        anomalies.daily_fault_windows(spark, folder)
    ):
        in_fault |= (scores.facility_id == site) & days.between(first_day, last_day)
    assert scores.is_anomaly[in_fault].mean() > 0.5

    # Exclude atypical hours: those with estimates or a reading count other than the site's median.
    by_hour = readings.assign(is_metered=readings.source == "meter").groupby(
        ["facility_id", "reading_ts"]
    )
    n_rows = by_hour.size()
    is_typical_hour = by_hour.is_metered.all() & (
        n_rows == n_rows.groupby(level=0).transform("median")
    )
    timestamps = scores.reading_ts.dt.tz_convert(None)
    typical_mask = is_typical_hour[
        pd.MultiIndex.from_arrays([scores.facility_id, timestamps])
    ].to_numpy()
    # The fault windows compare year over year, so they miss faults in a site's first year.
    has_prior_year = (
        timestamps - timestamps.groupby(scores.facility_id).transform("min")
    ).dt.days >= 364
    # They also miss some days of the edge-case sites' injected faults, where bad rows break a run.
    in_fault |= np.array(list(map(surge, scores.facility_id, timestamps))) == 1.5
    assert scores.is_anomaly[typical_mask & has_prior_year & ~in_fault].mean() < 0.01


@pytest.fixture(scope="module")
def faulty_sites(spark):
    """One year of office readings with 6% noise: two sites with a 1.8x fault, one retrofitted."""
    rng = random.Random(6)
    load_changes = {
        "SHORT": (at("2025-03-05"), at("2025-04-21"), 1.8),
        "LONG": (at("2025-06-01"), at("2025-08-30"), 1.8),
        "RETROFIT": (at("2025-05-01"), at("2026-01-01"), 0.7),
    }
    temps = {
        ts: 14 - 11 * np.cos(n / 1394) + rng.gauss(0, 3)
        for n, ts in enumerate(hours("2025-01-01", "2026-01-01"))
    }

    def make_reading(site, ts):
        start, stop, scale = load_changes[site]
        normal_kwh = (90 if ts.weekday() < 5 and 8 <= ts.hour < 18 else 30) + 3 * max(
            0, temps[ts] - 22
        )
        electricity_kwh = (
            normal_kwh * (scale if start <= ts < stop else 1) * rng.gauss(1, 0.06)
        )
        return reading(
            ts,
            site,
            electricity_kwh,
            (2 + 4 * max(0, 18 - temps[ts])) * rng.gauss(1, 0.06),
        )

    portfolio = create_portfolio(
        spark,
        facilities=[facility(site) for site in load_changes],
        energy_readings=[
            make_reading(site, ts) for site in load_changes for ts in temps
        ],
        weather=[weather_row(ts, "Town", temp) for ts, temp in temps.items()],
    )
    return get_hourly_inputs(portfolio), load_changes


def test_multi_week_faults_are_flagged_with_few_false_positives(faulty_sites):
    inputs, load_changes = faulty_sites
    scores = to_pandas(hourly_profile.hourly_anomaly_scores(*inputs))
    for site in ("SHORT", "LONG"):
        site_scores = scores[scores.facility_id == site]
        in_fault = site_scores.reading_ts.between(
            *load_changes[site][:2], inclusive="left"
        )
        assert (
            site_scores.is_anomaly[in_fault].mean() >= 0.9
            and site_scores.is_anomaly[~in_fault].mean() < 0.01
        )


def test_learned_fault_windows_detect_90_day_fault_and_ignore_pre_retrofit_period(
    faulty_sites,
):
    windows = hourly_profile.learned_fault_windows(*faulty_sites[0])
    assert collect_by_key(windows, "facility_id", "fuel", "first_day", "n_days") == {
        "SHORT": ("electricity", on("2025-03-05"), 47),
        "LONG": ("electricity", on("2025-06-01"), 90),
    }


def test_recovers_balance_point_of_exact_heating_curve(spark):
    temps = dict(
        zip(hours("2025-01-01", "2025-01-11"), np.linspace(-4, 27, 240).tolist())
    )
    portfolio = create_portfolio(
        spark,
        energy_readings=[
            reading(ts, gas=3 + 2 * max(0, 14.5 - t)) for ts, t in temps.items()
        ],
        weather=[weather_row(ts, "Town", temp) for ts, temp in temps.items()],
    )
    actual = weather_response.heating_balance_point(*get_hourly_inputs(portfolio))
    assert_close_rows(collect_sorted_tuples(actual), [("A", 14.5, 3.0, 2.0, 1.0, 240)])


@pytest.mark.parametrize(
    "areas", [[10], [10, 10, 10], [1, 10**4, 10**9], [9, 10, 11, 12, 4000]]
)
def test_allocated_reductions_sum_to_org_target(spark, areas):
    portfolio = create_portfolio(
        spark,
        facilities=[facility(str(n), area=area) for n, area in enumerate(areas)],
        energy_readings=[
            reading("2024-06-01", str(n), 2000.0, 0.0) for n in range(len(areas))
        ],
    )
    allocations = to_pandas(planning.allocate_org_target(portfolio)).sort_values(
        "kg_per_sqm"
    )
    assert allocations.cut_tco2e.sum() == pytest.approx(len(areas) / 2, rel=1e-10)
    assert allocations.reduction_pct.between(40, 55).all()
    assert allocations.reduction_pct.is_monotonic_increasing
