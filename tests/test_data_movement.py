"""Shuffle volume of the heavy jobs when no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tests.comparison import assert_same_rows
from tests.physical_plans import measured
from tests.tables import at, facility, create_df, reading
from wattledger.jobs import maintenance
from wattledger.models import hourly_profile
from wattledger.operators import hour_sums, hourly, usage
from wattledger.operators.deliveries import READINGS
from wattledger.operators.totals import ENERGY
from wattledger.session import small_splits
from wattledger.sources import merges
from wattledger.sources.workspace import materialize

N_SITES, N_HOURS = 20, 3000
N_READINGS = N_SITES * N_HOURS


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def generate_readings(spark, n_sites, n_files=3):
    """Generate random synthetic hourly readings starting in 2025, with one meter per site."""
    df = spark.range(n_sites * N_HOURS, numPartitions=n_files).selectExpr(
        f"timestamp_seconds(1735689600 + id % {N_HOURS} * 3600) AS reading_ts",
        f"string(id DIV {N_HOURS}) AS facility_id",
        "50 + rand(1) AS electricity_kwh",
        "5 + rand(2) AS gas_kwh",
        "'meter' AS source",
        "'M1' AS meter_id",
    )
    return materialize(df)


@pytest.fixture(scope="module")
def readings(spark):
    return generate_readings(spark, N_SITES)


@pytest.fixture(scope="module")
def surroundings(spark, readings):
    """Return the weather and facilities DataFrames, with all facilities in one city."""
    weather = readings.where("facility_id = '0'").selectExpr(
        "reading_ts AS weather_ts",
        "'Town' AS city",
        "rand(3) AS temp_c",
        "rand(4) AS heating_degree_hours",
        "rand(5) AS cooling_degree_hours",
    )
    facility_rows = [facility(str(site)) for site in range(N_SITES)]
    return materialize(weather), create_df(spark, "facilities", facility_rows)


def test_fault_detection_avoids_shuffling_hourly_rows(spark, readings, surroundings):
    day = floor((unix_seconds("reading_ts") - 1735689600) / 86400)
    scale = when((col("facility_id") == "7") & day.between(40, 49), 2).otherwise(1)
    faulty_df = readings.withColumn("electricity_kwh", col("electricity_kwh") * scale)
    with measured(spark) as metrics:
        windows = hourly_profile.learned_fault_windows(
            faulty_df, *surroundings
        ).collect()
    assert [(w.facility_id, w.fuel, w.n_days) for w in windows] == [
        ("7", "electricity", 10)
    ]
    assert metrics.rows_shuffled < N_READINGS / 10


@pytest.mark.parametrize("spread_by", ["facility_id", "reading_ts"])
def test_daily_median_score_is_exact_regardless_of_partitioning(readings, spread_by):
    hourly_df = readings.where("facility_id = '0'").withColumns(
        {
            "electricity_score": expr("if(gas_kwh > 5.02, electricity_kwh, NULL)"),
            "expected_electricity_kwh": expr("if(gas_kwh > 5.02, 49D, NULL)"),
            **dict.fromkeys(
                ("gas_score", "expected_gas_kwh"), lit(None).cast("double")
            ),
        }
    )
    day = expr("date_from_unix_date(int(unix_seconds(reading_ts) DIV 86400)) AS day")
    expected = hourly_df.groupBy(
        "facility_id", lit("electricity").alias("fuel"), day
    ).agg(
        expr("median(electricity_score) AS score"),
        expr("sum(electricity_score - 49) AS excess_kwh"),
    )
    actual = hourly_profile._daily_scores(hourly_df.repartition(3, spread_by))
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_scoring_shuffles_hourly_rows_only_for_multi_meter_sites(
    spark, readings, surroundings
):
    two_meter_df = readings.where("facility_id = '1'").withColumns(
        {"facility_id": lit("PAIR"), "meter_id": explode(lit(["M1", "M2"]))}
    )
    weather, sites = surroundings
    sites = sites.union(create_df(spark, "facilities", [facility("PAIR")]))
    with measured(spark) as metrics:
        scores = hourly_profile.hourly_anomaly_scores(
            readings.unionByName(two_meter_df), weather, sites
        )
        scores_pdf = (
            scores.toArrow()
            .to_pandas()
            .set_index(["facility_id", "reading_ts"])
            .sort_index()
        )
    assert len(scores_pdf) == N_READINGS + N_HOURS
    one_meter = scores_pdf.loc["1"]
    two_meters = scores_pdf.loc["PAIR"]
    assert list(two_meters.expected_gas_kwh) == pytest.approx(
        list(2 * one_meter.expected_gas_kwh)
    )
    assert list(two_meters.anomaly_score) == pytest.approx(
        list(one_meter.anomaly_score)
    )
    assert metrics.rows_shuffled < N_READINGS / 10


@pytest.mark.parametrize(("places", "bytes_per_reading"), [(15, 20), (1, 6)])
def test_scoring_shuffles_each_reading_once_with_lossless_compression(
    spark, readings, surroundings, places, bytes_per_reading
):
    rounded_df = readings.withColumns({name: F.round(name, places) for name in ENERGY})
    with measured(spark) as metrics:
        scores = hourly_profile.hourly_anomaly_scores(
            rounded_df, *surroundings
        ).toArrow()
    assert metrics.bytes_shuffled < bytes_per_reading * N_READINGS
    sort_keys = [("facility_id", "ascending"), ("reading_ts", "ascending")]
    actual, expected = (
        table.sort_by(sort_keys).select(ENERGY)
        for table in (scores, rounded_df.toArrow())
    )
    assert actual.to_pydict() == expected.to_pydict()


def test_site_with_few_meters_is_aggregated_without_extra_shuffle(
    spark, readings, surroundings, monkeypatch
):
    two_meter_df = readings.withColumn("meter_id", col("facility_id")).withColumn(
        "facility_id", expr("string(int(facility_id) DIV 2)")
    )
    monkeypatch.setattr(hourly, "_LOT_ROWS", 3 * N_HOURS)
    with measured(spark) as metrics:
        large_bucket_scores = hourly_profile.hourly_anomaly_scores(
            two_meter_df, *surroundings
        ).toArrow()
    assert large_bucket_scores.num_rows == N_READINGS / 2
    assert metrics.rows_shuffled < N_READINGS / 10
    monkeypatch.setattr(hourly, "_LOT_ROWS", N_HOURS)
    small_bucket_scores = hourly_profile.hourly_anomaly_scores(
        two_meter_df, *surroundings
    ).toArrow()
    assert_same_rows(large_bucket_scores, small_bucket_scores)


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_compressed_buckets_match_plain_join(
    readings, surroundings, monkeypatch, most_broadcast
):
    monkeypatch.setattr(hourly, "_BROADCAST_SERIES", most_broadcast)
    monkeypatch.setattr(hourly, "_COMPRESSED_ROWS", 10_000)
    monkeypatch.setattr(hour_sums, "_HELD_HOURS", 5_000)
    # Synthetic dirty data: unordered duplicates, nulls, NaN, gaps and an unknown facility.
    dirty_df = readings.repartition(3).selectExpr(
        "if(facility_id = '3', 'UNLISTED', string(int(facility_id) DIV 4)) AS facility_id",
        "reading_ts",
        "if(gas_kwh > 5.5, electricity_kwh, NULL) AS electricity_kwh",
        "CASE WHEN gas_kwh < 5.1 THEN double('NaN') WHEN gas_kwh > 5.3 THEN gas_kwh END AS gas_kwh",
    )
    weather, sites = surroundings
    temps = expr(
        "explode(array(if(temp_c > 0.4, temp_c, NULL), if(temp_c > 0.7, 9, NULL)))"
    )
    weather = weather.where("temp_c > 0.2").withColumn("temp_c", temps)
    mean_temps = weather.groupBy("city", col("weather_ts").alias("reading_ts")).agg(
        avg("temp_c").alias("temp_c")
    )
    expected = (
        dirty_df.groupBy("facility_id", "reading_ts")
        .agg(*(F.sum(name).alias(name) for name in ENERGY))
        .dropna(how="all", subset=list(ENERGY))
        .join(sites, "facility_id", "left")
        .join(mean_temps, ["city", "reading_ts"], "left")
        .selectExpr(
            "facility_id",
            "unix_seconds(reading_ts) DIV 3600 AS hour",
            *ENERGY,
            "temp_c",
        )
    )
    buckets = hourly.WholeSeriesBuckets.of(
        dirty_df, weather, sites, ENERGY, ["temp_c"], ["facility_id"]
    )
    actual = buckets.apply(lambda bucket: bucket, expected.schema.toNullable())
    assert_same_rows(
        *(df.replace(float("nan"), None).toArrow() for df in (actual, expected))
    )


@pytest.fixture(scope="module")
def deliveries(spark):
    """Return a feed with one correction in each of four stored months, plus one new reading."""
    days = "2025-01-05", "2025-02-05", "2025-03-05", "2025-04-05", "2025-06-01"
    rows = [(n, at("2025-06-02"), *reading(day, "3")) for n, day in enumerate(days)]
    return create_df(spark, "reading_feed", rows)


def test_merge_shuffles_few_stored_readings(spark, readings, deliveries, namespace):
    READINGS.stored_in(namespace).overwrite(readings)
    with measured(spark) as metrics:
        monthly_counts = maintenance.merge_late_readings(deliveries, namespace)
        counts = (
            monthly_counts.groupBy().sum("n_rows", "n_inserted", "n_replaced").first()
        )
    assert counts == (N_READINGS + 1, 1, 4)
    assert metrics.rows_shuffled < N_READINGS / 10


def test_upsert_shuffles_few_stored_readings(spark, readings, namespace):
    table = READINGS.stored_in(namespace)
    table.overwrite(readings)
    correction = create_df(spark, "energy_readings", [reading("2025-01-05", "3", 99.0)])
    with measured(spark) as metrics:
        merges.upsert(table, correction, READINGS.key, ["electricity_kwh"])
    assert table.read().agg(count("*"), F.max("electricity_kwh")).first() == (
        N_READINGS,
        99.0,
    )
    assert metrics.rows_shuffled < N_READINGS / 10


@pytest.mark.parametrize(
    ("own", "inside"), [("1GB", 8 << 20), ("64k", 64 << 10), ("500", 500)]
)
def test_small_splits_restores_config_when_outer_context_exits(
    spark, configure, own, inside
):
    config_key = "spark.sql.files.maxPartitionBytes"
    configure({config_key: own})
    with small_splits(spark):
        with pytest.raises(ZeroDivisionError), small_splits(spark):
            raise ZeroDivisionError
        assert spark.conf.get(config_key) == str(inside)
    assert spark.conf.get(config_key) == own


def test_monthly_totals_refresh_shuffles_few_historical_rows(
    spark, deliveries, namespace
):
    history = generate_readings(spark, n_sites=100)
    n_readings = 100 * N_HOURS
    for _ in range(2):
        with measured(spark) as metrics:
            monthly_totals = maintenance.refresh_monthly_totals(
                history, deliveries, namespace
            )
        assert monthly_totals.groupBy().sum("n_readings", "n_added").first() == (
            n_readings + 1,
            1,
        )
        assert metrics.rows_shuffled < n_readings / 10


def test_new_readings_do_not_saturate_refresh_prefilter_bitmap(
    spark, readings, namespace, monkeypatch
):
    monkeypatch.setattr("wattledger.operators.prefilter.BITS", 256)
    history = materialize(readings.withColumn("reading_ts", timestamp_seconds(lit(0))))
    rows = [
        (n, at("2025-06-02"), *reading("2025-06-01", meter=str(n))) for n in range(500)
    ]
    feed = create_df(spark, "reading_feed", rows)
    with measured(spark) as metrics:
        monthly_totals = maintenance.refresh_monthly_totals(history, feed, namespace)
    assert monthly_totals.groupBy().sum("n_added").first() == (500,)
    assert metrics.rows_shuffled < N_READINGS / 10


def test_forecast_shuffles_history_as_packed_arrays(spark, readings, surroundings):
    with measured(spark) as metrics:
        forecast = hourly_profile.hourly_energy_forecast(
            readings, *surroundings, at("2025-05-01"), days=1
        ).collect()
    assert len(forecast) == N_SITES * 24 and all(
        50 < row.forecast_kwh < 51 for row in forecast
    )
    assert metrics.rows_shuffled < N_READINGS / 10


def test_site_spanning_multiple_buckets_has_one_row_per_hour(
    readings, surroundings, monkeypatch
):
    monkeypatch.setattr(hourly, "_LOT_ROWS", 10_000)
    weather, sites = surroundings
    skewed_id = expr(
        "CASE facility_id WHEN '1' THEN '1' WHEN '2' THEN NULL ELSE '0' END"
    )
    skewed_df = readings.withColumn("facility_id", skewed_id)
    args = (
        skewed_df,
        weather,
        sites,
        {"kwh": "sum(gas_kwh)"},
        ["temp_c"],
        ["facility_id"],
    )
    expected = (
        skewed_df.groupBy("facility_id", "reading_ts")
        .agg(F.sum("gas_kwh").alias("kwh"))
        .join(sites, "facility_id", "left")
        .join(
            weather.withColumnRenamed("weather_ts", "reading_ts"),
            ["city", "reading_ts"],
            "left",
        )
        .select("facility_id", "reading_ts", "kwh", "temp_c")
    )
    assert_same_rows(hourly.with_hourly_weather(*args).toArrow(), expected.toArrow())
    assert (
        hourly.bucket_hourly_series(*args)
        .where("facility_id = '0'")
        .groupBy("lot")
        .count()
        .count()
        == 6
    )


def test_approx_percentiles_limit_rows_per_scan_task(spark, configure):
    # With a minimum of one partition, Spark would read all these files in a single task.
    configure({"spark.sql.files.minPartitionNum": 1})
    readings = generate_readings(spark, n_sites=400, n_files=8)
    with measured(spark) as metrics:
        yearly_percentiles = usage.approx_load_percentiles(readings).collect()
    assert [row.n_values for row in yearly_percentiles] == [N_HOURS] * 800
    assert metrics.rows_per_scan_task < 400 * N_HOURS / 2
