"""Properties of the physical plans that must hold for the jobs to work on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_reference_sql
from tests.physical_plans import (
    assert_no_bottleneck,
    measured,
    get_executed_plan,
    written_plans,
)
from tests.tables import on
from wattledger import Portfolio
from wattledger.functions import utc
from wattledger.operators import emissions, reports, targets, totals, weather
from wattledger.operators.deliveries import READINGS
from wattledger.operators.requests import PeriodTotals, answer_distinct_requests
from wattledger.operators.sql_functions import register_sql_functions
from wattledger.plans import sql
from wattledger.plans.catalog import discover_queries
from wattledger.sources.workspace import materialize
from wattledger.streaming.loads import pair_deliveries

QUERIES = discover_queries()
QUERIES_WITH_PANDAS = {"robust_base_load", "load_change_points"}


@pytest.fixture(scope="module")
def empty_runs(spark, empty_folder, side_by_side):
    """Run each query on empty tables, capturing its plan, its rows and the plans of all writes."""

    def run_query(name):
        result_df = QUERIES[name](spark, empty_folder)
        return get_executed_plan(result_df), result_df.toArrow()

    with written_plans() as write_plans:
        return SimpleNamespace(results=side_by_side(run_query), written=write_plans)


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate cluster scale: disable auto-broadcast and lower the AQE size thresholds to 1 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_plan_has_no_bottleneck(
    empty_runs, empty_folder, name
):
    plan, rows = empty_runs.results[name].result()
    assert_no_bottleneck(plan)
    assert ("ArrowEvalPython" in plan) == (name in QUERIES_WITH_PANDAS)
    if sql.has_sql_statement(name):
        assert_same_rows(rows, run_reference_sql(empty_folder, name))
    else:
        assert rows.num_rows == 0


def test_intermediate_write_plans_have_no_bottleneck(empty_runs):
    for plan in empty_runs.written:
        assert_no_bottleneck(plan)
        assert "ArrowEvalPython" not in plan


def test_scan_uses_partition_pruning_predicate_pushdown_and_column_pruning(
    spark, steady, namespace, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    READINGS.stored_in(namespace).overwrite(steady.readings)
    stored_readings = Portfolio.load(spark, namespace.name).readings
    plan = get_executed_plan(
        totals.monthly_energy(
            stored_readings, on("2025-03-05"), on("2025-04-20"), "SPIKE"
        )
    )
    partition_filters, pushed_filters, read_schema = re.search(
        r"PartitionFilters: (.*), PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert ">= 2025-03-01" in partition_filters and "<= 2025-04-20" in partition_filters
    assert "EqualTo(facility_id,SPIKE)" in pushed_filters
    assert (
        "GreaterThanOrEqual(reading_ts" in pushed_filters
        and "LessThanOrEqual(reading_ts" in pushed_filters
    )
    assert "meter_id" not in read_schema and "source" not in read_schema


def test_single_site_lookup_pushes_down_facility_filter(spark, steady):
    register_sql_functions(steady)
    plan = get_executed_plan(spark.sql("SELECT target_progress('GOOD')"))
    scans = re.findall(r"FileScan parquet \[reading_ts.*", plan)
    assert scans and all("EqualTo(facility_id,GOOD)" in scan for scan in scans)


def test_readings_are_pre_aggregated_before_shuffle_or_join(steady, as_on_a_cluster):
    lines = get_executed_plan(emissions.emissions_by_period(steady)).splitlines()
    scan_index = next(
        n for n, line in enumerate(lines) if "FileScan parquet [reading_ts" in line
    )
    nodes_above_scan = (
        line
        for line in reversed(lines[:scan_index])
        if not re.search("- (Project|Filter) ", line)
    )
    assert "partial_sum" in next(nodes_above_scan)


def assert_skew_join_applied(df):
    df.toArrow()
    assert "skew=true" in get_executed_plan(df)


@pytest.fixture
def lopsided(spark):
    """Skewed rows usable as readings, sites or requests; a third share one site and one city."""
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "timestamp_seconds(id * 3600) AS reading_ts",
        "if(id % 3 = 0, 'FLAT', string(id)) AS facility_id",
        "if(id % 3 = 0, 'Town', string(id)) AS city",
        "string(id) AS meter_id",
        "rand(1) AS electricity_kwh",
        "rand(2) AS gas_kwh",
        "DATE '2026-05-31' AS start_date",
        "date_add(DATE '2026-06-01', int(id)) AS end_date",
    )
    return materialize(skewed_df)


def test_skew_join_applies_to_hot_site_when_broadcast_is_disabled(
    lopsided, steady, as_on_a_cluster
):
    assert_skew_join_applied(
        emissions.reading_emissions(steady.replacing(energy_readings=lopsided))
    )
    latest_readings = materialize(targets.latest_readings(lopsided))
    assert_skew_join_applied(targets.trailing_readings(lopsided, latest_readings))


def test_skew_join_applies_to_site_with_many_distinct_requests(
    lopsided, steady, as_on_a_cluster, configure
):
    windows = lopsided.select("facility_id", "start_date", "end_date")
    period_totals = PeriodTotals(steady.daily_totals(steady.readings), "facility_id")
    assert_skew_join_applied(period_totals.pieces(windows))
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": True})
    findings = reports.energy_findings(
        steady.months, steady.weather, steady.facilities, windows
    )
    assert_skew_join_applied(findings)


def test_skew_join_applies_to_site_with_many_deliveries(
    lopsided, steady, as_on_a_cluster
):
    reading_deliveries = lopsided.drop("city").withColumns(
        {
            "reading_delivery_id": col("meter_id"),
            "reading_received_ts": col("reading_ts"),
        }
    )
    weather_deliveries = lopsided.where("meter_id = '0'").selectExpr(
        "city",
        "reading_ts",
        "reading_ts weather_received_ts",
        "1 weather_delivery_id",
        "8 temp_c",
    )
    assert_skew_join_applied(
        pair_deliveries(reading_deliveries, weather_deliveries, steady.facilities, 48)
    )


def test_skew_join_applies_to_city_with_many_sites(lopsided, steady, as_on_a_cluster):
    single_hour_weather = steady.weather.where(
        col("weather_ts") == utc.timestamp_lit(on("2025-01-01"))
    )
    sites = lopsided.selectExpr("meter_id AS facility_id", "city")
    assert_skew_join_applied(weather.expand_to_sites(single_hour_weather, sites))
    assert_skew_join_applied(weather.facility_weather(single_hour_weather, sites))


@pytest.mark.parametrize(
    "query", ["facility_weather", "monthly_weather", "facility_report"]
)
def test_single_site_query_pushes_down_city_filter(
    spark, steady_folder, configure, query
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    with written_plans() as plans:
        plans.append(
            get_executed_plan(QUERIES[query](spark, steady_folder, facility="COLD"))
        )
    scans = re.findall(r"FileScan parquet \[weather_ts.*", "\n".join(plans))
    assert scans and all("EqualTo(city,Frostby)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("query", "most_rows"),
    [
        ("target_progress", 100_000),
        ("progress_history", 500_000),
        ("late_reading_impact", 50_000),
        ("fill_short_gaps", 600_000),
    ],
)
def test_shuffled_row_count_is_bounded_for_three_million_readings(
    spark, data_dir, configure, query, most_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with measured(spark) as metrics:
        QUERIES[query](spark, str(data_dir / "sf0.1")).toArrow()
    assert 0 < metrics.rows_shuffled < most_rows


def test_skew_join_applies_to_hot_request_key(spark, as_on_a_cluster):
    requests = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    result_df = answer_distinct_requests(
        requests, ["key"], lambda keys: keys.groupBy("key").count()
    )
    assert_skew_join_applied(result_df)
