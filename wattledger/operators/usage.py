"""Electricity load profiles and peak demand by site.

A site's hourly load is the sum of its meter readings in that hour. The load is null for an hour
with no values.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    rint,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from wattledger.functions import utc
from wattledger.functions.energy import unpivot_by_fuel, ratio
from wattledger.operators.hourly import pack_hours
from wattledger.operators.totals import ENERGY, hour_mask
from wattledger.session import small_splits
from wattledger.sources.workspace import materialize

# First and last working hour (inclusive, Monday to Friday) for building types not open 24/7.
WORKING_HOURS = {"office": (8, 18), "warehouse": (7, 19)}

PERCENTILES = {"p05_kwh": 0.05, "p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}


def weekly_load_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum load per site, year and hour of the week.

    `weekday` 1 is Monday. `relative_load` is the hour's mean divided by the yearly mean.
    """
    site_year_keys = "facility_id", "year"
    # Each list holds at most 53 days, and the aggregation and the window share one shuffle.
    weekday_loads = (
        _daily_loads(readings)
        .selectExpr(
            "facility_id", "year(day) AS year", "weekday(day) + 1 AS weekday", "loads"
        )
        .repartition(*site_year_keys)
        .groupBy(*site_year_keys, "weekday")
        .agg(collect_list("loads").alias("days"))
    )
    loads_at_hour = transform("days", lambda loads: get(loads, "hour_of_day"))
    hourly_stats = (
        weekday_loads.withColumn(
            "hour_of_day", explode(lit(list(range(utc.HOURS_PER_DAY))))
        )
        .withColumn("loads", sort_array(array_compact(loads_at_hour)))
        .select(
            *site_year_keys,
            "weekday",
            "hour_of_day",
            size("loads").cast("bigint").alias("n_hours"),
            _array_sum("loads").alias("total_kwh"),
            expr(
                "(get(loads, (size(loads) - 1) div 2) + get(loads, size(loads) div 2)) / 2"
            ).alias("median_kwh"),
            array_max("loads").alias("max_kwh"),
        )
    )
    window = Window.partitionBy(*site_year_keys)
    hourly_mean = try_divide("total_kwh", "n_hours")
    yearly_mean = try_divide(
        F.sum("total_kwh").over(window), F.sum("n_hours").over(window)
    )
    return hourly_stats.select(
        *site_year_keys,
        "weekday",
        "hour_of_day",
        "n_hours",
        hourly_mean.alias("mean_kwh"),
        "median_kwh",
        "max_kwh",
        ratio(hourly_mean, yearly_mean).alias("relative_load"),
    ).where("n_hours > 0")


def off_hours_energy(
    readings: DataFrame,
    facilities: DataFrame,
    working_hours: Mapping[str, tuple[int, int]] = WORKING_HOURS,
) -> DataFrame:
    """Split each site's monthly electricity use into working hours and off-hours.

    Only building types in `working_hours` are included. `off_to_working` is the ratio of mean
    off-hours load to mean working-hours load; a value near 1 suggests equipment left on.
    """
    hour = utc.hour_of_day("reading_ts")
    kwh = col("electricity_kwh")

    def aggregate_for_schedule(first: int, last: int) -> Column:
        is_open = hour.between(first, last)
        return struct(
            F.sum(when(is_open, kwh).otherwise(0.0)).alias("open_kwh"),
            F.sum(when(is_open, 0.0).otherwise(kwh)).alias("closed_kwh"),
            bit_count(hour_mask().bitwiseAND((2 << last) - (1 << first))).alias(
                "open_hours"
            ),
        )

    # Aggregate for every schedule up front, so the facility join runs per day, not per reading.
    schedule_aggs = [aggregate_for_schedule(*hours) for hours in working_hours.values()]
    daily_totals = (
        readings.where("electricity_kwh IS NOT NULL")
        .groupBy("facility_id", utc.to_date("reading_ts").alias("day"))
        .agg(
            bit_count(hour_mask()).alias("n_hours"),
            array(*schedule_aggs).alias("splits"),
        )
    )
    schedule_idx = array_position(lit(list(working_hours)), col("type")) - 1
    sites = facilities.select("facility_id", schedule_idx.alias("schedule")).where(
        "schedule >= 0"
    )
    monthly_totals = (
        daily_totals.join(sites, "facility_id")
        .withColumns(
            {"own": get("splits", "schedule"), "is_weekend": utc.is_weekend("day")}
        )
        .groupBy("facility_id", trunc("day", "month").alias("month"))
        .agg(
            expr("sum(if(is_weekend, 0, own.open_kwh)) AS working_kwh"),
            expr("sum(if(is_weekend, own.open_kwh, 0) + own.closed_kwh) AS off_kwh"),
            expr("sum(if(is_weekend, 0, own.open_hours)) AS working_hours"),
            expr("sum(n_hours - if(is_weekend, 0, own.open_hours)) AS off_hours"),
        )
    )
    mean_loads = try_divide("off_kwh", "off_hours"), try_divide(
        "working_kwh", "working_hours"
    )
    return monthly_totals.select(
        "facility_id",
        "month",
        "working_kwh",
        "off_kwh",
        ratio("off_kwh", expr("working_kwh + off_kwh")).alias("off_share"),
        ratio(*mean_loads).alias("off_to_working"),
    )


def peak_demand(readings: DataFrame) -> DataFrame:
    """Return each site's monthly peak hour and its coincident load at the portfolio peak.

    Loads are rounded to 3 decimal places so that floating-point error does not affect ties. Ties
    are broken by the earliest hour.
    """
    portfolio_peaks = (
        readings.where("electricity_kwh IS NOT NULL")
        .groupBy("reading_ts")
        .agg(F.round(F.sum("electricity_kwh"), 3).alias("kwh"))
        .groupBy(utc.to_month_start("reading_ts").alias("month"))
        .agg(expr("min_by(reading_ts, struct(-kwh, reading_ts)) AS portfolio_peak_ts"))
    )
    daily_loads = _daily_loads(readings).withColumns(
        {
            "month": trunc("day", "month"),
            "loads": transform("loads", _round_load),
        }
    )
    peak_load = array_max("loads")
    coincident_load = when(
        utc.to_date("portfolio_peak_ts") == col("day"),
        get("loads", utc.hour_of_day("portfolio_peak_ts")),
    )
    # The portfolio peaks have one row per calendar month, so they are small enough to broadcast.
    daily_peaks = daily_loads.join(broadcast(portfolio_peaks), "month").select(
        "facility_id",
        "month",
        "portfolio_peak_ts",
        peak_load.alias("kwh"),
        utc.add_hours(
            utc.midnight("day"), array_position("loads", peak_load) - 1
        ).alias("ts"),
        _array_sum("loads").alias("total_kwh"),
        size(array_compact("loads")).alias("n_hours"),
        coincident_load.alias("coincident_kwh"),
    )
    return daily_peaks.groupBy("facility_id", "month").agg(
        expr("min_by(ts, struct(-kwh, ts)) AS peak_ts"),
        F.max("kwh").alias("peak_kwh"),
        ratio(F.sum("total_kwh") / F.sum("n_hours"), F.max("kwh")).alias("load_factor"),
        F.max("portfolio_peak_ts").alias("portfolio_peak_ts"),
        F.max("coincident_kwh").alias("coincident_kwh"),
    )


def approx_load_percentiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate percentiles of meter readings per site, fuel and year.

    Each task builds partial quantile sketches, and only those are shuffled and merged. A task with
    many site-years falls back to sort-based aggregation, so the scan uses small input splits to
    keep the sort in memory.
    """
    quantiles = list(PERCENTILES.values())
    accuracy = round(1 / rank_error)
    yearly_stats = readings.groupBy(
        "facility_id", utc.to_year("reading_ts").alias("year")
    ).agg(
        *(
            struct(
                count(column).alias("n_values"),
                percentile_approx(column, quantiles, accuracy).alias("quantiles"),
            ).alias(column)
            for column in ENERGY
        )
    )
    with small_splits(readings.sparkSession):
        yearly_stats = materialize(yearly_stats)
    quantile_cols = (
        get("sketch.quantiles", i).alias(name) for i, name in enumerate(PERCENTILES)
    )
    return (
        yearly_stats.select("facility_id", "year", unpivot_by_fuel(sketch=ENERGY))
        .select("facility_id", "fuel", "year", "sketch.n_values", *quantile_cols)
        .where("n_values > 0")
    )


def _daily_loads(readings: DataFrame) -> DataFrame:
    """Return one row per site and `day`, with an array of its 24 hourly `loads`."""
    non_null = readings.where("electricity_kwh IS NOT NULL")
    packed = pack_hours(
        non_null, ["facility_id"], "reading_ts", {"loads": "sum(electricity_kwh)"}
    )
    return packed.select(
        "facility_id", date_from_unix_date("block").alias("day"), "loads"
    )


def _round_load(load: Column) -> Column:
    # Rounding is slow, and most loads already have at most 3 decimal places.
    return when(rint(load * 1000) / 1000 == load, load).otherwise(F.round(load, 3))


def _array_sum(column: str) -> Column:
    return aggregate(column, lit(0.0), lambda acc, x: acc + zeroifnull(x))
