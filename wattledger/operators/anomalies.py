"""Detect and diagnose anomalies in energy use.

Months are compared year over year to remove seasonality. Only a site's full months are used, so a
feed that starts or stops mid-month isn't mistaken for a change in consumption.
`months` is the result of `totals.site_months`, or a portfolio's `months`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    day,
    explode,
    expr,
    greatest,
    isnull,
    last_day,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from wattledger.functions import utc
from wattledger.functions.energy import unpivot_by_fuel, ratio
from wattledger.operators.totals import ENERGY
from wattledger.operators.weather import expand_to_sites, weather_totals

# Lag by exactly 52 weeks so that weekdays align.
YOY_LAG_DAYS = 364

EPISODE_COLUMNS = ("facility_id", "fuel", "shape", "first_month", "last_month")


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for anomaly detection.

    Attributes:
        spike_ratio: Minimum year-over-year ratio for a month or day to be a spike.
        neighbour_ratio: Minimum ratio to the mean of neighbouring months for a neighbour break.
        neighbour_months: Number of months on each side that count as neighbours.
        break_ratio: Year-over-year ratio that a neighbour break must exceed to be a spike. This
            excludes seasonal peaks.
        drift_ratio: Year-over-year ratio of daily use above which a month counts as rising.
        drift_months: Minimum consecutive rising months, ending at the latest, for a drift.
        flat_weather: Maximum relative year-over-year change in degree-hours that counts as flat.
        negligible_degree_hours: Weather is ignored if monthly degree-hours are below this in both
            years.
        fault_days: Minimum consecutive spike days for a fault window.
    """

    spike_ratio: float = 1.3
    neighbour_ratio: float = 1.3
    neighbour_months: int = 2
    break_ratio: float = 1.1
    drift_ratio: float = 1.01
    drift_months: int = 6
    flat_weather: float = 0.10
    negligible_degree_hours: float = 50.0
    fault_days: int = 5


def yoy_energy(months: DataFrame) -> DataFrame:
    """Compare each full month's use of each fuel with the same month a year earlier.

    `daily_ratio` normalizes by month length, so a leap-year February is comparable.
    """
    prior_month = add_months("month", -12)
    length_ratio = day(last_day("month")) / day(last_day(prior_month))
    return (
        months.where("is_full")
        .select("facility_id", "month", unpivot_by_fuel(kwh=ENERGY))
        .where("kwh IS NOT NULL")
        .withColumn("prior_kwh", _prior_year_value("kwh", "facility_id"))
        .select("facility_id", "fuel", "month", "kwh", "prior_kwh")
        .withColumn("ratio", ratio("kwh", "prior_kwh"))
        .withColumn("pct_change", expr("100 * (ratio - 1)"))
        .withColumn("daily_ratio", col("ratio") / length_ratio)
    )


def degree_hours_by_fuel(weather: DataFrame) -> DataFrame:
    """Return current and prior-year `degree_hours` per city, fuel and month.

    Electricity uses cooling degree-hours and gas uses heating degree-hours.
    """
    per_fuel = unpivot_by_fuel(
        degree_hours=("cooling_degree_hours", "heating_degree_hours")
    )
    return (
        weather_totals(weather, month=utc.to_month_start("weather_ts"))
        .select("city", "month", per_fuel)
        .withColumn("prior_degree_hours", _prior_year_value("degree_hours", "city"))
        .select("city", "fuel", "month", "degree_hours", "prior_degree_hours")
    )


def yoy_weather(
    weather: DataFrame,
    facilities: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Return the year-over-year change in degree-hours per site and fuel, with `is_flat`."""
    change = ratio("degree_hours", "prior_degree_hours") - 1
    is_negligible = (
        greatest("degree_hours", "prior_degree_hours")
        < thresholds.negligible_degree_hours
    )
    is_flat = when(
        expr("degree_hours IS NOT NULL AND prior_degree_hours IS NOT NULL"),
        is_negligible | _null_to_false(F.abs(change) <= thresholds.flat_weather),
    )
    city_weather = degree_hours_by_fuel(weather).withColumns(
        {"weather_change": change, "is_flat": is_flat}
    )
    return expand_to_sites(city_weather, facilities)


def flag_months(
    months: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Flag months whose use is well above the prior year's or that of neighbouring months."""
    return _with_anomaly_flags(months, thresholds).drop(
        "prior_kwh", "pct_change", "daily_ratio"
    )


def mark_spikes_and_drift(
    months: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Extend `yoy_energy` with the `is_spike`, `in_drift` and `normal_ahead` flags."""
    month_window = _monthly_window("facility_id")
    forward_window = month_window.rowsBetween(0, Window.unboundedFollowing)
    series_window = Window.partitionBy("facility_id", "fuel")
    month_index = utc.to_month_index("month")
    n_rising_ahead = count_if(col("daily_ratio") > thresholds.drift_ratio).over(
        forward_window
    )
    flagged = _with_anomaly_flags(months, thresholds).withColumns(
        {
            "spike_run": month_index - count_if("is_spike").over(month_window),
            "is_followed": lead("month")
            .over(month_window)
            .eqNullSafe(add_months("month", 1)),
            "normal_ahead": ~bool_and("is_spike").over(forward_window),
            "rises_to_end": n_rising_ahead
            == F.max(month_index).over(forward_window) - month_index + 1,
        }
    )
    has_drift = count_if("rises_to_end").over(series_window) >= thresholds.drift_months
    return flagged.withColumn("in_drift", col("rises_to_end") & has_drift)


def anomaly_episodes(
    months: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Group anomalous months into episodes, with their excess energy over the prior year.

    A run of spikes is a `bounded_spike` if a normal month follows, else an `open_spike`. A rise
    sustained through the latest month is a `persistent_drift`, even if it contains spikes.
    """
    return _aggregate_episodes(_episode_months(months, thresholds))


def diagnose_anomalies(
    months: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Say whether weather, an equipment fault or load growth explains each episode, and how surely.

    Weather explains an episode if its degree-hours rose by at least half as much as its energy.
    Otherwise the shape decides. Missing weather or a spike without an end leaves confidence low.
    A spike `has_ended` once any later month is normal, even if a lost month leaves its shape open.
    """
    with_weather = (
        _episode_months(months, thresholds)
        .join(facilities.select("facility_id", "city"), "facility_id", "left")
        .join(degree_hours_by_fuel(weather), ["city", "fuel", "month"], "left")
    )
    episodes = _aggregate_episodes(
        with_weather,
        expr("bool_and(degree_hours + prior_degree_hours IS NOT NULL) AS has_weather"),
        expr("avg(degree_hours) AS degree_hours"),
        expr("avg(prior_degree_hours) AS prior_degree_hours"),
        expr("bool_and(normal_ahead AND NOT as_drift) AS has_ended"),
    )

    has_weather = col("has_weather")
    shape = col("shape")
    energy_change = ratio("kwh", "prior_kwh") - 1
    weather_change = when(has_weather, ratio("degree_hours", "prior_degree_hours") - 1)
    is_negligible = (
        greatest("degree_hours", "prior_degree_hours")
        < thresholds.negligible_degree_hours
    )
    shape_diagnosis = when(shape == "persistent_drift", "load_growth").otherwise(
        "likely_equipment_fault"
    )
    weather_diagnosis = lit("weather_driven")
    verdict = (
        when(~has_weather, _diagnosis_struct(shape_diagnosis, "low"))
        .when(
            is_negligible | (weather_change <= thresholds.flat_weather),
            _diagnosis_struct(shape_diagnosis, "high"),
        )
        .when(
            weather_change.isNull() | (weather_change > 2 * energy_change),
            _diagnosis_struct(weather_diagnosis, "medium"),
        )
        .when(
            weather_change >= energy_change / 2,
            _diagnosis_struct(weather_diagnosis, "high"),
        )
        .otherwise(_diagnosis_struct(shape_diagnosis, "medium"))
    )
    return episodes.withColumn("verdict", verdict).select(
        *EPISODE_COLUMNS,
        "excess_kwh",
        energy_change.alias("energy_change"),
        weather_change.alias("weather_change"),
        "verdict.diagnosis",
        expr("if(shape = 'open_spike', 'low', verdict.confidence) AS confidence"),
        "has_ended",
    )


def select_top_episodes(episodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's diagnosed episode with the most excess energy, along with `n_episodes`."""
    # Round so that a spike and a drift over the same months tie despite floating-point error.
    sort_key = expr("struct(-round(excess_kwh, 6), first_month, fuel, shape)")
    top_episode = min_by(
        struct(*(c for c in episodes.columns if c not in group_cols)), sort_key
    )
    grouped = episodes.groupBy(*group_cols).agg(
        count("*").alias("n_episodes"), top_episode.alias("lead")
    )
    return grouped.select(*group_cols, "n_episodes", "lead.*")


def daily_loads(readings: DataFrame) -> DataFrame:
    """Return the count and `mean_kwh` of non-null electricity readings per site and day."""
    return (
        readings.where("electricity_kwh IS NOT NULL")
        .groupBy("facility_id", utc.to_date("reading_ts").alias("day"))
        .agg(count("*").alias("n_values"), avg("electricity_kwh").alias("mean_kwh"))
    )


def filter_spike_days(
    days: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Add the `ratio` of `mean_kwh` to `prior_mean_kwh` and keep the days that are spikes."""
    # Round so that floating-point error can't flip a day that lies exactly on the threshold.
    with_ratio = days.withColumn(
        "ratio", F.round(ratio("mean_kwh", "prior_mean_kwh"), 6)
    )
    return with_ratio.where(col("ratio") >= thresholds.spike_ratio)


def daily_fault_windows(
    readings: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Find runs of days when a site's electricity use was well above the same weekday last year."""
    day_window = Window.partitionBy("facility_id").orderBy("day_number")
    prior_year_window = day_window.rangeBetween(-YOY_LAG_DAYS, -YOY_LAG_DAYS)
    days = (
        daily_loads(readings)
        .withColumn("day_number", unix_date("day"))
        .withColumn("prior_mean_kwh", F.max("mean_kwh").over(prior_year_window))
    )
    return (
        filter_spike_days(days, thresholds)
        .withColumn("run", col("day_number") - row_number().over(day_window))
        .groupBy("facility_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            ratio(F.sum("mean_kwh"), F.sum("prior_mean_kwh")).alias("load_ratio"),
        )
        .where(col("n_days") >= thresholds.fault_days)
        .drop("run")
    )


def _with_anomaly_flags(months: DataFrame, thresholds: AnomalyThresholds) -> DataFrame:
    month_window = _monthly_window("facility_id")
    radius = thresholds.neighbour_months
    preceding = month_window.rangeBetween(-radius, -1)
    following = month_window.rangeBetween(1, radius)
    neighbour_kwh = try_divide(
        zeroifnull(F.sum("kwh").over(preceding))
        + zeroifnull(F.sum("kwh").over(following)),
        count("kwh").over(preceding) + count("kwh").over(following),
    )
    yoy_ratio = col("ratio")
    neighbour_mean = col("neighbour_kwh")
    is_yoy_spike = _null_to_false(yoy_ratio >= thresholds.spike_ratio)
    is_break = _null_to_false(
        (neighbour_mean > 0)
        & (col("kwh") >= thresholds.neighbour_ratio * neighbour_mean)
    )
    flags = {
        "above_last_year": is_yoy_spike,
        "neighbour_break": is_break,
        "is_spike": is_yoy_spike
        | (is_break & _null_to_false(yoy_ratio > thresholds.break_ratio)),
    }
    return (
        yoy_energy(months).withColumn("neighbour_kwh", neighbour_kwh).withColumns(flags)
    )


def _episode_months(months: DataFrame, thresholds: AnomalyThresholds) -> DataFrame:
    """Return one row per episode and month. `spike_run` is the spike run ID, or null for drift."""
    return (
        mark_spikes_and_drift(months, thresholds)
        .withColumn("as_drift", explode(lit([False, True])))
        .where("if(as_drift, in_drift, is_spike)")
        .withColumn("spike_run", expr("if(as_drift, NULL, spike_run)"))
    )


def _aggregate_episodes(episode_months: DataFrame, *extra_aggs: Column) -> DataFrame:
    shape = (
        when(isnull("spike_run"), "persistent_drift")
        .when(bool_and("is_followed"), "bounded_spike")
        .otherwise("open_spike")
    )
    episodes = episode_months.groupBy("facility_id", "fuel", "spike_run").agg(
        shape.alias("shape"),
        expr("min(month) AS first_month"),
        expr("max(month) AS last_month"),
        expr("sum(kwh) AS kwh"),
        expr("sum(prior_kwh) AS prior_kwh"),
        expr("sum(kwh) - sum(prior_kwh) AS excess_kwh"),
        *extra_aggs,
    )
    return episodes.drop("spike_run")


def _monthly_window(partition_col: str) -> WindowSpec:
    return Window.partitionBy(partition_col, "fuel").orderBy(
        utc.to_month_index("month")
    )


def _prior_year_value(column: str, partition_col: str) -> Column:
    # Use a range frame: a 12-row lag would return the wrong month if any month is missing.
    return F.max(column).over(_monthly_window(partition_col).rangeBetween(-12, -12))


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def _diagnosis_struct(diagnosis: Column, confidence: str) -> Column:
    return struct(diagnosis.alias("diagnosis"), lit(confidence).alias("confidence"))
