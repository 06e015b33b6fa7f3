"""Hourly baseline profiles for energy forecasting and anomaly detection.

The week is divided into 48 slots: 24 weekday hours and 24 weekend hours. An hour's expected energy
is its slot's mean plus the slot's slope times the deviation of degree-hours from the slot's mean.
Forecasting fits this model in a single pass of partial aggregates. Anomaly scoring needs several
sequential fits, so each task runs them in memory for a few meters at a time.
"""

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from wattledger.functions import utc
from wattledger.functions.energy import FUELS, unpivot_by_fuel, ratio, round_half_up
from wattledger.models.robust_profile import (
    COMMON_SLOPE_PENALTY,
    SLOT_SLOPE_PENALTY,
    estimate_expected_and_noise,
)
from wattledger.models.weather_response import DEGREE_HOURS_BY_FUEL
from wattledger.operators.hourly import (
    WholeSeriesBuckets,
    pack_rows,
    with_hourly_weather,
)
from wattledger.operators.quality import METER
from wattledger.operators.totals import DEGREE_HOURS, ENERGY
from wattledger.sources.workspace import materialize

# A fault is an increase over a baseline, so at least this many normal days must precede it.
_DAYS_BEFORE_FAULT = 3

_FUEL_COLUMNS = dict(zip(FUELS, DEGREE_HOURS_BY_FUEL.items()))
_MEASURE_COLUMNS = [
    name for kwh in ENERGY for name in (kwh, f"expected_{kwh}", f"noise_{kwh}")
]


def hourly_energy_forecast(
    readings: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    cutoff: dt.datetime,
    days: int = 28,
    half_life_days: float = 5.0,
) -> DataFrame:
    """Forecast hourly electricity use per meter for `days` days starting at `cutoff`.

    Only meters that reported in the `days` days before the cutoff are included. Each profile is
    scaled to the meter's current level: the ratio of actual to expected use, exponentially weighted
    with a half-life of `half_life_days`. `weather` from the cutoff onward serves as the weather
    forecast; where it is missing, the slot's mean weather is assumed. Readings at or after the
    cutoff are never used.
    """
    start = utc.timestamp_lit(cutoff)
    horizon_hours = days * utc.HOURS_PER_DAY
    history = readings.where(isnotnull("electricity_kwh") & (col("reading_ts") < start))
    hourly = with_hourly_weather(
        history,
        weather.where(col("weather_ts") < start),
        facilities,
        {"kwh": "avg(electricity_kwh)"},
        ["cooling_degree_hours"],
        METER,
    )
    with_age = hourly.withColumn("age_hours", utc.hours_between("reading_ts", start))
    active_meters = _meter_profiles(with_age, half_life_days).where(
        col("idle_hours") <= horizon_hours
    )

    in_horizon = col("weather_ts").between(
        start, utc.add_hours(start, horizon_hours - 1)
    )
    weather_forecast = (
        weather.where(in_horizon)
        .groupBy("city", col("weather_ts").alias("forecast_ts"))
        .agg(avg("cooling_degree_hours").alias("cooling_degree_hours"))
    )
    expected = _expected_kwh("profile", "cooling_degree_hours") * col("level")
    forecast = greatest(coalesce(expected, "recent_kwh"), lit(0.0))
    return (
        active_meters.join(
            facilities.select("facility_id", "city"), "facility_id", "left"
        )
        .withColumn("step", explode(sequence(lit(0), lit(horizon_hours - 1))))
        .withColumn("forecast_ts", utc.add_hours(start, col("step")))
        .withColumn("profile", try_element_at("profiles", _hour_slot("forecast_ts")))
        .join(materialize(weather_forecast), ["city", "forecast_ts"], "left")
        .select(*METER, "forecast_ts", F.round(forecast, 6).alias("forecast_kwh"))
    )


def hourly_anomaly_scores(
    readings: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    threshold: float = 4.0,
    refits: int = 2,
) -> DataFrame:
    """Compute an anomaly score for each site-hour, adjusted for calendar and weather effects.

    Each fuel's score is its residual divided by the site's typical noise at that load, and is
    negative when use is below expected. `anomaly_score` is the Euclidean norm of the two fuel
    scores, and `is_anomaly` is true when it is at least `threshold`. Profiles are fitted per meter,
    and each hour is compared only with the profiles of the meters that reported in that hour.

    A single fit would absorb a multi-week fault as noise, so the profiles are refitted `refits`
    times with outliers excluded. The first refit is based on the median day, which is robust until
    a fault covers half of the meter's history.
    """
    valid_readings = readings.dropna(subset=list(METER))
    buckets = WholeSeriesBuckets.of(
        valid_readings, weather, facilities, ENERGY, DEGREE_HOURS, METER
    )
    # Only sites that span multiple buckets need to be re-aggregated by hour.
    single_bucket_sites = _with_expected_energy(buckets.where("is_whole_site"), refits)
    multi_bucket_sites = (
        _with_expected_energy(buckets.where("NOT is_whole_site"), refits)
        .groupBy("facility_id", "reading_ts")
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
    )
    scored = _with_scores(single_bucket_sites.unionByName(multi_bucket_sites))
    score_cols = [f"{fuel}_score" for fuel in FUELS]
    anomaly_score = sqrt(
        sum(zeroifnull(score) * zeroifnull(score) for score in score_cols)
    )
    return scored.select(
        "facility_id",
        "reading_ts",
        *ENERGY,
        *(f"expected_{kwh}" for kwh in ENERGY),
        *score_cols,
        anomaly_score.alias("anomaly_score"),
        (anomaly_score >= threshold).alias("is_anomaly"),
    )


def learned_fault_windows(
    readings: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    threshold: float = 3.0,
    min_days: int = 5,
    refits: int = 2,
) -> DataFrame:
    """Find runs of days with use well above the fitted baseline, with excess kWh per site and fuel.

    A day is high if its median score is at least `threshold`. Any other day with data ends a run.
    A run counts as a fault only if its mean score exceeds that of earlier normal days by at least
    half the threshold, so the period before a retrofit is not flagged. Unlike
    `daily_fault_windows`, this adjusts for weather and needs no prior-year readings.
    """
    daily = _daily_scores(
        hourly_anomaly_scores(readings, weather, facilities, refits=refits)
    )
    window = Window.partitionBy("facility_id", "fuel").orderBy("day")
    score = col("score")
    normal_score = when(F.abs(score) < threshold, score)
    baseline = when(
        count(normal_score).over(window) >= _DAYS_BEFORE_FAULT,
        avg(normal_score).over(window),
    )
    return (
        daily.withColumns(
            {"run": count_if(score < threshold).over(window), "before": baseline}
        )
        .where(score >= threshold)
        .groupBy("facility_id", "fuel", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            round_half_up(F.sum("excess_kwh"), 1).alias("excess_kwh"),
            avg(score - col("before")).alias("rise"),
        )
        .where((col("n_days") >= min_days) & (col("rise") >= threshold / 2))
        .drop("run", "rise")
    )


def _daily_scores(hourly_scores: DataFrame) -> DataFrame:
    """Compute the median score and excess kWh for each site, fuel and day that has scores.

    A task that holds all hours of a day shuffles only their median; otherwise it shuffles the
    individual scores.
    """
    score_cols, excess_cols = (
        tuple(f"{fuel}_{suffix}" for fuel in FUELS) for suffix in ("score", "excess")
    )
    packed_days = hourly_scores.select(
        "facility_id",
        utc.to_date("reading_ts").alias("day"),
        *score_cols,
        *(
            expr(f"{kwh} - expected_{kwh} AS {name}")
            for kwh, name in zip(ENERGY, excess_cols)
        ),
    ).transform(pack_rows, ["facility_id", "day"])

    def collapse_full_day(name: str) -> Column:
        is_full_day = F.size(name) == utc.HOURS_PER_DAY
        return when(is_full_day, array(_median_of_sorted(name))).otherwise(col(name))

    def sum_array(name: str) -> Column:
        return aggregate(name, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))

    return (
        packed_days.withColumns(
            {name: sort_array(array_compact(name)) for name in score_cols}
        )
        .withColumns({name: collapse_full_day(name) for name in score_cols})
        .withColumns({name: sum_array(name) for name in excess_cols})
        # Partition by site so the daily aggregation and downstream windows share one shuffle.
        .repartition("facility_id")
        .groupBy("facility_id", "day")
        .agg(
            *(
                sort_array(flatten(collect_list(name))).alias(name)
                for name in score_cols
            ),
            *(F.sum(name).alias(name) for name in excess_cols),
        )
        .select(
            "facility_id",
            "day",
            unpivot_by_fuel(scores=score_cols, excess_kwh=excess_cols),
        )
        .where(F.size("scores") > 0)
        .select(
            "facility_id",
            "fuel",
            "day",
            _median_of_sorted("scores").alias("score"),
            "excess_kwh",
        )
    )


def _median_of_sorted(column: str) -> Column:
    """Return the median of a sorted array column."""
    size = f"size({column})"
    return expr(
        f"(get({column}, int(({size} - 1) / 2)) + get({column}, int({size} / 2))) / 2"
    )


def _with_expected_energy(buckets: WholeSeriesBuckets, refits: int) -> DataFrame:
    """Sum each fuel's kWh, expected kWh and noise over meters, per site-hour within each bucket."""
    hours_per_day = utc.HOURS_PER_DAY

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        hour = bucket["hour"].to_numpy()
        day, hour_of_day = np.divmod(hour, hours_per_day)
        slot = hour_of_day + ~np.is_busday(day.astype("datetime64[D]")) * hours_per_day
        indexed = bucket.select(list(METER)).append_column(
            "row", pa.array(np.arange(len(bucket)))
        )
        meters = indexed.group_by(list(METER), use_threads=False).aggregate(
            [("row", "list")]
        )
        rows_by_meter = [
            rows[np.argsort(hour[rows])] for rows in meters["row_list"].to_numpy()
        ]
        measures = []
        for fuel, columns in _FUEL_COLUMNS.items():
            kwh, degree_hours = (bucket[column].to_numpy() for column in columns)
            # Without weather data, high gas use may just be winter heating.
            is_exempt = np.isnan(degree_hours) & (fuel == "gas")
            inputs = kwh, degree_hours, slot, day, is_exempt
            fitted = np.empty((2, len(bucket)))
            for rows in rows_by_meter:
                fitted[:, rows] = estimate_expected_and_noise(
                    *(values[rows] for values in inputs), refits
                )
            is_missing = np.isnan(kwh)
            measures += [
                pa.array(measure, mask=is_missing) for measure in (kwh, *fitted)
            ]
        keys = ["facility_id", "hour"]
        hourly = pa.table(
            [bucket["facility_id"], hour, *measures], [*keys, *_MEASURE_COLUMNS]
        )
        if len(meters["facility_id"].unique()) == len(meters):
            return hourly
        groups = hourly.group_by(keys, use_threads=False)
        totals = groups.aggregate([(name, "sum") for name in _MEASURE_COLUMNS])
        return totals.rename_columns({f"{name}_sum": name for name in _MEASURE_COLUMNS})

    placeholder_cols = (lit(0.0).alias(name) for name in _MEASURE_COLUMNS)
    schema = buckets.pieces.select(
        "facility_id", expr("0L AS hour"), *placeholder_cols
    ).schema
    return buckets.apply(fit_bucket, schema.toNullable()).select(
        "facility_id",
        utc.from_epoch_hour(col("hour")).alias("reading_ts"),
        *_MEASURE_COLUMNS,
    )


def _with_scores(hourly: DataFrame) -> DataFrame:
    scores = (expr(f"({kwh} - expected_{kwh}) / noise_{kwh}") for kwh in ENERGY)
    return hourly.withColumns(
        {f"{fuel}_score": score for fuel, score in zip(FUELS, scores)}
    )


def _meter_profiles(hourly: DataFrame, half_life_days: float) -> DataFrame:
    """Compute each meter's `profiles` by slot, current `level` and hours since its last reading."""
    weight = F.pow(0.5, col("age_hours") / (half_life_days * utc.HOURS_PER_DAY))
    slot_stats = (
        hourly.withColumn("weight", weight)
        .groupBy(*METER, _hour_slot("reading_ts").alias("slot"))
        .agg(
            _slot_moments("kwh", "cooling_degree_hours").alias("profile"),
            F.sum("weight").alias("weight"),
            _weighted_mean("kwh").alias("recent_kwh"),
            _weighted_mean("cooling_degree_hours").alias("recent_weather"),
            F.min("age_hours").alias("idle_hours"),
        )
        .withColumn("profile", _moments_to_profile(col("profile")))
        .withColumn("expected_kwh", _expected_kwh("profile", "recent_weather"))
    )
    return slot_stats.groupBy(*METER).agg(
        map_from_entries(collect_list(struct("slot", "profile"))).alias("profiles"),
        ratio(_weighted_mean("recent_kwh"), _weighted_mean("expected_kwh")).alias(
            "level"
        ),
        _weighted_mean("recent_kwh").alias("recent_kwh"),
        F.min("idle_hours").alias("idle_hours"),
    )


def _weighted_mean(column: str) -> Column:
    weights = when(isnotnull(column), col("weight"))
    return ratio(F.sum(weights * col(column)), F.sum(weights))


def _hour_slot(ts: str) -> Column:
    return (
        utc.hour_of_day(ts)
        + utc.is_weekend(utc.to_date(ts)).cast("int") * utc.HOURS_PER_DAY
    )


def _slot_moments(y: str, x: str) -> Column:
    return expr(f"""struct(
            avg({y}) AS mean_y,
            regr_avgx({y}, {x}) AS mean_x, regr_sxx({y}, {x}) AS sxx, regr_sxy({y}, {x}) AS sxy
        )""")


def _moments_to_profile(moments: Column) -> Column:
    """Convert a meter slot's regression moments into a profile of means and a regularized slope."""
    sxx = zeroifnull(moments["sxx"])
    sxy = zeroifnull(moments["sxy"])
    by_meter = Window.partitionBy(*METER)
    common_slope = F.sum(sxy).over(by_meter) / (
        F.sum(sxx).over(by_meter) + COMMON_SLOPE_PENALTY
    )
    slope = (sxy + SLOT_SLOPE_PENALTY * common_slope) / (sxx + SLOT_SLOPE_PENALTY)
    means = (moments[name].alias(name) for name in ("mean_y", "mean_x"))
    return struct(*means, slope.alias("slope"))


def _expected_kwh(profile: str, degree_hours: str) -> Column:
    weather_deviation = f"zeroifnull({degree_hours} - {profile}.mean_x)"
    return expr(f"{profile}.mean_y + {profile}.slope * {weather_deviation}")
