"""Regression models of each site's energy use against the weather.

Every model is a least-squares linear fit to a site's hourly data. The fit needs only a few moments,
which Spark computes per partition and then merges, so a site's hourly rows never have to be
collected in one place.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from wattledger.functions import utc
from wattledger.functions.energy import unpivot_by_fuel, clip_at_zero, ratio
from wattledger.operators.hourly import with_hourly_weather
from wattledger.operators.totals import DEGREE_HOURS, ENERGY, filter_period

# The degree-hours column used as the predictor for each fuel.
DEGREE_HOURS_BY_FUEL = {
    "electricity_kwh": "cooling_degree_hours",
    "gas_kwh": "heating_degree_hours",
}

# A variable with a smaller range than this is treated as constant, leaving the fit undefined.
MIN_SPAN = 0.001


def hourly_regression_inputs(
    readings: DataFrame, weather: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return each site's hourly use of both fuels, joined with its city's degree-hours."""
    energy_aggs = {column: f"sum({column})" for column in ENERGY}
    return with_hourly_weather(readings, weather, facilities, energy_aggs, DEGREE_HOURS)


def weather_response_model(
    readings: DataFrame, weather: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Fit the weather-independent base load and the kWh per degree-hour for each site and fuel."""
    fits = _fit_linear_model(
        _fuel_moments(hourly_regression_inputs(readings, weather, facilities))
    )
    return fits.select(
        "facility_id", "fuel", "n_hours", "base_kwh", "kwh_per_degree_hour", "r_squared"
    )


def weather_normalized_savings(
    readings: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    baseline_year: int,
    year: int,
) -> DataFrame:
    """Compare a year's energy use with the baseline model's prediction for that year's weather.

    A `normalized_ratio` below 1 is a real saving. Only hours with data are compared, so missing
    readings never count as savings.
    """
    date_range = dt.date(min(baseline_year, year), 1, 1), dt.date(
        max(baseline_year, year), 12, 31
    )
    hourly = hourly_regression_inputs(
        filter_period(readings, "reading_ts", *date_range),
        filter_period(weather, "weather_ts", *date_range),
        facilities,
    )
    yearly_fits = _fit_linear_model(
        _fuel_moments(hourly.withColumn("year", utc.to_year("reading_ts")), "year")
    )
    model_params = struct("base_kwh", "kwh_per_degree_hour", "mean_y")
    series_window = Window.partitionBy("facility_id", "fuel")
    baseline = F.max(when(col("year") == baseline_year, model_params)).over(
        series_window
    )
    return (
        yearly_fits.withColumn("baseline", baseline)
        .where((col("year") == year) & isnotnull("baseline.base_kwh"))
        .selectExpr(
            "facility_id",
            "fuel",
            "n_hours",
            "n_hours * mean_y AS actual_kwh",
            "n_hours * (baseline.base_kwh + baseline.kwh_per_degree_hour * mean_x) AS expected_kwh",
            "n_hours * baseline.mean_y AS unadjusted_kwh",
        )
        .withColumn("normalized_ratio", ratio("actual_kwh", "expected_kwh"))
    )


def heating_balance_point(
    readings: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    min_temp_c: float = 10.0,
    max_temp_c: float = 22.0,
    step_c: float = 0.5,
) -> DataFrame:
    """Estimate each site's heating balance point, the temperature below which it heats.

    Grid-searches for the base temperature whose degree-hours best fit the site's gas use, breaking
    ties by the lowest. Between adjacent candidates, degree-hours are linear in temperature for
    every base, so hours are aggregated once per temperature band and all candidates are fitted
    from those aggregates.
    """
    n_steps = round((max_temp_c - min_temp_c) / step_c)
    hourly = with_hourly_weather(
        readings, weather, facilities, {"gas_kwh": "sum(gas_kwh)"}, ["temp_c"]
    ).where("temp_c IS NOT NULL")
    band = expr(
        f"floor(least(greatest((temp_c - {min_temp_c}) / {step_c}, -1), {n_steps}))"
    )
    band_moments = hourly.groupBy("facility_id", band.alias("band")).agg(
        _regression_moments("gas_kwh", "temp_c").alias("temp")
    )

    base_temp = col("balance_temp_c")
    is_heating = (col("band") < col("step")).cast("int")
    partial_moments = (
        band_moments.repartition("facility_id")
        .withColumn("step", explode(sequence(lit(0), lit(n_steps))))
        .withColumn("balance_temp_c", min_temp_c + col("step") * step_c)
        .select(
            "facility_id",
            base_temp,
            *(
                f"temp.{moment}"
                for moment in ("n_hours", "mean_y", "syy", "min_y", "max_y")
            ),
            clip_at_zero(base_temp - col("temp.mean_x")).alias("mean_x"),
            clip_at_zero(base_temp - col("temp.max_x")).alias("min_x"),
            clip_at_zero(base_temp - col("temp.min_x")).alias("max_x"),
            (is_heating * col("temp.sxx")).alias("sxx"),
            (-is_heating * col("temp.sxy")).alias("sxy"),
        )
    )
    fits = _fit_linear_model(
        _merge_moments(partial_moments, "facility_id", "balance_temp_c")
    ).where("r_squared IS NOT NULL")
    columns = (
        "balance_temp_c",
        "base_kwh",
        "kwh_per_degree_hour",
        "r_squared",
        "n_hours",
    )
    return (
        fits.withColumn(
            "best", F.max("r_squared").over(Window.partitionBy("facility_id"))
        )
        .where("r_squared >= best - 1e-9")
        .groupBy("facility_id")
        .agg(F.min(struct(*columns)).alias("line"))
        .select("facility_id", "line.*")
    )


def _regression_moments(y: str, x: str) -> Column:
    """Aggregate the sufficient statistics for a linear fit over rows with non-null `x` and `y`."""
    non_null = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return expr(f"""struct(
            count(*) {non_null} AS n_hours,
            avg({x}) {non_null} AS mean_x, min({x}) {non_null} AS min_x, max({x}) {non_null} AS max_x,
            avg({y}) {non_null} AS mean_y, min({y}) {non_null} AS min_y, max({y}) {non_null} AS max_y,
            regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy, regr_sxy({y}, {x}) AS sxy
        )""")


def _fuel_moments(hourly: DataFrame, *keys: str) -> DataFrame:
    moments = (
        _regression_moments(y, x).alias(y) for y, x in DEGREE_HOURS_BY_FUEL.items()
    )
    return (
        hourly.groupBy("facility_id", *keys)
        .agg(*moments)
        .select("facility_id", *keys, unpivot_by_fuel(moments=ENERGY))
        .select("facility_id", *keys, "fuel", "moments.*")
        .where("n_hours > 0")
    )


def _merge_moments(partial_moments: DataFrame, *keys: str) -> DataFrame:
    """Merge partial moments into the overall moments for each group of `keys`."""

    def deviation_from_group_mean(mean_col: str) -> Column:
        group_window = Window.partitionBy(*keys)
        weighted_sum = F.sum(col("n_hours") * col(mean_col)).over(group_window)
        return col(mean_col) - weighted_sum / F.sum("n_hours").over(group_window)

    centred = partial_moments.withColumns(
        {
            "dx": deviation_from_group_mean("mean_x"),
            "dy": deviation_from_group_mean("mean_y"),
        }
    )
    return centred.groupBy(*keys).agg(
        expr("sum(n_hours) AS n_hours"),
        *(expr(f"sum(n_hours * mean_{v}) / sum(n_hours) AS mean_{v}") for v in "xy"),
        *(expr(f"min(min_{v}) AS min_{v}") for v in "xy"),
        *(expr(f"max(max_{v}) AS max_{v}") for v in "xy"),
        expr("sum(sxx + n_hours * dx * dx) AS sxx"),
        expr("sum(syy + n_hours * dy * dy) AS syy"),
        expr("sum(sxy + n_hours * dx * dy) AS sxy"),
    )


def _fit_linear_model(moments: DataFrame) -> DataFrame:
    slope = expr(f"if(max_x - min_x >= {MIN_SPAN}, try_divide(sxy, sxx), NULL)")
    x_on_y_slope = expr(f"if(max_y - min_y >= {MIN_SPAN}, try_divide(sxy, syy), NULL)")
    return moments.withColumns(
        {
            "base_kwh": col("mean_y") - slope * col("mean_x"),
            "kwh_per_degree_hour": slope,
            "r_squared": slope * x_on_y_slope,
        }
    )
