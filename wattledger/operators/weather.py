"""Weather aggregates and degree-hours by city and site.

Everything is computed per city and joined to sites as the last step.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, lit, try_divide

from wattledger.functions import utc
from wattledger.functions.energy import (
    COOLING_BASE_C,
    HEATING_BASE_C,
    clip_at_zero,
    round_half_up,
)
from wattledger.operators.prefilter import likely_matches
from wattledger.operators.totals import DEGREE_HOURS, filter_period, hour_mask
from wattledger.sources.workspace import materialize


def with_degree_hours(
    temperatures: DataFrame,
    heating_base: float = HEATING_BASE_C,
    cooling_base: float = COOLING_BASE_C,
    places: int | None = 2,
) -> DataFrame:
    """Add degree-hour columns: how far `temp_c` is below the heating or above the cooling base."""
    temp = col("temp_c")
    degrees = [clip_at_zero(heating_base - temp), clip_at_zero(temp - cooling_base)]
    if places is not None:
        degrees = [round_half_up(value, places) for value in degrees]
    return temperatures.withColumns(dict(zip(DEGREE_HOURS, degrees)))


def weather_totals(weather: DataFrame, **keys: Column) -> DataFrame:
    """Aggregate weather by city and any extra grouping `keys`. A sum of only nulls is null."""
    return weather.groupBy(
        "city", *(key.alias(name) for name, key in keys.items())
    ).agg(
        F.sum("temp_c").alias("temp_sum"),
        count("temp_c").alias("n_temps"),
        *(F.sum(column).alias(column) for column in DEGREE_HOURS),
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Compute `weather_totals` per city and day."""
    return weather_totals(weather, day=utc.to_date("weather_ts"))


def expand_to_sites(city_totals: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join city-level aggregates to each city's sites, replacing `city` with `facility_id`."""
    sites = facilities.select("facility_id", "city")
    return sites.join(materialize(city_totals), "city").drop("city")


def facility_weather(weather: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join each weather row to every site in its city.

    Cities without a site are prefiltered out. The join key includes the month to reduce skew, so
    that a city with many sites is spread across tasks.
    """
    sites = facilities.select("facility_id", "city")
    prefiltered = likely_matches(weather, sites.select("city"))
    hourly = prefiltered.withColumn("month", utc.to_month_start("weather_ts"))
    city_months = materialize(hourly.select("city", "month").distinct())
    joined = hourly.join(
        materialize(sites.join(city_months, "city")), ["city", "month"]
    )
    return joined.select("facility_id", "city", "weather_ts", "temp_c", *DEGREE_HOURS)


def monthly_weather(
    weather: DataFrame, facilities: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return the monthly mean temperature and degree-hours of each site's city."""
    period_weather = filter_period(weather, "weather_ts", start, end)
    monthly_totals = weather_totals(
        period_weather, month=utc.to_month_start("weather_ts")
    ).select(
        "city",
        "month",
        round_half_up(try_divide("temp_sum", "n_temps"), 1).alias("avg_temp_c"),
        *(round_half_up(column, 1).alias(column) for column in DEGREE_HOURS),
    )
    return expand_to_sites(monthly_totals, facilities)


def deduplicate_hours(weather: DataFrame) -> DataFrame:
    """Deduplicate weather to one row per city and hour, with the input row count in `n_rows`.

    The temperature is the mean of the distinct stored values, so exact duplicates carry no extra
    weight. Degree-hours are recomputed from that mean.
    """
    dated = weather.select(
        "city", "weather_ts", "temp_c", utc.to_date("weather_ts").alias("day")
    )
    # Few days contain duplicates, and only their rows need to be grouped by hour.
    has_duplicates = count("*") > bit_count(hour_mask("weather_ts"))
    city_days = dated.groupBy("city", "day").agg(has_duplicates.alias("has_repeats"))
    dup_days = materialize(city_days.where("has_repeats").select("city", "day"))
    unique_rows = dated.join(dup_days, dup_days.columns, "left_anti").withColumn(
        "n_rows", lit(1)
    )
    deduplicated = (
        dated.join(dup_days, dup_days.columns, "left_semi")
        .groupBy("city", "weather_ts")
        .agg(expr("avg(DISTINCT temp_c) AS temp_c"), count("*").alias("n_rows"))
        .unionByName(unique_rows.drop("day"))
    )
    return with_degree_hours(deduplicated, places=None).select(
        "city", "weather_ts", "temp_c", *DEGREE_HOURS, "n_rows"
    )
