"""Monthly energy usage trends per site, with flagged months checked against the weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    date_format,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from wattledger.functions import wording
from wattledger.functions.energy import FUELS, ratio, round_half_up
from wattledger.operators.anomalies import degree_hours_by_fuel, mark_spikes_and_drift
from wattledger.operators.targets import TARGET_COLUMNS, site_targets


def fuel_months(
    monthly_totals: DataFrame, weather: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return each listed site's full months by fuel, with degree-hours and `is_flagged`."""
    return (
        mark_spikes_and_drift(monthly_totals)
        .withColumn("is_flagged", col("is_spike") | col("in_drift"))
        .join(facilities.select("facility_id", "city"), "facility_id")
        .join(degree_hours_by_fuel(weather), ["city", "fuel", "month"], "left")
    )


def trend_sections(
    reports: DataFrame,
    monthly_usage: DataFrame,
    targets: DataFrame,
    key_cols: Sequence[str],
) -> DataFrame:
    """Compute trend statistics from `fuel_months` rows and a text `section` per report and fuel.

    `key_cols` identifies a report and must include `facility_id`. Ties for the peak and the low
    resolve to the earlier month. `energy_change` and `weather_change` compare the sum over all
    flagged months with the same months a year earlier.
    """

    def extremum_aggs(prefix: str, sign: int) -> list[Column]:
        kwh = round_half_up("kwh", 1)
        sort_key = struct(kwh * sign, "month")
        return [
            min_by("month", sort_key).alias(f"{prefix}_month"),
            min_by(kwh, sort_key).alias(f"{prefix}_kwh"),
        ]

    def if_flagged(value: Column) -> Column:
        return when(col("is_flagged"), value)

    def yoy_change(measure: str) -> Column:
        sums = (F.sum(if_flagged(col(name))) for name in (measure, f"prior_{measure}"))
        return ratio(*sums) - 1

    has_weather = bool_and(
        if_flagged(expr("degree_hours + prior_degree_hours IS NOT NULL"))
    )
    trend_stats = monthly_usage.groupBy(*key_cols, "fuel").agg(
        count("*").cast("int").alias("n_months"),
        *extremum_aggs("peak", -1),
        *extremum_aggs("low", 1),
        sort_array(collect_list(if_flagged(struct("month", "pct_change")))).alias(
            "flagged"
        ),
        yoy_change("kwh").alias("energy_change"),
        when(has_weather, yoy_change("degree_hours")).alias("weather_change"),
        (count("ratio") > 0).alias("is_compared"),
    )
    month_labels = transform(
        "flagged", lambda flagged: date_format(flagged["month"], "yyyy-MM")
    )
    return (
        reports.select(*key_cols, explode(lit(list(FUELS))).alias("fuel"))
        .join(trend_stats, [*key_cols, "fuel"], "left")
        .join(site_targets(targets), "facility_id", "left")
        .fillna({"n_months": 0})
        .select(
            *trend_stats.columns,
            *TARGET_COLUMNS,
            wording.format_fuel_section().alias("section"),
        )
        .withColumn("flagged", nullif(array_join(month_labels, ","), lit("")))
        .withColumnRenamed("flagged", "flagged_months")
        .drop("is_compared")
    )
