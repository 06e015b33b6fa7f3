"""Data quality checks for stored readings, and interpolation of short outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from wattledger.functions import utc
from wattledger.functions.energy import (
    SCOPE_TOLERANCE,
    has_both_fuels,
    has_negative_value,
    is_estimate,
    scopes_add_up,
)
from wattledger.operators.emissions import rounded_measures
from wattledger.operators.hourly import pack_hours, daily_hour_masks, find_run_starts
from wattledger.operators.prefilter import likely_matches
from wattledger.operators.targets import Goal, site_targets
from wattledger.operators.totals import (
    ENERGY,
    TONNES,
    energy_totals,
    hour_mask,
    merge_totals,
    merge_aggregates,
)
from wattledger.portfolio import Portfolio
from wattledger.sources.workspace import materialize

METER = ("facility_id", "meter_id")
RECONCILIATION_CHECKS = ("non_negative", "scopes_add_up", "baseline_agrees")


def reconcile_emissions(
    portfolio: Portfolio,
    default_year: int = Goal.baseline_year,
    scope_tolerance: float = SCOPE_TOLERANCE,
    baseline_tolerance: float = 1.5,
) -> DataFrame:
    """Validate every listed site's emissions for its baseline year. Tolerances are in tonnes.

    Emissions must be non-negative, the scopes must sum to the total, and the total must match the
    site's declared baseline. The baseline check is null if no baseline is declared.
    """
    declared_targets = site_targets(portfolio.targets)
    sites = portfolio.facilities.join(declared_targets, "facility_id", "left").select(
        "facility_id",
        coalesce("baseline_year", lit(default_year)).alias("year"),
        col("baseline_tco2e").alias("declared_tco2e"),
    )
    totals = portfolio.emission_totals(
        portfolio.readings,
        year=utc.to_year("reading_ts"),
        is_negative=has_negative_value(),
    )
    n_negative = expr("sum(n_readings) FILTER (WHERE is_negative) AS n_negative")
    yearly_totals = (
        totals.where("is_counted")
        .groupBy("facility_id", "year")
        .agg(*merge_aggregates(totals), n_negative)
    )
    # Round off floating-point error so that a difference exactly equal to the tolerance passes.
    baseline_diff = expr("round(abs(total_tco2e - declared_tco2e), 8)")
    return (
        sites.join(yearly_totals, ["facility_id", "year"], "left")
        .withColumns(rounded_measures())
        .select(
            "facility_id",
            *TONNES,
            "declared_tco2e",
            zeroifnull("n_negative").alias("n_negative"),
            (least(*TONNES) >= 0).alias("non_negative"),
            scopes_add_up(scope_tolerance).alias("scopes_add_up"),
            (baseline_diff <= baseline_tolerance).alias("baseline_agrees"),
        )
    )


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """Return the failing site count and `passed` flag for each check, plus an overall `all` row."""
    failures = {check: f"{check} IS FALSE" for check in RECONCILIATION_CHECKS}
    failures["all"] = " OR ".join(failures.values())
    counts = reconciled.agg(
        *(count_if(expr(f)).alias(check) for check, f in failures.items())
    )
    checks = counts.unpivot([], list(failures), "check", "n_failed")
    return checks.withColumn("passed", col("n_failed") == 0)


def dropped_readings_audit(portfolio: Portfolio) -> DataFrame:
    """Summarize each site's readings by reason for exclusion from emissions totals, or `counted`."""
    n_null = expr("int(electricity_kwh IS NULL) + int(gas_kwh IS NULL)")
    totals = portfolio.with_factors(energy_totals(portfolio.readings, n_null=n_null))
    reason = (
        when(~col("is_listed"), "unknown_facility")
        .when(isnull("grid_region"), "no_region")
        .when(isnull("electricity_factor"), "no_electricity_factor")
        .when(isnull("gas_factor"), "no_gas_factor")
        .when(col("n_null") == 2, "no_values")
        .when(col("n_null") == 1, "one_value")
        .otherwise("counted")
    )
    return (
        merge_totals(totals, "facility_id", reason.alias("reason"))
        .select("facility_id", "reason", "n_readings", *ENERGY, "first_ts", "last_ts")
        .fillna(0, list(ENERGY))
    )


def reading_quality_by_month(readings: DataFrame) -> DataFrame:
    """Compute data quality metrics per site and month.

    Reports hourly coverage and counts of estimates, nulls, negatives, duplicates and conflicts.
    `n_surplus` counts duplicate rows for a meter-hour. A conflict is a meter-hour whose rows have
    different values.
    """
    daily_readings = readings.withColumn("day", utc.to_date("reading_ts"))
    counts = {
        "n_estimated": count_if(is_estimate()),
        "n_null": count_if(~has_both_fuels()),
        "n_negative": count_if(has_negative_value()),
        "n_surplus": count("*") - bit_count(hour_mask()),
    }
    measures = {"n_rows": count("*"), **counts, "hour_mask": hour_mask()}
    meter_days = materialize(
        daily_readings.groupBy(*METER, "day").agg(
            *(value.alias(name) for name, value in measures.items())
        )
    )
    sums = [F.sum(name).alias(name) for name in ("n_rows", *counts)]
    monthly = (
        meter_days.groupBy("facility_id", "day")
        .agg(*sums, bit_count(bit_or("hour_mask")).alias("n_hours"))
        .groupBy("facility_id", trunc("day", "month").alias("month"))
        .agg(*sums, F.sum("n_hours").alias("n_hours"))
    )
    # Conflicts can only occur on days with duplicates, so only those are compared hour by hour.
    duplicate_days = materialize(
        meter_days.where("n_surplus > 0").select(*METER, "day")
    )
    conflicts = _monthly_conflicts(
        daily_readings.join(duplicate_days, duplicate_days.columns, "left_semi")
    )
    return monthly.join(conflicts, ["facility_id", "month"], "left").selectExpr(
        "facility_id",
        "month",
        "n_rows",
        f"n_hours / ({utc.HOURS_PER_DAY} * day(last_day(month))) AS coverage",
        *counts,
        "zeroifnull(n_conflicts) AS n_conflicts",
    )


def stuck_meters(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find runs of at least `min_hours` hours where a meter reported the same electricity value."""
    if min_hours < 2:
        raise ValueError("A value needs at least two hours to repeat")
    electricity_readings = readings.where("electricity_kwh IS NOT NULL")
    days = pack_hours(
        electricity_readings, METER, "reading_ts", {"values": "max(electricity_kwh)"}
    )
    meter_window = Window.partitionBy(*METER)
    prev_day_last_kwh = F.max(element_at("values", -1)).over(
        meter_window.orderBy("block").rangeBetween(-1, -1)
    )
    # Few hours repeat the previous hour's value, so filter to those before sorting them into runs.
    repeated_hours = (
        days.withColumn("last_night", prev_day_last_kwh)
        .select("*", posexplode("values").alias("slot", "stuck_kwh"))
        .where("stuck_kwh = if(slot = 0, last_night, get(values, slot - 1))")
        .selectExpr(*METER, f"block * {utc.HOURS_PER_DAY} + slot AS hour", "stuck_kwh")
    )
    return (
        repeated_hours.withColumn(
            "run", col("hour") - row_number().over(meter_window.orderBy("hour"))
        )
        .groupBy(*METER, "run")
        .agg(
            utc.from_epoch_hour(F.min("hour") - 1).alias("first_ts"),
            utc.from_epoch_hour(F.max("hour")).alias("last_ts"),
            (count("*") + 1).alias("n_hours"),
            F.max("stuck_kwh").alias("stuck_kwh"),
        )
        .where(col("n_hours") >= min_hours)
        .drop("run")
    )


def fill_short_gaps(readings: DataFrame, max_hours: int = 6) -> DataFrame:
    """Return estimated readings for meter outages of up to `max_hours` hours.

    Values are linearly interpolated between the readings on either side of the gap.
    """
    gaps = find_run_starts(daily_hour_masks(readings, METER), METER).selectExpr(
        *METER, "previous_hour", "hour - previous_hour AS steps"
    )
    endpoints = materialize(
        gaps.where(col("steps") <= max_hours + 1)
        .withColumn("edge", explode(array(lit(0), "steps")))
        .withColumn("reading_ts", utc.from_epoch_hour(expr("previous_hour + edge")))
    )
    endpoint_values = (
        likely_matches(readings, endpoints.select(*METER, "reading_ts"))
        .join(endpoints, [*METER, "reading_ts"])
        .groupBy(*gaps.columns)
        .agg(
            *(expr(f"avg({c}) FILTER (WHERE edge = 0) AS from_{c}") for c in ENERGY),
            *(expr(f"avg({c}) FILTER (WHERE edge > 0) AS to_{c}") for c in ENERGY),
        )
    )
    return endpoint_values.withColumn(
        "step", expr("explode(sequence(1, steps - 1))")
    ).select(
        *METER,
        utc.from_epoch_hour(expr("previous_hour + step")).alias("reading_ts"),
        *(
            expr(f"from_{c} + (to_{c} - from_{c}) * step / steps AS {c}")
            for c in ENERGY
        ),
        lit("estimate").alias("source"),
    )


def _monthly_conflicts(readings: DataFrame) -> DataFrame:
    conflict_conditions = (
        f"min({c}) < max({c}) OR count({c}) NOT IN (0, count(*))" for c in ENERGY
    )
    return (
        readings.groupBy(*METER, "reading_ts")
        .agg(expr(" OR ".join(conflict_conditions)).alias("is_conflict"))
        .where("is_conflict")
        .groupBy("facility_id", utc.to_month_start("reading_ts").alias("month"))
        .agg(count("*").alias("n_conflicts"))
    )
