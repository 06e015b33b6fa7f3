"""Emission reduction targets and progress towards them.

Progress compares trailing-year emissions with baseline-year emissions. The trailing year ends at
each site's latest reading. The required reduction increases linearly by calendar year from the
baseline year to the target year, and is extrapolated beyond it.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wattledger.functions import utc
from wattledger.functions.energy import round_half_up
from wattledger.operators.hourly import pack_hours
from wattledger.operators.ordering import with_row_number, with_running_totals
from wattledger.operators.prefilter import likely_matches, mark_likely
from wattledger.operators.totals import (
    ENERGY,
    filter_months,
    filter_period,
    merge_totals,
)
from wattledger.portfolio import Portfolio
from wattledger.sources.schemas import SCHEMAS
from wattledger.sources.workspace import materialize

TRAILING_DAYS = 365
TARGET_COLUMNS = (
    "baseline_year",
    "baseline_tco2e",
    "target_year",
    "target_reduction_pct",
)
VERDICT_COLUMNS = (
    "current_12mo_tco2e",
    "pct_reduction_so_far",
    "required_reduction_by_now_pct",
    "on_track",
)


@dataclass(frozen=True)
class Goal:
    """Organisation-wide target: a percentage reduction from a baseline year by a target year."""

    baseline_year: int = 2024
    target_year: int = 2030
    reduction_pct: float = 50.0


def baseline_emissions(portfolio: Portfolio, year: int) -> DataFrame:
    """Return each listed site's unrounded `baseline_tco2e` for a calendar year, or 0 if missing."""
    date_range = dt.date(year, 1, 1), dt.date(year, 12, 31)
    totals = portfolio.emission_totals(
        filter_period(portfolio.readings, "reading_ts", *date_range)
    )
    baselines = totals.selectExpr("facility_id", "total_tco2e AS baseline_tco2e")
    return portfolio.facilities.join(baselines, "facility_id", "left").fillna(
        {"baseline_tco2e": 0.0}
    )


def baseline_targets(portfolio: Portfolio, goal: Goal = Goal()) -> DataFrame:
    """Build a targets table with measured baselines: one row per site and one for the organisation.

    Sites keep their reduction percentage from the existing targets, if they have one.
    """
    baselines = baseline_emissions(portfolio, goal.baseline_year)
    existing_targets = site_targets(portfolio.targets).select(
        "facility_id", "target_reduction_pct"
    )
    site_rows = materialize(
        baselines.selectExpr(
            "'facility' AS scope", "facility_id", "baseline_tco2e"
        ).join(existing_targets, "facility_id", "left")
    )
    org_row = site_rows.agg(
        lit("org").alias("scope"),
        zeroifnull(F.sum("baseline_tco2e")).alias("baseline_tco2e"),
        lit(float(goal.reduction_pct)).alias("target_reduction_pct"),
    )
    target_exprs = {
        "baseline_year": lit(goal.baseline_year),
        "baseline_tco2e": round_half_up("baseline_tco2e", 3),
        "target_year": lit(goal.target_year),
    }
    all_rows = site_rows.unionByName(org_row, allowMissingColumns=True)
    return all_rows.withColumns(target_exprs).select(*SCHEMAS["targets"])


def site_targets(targets: DataFrame) -> DataFrame:
    """Return the site-level targets."""
    return targets.where("scope = 'facility'").select("facility_id", *TARGET_COLUMNS)


def join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each site's target to its rows, dropping sites without a target."""
    return df.join(site_targets(targets), "facility_id")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the timestamp of each site's latest reading as `as_of_ts`."""
    return readings.groupBy("facility_id").agg(F.max("reading_ts").alias("as_of_ts"))


def trailing_readings(
    readings: DataFrame, end_times: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Join readings to `end_times` and keep those in the last `days` up to each `as_of_ts`."""
    age_hours = utc.hours_between("reading_ts", "as_of_ts")
    return readings.join(end_times, "facility_id").where(
        (age_hours >= 0) & (age_hours < days * utc.HOURS_PER_DAY)
    )


def trailing_emissions(
    portfolio: Portfolio, end_times: DataFrame | None = None
) -> DataFrame:
    """Compute unrounded `trailing_tco2e` for each site and `as_of_ts` in `end_times`.

    `end_times` must be materialized, and each `as_of_ts` must be the site's last reading in a
    month. It defaults to each site's latest reading.

    Readings are rescanned only for the month in which a trailing year starts. They are filtered to
    those site-months and aggregated per site and day before any shuffle; only the cutoff day is
    aggregated per hour.
    """
    if end_times is None:
        end_times = portfolio.spans.selectExpr("facility_id", "last_ts AS as_of_ts")
    cutoff_months = end_times.select(
        "facility_id", utc.to_month_start(_trailing_cutoff()).alias("month")
    )
    cutoff_days = end_times.where(
        utc.hour_of_day("as_of_ts") < utc.HOURS_PER_DAY - 1
    ).select("facility_id", utc.to_date(_trailing_cutoff()).alias("day"))
    readings = (
        filter_months(portfolio.readings, "reading_ts", cutoff_months)
        .withColumns(
            {
                "day": utc.to_date("reading_ts"),
                "month": utc.to_month_start("reading_ts"),
            }
        )
        .transform(likely_matches, cutoff_months)
        .transform(mark_likely, cutoff_days, "is_cut")
    )
    bucket_start = when(col("is_cut"), col("reading_ts")).otherwise(utc.midnight("day"))
    bucket_totals = portfolio.emission_totals(readings, start=bucket_start)
    return sum_trailing_years(portfolio.months, bucket_totals, end_times)


def sum_trailing_years(
    monthly_totals: DataFrame, bucket_totals: DataFrame, end_times: DataFrame
) -> DataFrame:
    """Build the lazy aggregation used by `trailing_emissions`.

    A trailing year consists of whole months from `monthly_totals` plus the remainder of the month
    in which it starts. The remainder comes from `bucket_totals`: daily or hourly emission totals,
    none of which may span a cutoff.
    """
    cutoff_month = utc.to_month_start(_trailing_cutoff())
    is_whole_month = (col("month") > cutoff_month) & (
        col("month") <= utc.to_date("as_of_ts")
    )
    whole_months = monthly_totals.join(end_times, "facility_id").where(is_whole_month)
    partial_months = (
        bucket_totals.withColumn("month", utc.to_month_start("first_ts"))
        .join(end_times.withColumn("month", cutoff_month), ["facility_id", "month"])
        .where(col("first_ts") > _trailing_cutoff())
    )
    columns = "facility_id", "as_of_ts", "total_tco2e", "is_counted", "n_uncovered"
    subtotals = whole_months.select(*columns).unionByName(
        partial_months.select(*columns)
    )
    return _select_trailing_columns(merge_totals(subtotals, "facility_id", "as_of_ts"))


def daily_hourly_arrays(readings: DataFrame) -> DataFrame:
    """Pack readings into one row per site and day, enough to compute a trailing year at any cutoff.

    Each row holds the day number as `block`, the day's `last_ts`, and an array of hourly kWh per
    fuel. Only readings that have both fuels contribute to the arrays.
    """
    sum_exprs = {
        column: f"sum(nvl2(electricity_kwh + gas_kwh, {column}, NULL))"
        for column in ENERGY
    }
    last_ts = F.max("reading_ts").alias("last_ts")
    return pack_hours(
        readings, ["facility_id"], "reading_ts", sum_exprs, per_block=[last_ts]
    )


def trailing_from_days(portfolio: Portfolio, daily_arrays: DataFrame) -> DataFrame:
    """Compute `trailing_emissions` up to each site's latest hour from `daily_hourly_arrays` alone."""
    first_slot = (
        utc.to_epoch_hour(_trailing_cutoff()) + 1 - col("block") * utc.HOURS_PER_DAY
    )

    def sum_after_cutoff(column: str) -> Column:
        hourly_kwh = F.filter(
            column, lambda kwh, slot: kwh.isNotNull() & (slot >= first_slot)
        )
        return when(
            size(hourly_kwh) > 0,
            aggregate(hourly_kwh, lit(0.0), lambda acc, x: acc + x),
        )

    readings = (
        daily_arrays.withColumn(
            "as_of_ts", F.max("last_ts").over(Window.partitionBy("facility_id"))
        )
        .where(col("last_ts") > _trailing_cutoff())
        .withColumns(
            {"reading_ts": col("last_ts"), **{c: sum_after_cutoff(c) for c in ENERGY}}
        )
    )
    return _select_trailing_columns(
        portfolio.emission_totals(readings, as_of_ts=col("as_of_ts"))
    )


def evaluate_progress(trailing_totals: DataFrame) -> DataFrame:
    """Add progress columns to rows that have a target, `as_of_ts` and `trailing_tco2e`.

    `on_track` compares the unrounded `reduced_pct` and `required_pct`. A zero baseline, or a target
    year equal to the baseline year, yields null instead of failing the whole portfolio.
    """
    reduced_pct = expr(
        "try_divide(100 * (baseline_tco2e - trailing_tco2e), baseline_tco2e)"
    )
    years_elapsed = utc.to_year("as_of_ts") - col("baseline_year")
    required_pct = try_divide(
        col("target_reduction_pct") * years_elapsed, expr("target_year - baseline_year")
    )
    return trailing_totals.withColumns(
        {
            "reduced_pct": reduced_pct,
            "required_pct": required_pct,
            "current_12mo_tco2e": round_half_up("trailing_tco2e", 3),
            "pct_reduction_so_far": round_half_up(reduced_pct, 1),
            "required_reduction_by_now_pct": round_half_up(required_pct, 1),
            "on_track": reduced_pct >= required_pct,
        }
    )


def site_progress(
    portfolio: Portfolio, trailing_totals: DataFrame | None = None
) -> DataFrame:
    """Apply `evaluate_progress` to every site that has a counted trailing year and a target."""
    if trailing_totals is None:
        trailing_totals = trailing_emissions(portfolio)
    return evaluate_progress(
        join_targets(trailing_totals.where("is_counted"), portfolio.targets)
    )


def target_progress(portfolio: Portfolio) -> DataFrame:
    """Return each site's target, trailing-year emissions and on-track status."""
    return site_progress(portfolio).select(
        "facility_id", *TARGET_COLUMNS, *VERDICT_COLUMNS
    )


def org_target_progress(portfolio: Portfolio) -> DataFrame:
    """Evaluate the organisation's target against the sum of its sites' trailing-year emissions."""
    org_totals = trailing_emissions(portfolio).agg(
        struct(
            F.max("as_of_ts").alias("as_of_ts"),
            F.sum("trailing_tco2e").alias("trailing_tco2e"),
        )
    )
    org_target = portfolio.targets.where("scope = 'org' AND facility_id IS NULL")
    target_with_totals = org_target.withColumn("org", org_totals.scalar()).select(
        *TARGET_COLUMNS, "org.*"
    )
    return evaluate_progress(target_with_totals).select(
        *TARGET_COLUMNS, *VERDICT_COLUMNS
    )


def progress_history(portfolio: Portfolio) -> DataFrame:
    """Return each site's unrounded progress as of the last reading of every month.

    While `full_year` is false, the trailing sum covers less than a year and overstates progress.
    """
    end_times = materialize(
        portfolio.months.selectExpr("facility_id", "last_ts AS as_of_ts")
    )
    history = evaluate_progress(
        join_targets(trailing_emissions(portfolio, end_times), portfolio.targets)
    )
    start_times = (
        portfolio.months.join(portfolio.facilities, "facility_id", "left_semi")
        .groupBy("facility_id")
        .agg(F.min("first_ts").alias("first_ts"))
    )
    hours_of_history = utc.hours_between("first_ts", "as_of_ts") + 1
    return history.join(start_times, "facility_id").select(
        "facility_id",
        utc.to_month_start("as_of_ts").alias("month"),
        "as_of_ts",
        "trailing_tco2e",
        "reduced_pct",
        "required_pct",
        "on_track",
        (hours_of_history >= TRAILING_DAYS * utc.HOURS_PER_DAY).alias("full_year"),
    )


def above_baseline(portfolio: Portfolio) -> DataFrame:
    """Return the sites currently emitting above their baseline, with `worst_rank` 1 the worst."""
    sites_above_baseline = site_progress(portfolio).where("pct_reduction_so_far < 0")
    return with_row_number(
        sites_above_baseline.select(
            "facility_id",
            "baseline_tco2e",
            "current_12mo_tco2e",
            "pct_reduction_so_far",
        ),
        ["pct_reduction_so_far", "facility_id"],
        "worst_rank",
    )


def org_gap_contributors(portfolio: Portfolio) -> DataFrame:
    """Rank sites above their target trajectory by excess tonnes, with their share of all excess."""
    excess = expr("trailing_tco2e - baseline_tco2e * (1 - required_pct / 100)")
    excess_by_site = materialize(
        site_progress(portfolio)
        .where("baseline_tco2e > 0")
        .select("facility_id", round_half_up(excess, 3).alias("excess_tco2e"))
        .where("excess_tco2e > 0")
    )
    ranked = with_running_totals(
        excess_by_site,
        [desc("excess_tco2e"), "facility_id"],
        excess_rank=lit(1),
        excess_so_far=col("excess_tco2e"),
    )
    total_excess = excess_by_site.agg(F.sum("excess_tco2e")).scalar()
    return ranked.select(
        "facility_id",
        "excess_tco2e",
        "excess_rank",
        try_divide("excess_tco2e", total_excess).alias("share"),
        try_divide("excess_so_far", total_excess).alias("cumulative_share"),
    )


def _select_trailing_columns(totals: DataFrame) -> DataFrame:
    trailing_expr = "if(is_counted, total_tco2e, NULL) AS trailing_tco2e"
    return totals.selectExpr(
        "facility_id", "as_of_ts", trailing_expr, "is_counted", "n_uncovered"
    )


def _trailing_cutoff() -> Column:
    """Return the exclusive lower bound of the trailing year that ends at `as_of_ts`."""
    return utc.add_hours("as_of_ts", -TRAILING_DAYS * utc.HOURS_PER_DAY)
