"""Build findings and reports for all sites in a portfolio.

Reports only join findings and compute no metrics of their own. Period emissions and trailing-year
progress cover different date ranges, so they are kept in separate columns.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    isnull,
    last_day,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from wattledger.functions import wording
from wattledger.functions.energy import KG_PER_TONNE, round_half_up
from wattledger.operators import trends
from wattledger.operators.anomalies import (
    daily_fault_windows,
    diagnose_anomalies,
    select_top_episodes,
    yoy_energy,
)
from wattledger.operators.emissions import REPORTED_PLACES, rounded_measures
from wattledger.operators.leaderboard import (
    LEADERBOARD_COLUMNS,
    NUM_WORST_OFFENDERS,
    site_standings,
    target_leaderboard,
)
from wattledger.operators.ordering import with_row_number
from wattledger.operators.requests import WINDOW_KEY
from wattledger.operators.totals import merge_aggregates
from wattledger.periods import last_calendar_year, last_twelve_months
from wattledger.portfolio import Portfolio
from wattledger.sources.workspace import materialize

# Reports require manual sign-off before they become final.
DRAFT = "DRAFT"
FINAL = "FINAL"

Period = tuple[dt.date, dt.date]

# One period for all sites, or distinct rows of `facility_id`, `start_date` and `end_date`.
Periods = Period | DataFrame

_PROGRESS_COLUMNS = (
    "pct_reduction_so_far",
    "required_reduction_by_now_pct",
    "gap_pp",
    "on_track",
)
_EPISODE_COLUMNS = (
    "fuel",
    "shape",
    "first_month",
    "last_month",
    "energy_change",
    "weather_change",
)
_MONTH_OVERLAPS_PERIOD = "month <= end_date AND last_day(month) >= start_date"


def emissions_findings(portfolio: Portfolio, as_of: dt.datetime) -> DataFrame:
    """Return each listed site's latest full-month emissions, target progress and data quality.

    If the month has no counted readings, its measures are null rather than zero.
    """
    monthly_totals = portfolio.months.where("is_counted").withColumns(
        rounded_measures()
    )
    data_quality = (
        when(isnull("total_tco2e"), "no_data")
        .when(col("status") == "stale", "stale")
        .when(isnull("gap_pp"), "no_progress")
        .otherwise("ok")
    )
    standings = site_standings(portfolio, as_of).withColumnRenamed(
        "last_full_month", "month"
    )
    return standings.join(monthly_totals, ["facility_id", "month"], "left").select(
        "facility_id",
        "month",
        *REPORTED_PLACES,
        "baseline_tco2e",
        "current_12mo_tco2e",
        *_PROGRESS_COLUMNS,
        data_quality.alias("data_quality"),
    )


def energy_findings(
    monthly_totals: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    periods: Periods,
) -> DataFrame:
    """Return the top anomaly per listed site and period, with its weather check and diagnosis.

    Sites with no anomaly are labelled `clean`, or `insufficient_history` if no month has a
    year-over-year comparison.
    """
    comparison_counts = (
        _expand_by_period(
            yoy_energy(monthly_totals).where("ratio IS NOT NULL"), periods
        )
        .where(_MONTH_OVERLAPS_PERIOD)
        .groupBy(*WINDOW_KEY)
        .agg(count_distinct("month").alias("months_compared"))
    )
    top_episodes = _top_episodes_by_period(
        diagnose_anomalies(monthly_totals, weather, facilities), periods
    )
    return (
        _expand_by_period(facilities.select("facility_id"), periods)
        .join(comparison_counts, list(WINDOW_KEY), "left")
        .join(top_episodes, list(WINDOW_KEY), "left")
        .selectExpr(
            *WINDOW_KEY,
            "int(zeroifnull(months_compared)) AS months_compared",
            "int(zeroifnull(n_episodes)) AS n_episodes",
            *_EPISODE_COLUMNS,
            "has_ended",
            "nvl(diagnosis, if(months_compared > 0, 'clean', 'insufficient_history')) AS diagnosis",
            "nvl(confidence, if(months_compared > 0, 'high', 'low')) AS confidence",
        )
    )


def facility_report(
    portfolio: Portfolio, as_of: dt.datetime, period: Period | None = None
) -> DataFrame:
    """Build a draft report for each listed site, defaulting to the last calendar year.

    The report covers the site's full months within the period. `caveat` flags partial or missing
    coverage, and `takeaway` is a one-line summary of the row.
    """
    return site_findings(portfolio, as_of, period or last_calendar_year(as_of)).select(
        "facility_id",
        "name",
        lit(DRAFT).alias("status"),
        "period_start",
        "period_end",
        *REPORTED_PLACES,
        "diagnosis",
        "confidence",
        *_PROGRESS_COLUMNS,
        "caveat",
        wording.takeaway().alias("takeaway"),
    )


def narrative_report(
    portfolio: Portfolio, as_of: dt.datetime, period: Period | None = None
) -> DataFrame:
    """Render the findings used by `facility_report` as Markdown for executive sign-off.

    The text is generated from templates, so it can only contain values present in the findings.
    """
    return findings_with_narrative(
        portfolio, as_of, period or last_calendar_year(as_of)
    ).select(
        "facility_id",
        "name",
        lit(DRAFT).alias("status"),
        wording.takeaway().alias("takeaway"),
        "narrative",
    )


def report_trend_sections(
    monthly_totals: DataFrame, portfolio: Portfolio, periods: Periods
) -> DataFrame:
    """Summarize the monthly usage trend and flagged months per listed site, period and fuel."""
    facilities = portfolio.facilities
    monthly_usage = _expand_by_period(
        trends.fuel_months(monthly_totals, portfolio.weather, facilities), periods
    )
    reports = _expand_by_period(facilities.select("facility_id"), periods)
    return trends.trend_sections(
        reports,
        monthly_usage.where(_MONTH_OVERLAPS_PERIOD),
        portfolio.targets,
        WINDOW_KEY,
    )


def portfolio_review(
    portfolio: Portfolio, standings: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Build the leaderboard from `standings`, flagging worst offenders and anomalies.

    A site's anomaly is its top episode in the last twelve months that is not weather-driven.
    """
    episodes = diagnose_anomalies(
        portfolio.months, portfolio.weather, portfolio.facilities
    )
    non_weather_episodes = materialize(episodes).where("diagnosis != 'weather_driven'")
    top_episodes = _top_episodes_by_period(
        non_weather_episodes, last_twelve_months(as_of)
    )
    on_track_count = standings.selectExpr("count_if(data_gap IS NULL AND on_track)")
    return (
        target_leaderboard(standings)
        .join(top_episodes, "facility_id", "left")
        .selectExpr(
            "facility_id",
            "name",
            "gap_rank",
            *LEADERBOARD_COLUMNS,
            f"(gap_rank <= {NUM_WORST_OFFENDERS}) IS TRUE AS worst_offender",
            "diagnosis AS anomaly",
            "fuel AS anomaly_fuel",
            "first_month AS anomaly_since",
        )
        .withColumn("sites_on_track", on_track_count.scalar())
    )


def maintenance_proposals(portfolio: Portfolio) -> DataFrame:
    """Propose an inspection, subject to manual approval, for each likely equipment fault.

    `excess_tco2e` is the extra emissions attributed to the fault. Electricity surges get exact
    start and end days where the daily loads allow it. `priority` ranks open faults (those not
    known to have ended) first, then by descending excess emissions.
    """
    episodes = diagnose_anomalies(
        portfolio.months, portfolio.weather, portfolio.facilities
    )
    faults = materialize(episodes).where("diagnosis = 'likely_equipment_fault'")
    fault_windows = daily_fault_windows(portfolio.readings).withColumn(
        "fuel", lit("electricity")
    )
    overlap_filter = (
        "FILTER (WHERE first_day <= last_day(last_month) AND last_day >= first_month)"
    )
    faults_with_dates = (
        faults.join(fault_windows, ["facility_id", "fuel"], "left")
        .groupBy(*faults.columns)
        .agg(
            expr(f"min(first_day) {overlap_filter} AS first_day"),
            expr(f"max(last_day) {overlap_filter} AS last_day"),
        )
    )
    excess_kg = expr("excess_kwh * if(fuel = 'gas', gas_factor, electricity_factor)")
    proposals = portfolio.with_factors(faults_with_dates).select(
        "facility_id",
        "fuel",
        "first_month",
        "last_month",
        "first_day",
        "last_day",
        (~col("has_ended")).alias("is_open"),
        "confidence",
        round_half_up("excess_kwh", 1).alias("excess_kwh"),
        round_half_up(excess_kg / KG_PER_TONNE, 3).alias("excess_tco2e"),
        lit(DRAFT).alias("status"),
    )
    order_by = [
        desc("is_open"),
        desc("excess_tco2e"),
        "facility_id",
        "fuel",
        "first_month",
    ]
    return with_row_number(proposals, order_by, "priority")


def site_findings(
    portfolio: Portfolio, as_of: dt.datetime, periods: Periods
) -> DataFrame:
    """Return all report findings per listed site and period.

    Each row holds the site's standing, the emissions of its full months in the period, its energy
    findings and a `caveat`.
    """
    monthly_totals = portfolio.months
    emissions = (
        _expand_by_period(monthly_totals, periods)
        .where("is_full AND month >= start_date AND last_day(month) <= end_date")
        .groupBy(*WINDOW_KEY)
        .agg(
            F.min("month").alias("period_start"),
            last_day(F.max("month")).alias("period_end"),
            *merge_aggregates(monthly_totals),
        )
    )
    is_counted = col("is_counted")
    measures = {
        name: when(is_counted, measure) for name, measure in rounded_measures().items()
    }
    is_partial = expr("period_start != start_date OR period_end != end_date")
    caveat = when(isnull("total_tco2e"), "no_data").when(is_partial, "partial")
    standings = site_standings(portfolio, as_of).withColumnRenamed(
        "status", "feed_status"
    )
    return (
        energy_findings(
            monthly_totals, portfolio.weather, portfolio.facilities, periods
        )
        .join(emissions.withColumns(measures), list(WINDOW_KEY), "left")
        .join(standings, "facility_id")
        .withColumn("caveat", caveat)
    )


def findings_with_narrative(
    portfolio: Portfolio, as_of: dt.datetime, periods: Periods
) -> DataFrame:
    """Return `site_findings` with a `narrative` column that includes the `report_trend_sections`.

    For periods without data, `fallback_month` and `fallback_tco2e` hold the site's latest full
    month and its emissions.
    """
    sorted_sections = sort_array(collect_list(struct("fuel", "section")))["section"]
    sections = report_trend_sections(portfolio.months, portfolio, periods)
    month_emissions = struct("month", rounded_measures()["total_tco2e"].alias("tco2e"))
    full_months = portfolio.months.where("is_full AND is_counted").groupBy(
        "facility_id"
    )
    fallback = when(col("caveat") == "no_data", col("latest"))
    return (
        site_findings(portfolio, as_of, periods)
        .join(
            materialize(
                sections.groupBy(*WINDOW_KEY).agg(sorted_sections.alias("sections"))
            ),
            list(WINDOW_KEY),
        )
        .join(
            full_months.agg(max_by(month_emissions, "month").alias("latest")),
            "facility_id",
            "left",
        )
        .withColumns(
            {"fallback_month": fallback["month"], "fallback_tco2e": fallback["tco2e"]}
        )
        .withColumn("narrative", wording.narrative())
    )


def _expand_by_period(df: DataFrame, periods: Periods) -> DataFrame:
    """Repeat each site's rows for each of its periods, adding `start_date` and `end_date`."""
    if isinstance(periods, DataFrame):
        return df.join(periods, "facility_id")
    start, end = periods
    return df.withColumns({"start_date": lit(start), "end_date": lit(end)})


def _top_episodes_by_period(episodes: DataFrame, periods: Periods) -> DataFrame:
    overlaps_period = "first_month <= end_date AND last_day(last_month) >= start_date"
    return select_top_episodes(
        _expand_by_period(episodes, periods).where(overlaps_period), WINDOW_KEY
    )
