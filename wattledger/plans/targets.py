"""Progress against reduction targets, and the rankings derived from it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import emissions, leaderboard, targets
from wattledger.plans.defaults import AS_OF
from wattledger.portfolio import Portfolio
from wattledger.sources.readers import read_table
from wattledger.sources.schemas import SCHEMAS
from wattledger.sources.workspace import materialize


def trailing_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return the readings in each site's trailing year, with that year's end timestamp."""
    readings_df = read_table(spark, source, "energy_readings")
    trailing_df = targets.trailing_readings(
        readings_df, materialize(targets.latest_readings(readings_df))
    )
    return trailing_df.select(*SCHEMAS["energy_readings"], "as_of_ts")


def attach_targets(spark: SparkSession, source: str) -> DataFrame:
    """Join annual emissions to site targets, keeping only the sites that have a target."""
    portfolio = Portfolio.load(spark, source)
    annual_df = emissions.emissions_by_period(portfolio, ["year"])
    emissions_df = annual_df.selectExpr(
        "facility_id", "year(period_start) AS year", "total_tco2e"
    )
    return targets.join_targets(emissions_df, portfolio.targets)


def target_progress(
    spark: SparkSession, source: str, *, facility: str | None = None
) -> DataFrame:
    """Compare each site's trailing-year emissions with its baseline and target trajectory."""
    return targets.target_progress(Portfolio.load(spark, source).only(facility))


def target_progress_dated(spark: SparkSession, source: str) -> DataFrame:
    """Compute `target_progress` using effective-dated emission factors.

    `n_uncovered` counts the readings that had no dated factor and fell back to the current one.
    """
    progress_df = targets.site_progress(
        Portfolio.load(spark, source, dated_factors=True)
    )
    metric_columns = *targets.TARGET_COLUMNS, *targets.VERDICT_COLUMNS, "n_uncovered"
    return progress_df.select("facility_id", *metric_columns)


def org_target_progress(spark: SparkSession, source: str) -> DataFrame:
    """Compare the organisation's trailing-year emissions with its organisation-wide target."""
    return targets.org_target_progress(Portfolio.load(spark, source))


def progress_history(
    spark: SparkSession, source: str, *, facility: str | None = None
) -> DataFrame:
    """Return each site's trailing-year emissions and target status as of each month."""
    return targets.progress_history(Portfolio.load(spark, source).only(facility))


def above_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Return the sites whose current emissions exceed their baseline, worst first."""
    return targets.above_baseline(Portfolio.load(spark, source))


def org_gap_contributors(spark: SparkSession, source: str) -> DataFrame:
    """Return each site's excess over its target trajectory and cumulative share of total excess."""
    return targets.org_gap_contributors(Portfolio.load(spark, source))


def target_leaderboard(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Rank sites by how far they lag their target trajectory; sites with data gaps are unranked."""
    standings_df = leaderboard.site_standings(Portfolio.load(spark, source), as_of)
    return leaderboard.target_leaderboard(standings_df)


def worst_offenders(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Compare 12 months of energy and weather year over year for the two sites furthest behind."""
    return leaderboard.worst_offenders(Portfolio.load(spark, source), as_of)


def portfolio_summary(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Count the sites that are on track, behind or without usable data, with the overall trend."""
    standings_df = leaderboard.site_standings(Portfolio.load(spark, source), as_of)
    return leaderboard.portfolio_summary(standings_df)
