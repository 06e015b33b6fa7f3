"""Queries for findings and draft reports."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import reporting
from wattledger.operators import reports
from wattledger.operators.totals import site_months
from wattledger.periods import last_calendar_year
from wattledger.plans.defaults import AS_OF
from wattledger.plans.scratch import run_in_scratch_namespace
from wattledger.portfolio import Portfolio
from wattledger.sources.workspace import materialize


def emissions_findings(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Return each site's latest full month of emissions, target status and data quality."""
    return reports.emissions_findings(Portfolio.load(spark, source), as_of)


def energy_findings(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Return each site's top-ranked anomaly of the last calendar year, with its diagnosis."""
    portfolio = Portfolio.load(spark, source)
    months = materialize(site_months(portfolio.readings))
    period = last_calendar_year(as_of)
    findings = reports.energy_findings(
        months, portfolio.weather, portfolio.facilities, period
    )
    return findings.drop("start_date", "end_date", "has_ended")


def facility_report(
    spark: SparkSession,
    source: str,
    *,
    as_of: dt.datetime = AS_OF,
    facility: str | None = None,
    period: reports.Period | None = None,
) -> DataFrame:
    """Generate each site's draft report, by default for the last calendar year."""
    job = partial(
        reporting.write_facility_reports, as_of=as_of, facility=facility, period=period
    )
    return run_in_scratch_namespace(spark, source, job)


def narrative_report(
    spark: SparkSession,
    source: str,
    *,
    as_of: dt.datetime = AS_OF,
    facility: str | None = None,
    period: reports.Period | None = None,
) -> DataFrame:
    """Render each site's findings as text for approval, by default for the last calendar year."""
    job = partial(
        reporting.write_narratives, as_of=as_of, facility=facility, period=period
    )
    return run_in_scratch_namespace(spark, source, job)


def report_trend_sections(
    spark: SparkSession,
    source: str,
    *,
    as_of: dt.datetime = AS_OF,
    facility: str | None = None,
) -> DataFrame:
    """Summarise last year by site and fuel: peak, low and flagged months, baseline and target."""
    portfolio = Portfolio.load(spark, source).only(facility)
    months = site_months(portfolio.readings)
    period = last_calendar_year(as_of)
    return reports.report_trend_sections(months, portfolio, period).drop(
        "start_date", "end_date"
    )


def portfolio_review(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Generate the portfolio review: site ranking, worst performers, anomalies and data gaps."""
    return run_in_scratch_namespace(
        spark, source, partial(reporting.write_portfolio_review, as_of=as_of)
    )


def maintenance_proposals(spark: SparkSession, source: str) -> DataFrame:
    """Likely equipment faults to check, dated, costed in tonnes and in order of priority."""
    return reports.maintenance_proposals(Portfolio.load(spark, source))


def quarterly_esg_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return total quarterly emissions by scope, the prior-year value and the estimated portion."""
    return run_in_scratch_namespace(spark, source, reporting.write_esg_summary).drop(
        "status"
    )


def close_quarters(spark: SparkSession, source: str) -> DataFrame:
    """Mark each site's quarters as final if approved reports cover every day, otherwise draft."""
    return run_in_scratch_namespace(spark, source, reporting.write_closed_quarters)
