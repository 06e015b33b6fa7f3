"""Jobs that write report tables and record sign-offs. New drafts overwrite previous ones."""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wattledger.functions import utc
from wattledger.operators import (
    answers,
    closing,
    emissions,
    leaderboard,
    quality,
    reports,
)
from wattledger.portfolio import Portfolio
from wattledger.session import run_concurrently
from wattledger.sources.namespace import Namespace
from wattledger.sources.workspace import materialize

logger = logging.getLogger(__name__)

DRAFT_TABLES = ("facility_reports", "narrative_reports", "quarterly_esg_summary")


def write_facility_reports(
    portfolio: Portfolio,
    namespace: Namespace,
    as_of: dt.datetime,
    facility: str | None = None,
    period: reports.Period | None = None,
) -> DataFrame:
    """Write one draft per site to `facility_reports`, covering the last year by default.

    If `facility` is given, only that site's draft is replaced and returned.
    """
    drafts = reports.facility_report(portfolio.only(facility), as_of, period)
    return _write_drafts(namespace, "facility_reports", drafts, facility)


def write_narratives(
    portfolio: Portfolio,
    namespace: Namespace,
    as_of: dt.datetime,
    facility: str | None = None,
    period: reports.Period | None = None,
) -> DataFrame:
    """Write prose versions of the `write_facility_reports` drafts to `narrative_reports`."""
    drafts = reports.narrative_report(portfolio.only(facility), as_of, period)
    return _write_drafts(namespace, "narrative_reports", drafts, facility)


def write_portfolio_review(
    portfolio: Portfolio, namespace: Namespace, as_of: dt.datetime
) -> DataFrame:
    """Write the portfolio review tables and return the per-site results.

    Ranked sites go to `review_leaderboard`, worst gap first, and unranked sites to
    `review_data_gaps`. Portfolio-level counts and the overall trend go to `review_summary`.
    """
    standings = materialize(leaderboard.site_standings(portfolio, as_of))
    review = materialize(reports.portfolio_review(portfolio, standings, as_of))
    tables = {
        "review_leaderboard": review.where("data_gap IS NULL").orderBy("gap_rank"),
        "review_data_gaps": review.where("data_gap IS NOT NULL"),
        "review_summary": leaderboard.portfolio_summary(standings),
    }
    tasks = (partial(_write, namespace, name, df) for name, df in tables.items())
    ranked_df, unranked_df, _ = run_concurrently(namespace.spark, *tasks)
    return ranked_df.unionByName(unranked_df)


def write_esg_summary(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
    """Write `quarterly_esg_summary` with its `status` set to draft."""
    summary = emissions.quarterly_esg_summary(portfolio).withColumn(
        "status", lit(reports.DRAFT)
    )
    return _write(namespace, "quarterly_esg_summary", summary)


def write_closed_quarters(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
    """Close quarters based on the `report_signoffs` log and return every site's quarters.

    Final quarters go to `official_quarters` and drafts to `quarters_awaiting_signoff`. Each run
    overwrites both, so a quarter whose approval was withdrawn is removed from `official_quarters`.
    """
    quarters = materialize(
        closing.close_quarters(portfolio, portfolio.table("report_signoffs"))
    )
    is_final = col("status") == reports.FINAL
    official_df, pending_df = run_concurrently(
        namespace.spark,
        partial(_write, namespace, "official_quarters", quarters.where(is_final)),
        partial(
            _write, namespace, "quarters_awaiting_signoff", quarters.where(~is_final)
        ),
    )
    return official_df.unionByName(pending_df)


def write_answers(
    portfolio: Portfolio, namespace: Namespace, as_of: dt.datetime
) -> DataFrame:
    """Write `conversation_answers` with one record per row of the `questions` table."""
    answers_df = answers.answer_conversations(
        portfolio.table("questions"), portfolio, as_of
    )
    return _write(namespace, "conversation_answers", answers_df)


def write_reconciliation(portfolio: Portfolio, namespace: Namespace) -> DataFrame:
    """Write the per-site check results to `reconciliation` and return them.

    Per-check and overall results are written to `reconciliation_summary` and logged.
    Failed checks are reported but do not raise an exception.
    """
    site_checks = _write(
        namespace, "reconciliation", quality.reconcile_emissions(portfolio)
    )
    summary = _write(
        namespace, "reconciliation_summary", quality.reconciliation_summary(site_checks)
    )
    # Only one row per check is collected to the driver.
    for check, n_failed, passed in summary.collect():
        logger.info(
            "%s %s: %d sites fail", "PASS" if passed else "FAIL", check, n_failed
        )
    return site_checks


def sign_off(
    namespace: Namespace,
    report: str,
    approver: str,
    now: dt.datetime,
    facility: str | None = None,
) -> DataFrame:
    """Record approval of the stored drafts, optionally for one site, and return the new rows.

    Approved rows go to the append-only table `final_<report>`. A draft that has changed since it
    was signed off is appended alongside its earlier version; unchanged drafts are skipped.
    """
    drafts = namespace.table(report).read().withColumn("status", lit(reports.FINAL))
    if facility is not None:
        drafts = drafts.where(col("facility_id") == facility)
    final_table = namespace.table(f"final_{report}")
    if final_table.has_files():
        drafts = drafts.subtract(final_table.read().select(*drafts.columns))
    audit_cols = {"approver": lit(approver), "signed_at": utc.timestamp_lit(now)}
    approved_df = materialize(drafts.withColumns(audit_cols))
    final_table.append(approved_df)
    return approved_df


def _write_drafts(
    namespace: Namespace, name: str, drafts: DataFrame, facility: str | None
) -> DataFrame:
    table = namespace.table(name)
    if facility is None or not table.has_files():
        table.overwrite(drafts)
        return table.read()
    matches_facility = col("facility_id") == facility
    table.rewrite(drafts, kept=table.read().where(~matches_facility))
    return table.read().where(matches_facility)


def _write(namespace: Namespace, name: str, rows: DataFrame) -> DataFrame:
    table = namespace.table(name)
    table.overwrite(rows)
    return table.read()
