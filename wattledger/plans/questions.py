"""Queries for answering user questions and lookup requests, and auditing the tool call log."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import reporting
from wattledger.operators import (
    answers,
    call_log,
    coverage,
    facilities,
    lookups,
    questions,
    totals,
)
from wattledger.operators.sql_functions import register_sql_functions
from wattledger.plans.defaults import AS_OF, YEAR_END, YEAR_START
from wattledger.plans.scratch import run_in_scratch_namespace
from wattledger.portfolio import Portfolio
from wattledger.session import run_concurrently
from wattledger.sources.readers import read_table


def resolve_facilities(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the site in each question, flagging missing, unknown or ambiguous references."""
    portfolio = Portfolio.load(spark, source)
    resolved = facilities.resolve_facilities(
        portfolio.table("questions"), portfolio.facilities
    )
    return resolved.select("question_id", "status", "n_candidates", "facility_id")


def resolve_periods(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each question's period label to an inclusive date range."""
    resolved = questions.resolve_periods(read_table(spark, source, "questions"))
    return resolved.select(
        "question_id", "grain", "start_date", "end_date", "defaulted"
    )


def conversation_focus(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each question's site and period in context, including seasons and follow-ups."""
    portfolio = Portfolio.load(spark, source)
    context = questions.conversation_focus(
        portfolio.table("questions"), portfolio.facilities
    )
    return context.drop("intent")


def answer_conversations(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Route each user question by intent and generate a text answer, with emissions by scope."""
    return run_in_scratch_namespace(
        spark, source, partial(reporting.write_answers, as_of=as_of)
    )


def answer_emissions_questions(spark: SparkSession, source: str) -> DataFrame:
    """Answer emissions questions end to end, with a fallback for missing data."""
    portfolio = Portfolio.load(spark, source)
    resolved = questions.resolve_questions(
        portfolio.table("questions"), portfolio.facilities
    )
    return answers.answer_emissions_questions(
        answers.filter_by_intent(resolved, "emissions"), portfolio
    )


def answer_energy_questions(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Answer energy questions in kWh, falling back to the latest full month if data is missing."""
    portfolio = Portfolio.load(spark, source)
    return answers.answer_energy_questions(
        _questions_for_intent(portfolio, "energy"), portfolio, as_of
    )


def answer_target_questions(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Answer target questions with a progress status, or the data gap that prevents one."""
    portfolio = Portfolio.load(spark, source)
    answered = answers.answer_target_questions(
        _questions_for_intent(portfolio, "target"), portfolio, as_of
    )
    return answered.drop("start_date", "end_date")


def answer_diagnosis_questions(spark: SparkSession, source: str) -> DataFrame:
    """Answer questions about anomalous usage with the period's top-ranked episode."""
    portfolio = Portfolio.load(spark, source)
    return answers.answer_diagnosis_questions(
        _questions_for_intent(portfolio, "diagnose"), portfolio
    )


def answer_report_questions(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Answer report requests with a draft for the requested site and period."""
    portfolio = Portfolio.load(spark, source)
    return answers.answer_report_questions(
        _questions_for_intent(portfolio, "report"), portfolio, as_of
    )


def window_coverage(
    spark: SparkSession, source: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Check whether readings cover each requested window, and give the reason if not."""
    portfolio = Portfolio.load(spark, source)
    requests = portfolio.table("window_requests")
    results = coverage.window_coverage(
        requests, portfolio.readings, portfolio.facilities, as_of
    )
    return results.select("request_id", "status", "n_readings", "n_hours")


def emissions_with_fallback(spark: SparkSession, source: str) -> DataFrame:
    """Answer emissions requests, falling back to the latest full month instead of a silent zero."""
    portfolio = Portfolio.load(spark, source)
    requests = portfolio.table("window_requests").where(
        "tool_name = 'compute_emissions'"
    )
    return coverage.emissions_with_fallback(requests, portfolio).drop(*lookups.CALL_KEY)


def answer_function_calls(spark: SparkSession, source: str) -> DataFrame:
    """Register the five lookups as SQL functions, and return a JSON response for each request."""
    portfolio = Portfolio.load(spark, source)
    responses, _ = run_concurrently(
        spark,
        lambda: lookups.answer_function_calls(
            portfolio.table("window_requests"), portfolio
        ),
        lambda: register_sql_functions(portfolio),
    )
    return responses.select("request_id", "payload", "n_entries", "headline")


def sql_functions(
    spark: SparkSession,
    source: str,
    *,
    start: dt.date = YEAR_START,
    end: dt.date = YEAR_END,
) -> DataFrame:
    """Call the four per-site SQL functions for a period and return their JSON responses."""
    portfolio = Portfolio.load(spark, source)
    register_sql_functions(portfolio, precompute=True)
    arguments = f"facility_id, DATE '{start}', DATE '{end}'"
    return portfolio.facilities.selectExpr(
        "facility_id",
        f"query_energy({arguments}) AS energy",
        f"query_weather({arguments}) AS weather",
        f"compute_emissions({arguments}) AS emissions",
        "target_progress(facility_id) AS progress",
    )


def json_payloads(
    spark: SparkSession,
    source: str,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Serialise each site's monthly energy as a JSON array, by default for its full history."""
    months = totals.monthly_energy(
        read_table(spark, source, "energy_readings"), start, end
    )
    return lookups.json_payloads(
        months, ["facility_id"], ["month", *totals.ENERGY], many=True
    )


def flag_silent_results(spark: SparkSession, source: str) -> DataFrame:
    """Flag logged results that indicate missing data: all zeros, empty, or for a future window."""
    return call_log.flag_silent_results(read_table(spark, source, "tool_calls"))


def unwrap_logged_series(spark: SparkSession, source: str) -> DataFrame:
    """Parse logged energy responses into typed monthly rows, to trace a figure to its call."""
    return call_log.unwrap_logged_series(read_table(spark, source, "tool_calls"))


def check_logged_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Parse logged emissions responses into typed columns and check that each is safe to quote."""
    return call_log.check_logged_emissions(read_table(spark, source, "tool_calls"))


def tool_call_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count calls per caller, function and month, including unknown-site and repeated calls."""
    portfolio = Portfolio.load(spark, source)
    return call_log.tool_call_audit(portfolio.table("tool_calls"), portfolio.facilities)


def _questions_for_intent(portfolio: Portfolio, intent: str) -> DataFrame:
    context = questions.conversation_focus(
        portfolio.table("questions"), portfolio.facilities
    )
    return answers.filter_by_intent(context, intent)
