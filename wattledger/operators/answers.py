"""Answer user questions for each supported intent.

`asked` is a materialized DataFrame of questions with their resolved site and dates. If the site or
period is unresolved, the `outcome` is `ask_facility` or `ask_period` and the metrics are null.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    last_day,
    max_by,
    struct,
    when,
)

from wattledger.functions import replies
from wattledger.functions.energy import round_half_up
from wattledger.operators.coverage import emissions_with_fallback, window_coverage
from wattledger.operators.leaderboard import site_standings
from wattledger.operators.questions import conversation_focus
from wattledger.operators.reports import energy_findings, findings_with_narrative
from wattledger.operators.requests import WINDOW_KEY, answer_distinct_requests
from wattledger.operators.totals import ENERGY, TONNES
from wattledger.portfolio import Portfolio
from wattledger.session import run_concurrently
from wattledger.sources.workspace import materialize


def filter_by_intent(questions: DataFrame, intent: str) -> DataFrame:
    """Filter resolved questions to one intent and materialize them for use as `asked`."""
    return materialize(
        questions.where(col("intent") == intent).select("question_id", *WINDOW_KEY)
    )


def answer_emissions_questions(asked: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Answer emissions questions using `emissions_with_fallback`."""
    answers = emissions_with_fallback(asked, portfolio)
    return _mask_unresolved_answers(
        answers, ["total_tco2e", "fallback_month", "fallback_tco2e"]
    )


def answer_energy_questions(
    asked: DataFrame, portfolio: Portfolio, as_of: dt.datetime
) -> DataFrame:
    """Answer energy use questions in kWh, with the window's coverage status as the `outcome`.

    If the status is not `ok`, the site's latest full month is included as a fallback.
    """
    month_totals = struct(
        "month", *(round_half_up(column, 1).alias(column) for column in ENERGY)
    )
    fallback_cols = {
        f"fallback_{name}": col("latest")[name] for name in ("month", *ENERGY)
    }

    def get_latest_full_months(_: DataFrame) -> DataFrame:
        full_months = portfolio.months.where("is_full")
        return full_months.groupBy("facility_id").agg(
            max_by(month_totals, "month").alias("latest")
        )

    coverage = window_coverage(
        asked, portfolio.readings, portfolio.facilities, as_of, sums=ENERGY
    )
    answers = (
        answer_distinct_requests(
            materialize(coverage), ["facility_id"], get_latest_full_months
        )
        .withColumn("latest", when(col("status") != "ok", col("latest")))
        .withColumns(
            {column: round_half_up(column, 1) for column in ENERGY} | fallback_cols
        )
    )
    return _mask_unresolved_answers(
        answers.withColumnRenamed("status", "outcome"), [*ENERGY, *fallback_cols]
    )


def answer_target_questions(
    asked: DataFrame, portfolio: Portfolio, as_of: dt.datetime
) -> DataFrame:
    """Answer target questions with `on_track`, `behind`, or the data gap that prevents a verdict.

    Progress is always measured over the trailing year, so any period in the question is ignored.
    """
    verdicts = site_standings(portfolio, as_of).selectExpr(
        "facility_id",
        "coalesce(data_gap, if(on_track, 'on_track', 'behind')) AS outcome",
        "pct_reduction_so_far",
        "required_reduction_by_now_pct",
        "gap_pp",
    )
    return (
        asked.join(materialize(verdicts), "facility_id", "left")
        .select(*asked.columns, *verdicts.columns[1:])
        .fillna({"outcome": "ask_facility"})
    )


def answer_diagnosis_questions(asked: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Answer anomaly questions with the diagnosis of the top episode in the period.

    With no episode, the `outcome` is `clean`, or `insufficient_history` if no month is comparable.
    """
    result_cols = [
        "fuel",
        "first_month",
        "last_month",
        "energy_change",
        "weather_change",
        "confidence",
    ]

    def diagnose_windows(windows: DataFrame) -> DataFrame:
        return (
            energy_findings(
                portfolio.months, portfolio.weather, portfolio.facilities, windows
            )
            .withColumn("confidence", expr("if(n_episodes > 0, confidence, NULL)"))
            .selectExpr(*WINDOW_KEY, "diagnosis AS outcome", *result_cols)
        )

    return _mask_unresolved_answers(
        answer_distinct_requests(asked, WINDOW_KEY, diagnose_windows), result_cols
    )


def answer_report_questions(
    asked: DataFrame, portfolio: Portfolio, as_of: dt.datetime
) -> DataFrame:
    """Answer report requests with a draft `narrative` for the requested site and period.

    The `outcome` is the report's caveat (`partial` or `no_data`), or `ok` if it has none. If there
    is no data, the site's latest full month is included as a fallback.
    """
    result_cols = ["total_tco2e", "diagnosis", "gap_pp", "on_track"]
    result_cols += ["fallback_month", "fallback_tco2e", "narrative"]

    def build_reports(windows: DataFrame) -> DataFrame:
        reports = findings_with_narrative(portfolio, as_of, windows)
        return reports.selectExpr(
            *WINDOW_KEY, "coalesce(caveat, 'ok') AS outcome", *result_cols
        )

    return _mask_unresolved_answers(
        answer_distinct_requests(asked, WINDOW_KEY, build_reports), result_cols
    )


def answer_conversations(
    questions: DataFrame, portfolio: Portfolio, as_of: dt.datetime
) -> DataFrame:
    """Route each question by intent and return its `outcome` and a natural-language `answer`.

    Sites and dates are resolved by `conversation_focus`. An unknown intent gives `ask_intent`.
    Emissions answers also include tonnes by scope and the date range they cover: the requested
    period or, for a `fallback`, the site's latest full month.
    """
    resolved = materialize(conversation_focus(questions, portfolio.facilities))
    # The intent handlers run concurrently and share these monthly totals.
    shared_portfolio = portfolio.with_months(
        portfolio.monthly_totals(portfolio.readings)
    )
    handlers = {
        "emissions": (_answer_by_scope, replies.emissions),
        "energy": (partial(answer_energy_questions, as_of=as_of), replies.energy),
        "target": (partial(answer_target_questions, as_of=as_of), replies.target),
        "diagnose": (answer_diagnosis_questions, replies.diagnosis),
        "report": (partial(answer_report_questions, as_of=as_of), replies.report),
    }
    emissions_cols = ("answered_start", "answered_end", *TONNES)

    def answer_intent(intent: str) -> DataFrame:
        handler, format_reply = handlers[intent]
        intent_answers = handler(filter_by_intent(resolved, intent), shared_portfolio)
        extra_cols = emissions_cols if intent == "emissions" else ()
        return materialize(
            intent_answers.select(
                "question_id", "outcome", format_reply().alias("reply"), *extra_cols
            )
        )

    answer_dfs = run_concurrently(
        questions.sparkSession, *(partial(answer_intent, intent) for intent in handlers)
    )
    answers = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), answer_dfs
    )
    return (
        resolved.join(answers, "question_id", "left")
        .fillna({"outcome": "ask_intent"})
        .select(
            "question_id",
            *WINDOW_KEY,
            "outcome",
            *emissions_cols,
            replies.complete().alias("answer"),
        )
    )


def _answer_by_scope(asked: DataFrame, portfolio: Portfolio) -> DataFrame:
    def value_or_fallback(column: str, fallback: Column) -> Column:
        outcome = col("outcome")
        has_readings = outcome.isin("ok", "partial")
        return when(has_readings, col(column)).when(outcome == "fallback", fallback)

    fallback_cols = ["fallback_scope1_tco2e", "fallback_scope2_tco2e", "fallback_tco2e"]
    emissions = emissions_with_fallback(asked, portfolio, by_scope=True)
    return _mask_unresolved_answers(
        emissions, [*TONNES, "fallback_month", *fallback_cols]
    ).withColumns(
        {
            "answered_start": value_or_fallback("start_date", col("fallback_month")),
            "answered_end": value_or_fallback("end_date", last_day("fallback_month")),
            **{
                column: value_or_fallback(column, col(fallback))
                for column, fallback in zip(TONNES, fallback_cols)
            },
        }
    )


def _mask_unresolved_answers(
    answers: DataFrame, result_cols: Sequence[str]
) -> DataFrame:
    clarification = when(isnull("facility_id"), "ask_facility").when(
        isnull("start_date"), "ask_period"
    )
    return answers.select(
        "question_id",
        *WINDOW_KEY,
        coalesce(clarification, "outcome").alias("outcome"),
        *(
            when(clarification.isNull(), col(column)).alias(column)
            for column in result_cols
        ),
    )
