"""Resolve free-text questions to sites and date ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    expr,
    isnotnull,
    lit,
    make_date,
    regexp_replace,
    when,
)

from wattledger.functions import utc
from wattledger.functions.text import (
    parse_period_label,
    parse_extended_period_label,
    normalize_label,
)
from wattledger.operators.facilities import resolve_facilities
from wattledger.operators.ordering import forward_fill
from wattledger.sources.workspace import materialize

_TURN_ORDER = ["asked_at", "question_id"]


def resolve_periods(questions: DataFrame) -> DataFrame:
    """Parse `period_text` into a `grain` and an inclusive date range, relative to `asked_at`.

    Blank text is flagged as `defaulted` and resolves to last year for reports, otherwise to last
    month. Unrecognized text gets the grain `unknown` and null dates.
    """
    is_blank = col("typed") == ""
    default_label = when(col("intent") == "report", "last year").otherwise("last month")
    return (
        questions.withColumn("typed", normalize_label("period_text"))
        .withColumn("label", when(is_blank, default_label).otherwise(col("typed")))
        .withColumn("period", parse_period_label(col("label"), utc.to_date("asked_at")))
        .select(
            *questions.columns,
            coalesce("period.grain", lit("unknown")).alias("grain"),
            "period.start_date",
            date_sub(add_months("period.start_date", "period.months"), 1).alias(
                "end_date"
            ),
            is_blank.alias("defaulted"),
        )
    )


def resolve_questions(questions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the site and date range for each question, or null where they can't be resolved.

    A follow-up that omits the site or period inherits the one last specified in its session. An
    unknown or ambiguous site resolves to null rather than falling back to an earlier one.
    """
    resolved = resolve_periods(resolve_facilities(questions, facilities)).selectExpr(
        "question_id",
        "session_id",
        "asked_at",
        "intent",
        "status IN ('matched', 'none') AS follows_focus",
        "defaulted",
        "struct(start_date, end_date) AS dates",
        "facility_id AS site_in_focus",
        "if(defaulted OR start_date IS NULL, NULL, struct(start_date, end_date)) AS dates_in_focus",
    )
    filled = forward_fill(
        resolved, "session_id", _TURN_ORDER, ["site_in_focus", "dates_in_focus"]
    )
    return filled.selectExpr(
        "question_id",
        "intent",
        "if(follows_focus, site_in_focus, NULL) AS facility_id",
        "if(defaulted, coalesce(dates_in_focus, dates), dates) AS dates",
    ).select("question_id", "intent", "facility_id", "dates.*")


def conversation_focus(questions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Like `resolve_questions`, but with support for conversational period expressions.

    Besides the standard labels, this accepts seasons, "this month so far" and follow-ups such as
    "and April?". A month without a year uses the year of the last stated period, falling back to
    the year it was asked in. `site_carried` flags a site inherited from an earlier question, and
    `period_source` is one of `stated`, `carried`, `default` or `unknown`.
    """
    turns = materialize(
        resolve_periods(resolve_facilities(questions, facilities))
        .drop("facility_text")
        .withColumn("period_text", normalize_label("period_text"))
        .withColumn("period_text", regexp_replace("period_text", r"\Aand |\?\z", ""))
        .withColumn(
            "stated",
            parse_extended_period_label(col("period_text"), utc.to_date("asked_at")),
        )
    )
    # Seed the forward fill with a row that sorts before all of a session's turns. It holds the year
    # in which the session first asked about a month without specifying a year.
    seed_rows = (
        turns.where("stated IS NOT NULL AND stated.year IS NULL")
        .groupBy("session_id")
        .agg(F.min(utc.to_year("asked_at")).alias("year"))
    )
    context_cols = {
        "site": col("facility_id"),
        "period": col("stated"),
        "year": col("stated.year"),
    }
    seeded_turns = turns.withColumns(context_cols).unionByName(
        seed_rows, allowMissingColumns=True
    )
    filled = forward_fill(seeded_turns, "session_id", _TURN_ORDER, list(context_cols))

    period_source = (
        when(isnotnull("stated"), "stated")
        .when(~col("defaulted"), "unknown")
        .when(isnotnull("period"), "carried")
        .otherwise("default")
    )
    start = when(
        period_source.isin("stated", "carried"),
        make_date("year", "period.month", lit(1)),
    )
    end = date_sub(add_months(start, "period.months"), 1)
    return filled.where("question_id IS NOT NULL").select(
        "question_id",
        "intent",
        expr("if(status IN ('matched', 'none'), site, NULL) AS facility_id"),
        expr("status = 'none' AND site IS NOT NULL AS site_carried"),
        coalesce(start, "start_date").alias("start_date"),
        coalesce(end, "end_date").alias("end_date"),
        period_source.alias("period_source"),
    )
