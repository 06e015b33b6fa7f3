"""Column expressions that format the reply to a user question from one row of metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, when

from wattledger.functions.wording import (
    DIAGNOSIS_LABELS,
    FEED_NOTES,
    format_month,
    lookup_phrase,
    format_sentence,
)

_CLARIFICATION_PROMPTS = {
    "ask_intent": "Do you want emissions, energy use, target progress, a diagnosis or a report?",
    "ask_facility": "Which site do you mean? Give its id, or words that fit only one site.",
    "ask_period": "Which period do you mean? Name a month, quarter or season and its year.",
}
_ASSUMED_PERIOD_NOTES = {
    "carried": "I assumed the period named earlier.",
    "default": "No period was named, so I assumed this one.",
}
_COVERAGE_NOTES = {
    "partial": "This is partial: readings cover only some of the period.",
    "stale_feed": "This is partial at best: the meter feed stopped before the period's end.",
    "future": "The period lies in the future.",
    "pre_history": "The period ends before the site's first reading.",
}
_NO_DATA_MESSAGE = "There are no usable readings, which does not mean zero."
_VERDICT_LABELS = {"on_track": "On track", "behind": "Behind target"}
_NO_VERDICT_MESSAGES = {
    **FEED_NOTES,
    "no_data": _NO_DATA_MESSAGE,
    "no_progress": "The site lacks a usable target or emission factors.",
}
_NO_EPISODE_MESSAGES = {
    "clean": "There are no anomalies against the year before.",
    "insufficient_history": "No full month can be compared with the same month a year earlier.",
}


def emissions() -> Column:
    """Format tCO2e by scope. Partial totals are labelled and shown with the latest full month."""
    breakdown = format_sentence(
        "%.3f tCO2e, of which %.3f from gas (Scope 1) and %.3f from electricity (Scope 2)",
        "total_tco2e",
        "scope1_tco2e",
        "scope2_tco2e",
    )
    has_readings = col("outcome").isin("ok", "partial")
    fallback = when(
        has_readings, format_sentence("%.3f tCO2e", "fallback_tco2e")
    ).otherwise(breakdown)
    return _format_period_reply(
        when(has_readings, format_sentence("It emitted %s.", breakdown)).otherwise(
            _NO_DATA_MESSAGE
        ),
        lookup_phrase("outcome", _COVERAGE_NOTES),
        _format_fallback(fallback),
    )


def energy() -> Column:
    """Format the kWh of each fuel that has data, with a note if period coverage is incomplete."""

    def format_usage(prefix: str) -> Column:
        electricity = format_sentence(
            "%.1f kWh of electricity", f"{prefix}electricity_kwh"
        )
        gas = format_sentence("%.1f kWh of gas", f"{prefix}gas_kwh")
        return nullif(concat_ws(" and ", electricity, gas), lit(""))

    return _format_period_reply(
        coalesce(
            format_sentence("It used %s.", format_usage("")), lit(_NO_DATA_MESSAGE)
        ),
        lookup_phrase("outcome", _COVERAGE_NOTES),
        _format_fallback(format_usage("fallback_")),
    )


def target() -> Column:
    """Format the target verdict for the trailing year, or the reason it is unavailable."""
    verdict = format_sentence(
        "%s, with a reduction of %.1f%% where %.1f%% is required by now.",
        lookup_phrase("outcome", _VERDICT_LABELS),
        "pct_reduction_so_far",
        "required_reduction_by_now_pct",
    )
    no_verdict = format_sentence(
        "No verdict. %s", lookup_phrase("outcome", _NO_VERDICT_MESSAGES)
    )
    return format_sentence(
        "%s, trailing year. %s", "facility_id", coalesce(verdict, no_verdict)
    )


def diagnosis() -> Column:
    """Format the primary anomaly episode and the corresponding change in degree-hours."""
    episode = format_sentence(
        "From %s to %s, %s use changed by %+.1f%% against the year before, and %s. "
        "This points to %s, with %s confidence.",
        format_month("first_month"),
        format_month("last_month"),
        "fuel",
        col("energy_change") * 100,
        coalesce(
            format_sentence("its degree-hours by %+.1f%%", col("weather_change") * 100),
            lit("the change in weather cannot be stated"),
        ),
        lookup_phrase("outcome", DIAGNOSIS_LABELS),
        "confidence",
    )
    return _format_period_reply(
        coalesce(episode, lookup_phrase("outcome", _NO_EPISODE_MESSAGES))
    )


def report() -> Column:
    """Format a reply containing the draft narrative report."""
    return _format_period_reply(
        format_sentence("Here is the draft report.%n%n%s", "narrative")
    )


def complete() -> Column:
    """Return a clarification prompt if needed, otherwise `reply` prefixed with any assumptions."""
    uses_period = col("intent") != "target"
    answer = concat_ws(
        " ",
        when(col("site_carried"), "I assumed the site named earlier."),
        when(uses_period, lookup_phrase("period_source", _ASSUMED_PERIOD_NOTES)),
        "reply",
    )
    return coalesce(lookup_phrase("outcome", _CLARIFICATION_PROMPTS), answer)


def _format_period_reply(*sentences: Column) -> Column:
    dates = (col(col_name).cast("string") for col_name in ("start_date", "end_date"))
    return concat_ws(
        " ", format_sentence("%s, %s to %s.", "facility_id", *dates), *sentences
    )


def _format_fallback(metrics_text: Column) -> Column:
    return format_sentence(
        "Its latest full month, %s, had %s.",
        format_month("fallback_month"),
        metrics_text,
    )
