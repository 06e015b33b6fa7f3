"""Column expressions that format a site's report text from one row of findings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    format_string,
    initcap,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    transform,
    try_element_at,
    when,
)

DIAGNOSIS_LABELS = {
    "clean": "no anomalies",
    "insufficient_history": "trend section missing, as no month has one a year earlier to compare",
    "weather_driven": "a rise that the weather explains",
    "likely_equipment_fault": "a likely equipment fault",
    "load_growth": "steady load growth",
}
_SHAPE_DESCRIPTIONS = {
    "bounded_spike": "It then returned to normal.",
    "open_spike": "It has not been seen to return to normal.",
    "persistent_drift": "It is still climbing.",
}
_CAVEATS = {
    "partial": "Readings cover only part of the period, so only its full months are reported.",
    "no_data": "The period has no full month of usable readings, which does not mean zero.",
}
FEED_NOTES = {
    "stale": "The meter feed is stale, so the trailing year is not up to date.",
    "short_history": "There is less than a year of readings, which overstates any reduction.",
}
_FEED_CAVEATS = {
    "stale": " (but the meter feed is stale)",
    "short_history": " (but from less than a year of readings)",
}


def takeaway() -> Column:
    """Format a one-line summary of emissions, target and trend, noting any missing section."""
    coverage = when(col("caveat") == "partial", "part of the period").otherwise(
        "the period"
    )
    emissions = format_sentence("Emitted %.3f tonnes in %s", "total_tco2e", coverage)
    target = format_sentence(
        "%s, with a reduction of %.1f%% against %.1f%% required%s",
        _format_verdict(),
        "pct_reduction_so_far",
        "required_reduction_by_now_pct",
        coalesce(lookup_phrase("feed_status", _FEED_CAVEATS), lit("")),
    )
    return format_string(
        "%s; %s; %s.",
        coalesce(
            emissions, lit("Emissions section missing, as no full month is usable")
        ),
        coalesce(target, lit("target section missing, as progress cannot be judged")),
        lookup_phrase("diagnosis", DIAGNOSIS_LABELS),
    )


def narrative() -> Column:
    """Format the full report as Markdown, omitting the data quality section if it is empty."""
    name = regexp_replace(coalesce("name", lit("Unnamed site")), r"\s+", " ")
    sections = {
        "Emissions": _format_emissions_section(),
        "Trend": concat_ws("\n\n", _format_trend_section(), "sections"),
        "Target": _format_target_section(),
        "Data quality": _format_data_quality_section(),
        "Takeaway": takeaway(),
    }
    return concat_ws(
        "\n\n",
        format_string("# DRAFT: %s (%s)", name, "facility_id"),
        *(concat(lit(f"**{title}.** "), text) for title, text in sections.items()),
        lit("This draft becomes final only when a person signs it off."),
    )


def format_fuel_section() -> Column:
    """Format one fuel's paragraph: peak and lowest months, flagged months, baseline and goal."""
    usage_summary = format_sentence(
        "over %d full %s, use peaked at %.1f kWh in %s and was lowest at %.1f kWh in %s.",
        "n_months",
        when(col("n_months") == 1, "month").otherwise("months"),
        "peak_kwh",
        format_month("peak_month"),
        "low_kwh",
        format_month("low_month"),
    )
    return concat_ws(
        " ",
        format_sentence("%s:", initcap("fuel")),
        coalesce(usage_summary, lit("no full month has values.")),
        _format_flagged_months(),
        _format_baseline_and_goal(),
    )


def lookup_phrase(code_col: str, phrases: dict[str, str]) -> Column:
    """Map the code in `code_col` to its phrase, or null if there is no match."""
    phrase_map = map_from_arrays(lit(list(phrases)), lit(list(phrases.values())))
    return try_element_at(phrase_map, code_col)


def format_sentence(template: str, *values: Column | str) -> Column:
    """Format a printf-style template, returning null if any value is null."""
    all_non_null = least(lit(True), *map(isnotnull, values))
    return when(all_non_null, format_string(template, *values))


def format_month(month: Column | str) -> Column:
    """Format a date as month and year, e.g. "March 2025"."""
    return date_format(month, "MMMM yyyy")


def _format_flagged_months() -> Column:
    def format_entry(entry: Column) -> Column:
        return format_sentence(
            "%s (%+.1f%%)", format_month(entry["month"]), entry["pct_change"]
        )

    weather = format_sentence(
        "their degree-hours by %+.1f%%", col("weather_change") * 100
    )
    anomalies = format_sentence(
        "Flagged against the year before: %s. Together their use changed by %+.1f%%, and %s.",
        array_join(transform("flagged", format_entry), ", "),
        col("energy_change") * 100,
        coalesce(weather, lit("the change in weather cannot be stated")),
    )
    no_anomalies = when(
        col("is_compared"), "It shows no anomalies against the year before."
    )
    return coalesce(
        anomalies, no_anomalies, lit("No month can be compared with the year before.")
    )


def _format_baseline_and_goal() -> Column:
    def with_default(text: Column, default: str) -> Column:
        return coalesce(text, lit(default))

    baseline = format_sentence(
        "a baseline of %.3f tCO2e%s",
        "baseline_tco2e",
        with_default(format_sentence(" in %d", "baseline_year"), ""),
    )
    goal = format_sentence(
        "the goal of a %.1f%% cut%s",
        "target_reduction_pct",
        with_default(format_sentence(" by %d", "target_year"), ""),
    )
    return format_sentence(
        "For both fuels together the site has %s and %s.",
        with_default(baseline, "no baseline"),
        with_default(goal, "no reduction goal"),
    )


def _format_emissions_section() -> Column:
    summary = format_sentence(
        "From %s to %s the site emitted %.3f tCO2e. Burning %.1f kWh of gas caused %.3f tCO2e "
        "(Scope 1), and buying %.1f kWh of electricity caused %.3f tCO2e (Scope 2).",
        col("period_start").cast("string"),
        col("period_end").cast("string"),
        "total_tco2e",
        "gas_kwh",
        "scope1_tco2e",
        "electricity_kwh",
        "scope2_tco2e",
    )
    fallback = format_sentence(
        "In its latest full month, %s, the site emitted %.3f tCO2e.",
        format_month("fallback_month"),
        "fallback_tco2e",
    )
    no_data = lit("Not produced: no full month of the period has readings that count.")
    return coalesce(summary, concat_ws(" ", no_data, fallback))


def _format_trend_section() -> Column:
    first_month = format_month("first_month")
    last_month = format_month("last_month")
    recovered_after_gap = expr("shape = 'open_spike' AND has_ended")
    recovery_note = when(
        recovered_after_gap,
        "The next month is missing, but use was normal again later.",
    )
    deviation = format_sentence(
        "%s, use of %s changed by %+.1f%% against the year before. %s",
        when(
            first_month == last_month, format_sentence("In %s", first_month)
        ).otherwise(format_sentence("From %s to %s", first_month, last_month)),
        "fuel",
        col("energy_change") * 100,
        recovery_note.otherwise(lookup_phrase("shape", _SHAPE_DESCRIPTIONS)),
    )
    weather = format_sentence(
        "The degree-hours behind that fuel changed by %+.1f%%.",
        col("weather_change") * 100,
    )
    episode = format_sentence(
        "%s %s This points to %s, with %s confidence.",
        deviation,
        coalesce(weather, lit("The change in weather cannot be stated.")),
        lookup_phrase("diagnosis", DIAGNOSIS_LABELS),
        "confidence",
    )
    no_anomalies = format_sentence(
        "There are no anomalies in the %d months compared.", "months_compared"
    )
    return coalesce(
        episode,
        when(col("diagnosis") == "clean", no_anomalies),
        lit(
            "Not produced: no month can be compared with the same month a year earlier."
        ),
    )


def _format_target_section() -> Column:
    summary = format_sentence(
        "The site is %s. Its trailing year, which is not the period above, shows a reduction of "
        "%.1f%% where %.1f%% is required by now: a gap of %.1f points.",
        _format_verdict(),
        "pct_reduction_so_far",
        "required_reduction_by_now_pct",
        "gap_pp",
    )
    return coalesce(
        summary, lit("Not produced: the site lacks a usable target or readings.")
    )


def _format_data_quality_section() -> Column:
    # The three values are rounded independently, so tolerate a rounding difference of 0.001.
    has_total_mismatch = expr("abs(scope1_tco2e + scope2_tco2e - total_tco2e) > 0.0015")
    notes = concat_ws(
        " ",
        lookup_phrase("caveat", _CAVEATS),
        lookup_phrase("feed_status", FEED_NOTES),
        when(
            has_total_mismatch,
            "Readings that lack one fuel count in a scope but not in the total.",
        ),
    )
    return nullif(notes, lit(""))


def _format_verdict() -> Column:
    return when(col("on_track"), "on track").otherwise("behind target")
