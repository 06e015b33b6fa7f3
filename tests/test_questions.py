"""Test user questions and logged tool calls. All texts and responses here are synthetic."""

import json

from tests.steady_portfolio import AS_OF
from tests.tables import (
    HOUR,
    at,
    facility,
    create_df,
    collect_by_key,
    on,
    collect_sorted_tuples,
)
from wattledger.operators import call_log, questions
from wattledger.operators.answers import answer_conversations
from wattledger.operators.facilities import resolve_facilities

ASKED_AT = at("2026-01-15 10:00")
SITES = [
    facility("S-1", "Harbour Depot", "warehouse", "Lüneburg"),
    facility("S-2", "The Hill Depot", "warehouse", "Oslo"),
    facility("S-3", "İzmir HQ", None, None),
]


def create_questions_df(spark, turns):
    rows = [(n, 1, ASKED_AT + n * HOUR, *turn) for n, turn in enumerate(turns)]
    return create_df(spark, "questions", rows)


def create_tool_calls_df(spark, tool, responses, dates=(None, None)):
    rows = [
        (n, ASKED_AT, "ana", tool, ("S-1", *dates), text)
        for n, text in enumerate(responses)
    ]
    return create_df(spark, "tool_calls", rows * 2)


def envelope(result):
    return json.dumps({"columns": ["output"], "rows": [[json.dumps(result)]]})


def test_facility_must_match_every_token_in_mention(spark):
    expected = {
        "the LÜNEBURG warehouse!": ("matched", 1, "S-1"),
        "depot, hill hill": ("matched", 1, "S-2"),
        "s-3": ("matched", 1, "S-3"),
        "İZMIR": ("matched", 1, "S-3"),
        "zmir": ("unknown", 0, None),
        "luneburg": ("unknown", 0, None),
        "harbour oslo": ("unknown", 0, None),
        "depot": ("ambiguous", 2, None),
        " the? ": ("none", 0, None),
        None: ("none", 0, None),
    }
    mentions_df = create_questions_df(
        spark, [("energy", text, None) for text in expected]
    )
    actual = resolve_facilities(mentions_df, create_df(spark, "facilities", SITES))
    assert (
        collect_by_key(actual, "facility_text", "status", "n_candidates", "facility_id")
        == expected
    )


def test_period_labels_resolve_to_inclusive_date_ranges(spark):
    expected = {
        " february\t2024 ": ("month", on("2024-02-01"), on("2024-02-29")),
        "Q4 2031": ("quarter", on("2031-10-01"), on("2031-12-31")),
        "9999": ("year", on("9999-01-01"), on("9999-12-31")),
        "This Month": ("month", on("2026-01-01"), on("2026-01-31")),
        "last month": ("month", on("2025-12-01"), on("2025-12-31")),
        "": ("year", on("2025-01-01"), on("2025-12-31")),
        "Q5 2025": ("unknown", None, None),
        "in 2025": ("unknown", None, None),
        "0999": ("unknown", None, None),
    }
    actual = questions.resolve_periods(
        create_questions_df(spark, [("report", None, text) for text in expected])
    )
    assert (
        collect_by_key(actual, "period_text", "grain", "start_date", "end_date")
        == expected
    )


def test_follow_up_inherits_site_and_period_but_ambiguous_name_stays_unresolved(spark):
    session = [
        (None, None, None, "2025-12-01"),
        ("harbour", "Q1 2025", "S-1", "2025-01-01"),
        (None, None, "S-1", "2025-01-01"),
        ("depot", "whenever", None, None),
        ("", "", "S-1", "2025-01-01"),
        ("oslo", None, "S-2", "2025-01-01"),
        (None, "2024", "S-2", "2024-01-01"),
    ]
    questions_df = create_questions_df(
        spark, [("emissions", *turn[:2]) for turn in session]
    )
    actual = questions.resolve_questions(
        questions_df, create_df(spark, "facilities", SITES)
    )
    assert collect_sorted_tuples(
        actual, "question_id", "facility_id", "start_date"
    ) == [
        (n, site, start and on(start)) for n, (_, _, site, start) in enumerate(session)
    ]


def test_conversation_resolves_seasons_and_months_without_year(spark):
    session = [
        (None, None, "default", "2025-12-01", "2025-12-31"),
        ("harbour", "and April?", "stated", "2026-04-01", "2026-04-30"),
        (None, "Winter 2023", "stated", "2023-12-01", "2024-02-29"),
        (None, "may ?", "unknown", None, None),
        (None, "june", "stated", "2023-06-01", "2023-06-30"),
        ("oslo", " ", "carried", "2023-06-01", "2023-06-30"),
        ("depot", "this month so far?", "stated", "2026-01-01", "2026-01-31"),
        (None, "?", "unknown", None, None),
    ]
    questions_df = create_questions_df(
        spark, [("energy", *turn[:2]) for turn in session]
    )
    actual = questions.conversation_focus(
        questions_df, create_df(spark, "facilities", SITES)
    )
    columns = "question_id", "site_carried", "period_source", "start_date", "end_date"
    assert collect_sorted_tuples(actual, *columns) == [
        (n, n > 0 and site is None, source, start and on(start), end and on(end))
        for n, (site, _, source, start, end) in enumerate(session)
    ]


def test_month_without_year_inherits_year_across_year_boundary(spark):
    turns = [("2025-12-31 23:59", "may"), ("2026-01-01", "june")]
    rows = [
        (n, 1, at(time), "energy", None, text) for n, (time, text) in enumerate(turns)
    ]
    questions_df = create_df(spark, "questions", rows)
    facilities_df = create_df(spark, "facilities", SITES)
    actual = questions.conversation_focus(questions_df, facilities_df)
    assert collect_sorted_tuples(actual, "start_date") == [
        (on("2025-05-01"),),
        (on("2025-06-01"),),
    ]


def test_answers_all_intents_in_one_run(spark, steady):
    session = [
        ("emissions", "depot", None, "ask_facility", "Which site"),
        (
            "emissions",
            "north depot",
            "March 2025",
            "ok",
            "31.944 tCO2e, of which 6.696 from gas",
        ),
        (
            "energy",
            None,
            "and April?",
            "ok",
            "assumed the site named earlier. SPIKE, 2025-04-01",
        ),
        ("energy", "head office", None, "ok", "assumed the period named earlier"),
        (
            "energy",
            None,
            "August 2026",
            "future",
            "May 2026, had 74400.0 kWh of electricity",
        ),
        (
            "diagnose",
            "north depot",
            "spring 2025",
            "likely_equipment_fault",
            "by +61.6%",
        ),
        ("target", "retrofit", "whenever", "on_track", "20.9% where 15.0% is required"),
        ("target", "old annex", None, "stale", "No verdict"),
        ("emissions", None, "Q1 2026", "partial", "partial: readings cover only some"),
        ("emissions", None, None, "partial", "January 2026, had 21.576 tCO2e."),
        (
            "emissions",
            None,
            "May 2026",
            "fallback",
            "January 2026, had 21.576 tCO2e, of which",
        ),
        (
            "report",
            None,
            None,
            "no_data",
            "January 2026, the site emitted 21.576 tCO2e",
        ),
        ("report", None, "lately", "ask_period", "Which period"),
        ("Energy", None, None, "ask_intent", "Do you want"),
    ]
    questions_df = create_questions_df(spark, [turn[:3] for turn in session])
    actual = collect_sorted_tuples(
        answer_conversations(questions_df, steady, AS_OF),
        "question_id",
        "outcome",
        "answer",
    )
    for (_, outcome, answer), (*_, expected_outcome, expected_text) in zip(
        actual, session, strict=True
    ):
        assert outcome == expected_outcome and expected_text in answer


def test_flags_only_all_zero_and_empty_results(spark):
    zero_response = envelope({"total_tco2e": 0.0, "electricity_kwh": 0})
    responses = [
        zero_response,
        json.dumps([{"type": "text", "text": zero_response}]),
        envelope({"total_tco2e": 0.123, "electricity_kwh": 0.0}),
        envelope({}),
        None,
    ]
    flags = call_log.flag_silent_results(
        create_tool_calls_df(spark, "compute_emissions", responses)
    )
    assert collect_sorted_tuples(
        flags, "call_id", "all_zero", "empty_result", "flagged"
    ) == [
        (0, True, False, True),
        (1, True, False, True),
        (2, False, False, False),
        (3, False, True, True),
        (4, False, False, False),
    ]


def test_future_window_flag_uses_start_date_when_end_date_is_empty(spark):
    for dates, is_future in [
        (("2026-01-16", ""), True),
        (("2026-01-16", "2026-02-30"), False),
    ]:
        flags = call_log.flag_silent_results(
            create_tool_calls_df(spark, "query_energy", ["fine"], dates)
        )
        assert collect_sorted_tuples(flags, "future_window") == [(is_future,)]


def test_parses_logged_series_and_skips_malformed_responses(spark):
    series = envelope(
        [{"gas_kwh": 2, "month": "2025-01-01"}, {"month": 1, "electricity_kwh": "3"}]
    )
    responses = [
        json.dumps([{"text": series}]),
        series[:-1],
        series + "]",
        "error",
        None,
    ]
    assert collect_sorted_tuples(
        call_log.unwrap_logged_series(
            create_tool_calls_df(spark, "query_energy", responses)
        )
    ) == [
        (0, 1, on("2025-01-01"), None, 2.0),
        (0, 2, None, None, None),
    ]


def test_logged_emissions_are_valid_only_if_complete_and_consistent(spark):
    fields = "scope1_tco2e", "scope2_tco2e", "total_tco2e", "electricity_kwh", "gas_kwh"
    verdicts = {
        (1.1, 2.2, 3.302, 9, 9): "ok",
        (1.1, 2.2, 3.303, 9, 9): "scopes_differ",
        (-1, 2, 1, 9, 9): "negative",
        (0, 0, 0, 0, 0): "no_data",
        (0, 0, 0, 0.4, 0): "ok",
        (1, 2, "3", 9, 9): "unreadable",
    }
    responses = [
        *(envelope(dict(zip(fields, values))) for values in verdicts),
        "error",
        None,
    ]
    actual = call_log.check_logged_emissions(
        create_tool_calls_df(spark, "compute_emissions", responses)
    )
    expected = [*verdicts.values(), "unreadable", "unreadable"]
    assert collect_sorted_tuples(actual, "call_id", "verdict") == list(
        enumerate(expected)
    )
