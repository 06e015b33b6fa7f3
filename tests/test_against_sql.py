"""Compare every query expressible in SQL with its reference SQL, on sample and edge-case data."""

from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tests.physical_plans import assert_no_bottleneck, get_executed_plan, written_plans
from tests.tables import on
from wattledger.plans import sql
from wattledger.plans.catalog import discover_queries

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def runs(spark, folder, side_by_side):
    """Run each query, capturing its rows and the physical plans of its result and any writes."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        plans.append(get_executed_plan(result_df))
        return result_df.toArrow()

    with written_plans() as plans:
        return SimpleNamespace(results=side_by_side(run_query), plans=plans)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if sql.has_sql_statement(name)]
)
def test_query_matches_reference_sql(runs, folder, name):
    expected = run_reference_sql(folder, name)
    assert expected.num_rows > 0
    assert_same_rows(runs.results[name].result(), expected)


def test_query_plans_have_no_bottlenecks_on_non_empty_tables(runs):
    for plan in runs.plans:
        assert_no_bottleneck(plan)


def test_facility_report_metrics_match_reference_sql(spark, folder):
    expected = run_reference_sql(folder, "facility_report_figures")
    report_df = QUERIES["facility_report"](spark, folder)
    assert_same_rows(report_df.drop("takeaway").toArrow(), expected)


def test_report_answers_match_reference_sql_and_include_totals_in_narrative(
    spark, folder
):
    answers = QUERIES["answer_report_questions"](spark, folder).toArrow()
    expected = run_reference_sql(folder, "report_answer_figures")
    assert_same_rows(answers.drop_columns("narrative"), expected)
    for answer in answers.to_pylist():
        assert (answer["narrative"] is None) == answer["outcome"].startswith("ask_")
        if answer["total_tco2e"] is not None:
            assert f"emitted {answer['total_tco2e']:.3f} tCO2e" in answer["narrative"]


def test_conversation_answers_match_reference_sql_and_include_totals_in_text(
    spark, folder
):
    answers = QUERIES["answer_conversations"](spark, folder).toArrow()
    assert_same_rows(
        answers.drop_columns("answer"),
        run_reference_sql(folder, "conversation_figures"),
    )
    for row in answers.to_pylist():
        assert row["answer"] and "null" not in row["answer"]
        assert (row["facility_id"] or "no site") in row["answer"] or "ask_" in row[
            "outcome"
        ]
        if row["total_tco2e"] is not None:
            assert f"{row['total_tco2e']:.3f} tCO2e" in row["answer"]


def test_trend_sections_match_reference_sql_and_list_flagged_months(spark, folder):
    sections = QUERIES["report_trend_sections"](spark, folder).toArrow()
    assert_same_rows(
        sections.drop_columns("section"), run_reference_sql(folder, "trend_figures")
    )
    for row in sections.to_pylist():
        assert "baseline" in row["section"] and "null" not in row["section"]
        for month in filter(None, (row["flagged_months"] or "").split(",")):
            assert f"{on(f'{month}-01'):%B %Y} (" in row["section"]
