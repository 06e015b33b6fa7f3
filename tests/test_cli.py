"""End-to-end CLI tests, from loading a namespace to generating reports."""

import json
import uuid

import pytest

from tests.comparison import run_reference_sql
from tests.tables import collect_by_key, on, collect_sorted_tuples
from wattledger import Namespace
from wattledger.cli import main


@pytest.fixture(scope="module")
def stored(spark, odd_folder):
    name = f"cli_{uuid.uuid4().hex}"
    main(
        f"load --mode seed --namespace {name} --as-of 2026-03-28 --source {odd_folder}".split()
    )
    return Namespace(spark, name)


@pytest.fixture
def run(stored, capsys):
    def run_job(*args):
        main([*args, "--namespace", stored.name])
        return capsys.readouterr().out

    return run_job


def test_validates_appends_merges_and_repairs_feeds(run, stored, odd_folder):
    assert "unknown_facility" in run("validate", "--feeds", odd_folder)
    row_counts = [stored.read("energy_readings").count()]
    run(
        "load",
        "--mode",
        "append",
        "--source",
        odd_folder,
        "--as-of",
        "2026-04-04 09:07",
    )
    row_counts.append(stored.read("energy_readings").count())
    run("merge-late", "--feeds", odd_folder)
    assert row_counts[0] < row_counts[1] < stored.read("energy_readings").count()

    run("repair-weather")
    weather_df = stored.read("weather")
    assert (
        weather_df.count() == weather_df.select("city", "weather_ts").distinct().count()
    )


def test_report_accepts_free_text_facility_and_period(run, stored):
    run(
        "report",
        "--facility",
        "the north depot",
        "--period",
        "Q2 2025",
        "--as-of",
        "2026-03-28",
    )
    reports = collect_sorted_tuples(
        stored.read("facility_reports"), "facility_id", "period_start", "period_end"
    )
    assert reports == [("FAULTY", on("2025-04-01"), on("2025-06-30"))]

    run(
        "sign-off", "facility_reports", "--approver", "ana", "--facility", "north depot"
    )
    final_reports = collect_sorted_tuples(
        stored.read("final_facility_reports"), "facility_id", "status", "approver"
    )
    assert final_reports == [("FAULTY", "FINAL", "ana")]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["report", "--facility", "depot"], "fits 2 sites"),
        (["report", "--period", "lately"], "is not a period"),
        (["merge-late"], "needs --feeds"),
        (["reconcile", "--strict"], "Reconciliation failed"),
    ],
)
def test_failing_job_exits_with_error_message(run, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(*arguments)


def test_stream_processes_available_data_and_terminates(run, stored, odd_folder):
    run("stream", "guard_counts", "--feeds", odd_folder)
    expected = run_reference_sql(odd_folder, "stream_guard_counts")
    assert stored.read("guard_counts").count() == expected.num_rows


def test_query_writes_result_to_output_path(spark, steady_folder, tmp_path):
    output_path = str(tmp_path / "march")
    args = "--start 2025-03-01 --end 2025-03-31 --facility SPIKE --format csv".split()
    main(
        [
            "query",
            "period_emissions",
            "--source",
            steady_folder,
            "--output",
            output_path,
            *args,
        ]
    )
    output_df = spark.read.csv(output_path, header=True)
    assert collect_by_key(output_df, "facility_id", "total_tco2e") == {
        "SPIKE": "31.944"
    }


def test_query_rejects_unsupported_option(spark, steady_folder):
    with pytest.raises(SystemExit, match="doesn't take: facility"):
        main(
            [
                "query",
                "emissions_rollup",
                "--source",
                steady_folder,
                "--facility",
                "FLAT",
            ]
        )


def test_sql_command_can_call_lookup_functions(spark, steady_folder, capsys):
    main(["sql", "--source", steady_folder, "SELECT target_progress('GOOD') AS answer"])
    answer = capsys.readouterr().out.splitlines()[3].strip("|")
    assert json.loads(answer)["pct_reduction_so_far"] == 20.9
