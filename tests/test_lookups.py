"""Compare the JSON lookups with a brute-force reference that evaluates each call separately."""

import json

import pandas as pd
import pytest

from tests.comparison import run_reference_sql
from tests.tables import collect_by_key, on, read_pandas, collect_records
from wattledger import Portfolio
from wattledger.operators.sql_functions import register_sql_functions
from wattledger.plans import questions

HEADLINE_FIELDS = {
    "query_energy": "electricity_kwh",
    "query_weather": "heating_degree_hours",
    "compute_emissions": "total_tco2e",
    "target_progress": "current_12mo_tco2e",
}


class ReferenceLookups:
    """Reference implementation that evaluates one call at a time on raw rows, without rounding."""

    def __init__(self, folder):
        self.readings = dict(
            list(read_pandas(folder, "energy_readings").groupby("facility_id"))
        )
        self.weather = dict(list(read_pandas(folder, "weather").groupby("city")))
        self.sites = read_pandas(folder, "facilities").set_index("facility_id")
        factors = read_pandas(folder, "emission_factors")
        self.factors = factors.set_index(
            ["grid_region", "fuel"]
        ).kgco2e_per_kwh.to_dict()
        progress = run_reference_sql(folder, "target_progress")
        self.progress = {row.pop("facility_id"): row for row in progress.to_pylist()}

    def query_energy(self, site, start, end):
        pdf = self._within(self.readings.get(site), "reading_ts", start, end)
        return self._monthly(pdf, "reading_ts", ["electricity_kwh", "gas_kwh"])

    def query_weather(self, site, start, end):
        pdf = self._within(
            self.weather.get(self.sites.city.get(site)), "weather_ts", start, end
        )
        return self._monthly(
            pdf, "weather_ts", ["heating_degree_hours", "cooling_degree_hours"]
        )

    def compute_emissions(self, site, start, end):
        region = self.sites.grid_region.get(site)
        electricity_factor, gas_factor = (
            self.factors.get((region, fuel)) for fuel in ("electricity", "gas")
        )
        pdf = self._within(self.readings.get(site), "reading_ts", start, end)
        fields = [
            "scope1_tco2e",
            "scope2_tco2e",
            "total_tco2e",
            "electricity_kwh",
            "gas_kwh",
        ]
        if pdf is None or electricity_factor is None or gas_factor is None:
            return dict.fromkeys(fields, 0.0)
        scope1 = pdf.gas_kwh * gas_factor / 1000
        scope2 = pdf.electricity_kwh * electricity_factor / 1000
        values = scope1, scope2, scope1 + scope2, pdf.electricity_kwh, pdf.gas_kwh
        return {field: value.sum() for field, value in zip(fields, values)}

    def target_progress(self, site, start, end):
        return self._known(self.progress.get(site, {}))

    def _within(self, pdf, ts_col, start, end):
        if pdf is None or start is None or end is None:
            return None
        return pdf[
            pdf[ts_col].dt.floor("D").between(pd.Timestamp(start), pd.Timestamp(end))
        ]

    def _monthly(self, pdf, ts_col, sum_cols):
        series = []
        for month, group in (
            [] if pdf is None else pdf.groupby(pdf[ts_col].dt.to_period("M"))
        ):
            mean = {"avg_temp_c": group.temp_c.mean()} if "temp_c" in group else {}
            totals = group[sum_cols].sum(min_count=1).to_dict()
            series.append(self._known({"month": f"{month}-01", **mean, **totals}))
        return series

    def _known(self, fields):
        return {name: value for name, value in fields.items() if not pd.isna(value)}


def assert_rounds_to(payload, reference):
    """Assert that the payload is compact JSON matching the reference at reporting precision."""
    assert " " not in payload
    actual = json.loads(payload)
    assert type(actual) is type(reference)
    pairs = (
        zip(actual, reference, strict=True)
        if isinstance(reference, list)
        else [(actual, reference)]
    )
    for entry, expected in pairs:
        assert list(entry) == list(expected)
        for field, value in expected.items():
            decimals = 3 if field.endswith("tco2e") else 1
            if isinstance(value, float):
                assert entry[field] == round(entry[field], decimals)
                assert entry[field] == pytest.approx(value, abs=0.5001 * 10**-decimals)
            else:
                assert entry[field] == value


def test_batched_calls_match_per_call_reference(spark, folder):
    reference = ReferenceLookups(folder)
    results_df = questions.answer_function_calls(spark, folder)
    results = collect_by_key(
        results_df, "request_id", "payload", "n_entries", "headline"
    )
    requests = read_pandas(folder, "window_requests")
    assert len(results) == len(requests)
    for request_id, tool, *args in requests.itertuples(index=False):
        payload, n_entries, headline = results[request_id]
        if tool not in HEADLINE_FIELDS:
            assert (payload, n_entries, headline) == (None, None, None)
            continue
        assert_rounds_to(payload, getattr(reference, tool)(*args))
        parsed = json.loads(payload)
        latest_entry = parsed if isinstance(parsed, dict) else ({}, *parsed)[-1]
        assert (n_entries, headline) == (
            len(parsed),
            latest_entry.get(HEADLINE_FIELDS[tool]),
        )


def test_sql_functions_accept_column_arguments(spark, odd_folder):
    reference = ReferenceLookups(odd_folder)
    portfolio = Portfolio.load(spark, odd_folder)
    register_sql_functions(portfolio)
    arg_cols = ["facility_id", "start_date", "end_date"]
    calls = [
        f"{tool}({', '.join(arg_cols)}) AS {tool}" for tool in list(HEADLINE_FIELDS)[:3]
    ]
    requests = portfolio.table("window_requests").where("tool_name = 'query_weather'")
    for row in collect_records(requests.selectExpr(*arg_cols, *calls)):
        for tool in list(HEADLINE_FIELDS)[:3]:
            assert_rounds_to(
                row[tool], getattr(reference, tool)(*(row[c] for c in arg_cols))
            )


def test_sql_functions_match_reference_for_every_site(spark, odd_folder):
    reference = ReferenceLookups(odd_folder)
    year_range = (on("2025-01-01"), on("2025-12-31"))
    columns = "energy", "weather", "emissions", "progress"
    results = collect_by_key(
        questions.sql_functions(spark, odd_folder), "facility_id", *columns
    )
    assert set(results) == set(reference.sites.index)
    for site, payloads in results.items():
        for tool, payload in zip(HEADLINE_FIELDS, payloads):
            assert_rounds_to(payload, getattr(reference, tool)(site, *year_range))


def test_monthly_energy_returns_one_payload_per_site(spark, odd_folder):
    reference = ReferenceLookups(odd_folder)
    payloads = collect_by_key(
        questions.json_payloads(spark, odd_folder), "facility_id", "payload"
    )
    assert set(payloads) == set(reference.readings)
    for site, payload in payloads.items():
        assert_rounds_to(
            payload, reference.query_energy(site, on("1800-01-01"), on("2200-12-31"))
        )
    assert '"month":"2026-03-01"' in payloads["CAMPUS"]


def test_single_calls_use_reregistered_functions(spark, odd_folder, steady):
    register_sql_functions(Portfolio.load(spark, odd_folder))
    register_sql_functions(steady)

    def evaluate(sql_expr):
        return json.loads(spark.sql(f"SELECT {sql_expr}").first()[0])

    assert [site["facility_id"] for site in evaluate("list_facilities()")][:2] == [
        "COLD",
        "DRIFT",
    ]
    assert evaluate("query_energy('FLAT', '2025-01-31', DATE '2025-02-02')") == [
        {"month": "2025-01-01", "electricity_kwh": 2400, "gas_kwh": 1200},
        {"month": "2025-02-01", "electricity_kwh": 4800, "gas_kwh": 2400},
    ]
    assert evaluate("target_progress('GOOD')")["on_track"] is True
    assert evaluate("target_progress('NOWHERE')") == {}
    assert evaluate("query_weather('FLAT', '2025-02-01', '2025-01-01')") == []
    assert set(
        evaluate("compute_emissions('FLAT', '2026-08-01', '2026-08-31')").values()
    ) == {0}


def test_describe_function_includes_function_and_parameter_comments(spark, steady):
    register_sql_functions(steady)
    description = str(
        spark.sql("DESCRIBE FUNCTION EXTENDED compute_emissions").collect()
    )
    assert "Tonnes of CO2e" in description and "The last UTC day" in description


def test_facility_table_matches_list_facilities_without_shuffle(spark, steady, capsys):
    register_sql_functions(steady)
    facilities_df = spark.sql("SELECT * FROM facility_table()")
    facilities_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    expected = json.loads(spark.sql("SELECT list_facilities()").first()[0])
    assert collect_records(facilities_df.orderBy("facility_id")) == expected
