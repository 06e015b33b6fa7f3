"""Lookups that return JSON, called individually from SQL or in batch from a table of calls.

Both modes share the same definitions. When no data matches, a series is `[]`, emissions are zeros
and progress is `{}`; use `coverage` to distinguish these defaults from real results.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from wattledger.functions.energy import round_half_up_sql
from wattledger.operators import targets
from wattledger.operators.emissions import REPORTED_PLACES
from wattledger.operators.prefilter import likely_matches
from wattledger.operators.requests import (
    WINDOW_KEY,
    PeriodTotals,
    answer_distinct_requests,
)
from wattledger.operators.totals import DEGREE_HOURS, ENERGY
from wattledger.operators.weather import daily_weather
from wattledger.portfolio import Portfolio
from wattledger.session import run_concurrently
from wattledger.sources.workspace import materialize

CALL_KEY = ("tool_name", *WINDOW_KEY)
PROGRESS_FIELDS = (*targets.TARGET_COLUMNS, *targets.VERDICT_COLUMNS)

# Payload fields for each lookup, as SQL aggregates over daily or monthly totals.
ENERGY_FIELDS = {column: round_half_up_sql(f"sum({column})", 1) for column in ENERGY}
WEATHER_FIELDS = {
    "avg_temp_c": round_half_up_sql("try_divide(sum(temp_sum), sum(n_temps))", 1),
    **{column: round_half_up_sql(f"sum({column})", 1) for column in DEGREE_HOURS},
}
EMISSIONS_FIELDS = {
    column: round_half_up_sql(
        f"zeroifnull(sum(if(is_counted, {column}, NULL)))", decimals
    )
    for column, decimals in REPORTED_PLACES.items()
}


def json_payloads(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], many: bool = False
) -> DataFrame:
    """Return one compact JSON `payload` per key, omitting null fields.

    By default each key must have one row, which is serialized as an object. With `many`, its rows
    are serialized as an array sorted by the first field. The array is held in a single value, so it
    is intended for short series such as a site's monthly totals.
    """
    if many:
        return df.groupBy(*keys).agg(
            to_json(_collect_sorted_series(fields)).alias("payload")
        )
    return df.select(*keys, to_json(struct(*fields)).alias("payload"))


def answer_function_calls(requests: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Add the JSON `payload`, `n_entries` and a `headline` metric to each requested call.

    All three are null if `tool_name` isn't one of the four site-level lookups.
    """

    def compute_answers(calls: DataFrame) -> DataFrame:
        tasks = (
            partial(handler, calls, portfolio)
            for handler in (_answer_from_readings, _answer_from_weather)
        )
        return reduce(
            DataFrame.unionByName, run_concurrently(calls.sparkSession, *tasks)
        )

    # `target_progress` ignores dates, so null them out to deduplicate otherwise identical calls.
    uses_dates = col("tool_name") != "target_progress"
    calls = requests.select(
        struct("*").alias("request"),
        "tool_name",
        "facility_id",
        *(
            when(uses_dates, col(date)).alias(date)
            for date in ("start_date", "end_date")
        ),
    )
    answered = answer_distinct_requests(calls, CALL_KEY, compute_answers)
    return answered.withColumn("answer", coalesce("answer", _empty_answer())).select(
        "request.*", "answer.*"
    )


def _answer_from_readings(calls: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Answer the energy, emissions and progress calls from one shared set of totals."""
    readings = likely_matches(portfolio.readings, calls.select("facility_id"))
    totals = PeriodTotals(portfolio.daily_totals(readings), "facility_id")
    progress = targets.target_progress(portfolio.with_months(totals.months))
    energy = totals.pieces(_filter_by_tool(calls, "query_energy"))
    emissions = _aggregate_fields(
        totals.pieces(_filter_by_tool(calls, "compute_emissions")),
        CALL_KEY,
        EMISSIONS_FIELDS,
    )
    progress_calls = _filter_by_tool(calls, "target_progress").join(
        progress, "facility_id"
    )
    return (
        _build_series_answer(energy, ENERGY_FIELDS, "electricity_kwh")
        .unionByName(
            _build_object_answer(emissions, list(EMISSIONS_FIELDS), "total_tco2e")
        )
        .unionByName(
            _build_object_answer(progress_calls, PROGRESS_FIELDS, "current_12mo_tco2e")
        )
    )


def _answer_from_weather(calls: DataFrame, portfolio: Portfolio) -> DataFrame:
    cities = portfolio.facilities.select("facility_id", "city")
    calls_with_city = materialize(
        _filter_by_tool(calls, "query_weather").join(cities, "facility_id")
    )
    weather = likely_matches(portfolio.weather, calls_with_city.select("city"))
    totals = PeriodTotals(daily_weather(weather), "city")
    return _build_series_answer(
        totals.pieces(calls_with_city), WEATHER_FIELDS, "heating_degree_hours"
    )


def _filter_by_tool(calls: DataFrame, tool_name: str) -> DataFrame:
    return calls.where(col("tool_name") == tool_name)


def _collect_sorted_series(fields: Sequence[str]) -> Column:
    return sort_array(collect_list(struct(*fields)))


def _aggregate_fields(
    totals: DataFrame, keys: Sequence[str], fields: Mapping[str, str]
) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in fields.items())
    )


def _answer_struct(payload: Column, n_entries: Column, headline: Column) -> Column:
    return struct(
        payload.alias("payload"),
        n_entries.alias("n_entries"),
        headline.alias("headline"),
    ).alias("answer")


def _build_series_answer(
    totals: DataFrame, fields: Mapping[str, str], headline_col: str
) -> DataFrame:
    monthly = _aggregate_fields(totals, [*CALL_KEY, "month"], fields)
    series = monthly.groupBy(*CALL_KEY).agg(
        _collect_sorted_series(["month", *fields]).alias("series")
    )
    latest = element_at("series", -1)
    return series.select(
        *CALL_KEY,
        _answer_struct(to_json("series"), size("series"), latest[headline_col]),
    )


def _build_object_answer(
    df: DataFrame, fields: Sequence[str], headline_col: str
) -> DataFrame:
    n_fields = expr(" + ".join(f"int({field} IS NOT NULL)" for field in fields))
    return df.select(
        *CALL_KEY, _answer_struct(to_json(struct(*fields)), n_fields, col(headline_col))
    )


def _empty_answer() -> Column:
    def build_empty(payload: str) -> Column:
        return _answer_struct(lit(payload), lit(0), lit(None).cast("double"))

    zero_payload = to_json(
        struct(*(lit(0.0).alias(field) for field in EMISSIONS_FIELDS))
    )
    tool_name = col("tool_name")
    return (
        when(tool_name.isin("query_energy", "query_weather"), build_empty("[]"))
        .when(tool_name == "target_progress", build_empty("{}"))
        .when(
            tool_name == "compute_emissions",
            _answer_struct(zero_payload, lit(len(EMISSIONS_FIELDS)), lit(0.0)),
        )
    )
