"""Audit the tool call log. Rows that share a `call_id` are duplicates of the same call."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    forall,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from wattledger.functions import responses, utc
from wattledger.functions.energy import scopes_add_up
from wattledger.functions.responses import (
    get_json_number,
    get_json_string,
    parse_json_strict,
)
from wattledger.functions.text import parse_iso_date
from wattledger.operators.totals import ENERGY, TONNES

# Tools whose "no data" response could be mistaken for a real result.
MONITORED_TOOLS = ("compute_emissions", "query_energy", "target_progress")
SILENT_RESULT_FLAGS = ("all_zero", "empty_result", "future_window")


def inspect_calls(calls: DataFrame) -> DataFrame:
    """Return the call ID, day, tool and silent-result flags for each log row of a monitored tool.

    The flags are independent and never null. `future_window` is set if the window's end date (or
    its start date, if there is no end date) is after the day of the call.
    """
    response_text = col("text")
    window_bound = expr(
        "coalesce(nullif(tool_input.end_date, ''), tool_input.start_date)"
    )
    return (
        calls.where(col("tool_name").isin(*MONITORED_TOOLS))
        .withColumns(
            {
                "text": responses.normalize_response("tool_response"),
                "day": utc.to_date("called_at"),
            }
        )
        .select(
            "call_id",
            "day",
            "tool_name",
            responses.is_all_zero(response_text).alias("all_zero"),
            responses.has_empty_cell(response_text).alias("empty_result"),
            coalesce(parse_iso_date(window_bound) > col("day"), lit(False)).alias(
                "future_window"
            ),
        )
    )


def flag_silent_results(calls: DataFrame) -> DataFrame:
    """Flag calls whose result looks valid but actually indicates missing data."""
    flags = inspect_calls(calls).select("call_id", *SILENT_RESULT_FLAGS).distinct()
    return flags.withColumn("flagged", greatest(*SILENT_RESULT_FLAGS))


def unwrap_logged_series(calls: DataFrame) -> DataFrame:
    """Explode logged `query_energy` responses into monthly rows, numbered within each call.

    Malformed responses produce no rows.
    """
    entries = when(forall("series", responses.is_json_object), col("series"))
    return (
        _parse_logged_results(calls, "query_energy")
        .withColumn("series", col("result").try_cast("array<variant>"))
        .select("call_id", posexplode(entries).alias("position", "entry"))
        .select(
            "call_id",
            (col("position") + 1).alias("entry_no"),
            parse_iso_date(get_json_string("entry", "$.month")).alias("month"),
            *(
                get_json_number("entry", f"$.{column}").alias(column)
                for column in ENERGY
            ),
        )
    )


def check_logged_emissions(calls: DataFrame) -> DataFrame:
    """Extract and validate the metrics in each logged `compute_emissions` response.

    The `verdict` is the first match among `unreadable` (a metric is missing), `no_data` (all are
    zero), `negative`, `scopes_differ` (the scopes don't sum to the total) and `ok`.
    """
    metric_cols = (*TONNES, *ENERGY)
    min_value = least(*metric_cols)
    max_value = greatest(*metric_cols)
    verdict = (
        when(greatest(*map(isnull, metric_cols)), "unreadable")
        .when((min_value == 0) & (max_value == 0), "no_data")
        .when(min_value < 0, "negative")
        .when(scopes_add_up(), "ok")
        .otherwise("scopes_differ")
    )
    return (
        _parse_logged_results(calls, "compute_emissions")
        .select(
            "call_id",
            *(
                get_json_number("result", f"$.{name}").alias(name)
                for name in metric_cols
            ),
        )
        .withColumn("verdict", verdict)
    )


def tool_call_audit(calls: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count calls, sites, unknown-site calls and repeated calls per month, caller and tool."""
    group_cols = "month", "caller", "tool_name"
    site_stats = (
        calls.selectExpr(
            "call_id",
            "called_at",
            "caller",
            "tool_name",
            "tool_input.facility AS facility_id",
            "struct(tool_input.start_date, tool_input.end_date) AS dates",
        )
        .distinct()
        .withColumn("month", utc.to_month_start("called_at"))
        .groupBy(*group_cols, "facility_id")
        .agg(
            expr("count(*) AS n"),
            expr("count(DISTINCT dates) AS n_windows"),
            expr("min(called_at) AS first_at"),
            expr("max(called_at) AS last_at"),
        )
        .join(
            facilities.selectExpr("facility_id", "true AS is_listed"),
            "facility_id",
            "left",
        )
    )
    return site_stats.groupBy(*group_cols).agg(
        expr("sum(n) AS n_calls"),
        expr("count(facility_id) AS n_facilities"),
        expr(
            "sum(if(facility_id IS NOT NULL AND is_listed IS NULL, n, 0)) AS n_unknown"
        ),
        expr("sum(n - n_windows) AS n_repeated"),
        expr("min(first_at) AS first_at"),
        expr("max(last_at) AS last_at"),
    )


def _parse_logged_results(calls: DataFrame, tool_name: str) -> DataFrame:
    """Parse the `result` of each call to a tool as a variant, or null if it is malformed.

    A response is an envelope whose first cell holds the result as a JSON string. The envelope may
    itself be wrapped in a list of text parts.
    """
    envelope = coalesce(
        parse_json_strict(get_json_string("response", "$[0].text")), "response"
    )
    return (
        calls.where(col("tool_name") == tool_name)
        .select("call_id", "tool_response")
        .distinct()
        .withColumn("response", parse_json_strict("tool_response"))
        .withColumn("envelope", envelope)
        .select(
            "call_id",
            parse_json_strict(get_json_string("envelope", "$.rows[0][0]")).alias(
                "result"
            ),
        )
    )
