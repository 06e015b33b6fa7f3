"""Expose the five lookups as SQL functions that return JSON, for notebooks and assistants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from wattledger.operators import lookups, targets
from wattledger.operators.facilities import LISTED_COLUMNS
from wattledger.operators.totals import merge_totals
from wattledger.operators.weather import daily_weather
from wattledger.portfolio import Portfolio
from wattledger.sources.workspace import materialize

_SITE_PARAM = (
    "facility STRING COMMENT 'The exact id of a site, as list_facilities gives it.'"
)
_SITE_AND_DATE_PARAMS = (
    f"{_SITE_PARAM}, "
    "start_date DATE COMMENT 'The first UTC day to include: a date or YYYY-MM-DD text.', "
    "end_date DATE COMMENT 'The last UTC day to include: a date or YYYY-MM-DD text.'"
)


def register_sql_functions(portfolio: Portfolio, precompute: bool = False) -> None:
    """Register a portfolio's lookups as session-scoped SQL functions, replacing existing ones.

    The functions are `list_facilities()` and `target_progress(facility)`, plus `query_energy`,
    `query_weather` and `compute_emissions`, which take `(facility, start_date, end_date)`.
    Register them again after a load to pick up the new files.

    A single-site call reads only that site's readings. For many calls, or calls on a column of
    sites, set `precompute` to aggregate all sites up front so that no call scans the readings.

    `list_facilities()` returns a single value, which has to be built in one task. For a large
    portfolio, use `SELECT * FROM facility_table()` to get the same sites as rows.
    """
    spark = portfolio.facilities.sparkSession
    site_days, city_days, progress = (
        _build_materialized_sources if precompute else _build_lazy_sources
    )(portfolio)
    site_cities = portfolio.facilities.select("facility_id", "city")
    payloads = lookups.json_payloads(progress, ["facility_id"], lookups.PROGRESS_FIELDS)
    views = {
        "wattledger_sites": portfolio.facilities,
        "wattledger_site_days": site_days,
        "wattledger_site_weather": site_cities.join(city_days, "city"),
        "wattledger_site_progress": payloads,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)

    def create_function(
        signature: str, comment: str, body: str, returns: str = "STRING"
    ) -> None:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {returns} "
            f"COMMENT '{comment}' RETURN ({body})"
        )

    create_function(
        "list_facilities()",
        "All sites in id order, as one JSON array. For a large portfolio, use facility_table.",
        _json_array_query(LISTED_COLUMNS, "wattledger_sites"),
    )
    create_function(
        "facility_table()",
        "All sites, as a row each.",
        f"SELECT {', '.join(LISTED_COLUMNS)} FROM wattledger_sites",
        returns="TABLE",
    )
    create_function(
        f"query_energy({_SITE_AND_DATE_PARAMS})",
        "The kWh of electricity and gas that a site used, as a JSON array of months.",
        _monthly_query(lookups.ENERGY_FIELDS, "wattledger_site_days"),
    )
    create_function(
        f"query_weather({_SITE_AND_DATE_PARAMS})",
        "Mean temperature and degree-hours in the city of a site, as a JSON array of months.",
        _monthly_query(lookups.WEATHER_FIELDS, "wattledger_site_weather"),
    )
    create_function(
        f"compute_emissions({_SITE_AND_DATE_PARAMS})",
        "Tonnes of CO2e by scope and the kWh behind them, as a JSON object. Zeros mean no data.",
        f"SELECT to_json(struct({_aliased_aggregates_sql(lookups.EMISSIONS_FIELDS)})) "
        f"FROM {_requested_rows_sql('wattledger_site_days')}",
    )
    create_function(
        f"target_progress({_SITE_PARAM})",
        "The trailing year of a site against its target, as a JSON object; empty without either.",
        "SELECT coalesce(max(payload), '{}') FROM wattledger_site_progress "
        "WHERE facility_id = facility",
    )


def _build_lazy_sources(portfolio: Portfolio) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return daily site totals, daily city weather and target progress as lazy plans.

    Keeping them lazy lets Spark push each call's site filter down to the scans.
    """
    readings = portfolio.readings
    monthly_totals = portfolio.monthly_totals(readings)
    end_times = targets.latest_readings(readings)
    hourly_totals = portfolio.emission_totals(readings, start=col("reading_ts"))
    progress = targets.site_progress(
        portfolio, targets.sum_trailing_years(monthly_totals, hourly_totals, end_times)
    )
    return portfolio.daily_totals(readings), daily_weather(portfolio.weather), progress


def _build_materialized_sources(
    portfolio: Portfolio,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return materialized equivalents of the three DataFrames from `_build_lazy_sources`."""
    daily_totals = materialize(portfolio.daily_totals(portfolio.readings))
    monthly_totals = merge_totals(
        daily_totals, "facility_id", trunc("day", "month").alias("month")
    )
    progress = targets.target_progress(portfolio.with_months(monthly_totals))
    return (
        daily_totals,
        materialize(daily_weather(portfolio.weather)),
        materialize(progress),
    )


def _requested_rows_sql(daily_view: str) -> str:
    """Build the SQL fragment that restricts a view to the requested site and date range.

    The arguments are joined as a single-row subquery. When the function is called on a column of
    sites, this plans as an equi-join with the distinct calls; a plain filter would be a cross join.
    """
    args_subquery = "(SELECT facility AS facility_id, start_date AS first_day, end_date AS last_day)"
    return f"{args_subquery} JOIN {daily_view} USING (facility_id) WHERE day BETWEEN first_day AND last_day"


def _aliased_aggregates_sql(fields: Mapping[str, str]) -> str:
    return ", ".join(f"{aggregate} AS {name}" for name, aggregate in fields.items())


def _json_array_query(columns: Sequence[str], relation: str) -> str:
    return f"SELECT to_json(sort_array(collect_list(struct({', '.join(columns)})))) FROM {relation}"


def _monthly_query(fields: Mapping[str, str], daily_view: str) -> str:
    monthly_subquery = (
        f"(SELECT trunc(day, 'month') AS month, {_aliased_aggregates_sql(fields)} "
        f"FROM {_requested_rows_sql(daily_view)} GROUP BY trunc(day, 'month'))"
    )
    return _json_array_query(["month", *fields], monthly_subquery)
