"""Rank sites by how far they are behind their target trajectory.

Missing readings look like a reduction, so a site with a data gap is listed but never ranked.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, desc, explode, expr, isnotnull, lit, when

from wattledger.functions import utc
from wattledger.functions.energy import FUELS, unpivot_by_fuel
from wattledger.operators.anomalies import degree_hours_by_fuel
from wattledger.operators.coverage import feed_status
from wattledger.operators.ordering import with_row_number
from wattledger.operators.targets import target_progress
from wattledger.operators.totals import ENERGY
from wattledger.periods import last_twelve_months
from wattledger.portfolio import Portfolio
from wattledger.sources.workspace import materialize

# Default number of sites included in the `worst_offenders` breakdown.
NUM_WORST_OFFENDERS = 2

LEADERBOARD_COLUMNS = (
    "on_track",
    "pct_reduction_so_far",
    "required_reduction_by_now_pct",
    "gap_pp",
    "data_gap",
)


def site_standings(portfolio: Portfolio, as_of: dt.datetime) -> DataFrame:
    """Return every listed site with its feed status, target progress, `gap_pp` and `data_gap`.

    `gap_pp` is the required reduction minus the achieved one, so positive means behind target.
    `data_gap` is the reason the site can't be ranked, or null if it can.
    """
    sites = portfolio.facilities.select("facility_id", "name", "city")
    data_gap = expr(
        "coalesce(nullif(status, 'ok'), if(gap_pp IS NULL, 'no_progress', NULL))"
    )
    return (
        feed_status(sites, portfolio.spans, as_of)
        .select(*sites.columns, "status", "last_full_month")
        .join(target_progress(portfolio), "facility_id", "left")
        .selectExpr(
            "*",
            "round(required_reduction_by_now_pct - pct_reduction_so_far, 1) AS gap_pp",
        )
        .withColumn("data_gap", data_gap)
    )


def target_leaderboard(standings: DataFrame) -> DataFrame:
    """Rank `site_standings` rows in `gap_rank`: 1 is furthest behind, null means a data gap."""
    order = [isnotnull("data_gap"), desc("gap_pp"), "facility_id"]
    leaderboard = standings.select("facility_id", "name", *LEADERBOARD_COLUMNS)
    ranked = with_row_number(leaderboard, order, "place")
    return ranked.selectExpr(
        "* EXCEPT (place)", "if(data_gap IS NULL, place, NULL) AS gap_rank"
    )


def portfolio_summary(standings: DataFrame) -> DataFrame:
    """Count `site_standings` rows by target status and report the ranked sites' emissions trend."""
    counts = standings.selectExpr(
        "count(*) AS n_sites",
        "count_if(data_gap IS NULL AND on_track) AS n_on_track",
        "count_if(data_gap IS NULL AND NOT on_track) AS n_behind",
        "count(data_gap) AS n_data_gap",
        "sum(baseline_tco2e) FILTER (WHERE data_gap IS NULL) AS baseline_tco2e",
        "sum(current_12mo_tco2e) FILTER (WHERE data_gap IS NULL) AS current_12mo_tco2e",
    )
    change = F.round("current_12mo_tco2e", 3) - F.round("baseline_tco2e", 3)
    direction = (
        when(change < 0, "falling").when(change > 0, "rising").when(change == 0, "flat")
    )
    return counts.withColumn("direction", direction)


def worst_offenders(
    portfolio: Portfolio, as_of: dt.datetime, top_n: int = NUM_WORST_OFFENDERS
) -> DataFrame:
    """Compare energy and weather year over year for the `top_n` sites furthest behind target.

    Each site has a row for every fuel and each of the last twelve months, even without data.
    """
    order = [desc("gap_pp"), "facility_id"]
    rankable = site_standings(portfolio, as_of).where("data_gap IS NULL")
    worst_sites = materialize(
        rankable.select("facility_id", "city", "gap_pp").orderBy(*order).limit(top_n)
    )
    energy = portfolio.months.join(worst_sites, "facility_id", "left_semi").select(
        "facility_id", "month", unpivot_by_fuel(kwh=ENERGY)
    )
    weather = degree_hours_by_fuel(
        portfolio.weather.join(worst_sites, "city", "left_semi")
    )
    months = utc.month_sequence(*map(lit, last_twelve_months(as_of)))
    spine = (
        with_row_number(worst_sites, order, "gap_rank")
        .withColumn("fuel", explode(lit(list(FUELS))))
        .withColumn("month", explode(months))
    )
    spine = _with_current_and_prior_year(spine, energy, "facility_id", "kwh")
    spine = _with_current_and_prior_year(spine, weather, "city", "degree_hours")
    measure_cols = "kwh", "prior_kwh", "degree_hours", "prior_degree_hours"
    return spine.select(
        "facility_id", "fuel", "month", "gap_rank", "gap_pp", *measure_cols
    )


def _with_current_and_prior_year(
    spine: DataFrame, monthly: DataFrame, join_key: str, measure: str
) -> DataFrame:
    """Add a monthly measure and its prior-year value; either may be null independently."""
    year_over_year = (
        monthly.withColumn("shift", explode(lit([0, 12])))
        .groupBy(join_key, "fuel", add_months("month", "shift").alias("month"))
        .agg(
            expr(f"max({measure}) FILTER (WHERE shift = 0) AS {measure}"),
            expr(f"max({measure}) FILTER (WHERE shift = 12) AS prior_{measure}"),
        )
    )
    return spine.join(year_over_year, [join_key, "fuel", "month"], "left")
