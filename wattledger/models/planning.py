"""Target-year planning: allocate the reduction target across sites and project their emissions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    month,
    regr_sxx,
    regr_sxy,
    when,
    zeroifnull,
)

from wattledger.functions.energy import KG_PER_TONNE
from wattledger.operators.targets import Goal, baseline_emissions, site_targets
from wattledger.portfolio import Portfolio
from wattledger.sources.workspace import materialize

_MONTHS_PER_YEAR = 12
_TOLERANCE = 1e-12


def allocate_org_target(
    portfolio: Portfolio,
    goal: Goal = Goal(),
    min_pct: float = 40.0,
    max_pct: float = 55.0,
) -> DataFrame:
    """Allocate the organisation's reduction target across sites with a floor area and a baseline.

    Each site's reduction percentage is proportional to its emissions intensity (kg per square
    metre), clamped to [`min_pct`, `max_pct`], and scaled so that the reductions sum to the goal.
    """
    if not 0 < min_pct <= goal.reduction_pct <= max_pct:
        raise ValueError(
            "The goal must lie between the limits, and these must be positive"
        )
    sites = materialize(
        baseline_emissions(portfolio, goal.baseline_year)
        .where("floor_area_sqm > 0 AND baseline_tco2e > 0")
        .selectExpr(
            "facility_id",
            "baseline_tco2e",
            f"{KG_PER_TONNE} * baseline_tco2e / floor_area_sqm AS kg_per_sqm",
        )
    )
    rate = _solve_rate(sites, goal.reduction_pct, min_pct, max_pct)
    reduction_pct = least(
        greatest(rate * col("kg_per_sqm"), lit(min_pct)), lit(max_pct)
    )
    reduction_tco2e = col("baseline_tco2e") * reduction_pct / 100
    return sites.withColumns(
        {"reduction_pct": reduction_pct, "cut_tco2e": reduction_tco2e}
    )


def target_year_projection(portfolio: Portfolio) -> DataFrame:
    """Project each site's emissions to its target year and check whether they meet its goal.

    Fits a least-squares trend to the site's full months, with one intercept per calendar month and
    a shared slope. A site needs data for all 12 calendar months, and at least one in two years.
    """
    seasonal_stats = (
        portfolio.months.where("is_full AND total_tco2e IS NOT NULL")
        .selectExpr(
            "facility_id", "month", "year(month) AS year", "total_tco2e AS tonnes"
        )
        .groupBy("facility_id", month("month"))
        .agg(
            avg("year").alias("year"),
            avg("tonnes").alias("tonnes"),
            regr_sxx("tonnes", "year").alias("sxx"),
            regr_sxy("tonnes", "year").alias("sxy"),
        )
    )
    trends = (
        seasonal_stats.groupBy("facility_id")
        .agg(
            expr("count(*) AS n_seasons"),
            expr("avg(year) AS mean_year"),
            expr("sum(tonnes) AS mean_year_tco2e"),
            expr(
                f"try_divide(sum(sxy), sum(sxx)) / {_MONTHS_PER_YEAR} AS monthly_trend_tco2e"
            ),
        )
        .where(f"n_seasons = {_MONTHS_PER_YEAR} AND monthly_trend_tco2e IS NOT NULL")
    )
    months_ahead = expr("target_year - mean_year") * _MONTHS_PER_YEAR
    change = col("monthly_trend_tco2e") * months_ahead * _MONTHS_PER_YEAR
    fitted = col("mean_year_tco2e") + change
    projected = when(fitted < 0, 0.0).otherwise(fitted)
    goal = expr("baseline_tco2e * (1 - target_reduction_pct / 100)")
    return trends.join(site_targets(portfolio.targets), "facility_id", "left").select(
        "facility_id",
        "monthly_trend_tco2e",
        projected.alias("projected_tco2e"),
        goal.alias("goal_tco2e"),
        (projected <= goal).alias("meets_goal"),
    )


def _solve_rate(
    sites: DataFrame, goal_pct: float, min_pct: float, max_pct: float
) -> float:
    """Solve for the reduction percentage per unit of intensity that meets the overall goal.

    The total reduction is a non-decreasing, piecewise linear function of the rate, so Newton's
    method is exact once it reaches the right segment. Steps that leave the bracket fall back to
    bisection. Each iteration runs one aggregation over the sites.
    """
    intensity = col("kg_per_sqm")
    baseline = col("baseline_tco2e")
    low, high = sites.agg(
        min_pct / F.max(intensity), max_pct / F.min(intensity)
    ).first()
    if low is None:
        return 0.0
    rate = math.sqrt(low * high)
    while not math.isclose(low, high, rel_tol=_TOLERANCE):
        raw_pct = rate * intensity
        bound_pct = when(raw_pct < min_pct, min_pct).when(raw_pct > max_pct, max_pct)
        intercept, slope = sites.agg(
            zeroifnull(F.sum(baseline * bound_pct)) / F.sum(baseline),
            zeroifnull(F.sum(when(bound_pct.isNull(), baseline * intensity)))
            / F.sum(baseline),
        ).first()
        achieved_pct = intercept + slope * rate
        if math.isclose(achieved_pct, goal_pct, rel_tol=_TOLERANCE):
            break
        low, high = (rate, high) if achieved_pct < goal_pct else (low, rate)
        newton_rate = (goal_pct - intercept) / slope if slope else low
        rate = newton_rate if low < newton_rate < high else math.sqrt(low * high)
    return rate
