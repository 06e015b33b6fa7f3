"""Look up a site's emission factors and convert its energy use to tonnes of CO2e.

A site's grid region has one factor per fuel. Gas burnt on site is Scope 1, and purchased
electricity is Scope 2.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    struct,
    when,
)

from wattledger.functions.energy import FUELS, KG_PER_TONNE


def with_region(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add each row's `grid_region` and an `is_listed` flag for sites found in `facilities`."""
    regions = facilities.selectExpr("facility_id", "grid_region", "true AS is_listed")
    return df.join(regions, "facility_id", "left").fillna({"is_listed": False})


def with_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the current `electricity_factor` and `gas_factor` for each row's region, or null.

    `factors` must have at most one row per region and fuel; its validity dates are ignored.
    """
    for fuel in FUELS:
        fuel_factors = factors.where(f"fuel = '{fuel}'").selectExpr(
            "grid_region", f"kgco2e_per_kwh AS {fuel}_factor"
        )
        df = df.join(fuel_factors, "grid_region", "left")
    return df


def resolve_daily_factors(factor_history: DataFrame, df: DataFrame) -> DataFrame:
    """Return both factors for each region and each `factor_day` that occurs in `df`.

    Overlapping versions are resolved by latest `valid_from`, then greatest factor. Resolving them
    per day turns a range join into an equi-join that can't duplicate readings.
    """
    required_days = df.select("factor_day").distinct().agg(collect_list("factor_day"))
    valid_days = expr(
        "filter(days, day -> day BETWEEN valid_from AND coalesce(valid_to, day))"
    )
    # The collected list stays small: it has at most one entry per calendar day.
    daily_versions = factor_history.withColumn("days", required_days.scalar()).select(
        "grid_region",
        "fuel",
        "valid_from",
        "kgco2e_per_kwh",
        explode(valid_days).alias("factor_day"),
    )

    def get_latest_factor(fuel: str) -> Column:
        version = when(col("fuel") == fuel, struct("valid_from", "kgco2e_per_kwh"))
        return F.max(version)["kgco2e_per_kwh"].alias(f"{fuel}_factor")

    return daily_versions.groupBy("grid_region", "factor_day").agg(
        *map(get_latest_factor, FUELS)
    )


def with_dated_factors(df: DataFrame, daily_factors: DataFrame) -> DataFrame:
    """Add both factors for each row's region as of its `factor_day`, or null."""
    return df.join(daily_factors, ["grid_region", "factor_day"], "left")


def fill_missing_factors(totals: DataFrame, factors: DataFrame) -> DataFrame:
    """Fill missing dated factors with current ones, counting affected readings in `n_uncovered`."""
    factor_columns = [f"{fuel}_factor" for fuel in FUELS]
    joined = with_factors(
        totals.withColumn("dated", struct(*factor_columns)).drop(*factor_columns),
        factors,
    )
    uncovered_expr = (
        "if(dated.electricity_factor + dated.gas_factor IS NULL, n_readings, 0)"
    )
    filled_factors = {name: coalesce(f"dated.{name}", name) for name in factor_columns}
    return joined.withColumns(
        {**filled_factors, "n_uncovered": expr(uncovered_expr)}
    ).drop("dated")


def with_tonnes(totals: DataFrame) -> DataFrame:
    """Add tonnes by scope to energy totals that already have factor columns.

    Rows missing either factor aren't counted and get null tonnes. The total covers only readings
    with both fuels, so it can be less than the sum of the two scopes.
    """
    is_counted = expr("electricity_factor IS NOT NULL AND gas_factor IS NOT NULL")
    kg_exprs = {
        "scope1_tco2e": "gas_kwh * gas_factor",
        "scope2_tco2e": "electricity_kwh * electricity_factor",
        "total_tco2e": "paired_gas_kwh * gas_factor + paired_electricity_kwh * electricity_factor",
    }
    tonnes = {
        name: when(is_counted, expr(kg) / KG_PER_TONNE) for name, kg in kg_exprs.items()
    }
    return totals.withColumns({"is_counted": is_counted, **tonnes})
