"""Scope 1 and Scope 2 emissions, from single readings up to the whole organisation.

A reading is counted if its site is listed and the site's region has a factor for both fuels.
Values are aggregated at full precision and rounded once, for reporting.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    last_day,
    lit,
    quarter,
    struct,
    trunc,
    try_divide,
    year,
    zeroifnull,
)

from wattledger.functions import utc
from wattledger.functions.energy import (
    KG_PER_TONNE,
    unpivot_by_fuel,
    has_both_fuels,
    is_estimate,
    round_half_up,
)
from wattledger.operators.ordering import with_row_number
from wattledger.operators.totals import ENERGY, TONNES, filter_period, merge_totals
from wattledger.portfolio import Portfolio
from wattledger.sources.workspace import materialize

GRAINS = ("month", "quarter", "year")
ROLLUP_DIMENSIONS = ("grid_region", "city", "type")
GRAMS_PER_TONNE = 1_000_000

# Decimal places for each reported measure.
REPORTED_PLACES = {**dict.fromkeys(TONNES, 3), **dict.fromkeys(ENERGY, 1)}

_READING_KEY = ("facility_id", "meter_id", "reading_ts")
_LEDGER_EXPRESSIONS = (
    "electricity_factor",
    "gas_factor",
    "gas_kwh * gas_factor AS scope1_kg",
    "electricity_kwh * electricity_factor AS scope2_kg",
)


def rounded_measures() -> dict[str, Column]:
    """Return expressions that round the tonnes and energy columns, replacing nulls with 0."""
    return {
        name: round_half_up(zeroifnull(name), places)
        for name, places in REPORTED_PLACES.items()
    }


def explode_grains(grains: Sequence[str] = GRAINS) -> Column:
    """Explode a row into the `grain` and `period_start` of each period containing its `month`."""
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"Grains must be among {GRAINS}, not {grains!r}")
    periods = (
        struct(lit(grain).alias("grain"), trunc("month", grain).alias("period_start"))
        for grain in grains
    )
    return inline(array(*periods))


def reading_emissions(portfolio: Portfolio) -> DataFrame:
    """Return the audit ledger: every counted reading with its factors and kilograms by scope."""
    return (
        portfolio.with_factors(portfolio.readings)
        .where("electricity_factor IS NOT NULL AND gas_factor IS NOT NULL")
        .selectExpr(*_READING_KEY, "grid_region", *ENERGY, *_LEDGER_EXPRESSIONS)
    )


def reading_emissions_dated(portfolio: Portfolio) -> DataFrame:
    """Return every reading with the factor versions valid on its date, flagging missing factors."""
    dated_readings = portfolio.readings.withColumn(
        "factor_day", utc.to_date("reading_ts")
    )
    return portfolio.with_dated_factors(dated_readings).selectExpr(
        *_READING_KEY,
        *_LEDGER_EXPRESSIONS,
        "electricity_factor IS NULL OR gas_factor IS NULL AS missing_factor",
    )


def period_emissions(portfolio: Portfolio, start: dt.date, end: dt.date) -> DataFrame:
    """Return every listed site's emissions and energy for the days `start` through `end`.

    A site without data gets zeros; `n_readings` distinguishes it from one with zero emissions.
    """
    period_readings = filter_period(portfolio.readings, "reading_ts", start, end)
    totals = portfolio.emission_totals(period_readings).where("is_counted")
    return (
        portfolio.facilities.select("facility_id")
        .join(totals, "facility_id", "left")
        .withColumns({**rounded_measures(), "n_readings": zeroifnull("n_readings")})
        .select("facility_id", *REPORTED_PLACES, "n_readings")
    )


def emissions_by_period(
    portfolio: Portfolio, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate emissions and energy per site for each calendar period with a counted reading."""
    monthly_totals = portfolio.monthly_totals(portfolio.readings)
    keys = "facility_id", "grain", "period_start"
    period_totals = merge_totals(
        monthly_totals.where("is_counted").select("*", explode_grains(grains)), *keys
    )
    return period_totals.withColumns(rounded_measures()).select(
        *keys, *REPORTED_PLACES, "n_readings"
    )


def daily_emissions(portfolio: Portfolio, readings: DataFrame) -> DataFrame:
    """Aggregate emissions and energy per site and day, unrounded so that days stay additive."""
    daily_totals = portfolio.daily_totals(readings).where("is_counted")
    return daily_totals.select(
        "facility_id", "day", *TONNES, *ENERGY, "n_readings"
    ).fillna(0)


def restate_emissions(portfolio: Portfolio) -> DataFrame:
    """Return each site's yearly tonnes per fuel, as reported and as restated with dated factors.

    `n_uncovered` counts the values on days without a factor version. They are excluded from the
    restated total.
    """
    factor_day = utc.to_date("reading_ts").alias("factor_day")
    daily_totals = portfolio.readings.groupBy("facility_id", factor_day).agg(
        *(F.sum(column).alias(column) for column in ENERGY),
        count("electricity_kwh").alias("n_electricity"),
        count("gas_kwh").alias("n_gas"),
    )
    unpivoted_fuels = unpivot_by_fuel(
        kwh=ENERGY,
        n_values=("n_electricity", "n_gas"),
        factor=("electricity_factor", "gas_factor"),
    )
    yearly_totals = (
        portfolio.with_dated_factors(daily_totals)
        .where("is_listed")
        .select(
            "facility_id",
            "grid_region",
            year("factor_day").alias("year"),
            unpivoted_fuels,
        )
        .where("n_values > 0")
        .groupBy("facility_id", "grid_region", "year", "fuel")
        .agg(
            expr("sum(kwh) AS kwh"),
            expr(f"sum(kwh * factor) / {KG_PER_TONNE} AS restated_tco2e"),
            expr("sum(if(factor IS NULL, n_values, 0)) AS n_uncovered"),
        )
    )
    current_factors = portfolio.table("emission_factors")
    return yearly_totals.join(
        current_factors, ["grid_region", "fuel"], "left"
    ).selectExpr(
        "facility_id",
        "year",
        "fuel",
        "kwh",
        f"kwh * kgco2e_per_kwh / {KG_PER_TONNE} AS reported_tco2e",
        "restated_tco2e",
        "n_uncovered",
    )


def emissions_rollup(portfolio: Portfolio) -> DataFrame:
    """Roll up yearly tonnes by grid region, city and building type, with shares of the `org` total."""
    yearly_totals = portfolio.emission_totals(
        portfolio.readings, year=utc.to_year("reading_ts")
    )
    members = {**{name: col(name) for name in ROLLUP_DIMENSIONS}, "org": lit(None)}
    member_structs = (
        struct(lit(dimension).alias("dimension"), member.cast("string").alias("member"))
        for dimension, member in members.items()
    )
    rollup = materialize(
        yearly_totals.where("is_counted")
        .select("facility_id", "year", *TONNES)
        .join(portfolio.facilities, "facility_id")
        .select("year", *TONNES, inline(array(*member_structs)))
        .groupBy("year", "dimension", "member")
        .agg(*_tonnes_aggregates(), count("*").alias("n_sites"))
    )
    org_totals = rollup.where("dimension = 'org'").selectExpr(
        "year", "total_tco2e AS org_tco2e"
    )
    # Safe to broadcast: the organisation has one row per calendar year.
    joined = rollup.join(broadcast(org_totals), "year")
    return joined.select(
        *rollup.columns, try_divide("total_tco2e", "org_tco2e").alias("share")
    )


def quarterly_esg_summary(portfolio: Portfolio) -> DataFrame:
    """Return the organisation's quarterly tonnes, with the estimated portion and prior-year total.

    `is_partial` is true unless the counted readings span the whole quarter.
    """
    totals = portfolio.emission_totals(
        portfolio.readings,
        month=utc.to_month_start("reading_ts"),
        is_estimate=is_estimate(),
    )
    quarterly_totals = materialize(
        totals.where("is_counted")
        .groupBy(trunc("month", "quarter").alias("quarter_start"))
        .agg(
            *_tonnes_aggregates(),
            expr(
                "zeroifnull(sum(total_tco2e) FILTER (WHERE is_estimate)) AS estimated_tco2e"
            ),
            count_distinct("facility_id").alias("n_sites"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    yoy_window = Window.partitionBy(quarter("quarter_start")).orderBy(
        year("quarter_start")
    )
    is_covered = utc.span_covers(
        quarterly_totals.agg(F.min("first_ts")).scalar(),
        quarterly_totals.agg(F.max("last_ts")).scalar(),
        "quarter_start",
        last_day(add_months("quarter_start", 2)),
    )
    return quarterly_totals.select(
        "quarter_start",
        *TONNES,
        "estimated_tco2e",
        F.max("total_tco2e")
        .over(yoy_window.rangeBetween(-1, -1))
        .alias("prior_total_tco2e"),
        "n_sites",
        (~is_covered).alias("is_partial"),
    )


def emissions_intensity_benchmark(portfolio: Portfolio) -> DataFrame:
    """Benchmark each site's yearly emissions intensity against sites of the same type.

    Intensity is grams per square metre per reported hour. Dividing by the hours that have data
    keeps a site with missing readings from looking efficient.
    """
    complete_readings = portfolio.readings.where(has_both_fuels())
    yearly_totals = (
        portfolio.emission_totals(complete_readings, day=utc.to_date("reading_ts"))
        .where("is_counted")
        .groupBy("facility_id", year("day").alias("year"))
        .agg(
            F.sum("total_tco2e").alias("tonnes"),
            F.sum(bit_count("hour_mask")).alias("n_hours"),
        )
    )
    intensities = yearly_totals.join(
        portfolio.facilities.where("floor_area_sqm > 0"), "facility_id"
    ).selectExpr(
        "facility_id",
        "year",
        "type",
        "n_hours",
        f"tonnes * {GRAMS_PER_TONNE} / floor_area_sqm / n_hours AS g_per_sqm_hour",
    )
    return _with_peer_statistics(
        materialize(intensities), struct("year", "type"), "g_per_sqm_hour"
    )


def _with_peer_statistics(
    sites: DataFrame, peer_key: Column, measure: str
) -> DataFrame:
    """Add `n_peers`, the exact `peer_median` and `peer_rank`, ranked by descending `measure`.

    A peer group can hold most of the portfolio, so it is never shuffled to a single partition. All
    sites are numbered in one distributed sort, and ranks and medians derive from the row numbers.
    """
    sort_order = ["peers", desc(measure), "facility_id"]
    numbered = materialize(
        with_row_number(sites.withColumn("peers", peer_key), sort_order, "position")
    )
    groups = numbered.groupBy("peers").agg(
        F.min("position").alias("group_start"), count("*").alias("n_peers")
    )
    median_positions = expr(
        "array(group_start + (n_peers - 1) div 2, group_start + n_peers div 2)"
    )
    medians = (
        groups.withColumn("position", explode(median_positions))
        .join(numbered.select("position", measure), "position")
        .groupBy(*groups.columns)
        .agg(avg(measure).alias("peer_median"))
    )
    ties = numbered.groupBy("peers", measure).agg(F.min("position").alias("tie_start"))
    ranks = ties.join(medians, "peers").selectExpr(
        "peers",
        measure,
        "n_peers",
        "peer_median",
        "tie_start - group_start + 1 AS peer_rank",
    )
    return numbered.join(ranks, ["peers", measure]).select(
        *sites.columns, "n_peers", "peer_median", "peer_rank"
    )


def _tonnes_aggregates() -> list[Column]:
    return [expr(f"zeroifnull(sum({column})) AS {column}") for column in TONNES]
