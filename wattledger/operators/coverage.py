"""Data coverage and freshness checks, so that missing data is never mistaken for a result.

A site's span runs from its first reading to an hour after its last.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    date_add,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from wattledger.functions import utc
from wattledger.functions.energy import has_both_fuels, round_half_up
from wattledger.operators.emissions import explode_grains
from wattledger.operators.hourly import daily_hour_masks, find_run_starts
from wattledger.operators.requests import (
    WINDOW_KEY,
    PeriodTotals,
    answer_distinct_requests,
)
from wattledger.operators.targets import TRAILING_DAYS
from wattledger.operators.totals import (
    TONNES,
    energy_totals,
    filter_period,
    mark_full_months,
    merge_totals,
)
from wattledger.portfolio import Portfolio
from wattledger.sources.workspace import materialize

# A feed is stale once its latest reading is more than this many hours old.
STALE_HOURS = 48


def feed_status(
    sites: DataFrame,
    spans: DataFrame,
    as_of: dt.datetime,
    stale_hours: int = STALE_HOURS,
) -> DataFrame:
    """Add each site's span and a `status` of `no_data`, `stale`, `short_history` or `ok`.

    `spans` is the output of `totals.site_spans`. A short history is less than a trailing year.
    """
    lag_hours = utc.hours_between("last_ts", utc.timestamp_lit(as_of))
    span_hours = utc.hours_between("first_ts", "last_ts") + 1
    status = (
        when(isnull("last_ts"), "no_data")
        .when(lag_hours > stale_hours, "stale")
        .when(span_hours < TRAILING_DAYS * utc.HOURS_PER_DAY, "short_history")
        .otherwise("ok")
    )
    return sites.join(spans, "facility_id", "left").withColumns(
        {
            "n_readings": zeroifnull("n_readings"),
            "lag_hours": floor(lag_hours),
            "status": status,
        }
    )


def window_coverage(
    requests: DataFrame,
    readings: DataFrame,
    facilities: DataFrame,
    as_of: dt.datetime,
    stale_hours: int = STALE_HOURS,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add a coverage `status` to each requested window: `ok`, or the reason it isn't covered.

    `n_readings` and `n_hours` are counts within the window; they are null for an invalid request.
    The energy columns named in `sums` are also summed, and are null if they have no values.
    """
    count_columns = "n_readings", "n_hours"
    daily_totals = (
        energy_totals(readings, day=utc.to_date("reading_ts"))
        .withColumn("n_hours", bit_count("hour_mask"))
        .select("facility_id", "day", "first_ts", "last_ts", *count_columns, *sums)
    )
    totals = PeriodTotals(daily_totals, "facility_id")
    sites = _listed_sites_with_spans(facilities, totals.months)

    is_stale = utc.hours_between("last_ts", utc.timestamp_lit(as_of)) > stale_hours
    ends_after_span = utc.to_date(utc.add_hours("last_ts", 1)) <= col("end_date")
    status = (
        when(isnull("is_listed"), "unknown_facility")
        .when(expr("(start_date <= end_date) IS NOT TRUE"), "invalid_window")
        .when(col("start_date") > utc.as_utc(as_of).date(), "future")
        .when(utc.to_date("first_ts") > col("end_date"), "pre_history")
        .when(is_stale & ends_after_span, "stale_feed")
        .when(isnull("n_readings"), "no_data")
        .when(_is_within_span(), "ok")
        .otherwise("partial")
    )
    is_valid_request = expr("is_listed AND start_date <= end_date")

    def compute_coverage(windows: DataFrame) -> DataFrame:
        window_totals = merge_totals(totals.pieces(windows), *WINDOW_KEY).select(
            *WINDOW_KEY, *count_columns, *sums
        )
        return (
            windows.join(window_totals, list(WINDOW_KEY), "left")
            .join(sites, "facility_id", "left")
            .select(
                *WINDOW_KEY,
                status.alias("status"),
                *(
                    when(is_valid_request, zeroifnull(name)).alias(name)
                    for name in count_columns
                ),
                *sums,
            )
        )

    return answer_distinct_requests(requests, WINDOW_KEY, compute_coverage)


def emissions_with_fallback(
    requests: DataFrame, portfolio: Portfolio, by_scope: bool = False
) -> DataFrame:
    """Add tonnes and an `outcome` to each requested window, never reporting missing data as zero.

    An `ok` window lies within the site's span. A `partial` window has readings but extends beyond
    the span, and also gets the site's latest full month. An empty window gets only that month
    (`fallback`), or `no_data` if there is none. Readings without tonnes are ignored throughout.
    With `by_scope`, both totals are also broken down into Scope 1 and Scope 2.
    """
    tonnes_columns = TONNES if by_scope else ("total_tco2e",)
    fallback_aliases = {
        name: f"fallback_{name.removeprefix('total_')}"
        for name in ("month", *tonnes_columns)
    }
    daily_totals = (
        portfolio.daily_totals(portfolio.readings.where(has_both_fuels()))
        .where("is_counted")
        .select("facility_id", "day", *tonnes_columns, "first_ts", "last_ts")
    )
    totals = PeriodTotals(daily_totals, "facility_id")
    sites = _listed_sites_with_spans(
        portfolio.facilities,
        mark_full_months(totals.months).withColumns(
            {name: round_half_up(name, 3) for name in tonnes_columns}
        ),
        expr(
            f"max_by(struct({', '.join(fallback_aliases)}), month) FILTER (WHERE is_full) AS latest"
        ),
    )

    has_readings = isnotnull("total_tco2e")
    outcome = (
        when(isnull("is_listed"), "unknown_facility")
        .when(has_readings & _is_within_span(), "ok")
        .when(has_readings, "partial")
        .when(isnotnull("latest"), "fallback")
        .otherwise("no_data")
    )

    def compute_emissions(windows: DataFrame) -> DataFrame:
        sums = (round_half_up(F.sum(name), 3).alias(name) for name in tonnes_columns)
        fallback = when(col("outcome") != "ok", col("latest"))
        return (
            windows.join(
                totals.pieces(windows).groupBy(*WINDOW_KEY).agg(*sums),
                list(WINDOW_KEY),
                "left",
            )
            .join(sites, "facility_id", "left")
            .withColumn("outcome", outcome)
            .withColumns(
                {alias: fallback[name] for name, alias in fallback_aliases.items()}
            )
            .select(*WINDOW_KEY, "outcome", *tonnes_columns, *fallback_aliases.values())
        )

    return answer_distinct_requests(requests, WINDOW_KEY, compute_emissions)


def missing_hours(
    readings: DataFrame, facilities: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return each listed site's gaps in hourly readings on the days `start` through `end`."""
    sites = facilities.select("facility_id")
    hour_masks = daily_hour_masks(
        filter_period(readings, "reading_ts", start, end), ["facility_id"]
    )
    # A sentinel reading just after the period closes each site's last gap.
    sentinels = sites.withColumns({"day": date_add(lit(end), 1), "hour_mask": lit(1)})
    site_days = hour_masks.join(sites, "facility_id", "left_semi").unionByName(
        sentinels
    )
    gap_start_hour = coalesce(
        col("previous_hour") + 1, utc.to_epoch_hour(utc.timestamp_lit(start))
    )
    gaps = find_run_starts(site_days, ["facility_id"]).select(
        "facility_id",
        utc.from_epoch_hour(gap_start_hour).alias("gap_start"),
        utc.from_epoch_hour(col("hour") - 1).alias("gap_end"),
        (col("hour") - gap_start_hour).alias("n_hours"),
    )
    return gaps.where("n_hours > 0")


def approx_meter_coverage(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count distinct meters and site-hours per region by month, quarter and year.

    A meter reports in many months, so meters are counted with mergeable HyperLogLog sketches, to
    within about 1%. Site-hours are additive across days and sites, so their count is exact.
    """
    regions = facilities.select("facility_id", "grid_region")
    month = utc.to_month_start("reading_ts").alias("month")
    meter_sketches = (
        readings.select("facility_id", "meter_id", month)
        .distinct()
        .join(regions, "facility_id", "left")
        .groupBy("grid_region", "month")
        .agg(hll_sketch_agg(xxhash64("facility_id", "meter_id"), 14).alias("meters"))
    )
    hour_counts = (
        energy_totals(readings, day=utc.to_date("reading_ts"))
        .join(regions, "facility_id", "left")
        .groupBy("grid_region", trunc("day", "month").alias("month"))
        .agg(
            expr("sum(n_readings) AS n_readings"),
            expr("sum(bit_count(hour_mask)) AS hours"),
        )
    )
    return (
        meter_sketches.unionByName(hour_counts, allowMissingColumns=True)
        .select("*", explode_grains())
        .groupBy("grid_region", "grain", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("meters")).alias("approx_meters"),
            F.sum("hours").alias("approx_site_hours"),
        )
    )


def _listed_sites_with_spans(
    facilities: DataFrame, monthly_totals: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return every listed site with its span and any extra aggregates of its monthly totals."""
    spans = monthly_totals.groupBy("facility_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *extra_aggs,
    )
    listed_sites = facilities.selectExpr("facility_id", "true AS is_listed")
    return materialize(listed_sites.join(spans, "facility_id", "left"))


def _is_within_span() -> Column:
    return utc.span_covers("first_ts", "last_ts", "start_date", "end_date")
