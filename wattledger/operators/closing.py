"""Quarterly close: a quarter is final once approved reports cover all of its days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    col,
    datediff,
    explode,
    expr,
    getbit,
    greatest,
    last_day,
    least,
    lit,
    trunc,
    when,
    zeroifnull,
)

from wattledger.functions import utc
from wattledger.functions.energy import round_half_up
from wattledger.operators.reports import DRAFT, FINAL
from wattledger.operators.totals import TONNES
from wattledger.portfolio import Portfolio
from wattledger.sources.merges import deduplicate_by_key
from wattledger.sources.workspace import materialize

_REPORT_KEY = ("facility_id", "period_start", "period_end")
_SITE_QUARTER_KEY = ["facility_id", "quarter_start"]


def close_quarters(portfolio: Portfolio, signoffs: DataFrame) -> DataFrame:
    """Return each site's quarterly emissions, signed-off days and tonnes, and `status`.

    A report is keyed by site and date range. Only its latest decision applies, and anything but
    "approved" revokes an earlier approval. A day is signed off if any approved report covers it,
    with or without readings, and a quarter is `FINAL` if all its days are signed off.
    """
    counted_days = portfolio.daily_totals(portfolio.readings).where("is_counted")
    daily_emissions = materialize(counted_days.select("facility_id", "day", *TONNES))
    signoff_masks = materialize(_monthly_signoff_masks(signoffs, daily_emissions))
    quarter = trunc("month", "quarter").alias("quarter_start")

    def sum_tonnes(amount: Column | str) -> Column:
        return round_half_up(zeroifnull(F.sum(amount)), 3)

    is_signed = getbit("day_mask", F.day("day")) == 1
    quarterly_emissions = (
        daily_emissions.withColumn("month", trunc("day", "month"))
        .join(signoff_masks, ["facility_id", "month"], "left")
        .groupBy("facility_id", quarter)
        .agg(
            *(sum_tonnes(column).alias(column) for column in TONNES),
            sum_tonnes(when(is_signed, col("total_tco2e"))).alias("signed_tco2e"),
        )
    )
    approvals = signoff_masks.groupBy("facility_id", quarter).agg(
        F.sum(bit_count("day_mask")).cast("int").alias("signed_days"),
        F.max("decided_at").alias("last_signed_at"),
    )
    n_days = datediff(add_months("quarter_start", 3), "quarter_start")
    return quarterly_emissions.join(approvals, _SITE_QUARTER_KEY, "left").select(
        *_SITE_QUARTER_KEY,
        *TONNES,
        zeroifnull("signed_days").alias("signed_days"),
        "signed_tco2e",
        when(col("signed_days") == n_days, FINAL).otherwise(DRAFT).alias("status"),
        "last_signed_at",
    )


def _monthly_signoff_masks(
    signoffs: DataFrame, daily_emissions: DataFrame
) -> DataFrame:
    """Return the latest approval time and a `day_mask` bitmask per site and month.

    Bit d is set if day d is signed off. Bitmasks let any number of overlapping reports be combined
    before the shuffle. Reports are first clipped to the quarters that `daily_emissions` spans, so
    a very long date range doesn't inflate the explode.
    """
    latest_signoffs = deduplicate_by_key(
        signoffs, _REPORT_KEY, ("decided_at", "signoff_id")
    )
    quarter = trunc("day", "quarter")
    min_date, max_date = daily_emissions.agg(
        F.min(quarter), last_day(add_months(F.max(quarter), 2))
    ).first()
    min_date, max_date = (lit(day).cast("date") for day in (min_date, max_date))
    start = col("period_start")
    end = col("period_end")
    months = utc.month_sequence(greatest(start, min_date), least(end, max_date))
    day_mask = expr(
        "shiftleft(2L, day(least(period_end, last_day(month))))"
        " - shiftleft(1L, day(greatest(period_start, month)))"
    )
    return (
        latest_signoffs.where("decision = 'approved'")
        .where((start <= end) & (start <= max_date) & (end >= min_date))
        .withColumn("month", explode(months))
        .groupBy("facility_id", "month")
        .agg(
            bit_or(day_mask).alias("day_mask"), F.max("decided_at").alias("decided_at")
        )
    )
