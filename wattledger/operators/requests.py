"""Batch processing of date-range requests.

Requests are never joined to raw readings. They are deduplicated first, and each date range is
computed from monthly totals plus daily totals for the partial months at either end. The cost
therefore depends on the months that have data, not on the length of the requested range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, trunc

from wattledger.operators.totals import merge_totals
from wattledger.sources.workspace import materialize

WINDOW_KEY = ("facility_id", "start_date", "end_date")


def answer_distinct_requests(
    requests: DataFrame,
    key_cols: Sequence[str],
    compute_results: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute results once per distinct key and left-join them back to the requests.

    `compute_results` receives the distinct `key_cols` values, including nulls, and must return at
    most one row per key. Requests without a result get nulls.
    """
    results = compute_results(materialize(requests.select(*key_cols).distinct()))
    result_cols = [column for column in results.columns if column not in key_cols]
    # A struct key makes the join null-safe. Because the key is new to both sides, it also forces
    # both to shuffle, which Spark's skew join optimization needs in order to split a hot key.
    join_key = struct(*key_cols).alias("arguments")
    joined = requests.select("*", join_key).join(
        results.select(join_key, *result_cols), "arguments", "left"
    )
    return joined.drop("arguments")


class PeriodTotals:
    """Pre-aggregated daily and monthly totals per location, for querying arbitrary date ranges.

    `days` holds the totals for each `location_col` value and `day`.
    """

    def __init__(self, days: DataFrame, location_col: str):
        self._place = location_col
        self._days = materialize(days).withColumn("month", trunc("day", "month"))
        self.months = materialize(merge_totals(self._days, location_col, "month"))

    def pieces(self, date_ranges: DataFrame) -> DataFrame:
        """Join each date range to the monthly and daily totals that cover it.

        `start_date` and `end_date` are inclusive. Ranges with null or reversed dates, or with no
        data, produce no rows.
        """
        valid_ranges = date_ranges.where("start_date <= end_date")
        is_whole_month = expr("start_date <= month AND last_day(month) <= end_date")
        start_months = valid_ranges.withColumn("month", trunc("start_date", "month"))
        end_months = valid_ranges.withColumn("month", trunc("end_date", "month"))
        partial_months = start_months.unionByName(
            end_months.where("month > start_date")
        ).where(~is_whole_month)
        return (
            partial_months.join(self._days, [self._place, "month"])
            .where("day BETWEEN start_date AND end_date")
            .drop("day")
            .unionByName(
                valid_ranges.join(self.months, self._place).where(is_whole_month)
            )
        )
