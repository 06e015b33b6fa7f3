"""Change point detection that splits each site's history into segments of steady electricity use.

Change points indicate when faults, repairs and retrofits occurred. They are found by binary
segmentation of the site's weekly mean load, which has 52 points a year regardless of input volume.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    collect_list,
    count,
    inline,
    pandas_udf,
    sort_array,
    struct,
    trunc,
)

from wattledger.functions import utc

# Splits within this relative tolerance of the minimum squared error tie; the earliest is chosen.
_TIE_TOLERANCE = 1e-9


def load_change_points(
    readings: DataFrame, min_weeks: int = 4, min_shift: float = 0.10
) -> DataFrame:
    """Return one row per site and segment with its mean load. Weeks start on Monday.

    A segment is split at the point that minimizes squared error while leaving at least `min_weeks`
    on each side, provided the two means differ by more than `min_shift` times the segment's mean.
    """
    day = utc.to_date("reading_ts")
    weekly_series = (
        readings.where("electricity_kwh IS NOT NULL")
        .groupBy("facility_id", trunc(day, "week").alias("week"))
        .agg(avg("electricity_kwh").alias("kwh"))
        .groupBy("facility_id")
        .agg(sort_array(collect_list(struct("week", "kwh"))).alias("weeks"))
    )
    return (
        weekly_series.withColumn(
            "stretch", _make_segmentation_udf(min_weeks, min_shift)("weeks.kwh")
        )
        .select("facility_id", inline(arrays_zip("weeks", "stretch")))
        .groupBy("facility_id", "stretch")
        .agg(
            F.min("weeks.week").alias("first_week"),
            F.max("weeks.week").alias("last_week"),
            count("*").cast("int").alias("n_weeks"),
            avg("weeks.kwh").alias("level_kwh"),
        )
        .drop("stretch")
    )


def _make_segmentation_udf(min_weeks: int, min_shift: float) -> Callable[[str], Column]:
    """Build a UDF that labels each element of a series with the start index of its segment."""

    def find_best_split(values: np.ndarray) -> int | None:
        n_left = np.arange(min_weeks, len(values) - min_weeks + 1)
        if not n_left.size:
            return None
        centred = values - values.mean()
        left_sum = np.cumsum(centred)[n_left - 1]
        shift = left_sum / n_left + left_sum / (len(values) - n_left)
        sse = np.maximum(centred @ centred - left_sum * shift, 0)
        best = np.argmax(sse <= sse.min() * (1 + _TIE_TOLERANCE))
        return (
            n_left[best] if abs(shift[best]) > min_shift * abs(values.mean()) else None
        )

    def label_segments(values: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(values), dtype=np.int32)
        pending = [(0, len(values))]
        while pending:
            start, end = pending.pop()
            if split := find_best_split(values[start:end]):
                starts[start + split : end] = start + split
                pending += [(start, start + split), (start + split, end)]
        return starts

    @pandas_udf("array<int>")
    def segmentation_udf(series: pd.Series) -> pd.Series:
        return series.map(label_segments)

    return segmentation_udf
