"""Night-time base load per meter, with outliers removed by iterative sigma clipping.

Each iteration drops values more than three standard deviations from the mean of the remaining
values. Iteration stops when no values are dropped.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    pandas_udf,
    stddev_pop,
)

from wattledger.functions import utc
from wattledger.sources.workspace import materialize

LAST_NIGHT_HOUR = 3
OUTLIER_STDDEVS = 3.0

# Avoids dropping values that differ from the mean only by floating-point error.
_TOLERANCE_KWH = 1e-6

_METER_YEAR_KEY = ["facility_id", "meter_id", "year"]
_RESULT_SCHEMA = (
    "n_values bigint, n_kept bigint, n_rounds int, base_kwh double, max_kept_kwh double"
)


def robust_base_load(
    readings: DataFrame, max_values_per_task: int = 100_000
) -> DataFrame:
    """Compute the mean and maximum night-time load per meter and year after removing outliers.

    A meter has about 1,500 night hours a year, which a single task can trim in memory. Duplicate
    readings can make a group arbitrarily large, so meter-years with more than `max_values_per_task`
    values use a distributed implementation that gives the same result.
    """
    is_night = utc.hour_of_day("reading_ts") <= LAST_NIGHT_HOUR
    night_readings = materialize(
        readings.where(isnotnull("electricity_kwh") & is_night).select(
            "facility_id",
            "meter_id",
            utc.to_year("reading_ts").alias("year"),
            col("electricity_kwh").alias("kwh"),
        )
    )
    group_sizes = night_readings.groupBy(*_METER_YEAR_KEY).agg(
        count("*").alias("n_values")
    )
    skewed_keys = materialize(group_sizes.where(col("n_values") > max_values_per_task))
    if skewed_keys.isEmpty():
        return _trim_outliers_local(night_readings)
    local_results = _trim_outliers_local(
        night_readings.join(skewed_keys, _METER_YEAR_KEY, "left_anti")
    )
    skewed_readings = materialize(
        night_readings.join(skewed_keys, _METER_YEAR_KEY, "left_semi")
    )
    return local_results.unionByName(
        _trim_outliers_distributed(skewed_readings, skewed_keys)
    )


def _trim_outliers_local(night_readings: DataFrame) -> DataFrame:
    def sigma_clip(values: np.ndarray) -> tuple:
        inliers, n_rounds = values, 0
        while (
            is_outlier := np.abs(inliers - inliers.mean())
            > OUTLIER_STDDEVS * inliers.std() + _TOLERANCE_KWH
        ).any():
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        return len(values), len(inliers), n_rounds, inliers.mean(), inliers.max()

    @pandas_udf(_RESULT_SCHEMA)
    def sigma_clip_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, groups))

    groups = night_readings.groupBy(*_METER_YEAR_KEY).agg(
        collect_list("kwh").alias("values")
    )
    return groups.withColumn("result", sigma_clip_udf("values")).select(
        *_METER_YEAR_KEY, "result.*"
    )


def _trim_outliers_distributed(
    night_readings: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Trim outliers with one aggregation per iteration.

    The inliers form a contiguous range, so only its bounds are carried between iterations.
    """
    bounds = group_sizes.withColumns({"low": lit(-np.inf), "high": lit(np.inf)})
    has_converged = expr(
        "least_kwh >= base_kwh - reach AND max_kept_kwh <= base_kwh + reach"
    )
    results = []
    while not bounds.isEmpty():
        inlier_stats = materialize(
            night_readings.join(bounds, _METER_YEAR_KEY)
            .where("kwh BETWEEN low AND high")
            .groupBy(*_METER_YEAR_KEY, "n_values")
            .agg(
                count("*").alias("n_kept"),
                lit(len(results)).alias("n_rounds"),
                avg("kwh").alias("base_kwh"),
                F.max("kwh").alias("max_kept_kwh"),
                F.min("kwh").alias("least_kwh"),
                (OUTLIER_STDDEVS * stddev_pop("kwh") + _TOLERANCE_KWH).alias("reach"),
            )
            .withColumn("is_settled", has_converged | expr("least_kwh = max_kept_kwh"))
        )
        results.append(
            inlier_stats.where("is_settled").drop("least_kwh", "reach", "is_settled")
        )
        bounds = inlier_stats.where("NOT is_settled").selectExpr(
            *group_sizes.columns,
            "greatest(least_kwh, base_kwh - reach) AS low",
            "least(max_kept_kwh, base_kwh + reach) AS high",
        )
    return reduce(DataFrame.unionByName, results)
