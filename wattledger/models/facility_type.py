"""Nearest-centroid classification of facility types from electricity usage.

Each site is assigned the type with the nearest centroid. The site is excluded from its own type's
centroid (leave-one-out), so an incorrect label can't leak into its own prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from wattledger.functions import utc
from wattledger.functions.energy import ratio
from wattledger.sources.workspace import materialize

FACILITY_TYPES = ("office", "warehouse", "datacenter")

# Variance floor that stops near-constant features from amplifying noise.
_MIN_VARIANCE = 0.01


def usage_features(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return one row per site and non-null `feature`, along with the site's `listed_type`.

    Only sites in `facilities` with electricity readings are included. Features are log load ratios
    that capture whether a building closes at night, at weekends or never, and its energy intensity.
    """
    hour = utc.hour_of_day("reading_ts")
    is_weekend = utc.is_weekend(utc.to_date("reading_ts"))

    def mean_load(condition: Column) -> Column:
        return avg(when(condition, col("electricity_kwh")))

    loads = (
        readings.where("electricity_kwh IS NOT NULL")
        .groupBy("facility_id")
        .agg(
            avg("electricity_kwh").alias("overall"),
            mean_load(hour <= 3).alias("night"),
            mean_load(~is_weekend & hour.isin(6, 7, 19, 20)).alias("fringe"),
            mean_load(~is_weekend & hour.between(10, 16)).alias("workday"),
            mean_load(is_weekend & hour.between(10, 16)).alias("weekend"),
        )
    )
    ratios = {
        "night": ratio("night", "workday"),
        "fringe": ratio("fringe", "workday"),
        "weekend": ratio("weekend", "workday"),
        "density": ratio("overall", "floor_area_sqm"),
        # Present for every site, so one with no other features falls back to the most common type.
        "constant": lit(1.0),
    }
    listed_type = when(col("type").isin(*FACILITY_TYPES), col("type"))
    return (
        loads.join(facilities, "facility_id")
        .select(
            "facility_id",
            listed_type.alias("listed_type"),
            *(log(value).alias(name) for name, value in ratios.items()),
        )
        .unpivot(["facility_id", "listed_type"], list(ratios), "feature", "value")
        .where("value IS NOT NULL")
    )


def infer_facility_type(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each site's `predicted_type` and whether it `disagrees` with the `listed_type`.

    The prediction is null only when no other site is labelled.
    """
    features = materialize(usage_features(readings, facilities))
    variances = features.groupBy("feature").agg(var_pop("value").alias("variance"))
    type_stats = features.groupBy("feature", col("listed_type").alias("candidate")).agg(
        count("*").alias("n_sites"), F.sum("value").alias("total")
    )
    is_own_type = expr("int(candidate <=> listed_type)")
    n_others = col("n_sites") - is_own_type
    deviation = col("value") - try_divide(
        col("total") - is_own_type * col("value"), n_others
    )
    distance = deviation * deviation / greatest("variance", lit(_MIN_VARIANCE))
    # Safe to broadcast: the model has one row per feature and type, and both are fixed lists.
    candidates = (
        features.join(broadcast(type_stats.join(variances, "feature")), "feature")
        .groupBy("facility_id", "listed_type", "candidate")
        .agg(
            count(distance).alias("n_features"),
            F.sum(distance).alias("distance"),
            F.max(n_others).alias("n_others"),
        )
    )
    best_type = expr(
        "min_by(candidate, struct(-n_features, round(distance, 9), -n_others, candidate)) "
        "FILTER (WHERE candidate IS NOT NULL AND n_others > 0)"
    )
    predictions = candidates.groupBy("facility_id", "listed_type").agg(
        best_type.alias("predicted_type")
    )
    return predictions.selectExpr(
        "*", "(listed_type != predicted_type) IS TRUE AS disagrees"
    )
