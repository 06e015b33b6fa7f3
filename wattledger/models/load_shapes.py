"""Clustering of sites by their daily electricity load shape.

A load shape is a site's 24 hourly means divided by their average, so it is independent of scale.
Clustering uses k-means with k-means++ initialization (Arthur and Vassilvitskii, 2007). Initial
centroids are sampled by hashing site IDs, so, unlike MLlib's, they don't depend on partitioning.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    log,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from wattledger.functions import utc
from wattledger.sources.workspace import materialize

Centroids = list[list[float]]

_HOURS = range(utc.HOURS_PER_DAY)

# Shapes within this distance differ only by floating-point error.
_DISTANCE_TOLERANCE = 1e-9


def load_shapes(readings: DataFrame) -> DataFrame:
    """Compute the `shape` of each site with data for all 24 hours and a positive mean load."""
    hourly_means = (
        readings.where("electricity_kwh IS NOT NULL")
        .groupBy("facility_id", utc.hour_of_day("reading_ts").alias("hour"))
        .agg(avg("electricity_kwh").alias("kwh"))
    )
    sites = hourly_means.groupBy("facility_id").agg(
        sort_array(collect_list(struct("hour", "kwh"))).alias("hours"),
        avg("kwh").alias("mean_kwh"),
    )
    shape = transform("hours.kwh", lambda kwh: try_divide(kwh, "mean_kwh"))
    return sites.where((size("hours") == len(_HOURS)) & (col("mean_kwh") > 0)).select(
        "facility_id", shape.alias("shape")
    )


def load_shape_clusters(
    readings: DataFrame, k: int = 4, tolerance: float = 0.004
) -> DataFrame:
    """Return each site's `cluster_id` and the `distance` from its shape to the cluster centroid.

    Produces `k` clusters, or fewer if there are fewer distinct shapes, numbered in order of their
    smallest site ID. Iteration stops when no centroid moves by more than `tolerance`, so no other
    centroid is closer to a site than its own by more than twice `tolerance`. A large distance
    indicates a site with unusual operating hours.
    """
    shapes = materialize(load_shapes(readings))
    centroids = _add_missing_centroids(shapes, [], k)
    while True:
        assigned = shapes.withColumn("centre", _nearest_centroid(centroids))
        mean_shape = expr(
            f"array({', '.join(f'avg(shape[{hour}])' for hour in _HOURS)})"
        )
        summary = assigned.groupBy("centre").agg(
            mean_shape.alias("mean"), F.min("facility_id").alias("first_site")
        )
        # Only one row per cluster is collected to the driver.
        clusters = sorted(summary.collect(), key=lambda cluster: cluster.first_site)
        means = [cluster.mean for cluster in clusters]
        if len(clusters) < len(centroids):
            centroids = _add_missing_centroids(shapes, means, k)
        elif all(
            math.dist(c.mean, centroids[c.centre - 1]) <= tolerance for c in clusters
        ):
            break
        else:
            centroids = means
    cluster_order = lit([cluster.centre for cluster in clusters]).cast("array<bigint>")
    clustered = assigned.withColumn(
        "cluster_id", array_position(cluster_order, col("centre"))
    )
    return clustered.select(
        "facility_id",
        col("cluster_id").cast("int"),
        get(_distances(means), col("cluster_id") - 1).alias("distance"),
    )


def _add_missing_centroids(
    shapes: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Extend `centroids` up to `k`, sampling shapes by squared distance to the nearest centroid."""
    while len(centroids) < k:
        distance = array_min(_distances(centroids)) if centroids else lit(1.0)
        uniform = xxhash64("facility_id", lit(len(centroids))) / 2.0**64 + 0.5
        # Weighted sampling: divide an exponential variate by each weight and take the minimum.
        sample_key = try_divide(-log(uniform), distance * distance)
        new_centroid = (
            shapes.where(distance > _DISTANCE_TOLERANCE)
            .agg(min_by("shape", sample_key))
            .first()[0]
        )
        if new_centroid is None:
            break
        centroids = [*centroids, new_centroid]
    return centroids


def _distances(centroids: Centroids) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("shape", centroid, lambda a, b: (a - b) * (a - b))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(json.dumps(centroids)), "array<array<double>>"),
        euclidean_distance,
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _distances(centroids)
    return array_position(distances, array_min(distances))
