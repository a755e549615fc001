"""Cluster grid points into zones with similar species profiles."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.functions.species import SpeciesCatalog
from aerogrid.operators.forecast import deduplicate_hourly_values
from aerogrid.operators.series import clip_to_chart_floor
from aerogrid.schemas import POINT
from aerogrid.session import materialize

Centroids = list[list[float]]

# Clustering stops when an iteration reduces the sum of squared distances by less than this fraction.
_MIN_IMPROVEMENT = 0.01


def build_species_profiles(forecast: DataFrame, species: SpeciesCatalog) -> DataFrame:
    """Build each point's vector of mean log values per catalog species, in code order (0 if absent)."""
    species_code = F.col("constituent_type")
    log_values = clip_to_chart_floor(deduplicate_hourly_values(forecast)).withColumn(
        "value", F.log("value")
    )
    means = (
        F.zeroifnull(F.avg(F.when(species_code == code, F.col("value"))))
        for code in species.codes
    )
    return log_values.groupBy(*POINT).agg(
        F.array(*means).cast("array<double>").alias("profile")
    )


def cluster_zones(
    forecast: DataFrame, species: SpeciesCatalog, zone_count: int = 5
) -> DataFrame:
    """Assign each point a ``zone`` by k-means on its profile. Identical profiles share a zone.

    Unlike MLlib's k-means, this leaves no cluster empty and picks seeds by hash, so they do not
    depend on how the data is partitioned. Each iteration is one aggregation, and only the
    centroids are collected to the driver.
    """
    points = materialize(build_species_profiles(forecast, species))
    means = F.array(*(F.avg(F.col("profile")[i]) for i in range(len(species.codes))))
    centroids = best_centroids = _seed_centroids(points, [], zone_count)
    best_cost = math.inf
    while centroids:
        zones = (
            points.select("profile", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.zone")
            .agg(means.alias("mean"), F.sum("nearest.distance").alias("cost"))
            .collect()
        )
        if len(zones) == len(centroids):
            cost = sum(zone.cost for zone in zones)
            if cost >= best_cost * (1 - _MIN_IMPROVEMENT):
                break
            best_centroids, best_cost = centroids, cost
        centroids = _seed_centroids(
            points, [zone.mean for zone in sorted(zones)], len(centroids)
        )
    return points.withColumn("zone", _nearest_centroid(best_centroids)["zone"])


def _seed_centroids(
    points: DataFrame, centroids: Centroids, target_count: int
) -> Centroids:
    """Sample new centroids, weighted by squared distance to the nearest existing one (k-means++)."""
    while len(centroids) < target_count:
        weight = _nearest_centroid(centroids)["distance"] if centroids else F.lit(1.0)
        uniform = (F.hash("profile", F.lit(len(centroids))) + (2**31 + 0.5)) / 2**32
        candidates = points.withColumn("weight", weight).filter(F.col("weight") > 0)
        sampled = candidates.orderBy(
            -F.log(uniform) / F.col("weight"), "profile"
        ).first()
        if sampled is None:
            break
        centroids = [*centroids, sampled.profile]
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared ``distance`` and ``zone`` of a profile's nearest centroid."""

    def score_centroid(centroid: Column, zone: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), zone.alias("zone"))

    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return F.array_min(F.transform(centroid_array, score_centroid))
