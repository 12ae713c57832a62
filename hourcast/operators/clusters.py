"""Groups of junctions whose days look alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.series import KEY
from hourcast.session import cut_lineage

#: Starts of the clustering, of which the best is taken.
STARTS = 10


def daily_profiles(series: DataFrame) -> DataFrame:
    """Each junction's mean for every hour of day, relative to the mean of them; null unless all 24 are known and their mean is positive."""
    means = series.groupBy(KEY, F.hour("ts").alias("hour")).agg(F.avg("Vehicles").alias("mean"))
    day = means.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("hour", "mean"))).alias("day"), F.avg("mean").alias("level"))
    whole = (F.size("day") == 24) & (F.col("level") > 0)
    return day.select(KEY, F.when(whole, F.transform("day", lambda h: h["mean"] / F.col("level"))).alias("profile"))


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Split junctions into ``k`` groups by profile: Junction, cluster, distance, profile.

    Groups are numbered by falling size, then by their least junction.
    ``distance`` is that from the group's mean profile.  With fewer than ``k``
    different profiles, each forms a group.  Junctions without a profile get
    no group.
    """
    profiles = cut_lineage(profiles)
    known = profiles.filter(F.col("profile").isNotNull())
    # Junctions of the same shape may differ in the last digits.
    shape = F.transform("profile", lambda share: F.round(share, 12))
    distinct = known.select(shape).distinct().limit(k + 1).count()
    if distinct <= k:
        placed = known.select(KEY, "profile", F.dense_rank().over(Window.orderBy(shape)).alias("group"))
    else:
        placed = _best_split(known, k)
    placed = cut_lineage(placed)
    each = placed.select("group", F.posexplode("profile").alias("hour", "value")).groupBy("group", "hour").agg(F.avg("value").alias("value"))
    centres = each.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("hour", "value")))["value"].alias("centre"))
    sizes = placed.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min(KEY).alias("least")).join(centres, "group")
    # One row per group.
    names = sizes.select("group", "centre", (F.row_number().over(Window.orderBy(F.desc("size"), "least")) - 1).alias("cluster"))
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    grouped = placed.join(F.broadcast(names), "group").select(KEY, "cluster", distance.alias("distance"))
    return profiles.join(grouped, KEY, "left").select(KEY, "cluster", "distance", "profile")


def _best_split(known: DataFrame, k: int) -> DataFrame:
    points = known.select(KEY, "profile", array_to_vector("profile").alias("features")).cache()
    try:
        fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-9).fit(points) for seed in range(STARTS)]
        best = min(fits, key=lambda fit: (-sum(size > 0 for size in fit.summary.clusterSizes), fit.summary.trainingCost))
        return cut_lineage(best.transform(points).select(KEY, "profile", F.col("prediction").alias("group")))
    finally:
        points.unpersist()
