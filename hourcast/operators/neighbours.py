"""How traffic at one junction follows that at the nearest others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.timefmt import plus_hours
from hourcast.operators.reports import seasonal_profile
from hourcast.operators.series import KEY
from hourcast.session import cut_lineage

EARTH_RADIUS_M = 6_371_000
#: Edge of the finest grid cells, in earth radii, and how much coarser each next grid is.
FINEST, COARSER = 1e-4, 8


def _metres(a: str, b: str) -> Column:
    """Great-circle distance in whole metres between two rows with latitude and longitude."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    across = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def nearest_junctions(places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest others of each place (Junction, latitude, longitude): Junction, rank, neighbour, distance_m.

    Ties go to the smaller id.  Places are compared within cubes of a grid and
    those around them.  Where these don't hold ``k`` others that are nearer
    than anything outside can be, the next grid is eight times coarser.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = cut_lineage(places.select(KEY, "latitude", "longitude", *[c.alias(name) for name, c in point.items()]))
    open_, found, edge = placed, None, FINEST
    while True:
        last = edge > 2  # the cubes around any place hold the whole earth
        cube = [F.floor(F.col(c) / edge) for c in point]
        here = placed.select("*", *[c.alias(f"c{i}") for i, c in enumerate(cube)]).alias("b")
        around = open_.select("*", *[F.explode(F.array(c - 1, c, c + 1)).alias(f"c{i}") for i, c in enumerate(cube[:1])])
        for i in (1, 2):
            around = around.select("*", F.explode(F.array(cube[i] - 1, cube[i], cube[i] + 1)).alias(f"c{i}"))
        same = [F.col(f"a.c{i}") == F.col(f"b.c{i}") for i in range(3)] + [F.col(f"a.{KEY}") != F.col(f"b.{KEY}")]
        pairs = around.alias("a").join(here, same).select(
            F.col(f"a.{KEY}").alias(KEY), F.col(f"b.{KEY}").alias("neighbour"), _metres("a", "b").alias("distance_m")
        )
        ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(KEY).orderBy("distance_m", "neighbour")))
        best = cut_lineage(ranked.filter(F.col("rank") <= k))
        # A chord is shorter than the way along the surface, so nothing outside is nearer than an edge.
        sure = best.filter((F.col("rank") == k) & (F.col("distance_m") < int(edge * EARTH_RADIUS_M))).select(KEY)
        done = best if last else best.join(sure, KEY, "left_semi")
        found = done if found is None else found.unionByName(done)
        if last:
            return found.select(KEY, F.col("rank").cast("int").alias("rank"), "neighbour", "distance_m")
        open_, edge = cut_lineage(open_.join(sure, KEY, "left_anti")), edge * COARSER
        if open_.isEmpty():
            edge = max(edge, 2.1)


def traffic_spillover(series: DataFrame, junctions: DataFrame, k: int = 5) -> DataFrame:
    """Whether unusual hours at the nearest junctions come before unusual hours here.

    An hour's deviation is its count minus the junction's mean for that weekday
    and hour.  Per junction and neighbour: n, in how many hours both this
    deviation and the neighbour's of an hour earlier are known, and their
    correlation, null for fewer than two or if either side never changes.
    """
    mean = seasonal_profile(series).select(KEY, "dayofweek", "hour", "mean_vehicles")
    timed = series.select(KEY, "ts", "Vehicles", F.dayofweek("ts").alias("dayofweek"), F.hour("ts").alias("hour"))
    deviations = cut_lineage(timed.join(mean, [KEY, "dayofweek", "hour"]).select(KEY, "ts", (F.col("Vehicles") - F.col("mean_vehicles")).alias("d")))
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    places = junctions.filter(valid).select(F.col("junction_id").alias(KEY), "latitude", "longitude")
    near = cut_lineage(nearest_junctions(places.join(series.select(KEY).distinct(), KEY, "left_semi"), k))
    before = deviations.select(F.col(KEY).alias("neighbour"), plus_hours("ts", 1).alias("ts"), F.col("d").alias("before"))
    pairs = near.select(KEY, "neighbour").join(deviations, KEY).join(before, ["neighbour", "ts"])
    varies = (F.min("d") < F.max("d")) & (F.min("before") < F.max("before"))
    # ``corr`` fails where a side never changes.
    correlation = F.try_divide(F.covar_pop("d", "before"), F.stddev_pop("d") * F.stddev_pop("before"))
    related = pairs.groupBy(KEY, "neighbour").agg(F.count(F.lit(1)).alias("n"), F.when(varies, correlation).alias("correlation"))
    joined = near.join(related, [KEY, "neighbour"], "left")
    return joined.select(KEY, "rank", "neighbour", "distance_m", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "correlation")
