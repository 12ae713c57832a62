"""Reports over readings and hourly series: profiles, coverage, peaks and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.timefmt import plus_hours, strip_space
from hourcast.operators.series import KEY, by_time
from hourcast.session import deal_out

HOUR_SECONDS = 3600


def _profile_aggs(junctions) -> list:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        junctions,
        F.min("Vehicles").cast("int").alias("min_vehicles"),
        F.avg("Vehicles").cast("double").alias("mean_vehicles"),
        F.max("Vehicles").cast("int").alias("max_vehicles"),
    ]


def profile(readings: DataFrame) -> DataFrame:
    """One row: reading count, time range, exact distinct junctions, min/mean/max count."""
    return readings.agg(*_profile_aggs(F.countDistinct(KEY).alias("junctions")))


def approx_profile(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``profile`` but with a HyperLogLog++ estimate of the junction count.

    The sketch is a fixed-size aggregation buffer, so the distinct count costs
    no shuffle of junction ids however many there are.
    """
    return readings.agg(*_profile_aggs(F.approx_count_distinct(KEY, rsd).alias("junctions_approx")))


def forecast_accuracy(answered: DataFrame, actual: DataFrame) -> DataFrame:
    """Per junction: requested times, those forecast, those also counted later, and the mean and signed mean error.

    ``answered`` has Junction, ts and forecast for each request; repeated
    requests count once.  ``actual`` is the hourly series of a later export.
    """
    asked = answered.filter(F.col(KEY).isNotNull() & F.col("ts").isNotNull()).groupBy(KEY, "ts").agg(F.max("forecast").alias("forecast"))
    finite = F.when(F.abs("forecast") < float("inf"), F.col("forecast"))
    error = finite - F.col("Vehicles")
    return asked.join(actual.select(KEY, "ts", "Vehicles"), [KEY, "ts"], "left").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("requested"),
        F.count(finite).alias("forecasted"),
        F.count(error).alias("scored"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    )


def seasonal_profile(series: DataFrame) -> DataFrame:
    """Mean volume per junction, day of week (Sunday 1) and hour of day."""
    return series.groupBy(KEY, F.dayofweek("ts").alias("dayofweek"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("Vehicles").cast("double").alias("mean_vehicles"),
    )


def peak_hours(series: DataFrame, top: int = 3) -> DataFrame:
    """Each junction's ``top`` hours of the day by mean volume; ties to the earlier hour."""
    by_hour = series.groupBy(KEY, F.hour("ts").alias("hour")).agg(F.avg("Vehicles").cast("double").alias("mean_vehicles"))
    w = Window.partitionBy(KEY).orderBy(F.col("mean_vehicles").desc(), F.col("hour").asc())
    ranked = by_hour.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select(KEY, "rank", "hour", "mean_vehicles")


def busiest_junctions(readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` junctions by total vehicles over distinct readings; ties to the smaller id.

    Totals are one aggregate per junction; the ranking is a bounded top-k
    (each partition keeps ``top`` candidates before the merge).
    """
    totals = readings.groupBy(KEY).agg(F.sum("Vehicles").cast("bigint").alias("total")).filter(F.col("total").isNotNull())
    leaders = totals.orderBy(F.col("total").desc(), F.col(KEY).asc()).limit(top)
    w = Window.orderBy(F.col("total").desc(), F.col(KEY).asc())
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "total")


def vehicle_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of hourly volume per junction, with the exact n.

    ``percentile_approx`` keeps a mergeable summary per junction, so partial
    aggregation spreads a long series over many tasks; its rank error is at
    most n / accuracy.
    """
    q = F.percentile_approx("Vehicles", [0.5, 0.9, 0.99], accuracy)
    agg = series.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        KEY,
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def gap_report(hourly: DataFrame) -> DataFrame:
    """Maximal runs of missing hours between each junction's first and last present hour."""
    w = by_time()
    nxt = hourly.select(KEY, "ts", F.lead("ts").over(w).alias("_next"))
    hours_between = ((F.unix_timestamp("_next") - F.unix_timestamp("ts")) / HOUR_SECONDS).cast("bigint")
    gaps = nxt.filter(F.col("_next").isNotNull() & (hours_between > 1))
    return gaps.select(
        KEY,
        plus_hours("ts", 1).alias("gap_start"),
        plus_hours("_next", -1).alias("gap_end"),
        (hours_between - 1).cast("bigint").alias("missing_hours"),
    )


def junction_coverage(hourly: DataFrame, registry: DataFrame) -> DataFrame:
    """Per junction seen in the series or the registry: period, presence and registration."""
    stats = hourly.groupBy(KEY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("present_hours"),
        F.count(F.when(F.col("Vehicles").isNull(), 1)).alias("null_hours"),
    )
    known = registry.select(F.col("junction_id").alias(KEY)).distinct().withColumn("_registered", F.lit(True))
    joined = stats.withColumn("_reporting", F.lit(True)).join(known, KEY, "full_outer")
    span = ((F.unix_timestamp("last_ts") - F.unix_timestamp("first_ts")) / HOUR_SECONDS + 1).cast("bigint")
    span = F.coalesce(span, F.lit(0).cast("bigint"))
    return joined.select(
        KEY,
        "first_ts",
        "last_ts",
        span.alias("span_hours"),
        F.coalesce("present_hours", F.lit(0)).cast("bigint").alias("present_hours"),
        F.coalesce("null_hours", F.lit(0)).cast("bigint").alias("null_hours"),
        F.when(span > 0, F.col("present_hours") / span).cast("double").alias("completeness"),
        F.coalesce("_registered", F.lit(False)).alias("registered"),
        F.coalesce("_reporting", F.lit(False)).alias("reporting"),
    )


def orphan_observations(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per unregistered junction: distinct readings, time range and total vehicles.

    Readings are summarised per junction first, so only one row per junction
    meets the registry in the anti-join.
    """
    per_junction = readings.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("Vehicles").cast("bigint").alias("vehicles"),
    )
    known = registry.select(F.col("junction_id").alias(KEY))
    return per_junction.join(known, KEY, "left_anti")


def normalised_city(c) -> F.Column:
    """City text stripped of padding and lower-cased; null when empty."""
    city = F.lower(strip_space(c))
    return F.when(F.length(city) > 0, city)


def city_hourly_totals(hourly: DataFrame, registry: DataFrame) -> DataFrame:
    """Hourly vehicles per city over its registered junctions."""
    cities = registry.select(F.col("junction_id").alias(KEY), normalised_city("city").alias("city")).filter(
        F.col("city").isNotNull()
    )
    joined = deal_out(hourly.join(cities, KEY).select("city", "ts", "Vehicles"), "city", "ts")
    return joined.groupBy("city", "ts").agg(
        F.sum("Vehicles").cast("bigint").alias("vehicles"),
        F.count(F.lit(1)).cast("bigint").alias("junctions"),
    )


def export_quality(loaded: DataFrame) -> DataFrame:
    """Per junction (null junction as its own row): what cleaning the export removes.

    ``loaded`` is ``load_observations`` output.  Columns: rows, bad_time (no
    usable reading time), null_vehicles, readings (distinct usable readings),
    usable reading time), null_vehicles, readings (distinct usable readings),
    copy_rows (usable rows merged into another reading) and conflict_instants
    (junction-times with readings of different counts).  Rows are counted once
    by junction, time and count, and those counts are rolled up twice.
    """
    n, usable = F.col("n"), F.col("ts").isNotNull() & F.col(KEY).isNotNull()
    rows = deal_out(loaded.select(KEY, "ts", "Vehicles"), KEY, "ts")
    by_time = rows.groupBy(KEY, "ts", "Vehicles").agg(F.count(F.lit(1)).alias("n")).groupBy(KEY, "ts").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("Vehicles").isNull(), n).otherwise(0)).alias("null_vehicles"),
        F.count(F.lit(1)).alias("counts"),
    )
    joined = by_time.groupBy(KEY).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("ts").isNull(), n).otherwise(0)).alias("bad_time"),
        F.sum("null_vehicles").alias("null_vehicles"),
        F.sum(F.when(usable, n).otherwise(0)).alias("_usable"),
        F.sum(F.when(usable, F.col("counts")).otherwise(0)).alias("readings"),
        F.count(F.when(usable & (F.col("counts") > 1), 1)).alias("conflict_instants"),
    )
    readings_n = F.col("readings")
    return joined.select(
        KEY,
        "rows",
        "bad_time",
        "null_vehicles",
        readings_n.alias("readings"),
        (F.col("_usable") - readings_n).cast("bigint").alias("copy_rows"),
        F.coalesce(F.col("conflict_instants"), F.lit(0)).cast("bigint").alias("conflict_instants"),
    )
