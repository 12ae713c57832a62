"""Hourly series and the row-based window operators built on them.

The *hourly series* of a junction has one row per hour with at least one
usable reading.  Its *model series* keeps the hours whose total is known
(non-null) and is what every model reads.  Positions, lags and differences
count rows of the model series, not hours, so gaps in time are not filled.

Partitioning: the model series of one junction has at most one row per hour
of its reporting period, so windows keyed by junction stay small however many
raw readings a busy junction sends.  Raw readings are never windowed per
junction; ``positions`` numbers them in hour buckets and adds bucket offsets,
so one window task sorts one junction-hour and the offset table holds one row
per junction-hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.timefmt import hour_floor, plus_hours
from hourcast.session import cut_lineage, deal_out
from hourcast.sources.observations import distinct_readings, usable_rows

KEY = "Junction"
WARMUP_ROWS = 10
TRAIN_SHARE = 0.8


def hourly_series(raw: DataFrame) -> DataFrame:
    """Junction, ts (hour), Vehicles (sum over distinct readings), readings.

    Copies of a reading count once; readings that differ only in count both
    count.  An hour whose readings all lack a count keeps a null total.  Few
    rows are copies, so merging them before they cross the network would only
    take memory.
    """
    rows = usable_rows(raw).select(KEY, hour_floor("ts").alias("hour"), "ts", "Vehicles")
    readings = deal_out(rows, KEY, "hour").distinct()
    return readings.groupBy(KEY, F.col("hour").alias("ts")).agg(
        F.sum("Vehicles").cast("bigint").alias("Vehicles"),
        F.count(F.lit(1)).alias("readings"),
    )


def model_series(hourly: DataFrame) -> DataFrame:
    """The hours with a known total: Junction, ts, Vehicles."""
    return hourly.filter(F.col("Vehicles").isNotNull()).select(KEY, "ts", "Vehicles")


def by_time(key: str | list[str] = KEY, ts: str = "ts") -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(ts)


def positions(df: DataFrame, key: str, order: list[Column], bucket: Column, name: str = "position") -> DataFrame:
    """Number rows 1..n within ``key`` in ``order`` without one task per key.

    ``bucket`` must be non-decreasing in ``order`` (a day of the time column,
    say).  Rows are numbered inside each (key, bucket), buckets are counted,
    and each bucket's offset is the running count of the buckets before it;
    only the small per-bucket count table is windowed per key.
    """
    framed = df.withColumn("_bucket", bucket)
    local = framed.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    counts = framed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [key, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def time_sort(raw: DataFrame) -> DataFrame:
    """Distinct readings per junction with row_id 1..n by (ts, Vehicles nulls first)."""
    readings = cut_lineage(distinct_readings(raw))
    numbered = positions(
        readings,
        KEY,
        [F.col("ts").asc(), F.col("Vehicles").asc_nulls_first()],
        hour_floor("ts"),
        name="row_id",
    )
    return numbered.select(KEY, "row_id", "ts", "ID", "Vehicles")


def calendar_features(series: DataFrame, ts: str = "ts") -> DataFrame:
    """Add hour, dayofweek (Sunday 1), month and year from the wall-clock time."""
    return series.select(
        "*",
        F.hour(ts).alias("hour"),
        F.dayofweek(ts).alias("dayofweek"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
    )


def lag_features(series: DataFrame, n: int = WARMUP_ROWS, value: str = "Vehicles") -> DataFrame:
    """Add lag_1..lag_n (values 1..n rows earlier) and drop rows lacking any lag.

    All lags are one ``select`` over one window, so Spark computes them in a
    single sort of each junction's rows.
    """
    w = by_time()
    lags = [F.lag(value, i).over(w).alias(f"lag_{i}") for i in range(1, n + 1)]
    return series.select("*", *lags).filter(F.col(f"lag_{n}").isNotNull())


def differenced(y_lags: list[Column], d: int, k: int = 0) -> Column:
    """The d-th difference at lag k from the level lags y_0, y_1, ... (binomial sum)."""
    terms = [(-1) ** m * comb(d, m) * y_lags[k + m] for m in range(d + 1)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("double")


def difference(series: DataFrame, d: int = 1, value: str = "Vehicles") -> DataFrame:
    """Junction, ts, y, z: the series differenced d times, its first d rows dropped."""
    w = by_time()
    y = F.col(value)
    y_lags = [y] + [F.lag(value, m).over(w) for m in range(1, d + 1)]
    z = differenced(y_lags, d)
    out = series.select(KEY, "ts", y.cast("bigint").alias("y"), z.alias("z"))
    return out.filter(F.col("z").isNotNull())


def ar_terms(diffs: DataFrame, p: int = 3) -> DataFrame:
    """Add ar_1..ar_p, the differenced value 1..p rows earlier (null before the start)."""
    w = by_time()
    return diffs.select(KEY, "ts", "z", *[F.lag("z", i).over(w).alias(f"ar_{i}") for i in range(1, p + 1)])


def integrate(series: DataFrame, value: str = "Vehicles") -> DataFrame:
    """Rebuild levels from the first value plus the running sum of first differences."""
    w = by_time()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    z = (F.col(value) - F.lag(value, 1).over(w)).cast("double")
    framed = series.select(
        KEY,
        "ts",
        z.alias("z"),
        F.first(value).over(whole).cast("double").alias("_y0"),
    )
    return framed.filter(F.col("z").isNotNull()).select(
        KEY, "ts", (F.col("_y0") + F.sum("z").over(running)).alias("y_rebuilt")
    )


def chronological_split(
    series: DataFrame,
    warmup: int = WARMUP_ROWS,
    train_share: float = TRAIN_SHARE,
    value: str = "Vehicles",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per junction: drop ``warmup`` rows, number the rest 1..n, first floor(share*n) train; ``keep`` names more columns."""
    w = by_time()
    whole = Window.partitionBy(KEY)
    framed = series.select(
        KEY,
        "ts",
        value,
        *keep,
        (F.row_number().over(w) - warmup).alias("position"),
        (F.count(F.lit(1)).over(whole) - warmup).alias("_n"),
    ).filter(F.col("position") >= 1)
    n_train = F.floor(F.lit(float(train_share)) * F.col("_n"))
    return framed.select(
        KEY,
        "ts",
        value,
        *keep,
        F.col("position").cast("bigint").alias("position"),
        (F.col("position") <= n_train).alias("is_train"),
    )


def holdout_except(split: DataFrame, value: str = "Vehicles") -> DataFrame:
    """Validation rows as a set difference: all rows minus the training rows."""
    cols = [KEY, "ts", value]
    return split.select(*cols).subtract(split.filter("is_train").select(*cols))


def series_end(series: DataFrame, value: str = "Vehicles") -> DataFrame:
    """Per junction: last_ts, last_value (the value at last_ts) and rows."""
    return series.groupBy(KEY).agg(
        F.max("ts").alias("last_ts"),
        F.max_by(value, "ts").cast("bigint").alias("last_value"),
        F.count(F.lit(1)).alias("rows"),
    )


def future_timestamps(ends: DataFrame, horizon: int = 24) -> DataFrame:
    """The ``horizon`` hourly instants after each junction's last_ts (excluded)."""
    steps = ends.select(KEY, "last_ts", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(KEY, F.col("step").cast("int").alias("step"), plus_hours("last_ts", F.col("step")).alias("ts"))


def row_count(hourly: DataFrame, warmup: int = WARMUP_ROWS, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Per junction: distinct readings, model-series hours and training rows of the split."""
    sums = hourly.groupBy(KEY).agg(F.sum("readings").alias("readings"), F.count("Vehicles").alias("hours"))
    share = F.floor(F.lit(float(train_share)) * (F.col("hours") - warmup))
    train = F.when(F.col("hours") > warmup, share).otherwise(F.lit(0))
    return sums.select(KEY, "readings", "hours", train.cast("bigint").alias("train"))
