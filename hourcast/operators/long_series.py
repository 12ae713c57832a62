"""ARIMA on one series that is too long for a single task.

``arima.model_frame`` sorts each series in one task.  Here, rows are numbered
in one distributed sort and cut into stretches.  The last rows of each stretch
are copied into the next one, so lags are found within a stretch, and running
sums go on from the totals of the stretches before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators import arima
from hourcast.operators.series import TRAIN_SHARE, WARMUP_ROWS
from hourcast.session import cut_lineage
from hourcast.sources.sinks import global_positions

#: Rows that one task sorts.
STRETCH = 1 << 20
SERIES = "series"


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number ``rows`` (ts, Vehicles and more) from 1 in the column ``position``."""
    return cut_lineage(global_positions(rows.orderBy(*order)).select("position", "ts", F.col("Vehicles").cast("double").alias("y")))


def long_frame(rows: DataFrame, depth: int, warmup: int = WARMUP_ROWS, train_share: float | None = TRAIN_SHARE) -> DataFrame:
    """What ``arima.model_frame`` gives for the single series ``rows``, which ``numbered`` made; without a share, all rows train."""
    count, shift = rows.agg(F.count(F.lit(1)), F.max(F.when(F.col("position") == 1, F.col("y")))).first()
    own = F.floor((F.col("position") - 1) / STRETCH)
    ahead = F.when((F.col("position") - 1) % STRETCH >= STRETCH - depth, F.array(own, own + 1)).otherwise(F.array(own))
    w = Window.partitionBy("stretch").orderBy("position")
    lags = [F.when(F.col("position") - k > warmup, F.lag("y", k).over(w)) for k in range(1, depth + 1)]
    framed = rows.select("*", own.alias("own"), F.explode(ahead).alias("stretch")).select("*", F.array("y", *lags).alias("ys"))
    frame = framed.filter("stretch = own").select(
        F.lit(0).alias(SERIES),
        "stretch",
        "ts",
        "y",
        (F.col("position") - warmup).alias("pos"),
        F.lit(count - warmup).cast("bigint").alias("n"),
        "ys",
        F.lit(shift).cast("double").alias("shift"),
    )
    return arima.with_train_share(frame, F.lit(1.0 if train_share is None else float(train_share)))


def running_total(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows so far, in order of ``pos``."""
    sums = rows.groupBy("stretch").agg(F.sum(value).alias("_sum"))
    # One row per stretch.
    before = F.sum("_sum").over(Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(sums.select("stretch", F.coalesce(before, F.lit(0.0)).alias("_offset")))
    within = F.sum(value).over(Window.partitionBy("stretch").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("*", within.alias("_within")).join(offsets, "stretch").withColumn(name, F.col("_offset") + F.col("_within")).drop("_offset", "_within")


def holdout_errors(rows: DataFrame, order: tuple[int, int, int]) -> tuple[float | None, float | None]:
    """The error of one-step predictions of the last fifth, and of predictions that add up from the last training row (for d = 1)."""
    frame = long_frame(rows, arima.frame_depth([order]))
    model = arima.fit_orders(frame, [order], [SERIES]).first()
    if model is None or model["status"] not in arima.USABLE:
        return None, None
    fitted = [F.lit(model["d"]).alias("d"), F.lit(model["b0"]).alias("b0"), F.array(*map(F.lit, model["beta"])).alias("beta")]
    known = frame.filter("is_val").select("*", *fitted)
    known = cut_lineage(known.select("stretch", "pos", "y", F.col("ys")[1].alias("before"), arima.one_step_prediction(arima.max_lag([order])).alias("guess")))
    start = known.agg(F.min_by("before", "pos")).first()[0]
    summed = running_total(known, F.coalesce(F.col("guess") - F.col("before"), F.lit(0.0)), "change")
    errors = summed.filter(F.col("guess").isNotNull()).agg(
        F.avg(F.abs(F.col("y") - F.col("guess"))), F.avg(F.abs(F.col("y") - F.lit(start).cast("double") - F.col("change")))
    )
    return tuple(errors.first())


def forecast_long(rows: DataFrame, order: tuple[int, int, int] = (2, 1, 1), horizon: int = 24) -> DataFrame:
    """Forecasts of one long series, and its holdout errors: step, ts, forecast, mae, mae_summed."""
    frame = long_frame(rows, arima.frame_depth([order], arima.LONG_ORDER), warmup=0, train_share=None)
    models = arima.fit_orders(frame, [order], [SERIES], arima.LONG_ORDER, "when_undifferenced", with_state=True)
    mae, summed = holdout_errors(rows, order)
    ahead = arima.forecast(cut_lineage(models), horizon, [SERIES])
    return ahead.select("step", "ts", "forecast", F.lit(mae).cast("double").alias("mae"), F.lit(summed).cast("double").alias("mae_summed"))
