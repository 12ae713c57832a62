"""Regular hourly series without holes, and forecasts from a weekly rhythm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.timefmt import plus_hours
from hourcast.operators import arima
from hourcast.operators.series import KEY, by_time
from hourcast.session import cut_lineage, deal_out

HOUR = 3600
WEEK = 168


def regular_series(series: DataFrame, limit: int | None = WEEK) -> DataFrame:
    """Every hour from each junction's first to its last one: Junction, ts, Vehicles, filled.

    A missing hour lies on the straight line between the closest known hours
    before and after it that have the same hour of day, or takes the value of
    the only one.  Without any, the neighbours of the gap serve.  In gaps of
    more than ``limit`` hours, Vehicles stays null.
    """
    w = by_time()
    value = F.col("Vehicles").cast("double")
    known = series.select(
        KEY, F.struct("ts", value.alias("v")).alias("here"), F.struct(F.lead("ts").over(w).alias("ts"), F.lead(value).over(w).alias("v")).alias("there")
    )
    gap = F.coalesce(((F.unix_timestamp("there.ts") - F.unix_timestamp("here.ts")) / HOUR).cast("int") - 1, F.lit(0))
    hours = known.select(KEY, "here", "there", gap.alias("gap"), F.explode(F.sequence(F.lit(0), gap)).alias("step"))
    hours = hours.withColumn("ts", plus_hours("here.ts", F.col("step")))
    same_hour = Window.partitionBy(KEY, F.hour("ts"))
    seen = F.when(F.col("step") == 0, F.col("here"))
    sided = hours.select(
        "*",
        F.last(seen, ignorenulls=True).over(same_hour.orderBy("ts")).alias("before"),
        # Backwards, as a frame that ends with the partition would be scanned anew for every row.
        F.last(seen, ignorenulls=True).over(same_hour.orderBy(F.desc("ts"))).alias("after"),
    )
    filled = F.coalesce(_between("before", "after"), F.col("before.v"), F.col("after.v"), _between("here", "there"))
    missing = F.col("step") > 0
    use = missing & (F.lit(True) if limit is None else F.col("gap") <= limit)
    return sided.select(KEY, "ts", F.when(~missing, F.col("here.v")).when(use, filled).alias("Vehicles"), use.alias("filled"))


def _between(a: str, b: str) -> Column:
    """The value at ``ts`` on the line from point ``a`` to point ``b``."""
    start, stop, now = (F.unix_timestamp(c) for c in (f"{a}.ts", f"{b}.ts", "ts"))
    return F.col(f"{a}.v") + (F.col(f"{b}.v") - F.col(f"{a}.v")) * (now - start) / F.nullif(stop - start, F.lit(0))


def weekly_forecast(series: DataFrame, horizon: int = WEEK) -> DataFrame:
    """Forecasts of up to a week: what was a week earlier, plus the ARIMA(2,0,1) forecast of the change from week to week."""
    written = cut_lineage(regular_series(series, limit=None))
    hours = deal_out(written, KEY)
    change = F.col("Vehicles") - F.lag("Vehicles", WEEK).over(by_time())
    changes = hours.select(KEY, "ts", change.alias("Vehicles")).filter(F.col("Vehicles").isNotNull())
    ahead = arima.forecast(arima.fit_forecasting_models(changes, [(2, 0, 1)]), horizon)
    week_ago = deal_out(written.select(KEY, plus_hours("ts", WEEK).alias("ts"), "Vehicles"), KEY, "ts")
    return ahead.join(week_ago, [KEY, "ts"]).select(KEY, "step", "ts", (F.col("forecast") + F.col("Vehicles")).alias("forecast"))


def seasonal_forecast(series: DataFrame) -> DataFrame:
    """``weekly_forecast`` for the next week, with its error over the last one (``mae``) and that of plain ARIMA(2,1,1) (``mae_plain``).

    For the errors, both forecast the last week from the hours before it.
    """
    last = series.groupBy(KEY).agg(F.max("ts").alias("last_ts"))
    earlier = deal_out(cut_lineage(series.join(last, KEY).filter(F.col("ts") <= plus_hours("last_ts", -WEEK)).drop("last_ts")), KEY)

    def error(forecasts: DataFrame, name: str) -> DataFrame:
        miss = F.abs(F.col("forecast") - F.col("Vehicles"))
        return forecasts.join(deal_out(series, KEY, "ts"), [KEY, "ts"]).groupBy(KEY).agg(F.avg(miss).alias(name))

    plain = arima.forecast(arima.fit_forecasting_models(earlier, [(2, 1, 1)]), WEEK)
    errors = error(weekly_forecast(earlier), "mae").join(error(plain, "mae_plain"), KEY, "full_outer")
    return weekly_forecast(series).join(errors, KEY, "left")
