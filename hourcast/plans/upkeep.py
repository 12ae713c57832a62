"""Jobs that keep models from one export to the next: checks, refits and scores.

Each takes ``(spark, base_dir)`` like those of ``hourcast.plans.jobs``.  Stored
tables go to ``output_dir``, or to a fresh run folder when it isn't given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import arima, series
from hourcast.operators.series import KEY, WARMUP_ROWS
from hourcast.plans.jobs import HORIZON, ORDER_211
from hourcast.session import cut_lineage, run_dir
from hourcast.sources.tables import read_table
from hourcast.sources.versions import VersionedTable

SERVICE_DEPTH = arima.frame_depth([ORDER_211], arima.LONG_ORDER)


def _export(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return series.model_series(series.hourly_series(read_table(spark, base_dir, table)))


def save_models(history: DataFrame, table: VersionedTable) -> None:
    """Fit (2,1,1) to each junction after its warm-up and store the models, with what scoring later hours needs of the series."""
    orders = [ORDER_211]
    depth = arima.frame_depth(orders)
    frame = arima.model_frame(history, depth, WARMUP_ROWS, with_split=False)
    sums = cut_lineage(arima.level_moments(frame, [KEY], depth, with_tail=True))
    holdout = arima.holdout_scores(history, orders).select(KEY, F.col("mae").alias("mae_holdout"))
    table.save(arima.fit_moments(sums, [KEY], depth, orders).join(sums, KEY).join(holdout, KEY, "left"))


def drift(table: VersionedTable, later: DataFrame) -> DataFrame:
    """Score stored models on later hours: Junction, status, n_new, mae_new, mae_holdout and their ratio."""
    stored = table.load()
    orders = [ORDER_211]
    new = arima.score_later(stored, stored, later, arima.frame_depth(orders), arima.max_lag(orders))
    return new.join(stored.select(KEY, "mae_holdout"), KEY).select(
        KEY,
        "status",
        F.col("n_val").alias("n_new"),
        F.col("mae").alias("mae_new"),
        "mae_holdout",
        F.when(F.col("mae_holdout") != 0, F.col("mae") / F.col("mae_holdout")).alias("ratio"),
    )


def model_drift(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Error of each junction's stored model on a later export beside its holdout error, to see which to refit."""
    table = VersionedTable(spark, f"{output_dir or run_dir(spark, 'model_drift')}/models")
    save_models(cut_lineage(_export(spark, base_dir, "traffic_counts")), table)
    return drift(table, _export(spark, base_dir, "later_counts"))


def take_in(table: VersionedTable, export: DataFrame) -> None:
    """Update every junction's stored model with the hours that ``export`` adds, and save it as the next version.

    The table keeps sums over each series, to which those of the new hours are
    added, so earlier exports aren't read again.  The result equals a fit on
    all hours together.  ``exports`` counts the exports that added hours.
    """
    if table.versions():
        old = table.load()
        sums = arima.extend_moments(old, export, SERVICE_DEPTH).join(old.select(KEY, "exports"), KEY, "left")
        sums = sums.withColumn("exports", F.coalesce("exports", F.lit(0)) + F.col("added").cast("int")).drop("added")
    else:
        frame = arima.model_frame(export, SERVICE_DEPTH, warmup=0, with_split=False)
        sums = arima.level_moments(frame, [KEY], SERVICE_DEPTH, with_tail=True).withColumn("exports", F.lit(1))
    sums = cut_lineage(sums)
    models = arima.fit_moments(sums, [KEY], SERVICE_DEPTH, [ORDER_211], arima.LONG_ORDER, "when_undifferenced", with_state=True)
    table.save(models.join(sums.drop("last_ts"), KEY))


def refresh_forecasts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take in one export after the other, and forecast the next 24 hours of each junction from its stored model."""
    table = VersionedTable(spark, f"{output_dir or run_dir(spark, 'refresh_forecasts')}/models")
    for export in ("traffic_counts", "later_counts"):
        take_in(table, _export(spark, base_dir, export))
    models = table.load()
    ahead = arima.forecast(models, HORIZON)
    return ahead.join(models.select(KEY, "n_obs", F.col("exports").cast("int").alias("version")), KEY)


def model_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the models that the request forecasts come from die out, explode or depend on ever older shocks."""
    history = cut_lineage(_export(spark, base_dir, "traffic_counts"))
    winners = cut_lineage(arima.best_order(arima.holdout_scores(history, arima.GRID)))
    models = cut_lineage(arima.fit_forecasting_models(history, winners.filter(F.col("p").isNotNull()), max_order=(3, 1, 2)))
    checked = arima.stability(models, HORIZON).drop("p", "d", "q")
    return winners.select(KEY, "p", "d", "q").join(checked, KEY, "left").withColumn("verdict", F.coalesce("verdict", F.lit("no_model")))
