"""Jobs: each reads the tables in one folder and returns a result DataFrame.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds the
Parquet tables (traffic_counts, junctions, forecast_requests, feed_lines,
feed_sessions, events).  Jobs compose the operators of ``hourcast.operators``
and ``hourcast.sources``; they never collect row data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.timefmt import plus_hours
from hourcast.operators import arima, clusters, likelihood, long_series, neighbours, regular, reports, series
from hourcast.operators import feed_reports as fr
from hourcast.operators.series import KEY
from hourcast.sources import events as ev
from hourcast.sources import feed
from hourcast.sources import observations as obs
from hourcast.sources import requests as rq
from hourcast.session import cut_lineage, deal_out
from hourcast.sources.tables import read_table

ORDER_211 = (2, 1, 1)
HORIZON = 24


# ---------------------------------------------------------------------------
# Shared inputs


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "traffic_counts")


def _hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.hourly_series(_raw(spark, base_dir))


def _model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model series, with the hours of a junction together."""
    return deal_out(series.model_series(_hourly(spark, base_dir)), KEY)


def _model_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model series written once, for jobs that read it several times."""
    return deal_out(cut_lineage(series.model_series(_hourly(spark, base_dir))), KEY)


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.usable_rows(_raw(spark, base_dir)).select(KEY, "ts", "Vehicles").distinct()


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.classify_lines(read_table(spark, base_dir, "feed_lines"))


# ---------------------------------------------------------------------------
# Observations and series


def load_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.load_observations(_raw(spark, base_dir))


def parse_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = _raw(spark, base_dir).select(F.col("DateTime").alias("raw"))
    req = read_table(spark, base_dir, "forecast_requests").select(F.col("Datetime").alias("raw"))
    return obs.parse_time_texts(texts, req)


def hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hourly(spark, base_dir)


def dedupe_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.dedupe_observations(_raw(spark, base_dir))


def time_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.time_sort(_raw(spark, base_dir))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.drop_incomplete(_raw(spark, base_dir))


def cast_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.cast_observations(_raw(spark, base_dir))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.row_count(_hourly(spark, base_dir))


def profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.profile(_readings(spark, base_dir))


def approx_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_profile(_readings(spark, base_dir))


def series_end(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.series_end(_model(spark, base_dir))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.calendar_features(_model(spark, base_dir))


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.lag_features(_model(spark, base_dir), 10)


def difference(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.difference(_model(spark, base_dir), 1)


def ar_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.ar_terms(series.difference(_model(spark, base_dir), 1), 3)


def integrate(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.integrate(_model(spark, base_dir))


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.chronological_split(_model(spark, base_dir))


def holdout_except(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.holdout_except(series.chronological_split(_model(spark, base_dir)))


def future_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.future_timestamps(series.series_end(_model(spark, base_dir)), HORIZON)


# ---------------------------------------------------------------------------
# Reports


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.seasonal_profile(_model(spark, base_dir))


def peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.peak_hours(_model(spark, base_dir))


def busiest_junctions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.busiest_junctions(_readings(spark, base_dir))


def vehicle_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.vehicle_quantiles(_model(spark, base_dir))


def gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.gap_report(_hourly(spark, base_dir))


def junction_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.junction_coverage(_hourly(spark, base_dir), read_table(spark, base_dir, "junctions"))


def orphan_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.orphan_observations(_readings(spark, base_dir), read_table(spark, base_dir, "junctions"))


def city_hourly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.city_hourly_totals(_hourly(spark, base_dir), read_table(spark, base_dir, "junctions"))


def export_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per junction: rows, unusable times, missing counts, readings, merged copies and conflicts."""
    return reports.export_quality(obs.load_observations(_raw(spark, base_dir)))


def request_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = rq.parse_requests(read_table(spark, base_dir, "forecast_requests"))
    return rq.request_coverage(parsed, series.series_end(_model(spark, base_dir)))


# ---------------------------------------------------------------------------
# Feed (batch reads)


def json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.json_decode(read_table(spark, base_dir, "feed_lines"))


def jsonl_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.jsonl_scan(read_table(spark, base_dir, "feed_lines"))


def reject_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.rejected_lines(_classified(spark, base_dir))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.reject_summary(feed.rejected_lines(_classified(spark, base_dir)))


def ingest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.ingest_metrics(_classified(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.late_arrivals(feed.accepted_records(_classified(spark, base_dir)))


def session_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.session_completeness(_classified(spark, base_dir), read_table(spark, base_dir, "feed_sessions"))


def feed_batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = _hourly(spark, base_dir).filter(F.col("Vehicles").isNotNull())
    fed = fr.feed_series(feed.accepted_records(_classified(spark, base_dir))).filter(F.col("Vehicles").isNotNull())
    joined = batch.select(KEY, "ts", F.col("Vehicles").alias("batch_vehicles")).join(
        fed.select(KEY, "ts", F.col("Vehicles").alias("feed_vehicles")), [KEY, "ts"]
    )
    return joined.select(
        KEY, "ts", "batch_vehicles", "feed_vehicles", (F.col("feed_vehicles") - F.col("batch_vehicles")).alias("diff")
    )


# ---------------------------------------------------------------------------
# Models on the junction series


def _frame_211(model: DataFrame) -> DataFrame:
    return arima.model_frame(model, arima.frame_depth([ORDER_211]))


def _fit_211(frame: DataFrame) -> DataFrame:
    return arima.fit_orders(frame, [ORDER_211])


def ar_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage-1 residuals of AR(2) on first differences, for every row with two earlier differences."""
    frame = _frame_211(_model_written(spark, base_dir))
    models = _fit_211(frame).filter(F.col("c1").isNotNull())
    rows = frame.filter(F.col("pos") >= 1).join(models.select(KEY, "c1", "a1"), KEY)
    return rows.select(KEY, "ts", arima.stage1_residual(0, 2, 1).alias("e")).filter(F.col("e").isNotNull())


def ma_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residuals e and their lags ma_1, ma_2 for order (2,1,2), no row seeing its own residual."""
    model = _model_written(spark, base_dir)
    order = (2, 1, 2)
    frame = arima.model_frame(model, arima.frame_depth([order]))
    models = arima.fit_orders(frame, [order]).filter(F.col("c1").isNotNull())
    rows = frame.filter(F.col("pos") >= 1).join(models.select(KEY, "c1", "a1"), KEY)
    out = rows.select(
        KEY,
        "ts",
        arima.stage1_residual(0, 2, 1).alias("e"),
        arima.stage1_residual(1, 2, 1).alias("ma_1"),
        arima.stage1_residual(2, 2, 1).alias("ma_2"),
    )
    return out.filter(F.col("e").isNotNull())


def arima_features(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _frame_211(_model_written(spark, base_dir))
    models = _fit_211(frame).filter(F.col("c1").isNotNull())
    rows = frame.filter(F.col("pos") >= 1).join(models.select(KEY, "c1", "a1"), KEY)
    out = rows.select(
        KEY,
        "ts",
        "is_train",
        arima.z_at(1, 1).alias("ar_1"),
        arima.z_at(2, 1).alias("ar_2"),
        arima.stage1_residual(1, 2, 1).alias("ma_1"),
        arima.z_at(0, 1).alias("target"),
    )
    return out.na.drop(subset=["ar_1", "ar_2", "ma_1", "target"])


def _model_columns(models: DataFrame, *extra: str) -> DataFrame:
    return models.select(
        KEY,
        "p",
        "d",
        "q",
        "intercept",
        "ar",
        "ma",
        F.col("n_obs").cast("bigint").alias("n_obs"),
        "status",
        *extra,
    )


def fit_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_columns(_fit_211(_frame_211(_model(spark, base_dir))))


def predict_one_step(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _frame_211(_model_written(spark, base_dir))
    models = _fit_211(frame).filter(F.col("status").isin(*arima.USABLE))
    rows = frame.filter("is_val").join(models.select(KEY, "d", "b0", "beta"), KEY)
    pred = arima.one_step_prediction(3)
    out = rows.select(KEY, "ts", F.col("y").cast("bigint").alias("actual"), pred.alias("prediction"))
    return out.filter(F.col("prediction").isNotNull())


def holdout_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    return arima.holdout_scores(_model_written(spark, base_dir), [ORDER_211])


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return arima.holdout_scores(_model_written(spark, base_dir), arima.GRID)


def best_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return arima.best_order(arima.holdout_scores(_model_written(spark, base_dir), arima.GRID))


def refit_best(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning order refitted on each whole series by the two-stage regression."""
    model = _model_written(spark, base_dir)
    winners = arima.best_order(arima.holdout_scores(model, arima.GRID)).filter(F.col("p").isNotNull())
    depth = arima.frame_depth(arima.GRID)
    frame = arima.model_frame(model, depth, warmup=0, with_split=False)
    models = arima.fit_orders(frame, winners, max_order=(3, 1, 2))
    return _model_columns(models)


def fit_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    models = arima.fit_forecasting_models(_model(spark, base_dir), [ORDER_211])
    return _model_columns(models, "last_ts")


def forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    models = arima.fit_forecasting_models(_model(spark, base_dir), [ORDER_211])
    return arima.forecast(models, HORIZON)


def fit_arima_mle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next 24 hours per junction from the most likely (2,1,1) model, with its weights; one row without a forecast if there is no model."""
    models = cut_lineage(likelihood.fit_models(_model(spark, base_dir), ORDER_211))
    about = models.select(KEY, "status", "n_obs", "ar", "ma", "sigma2", "log_likelihood")
    return about.join(arima.forecast(models, HORIZON), KEY, "left")


def forecast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next 24 hours per junction with a range that holds 95% of outcomes."""
    return arima.forecast_ranges(arima.fit_forecasting_models(_model(spark, base_dir), [ORDER_211]), HORIZON)


def history_with_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    model = _model_written(spark, base_dir)
    models = arima.fit_forecasting_models(model, [ORDER_211])
    return arima_history_with_forecast(model, arima.forecast(models, HORIZON))


def arima_history_with_forecast(model: DataFrame, forecasts: DataFrame) -> DataFrame:
    """History rows and forecast rows of each junction on one time axis, labelled by kind."""
    history = model.select(KEY, "ts", F.lit("history").alias("kind"), F.col("Vehicles").cast("double").alias("value"))
    ahead = forecasts.select(KEY, "ts", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    return history.unionByName(ahead)


def attach_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    model = _model_written(spark, base_dir)
    parsed = rq.parse_requests(read_table(spark, base_dir, "forecast_requests"))
    steps = rq.request_steps(parsed, series.series_end(model))
    models = arima.fit_forecasting_models(model, [ORDER_211])
    forecasts = arima.forecast(models.join(rq.needed_steps(steps), KEY), F.col("steps"))
    return rq.attach_forecasts(steps, forecasts)


def naive_baseline_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    model = _model_written(spark, base_dir)
    split = series.chronological_split(model)
    return arima_naive_baselines(model, split, arima.holdout_scores(model, [ORDER_211]))


def arima_naive_baselines(model: DataFrame, split: DataFrame, scores: DataFrame) -> DataFrame:
    """Validation MAE of last-value and same-hour-yesterday forecasts beside the ARIMA score."""
    w = Window.partitionBy(KEY).orderBy("ts")
    framed = split.select(KEY, "ts", "Vehicles", "is_train", F.lag("Vehicles", 1).over(w).alias("_prev"))
    val = framed.filter(~F.col("is_train"))
    day_before = model.select(KEY, plus_hours("ts", 24).alias("ts"), F.col("Vehicles").alias("_day"))
    val = val.join(day_before, [KEY, "ts"], "left")
    base = val.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_val"),
        F.avg(F.abs(F.col("Vehicles") - F.col("_prev"))).cast("double").alias("mae_last"),
        F.avg(F.abs(F.col("Vehicles") - F.col("_day"))).cast("double").alias("mae_day"),
    )
    return base.join(scores.select(KEY, F.col("mae").alias("mae_arima")), KEY, "left")


def rolling_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(2,1,1) holdout error at train shares 0.5..0.9, one fit per junction and share."""
    model = _model_written(spark, base_dir)
    shares = [0.5, 0.6, 0.7, 0.8, 0.9]
    keys = [KEY, "train_share"]
    frame = arima.model_frame(model, arima.frame_depth([ORDER_211]), with_split=False)
    frame = frame.withColumn("train_share", F.explode(F.array(*[F.lit(s) for s in shares])))
    frame = arima.with_train_share(frame, F.col("train_share"))
    models = arima.fit_orders(frame, [ORDER_211], keys)
    scores = arima.score_models(frame, models, keys, 3)
    return scores.select(KEY, "train_share", "mae", "n_val", "status")


def horizon_error(spark: SparkSession, base_dir: str, shares=(0.5, 0.6, 0.7, 0.8, 0.9), horizon: int = HORIZON) -> DataFrame:
    """Forecast error by lead time: ARIMA(2,1,1) forecasts from rolling origins against actuals.

    For each junction and each origin (the first share of its model series),
    the Hannan–Rissanen model is fitted on the rows up to the origin and
    forecasts ``horizon`` hours from it.  Each step is compared with the
    actual count of that hour where the hour is in the series.  One row per
    junction and step: origins (forecasts with an actual), mae.
    """
    model = _model_written(spark, base_dir)
    keys = [KEY, "origin_share"]
    depth = arima.frame_depth([ORDER_211], arima.LONG_ORDER)
    frame = arima.model_frame(model, depth, warmup=0, with_split=False)
    frame = frame.withColumn("origin_share", F.explode(F.array(*[F.lit(float(r)) for r in shares])))
    frame = arima.with_train_share(frame, F.col("origin_share")).withColumn("is_val", F.lit(False))
    models = arima.fit_orders(
        frame, [ORDER_211], keys, long_order=arima.LONG_ORDER, intercept="when_undifferenced", with_state=True, tail_at="train_end"
    )
    paths = arima.forecast(models, horizon, keys)
    actual = model.select(KEY, "ts", F.col("Vehicles").cast("double").alias("actual"))
    errors = paths.join(actual, [KEY, "ts"]).select(KEY, "step", F.abs(F.col("forecast") - F.col("actual")).alias("_err"))
    return errors.groupBy(KEY, "step").agg(F.count(F.lit(1)).alias("origins"), F.avg("_err").alias("mae"))


def residual_anomalies(spark: SparkSession, base_dir: str, k: float = 4.0) -> DataFrame:
    """Validation hours whose one-step ARIMA(2,1,1) error exceeds k times the junction's MAE.

    The series, the fit and the scores are built once and shared by the
    predictions and the per-junction MAE.
    """
    frame = _frame_211(_model_written(spark, base_dir))
    models = cut_lineage(_fit_211(frame))
    scores = arima.score_models(frame, models, [KEY], 3).select(KEY, "mae")
    rows = frame.filter("is_val").join(models.filter(F.col("status").isin(*arima.USABLE)).select(KEY, "d", "b0", "beta"), KEY)
    preds = rows.select(KEY, "ts", F.col("y").cast("bigint").alias("actual"), arima.one_step_prediction(3).alias("prediction"))
    preds = preds.filter(F.col("prediction").isNotNull())
    err = F.abs(F.col("actual") - F.col("prediction"))
    joined = preds.join(scores, KEY).select(KEY, "ts", "actual", "prediction", err.alias("abs_error"), "mae")
    flagged = joined.filter(F.col("mae").isNotNull() & (F.col("mae") > 0) & (F.col("abs_error") > k * F.col("mae")))
    return flagged.drop("mae")


def regular_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hour of each junction's reporting period, short outages filled from the same hour of other days."""
    return regular.regular_series(_model(spark, base_dir))


def seasonal_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next week per junction from its weekly rhythm, with the error over the last week beside that of plain ARIMA."""
    return regular.seasonal_forecast(_model_written(spark, base_dir))


def junction_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four groups of junctions with a similar day, each of which can share a pooled model."""
    return clusters.cluster_profiles(clusters.daily_profiles(_model(spark, base_dir)))


def traffic_spillover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether unusual traffic at a junction's five nearest neighbours shows up there an hour later."""
    return neighbours.traffic_spillover(_model_written(spark, base_dir), read_table(spark, base_dir, "junctions"))


def whole_table_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast all readings of the export as one series, ordered by time, junction and count."""
    known = _readings(spark, base_dir).filter(F.col("Vehicles").isNotNull())
    return long_series.forecast_long(long_series.numbered(known, ["ts", KEY, "Vehicles"]), ORDER_211, HORIZON)


# ---------------------------------------------------------------------------
# Events stand-in series


def events_hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.events_hourly_series(read_table(spark, base_dir, "events"))


def events_minimum_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(1,1,0) per event type: fitted intercept and slope, holdout MAE and row counts."""
    hourly = cut_lineage(ev.events_hourly_series(read_table(spark, base_dir, "events")))
    order = [(1, 1, 0)]
    frame = arima.model_frame(hourly, arima.frame_depth(order))
    models = cut_lineage(arima.fit_orders(frame, order))
    scores = arima.score_models(frame, models, [KEY], 1)
    return models.join(scores.select(KEY, "mae", "n_val"), KEY).select(
        KEY,
        "intercept",
        F.col("ar")[0].alias("ar_1"),
        "mae",
        F.col("n_obs").cast("bigint").alias("n_obs"),
        "n_val",
    )


def events_grid_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    hourly = ev.events_hourly_series(read_table(spark, base_dir, "events"))
    return arima.best_order(arima.holdout_scores(hourly, arima.GRID))


def events_forecast_211(spark: SparkSession, base_dir: str) -> DataFrame:
    hourly = ev.events_hourly_series(read_table(spark, base_dir, "events"))
    models = arima.fit_forecasting_models(hourly, [ORDER_211])
    fc = arima.forecast(models, HORIZON)
    coefs = models.select(
        KEY, F.col("ar")[0].alias("ar_1"), F.col("ar")[1].alias("ar_2"), F.col("ma")[0].alias("ma_1")
    )
    return fc.join(coefs, KEY)
