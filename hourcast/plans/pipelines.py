"""End-to-end jobs: order search and request forecasts, feed ingest and forecasts, replay.

Each job takes ``(spark, base_dir)`` and writes its files under a fresh run
folder in the session's shared checkpoint folder (see ``hourcast.session``);
it returns the job's result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import arima, reports, series
from hourcast.operators import feed_reports as fr
from hourcast.operators.series import KEY
from hourcast.plans import jobs
from hourcast.session import cut_lineage, few_listing_tasks, run_dir
from hourcast.sources import requests as rq
from hourcast.sources import sinks
from hourcast.sources.observations import usable_rows
from hourcast.sources.tables import OBSERVATIONS, REQUESTS, read_csv, read_csv_records, read_table, table_path
from hourcast.sources.versions import VersionedTable, finished_folders
from hourcast.streaming import ingest as st

GRID_MAX = (3, 1, 2)  # largest p, d and q of the order search


# ---------------------------------------------------------------------------
# Batch order search and request forecasts


def forecast_requests_with_orders(model: DataFrame, requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Forecast each request row from a Hannan–Rissanen fit of its junction's order.

    ``orders`` has Junction, p, d, q.  Each junction forecasts only the hours
    that its usable requests ask for.
    """
    steps = rq.request_steps(rq.parse_requests(requests), series.series_end(model))
    models = cut_lineage(arima.fit_forecasting_models(model, orders, max_order=GRID_MAX))
    forecasts = arima.forecast(models.join(rq.needed_steps(steps), KEY), F.col("steps"))
    return rq.attach_forecasts(steps, forecasts), models


def answer_requests(export: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """Choose each junction's order from 18 candidates, refit it, forecast every request.

    Steps: hourly model series of the ``export`` (written once and reused),
    holdout scores of all candidates, the winner per junction, the winner's
    Hannan–Rissanen fit on the whole series, forecasts for each request row.
    Writes the predictions as CSV (header ID,Vehicles) and history plus
    forecasts for charts under ``out``, and returns ID, Junction, ts and
    forecast per request row, repeats kept.
    """
    model = cut_lineage(series.model_series(series.hourly_series(export)))
    winners = cut_lineage(arima.best_order(arima.holdout_scores(model, arima.GRID)).filter(F.col("p").isNotNull()))
    attached, models = forecast_requests_with_orders(model, requests, winners)
    answered = cut_lineage(attached)
    sinks.write_predictions_csv(answered.select("ID", F.col("forecast").alias("Vehicles")), f"{out}/predictions")
    chart = jobs.arima_history_with_forecast(model, arima.forecast(models, jobs.HORIZON))
    chart.write.mode("overwrite").parquet(f"{out}/history_with_forecast")
    return answered


def auto_forecast(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast every request and return (ID, Vehicles) per request row.

    The files of ``answer_requests`` go to ``output_dir``, a fresh run folder
    in the checkpoint folder when not given.
    """
    export, requests = read_table(spark, base_dir, "traffic_counts"), read_table(spark, base_dir, "forecast_requests")
    answered = answer_requests(export, requests, output_dir or run_dir(spark, "auto_forecast"))
    return answered.select("ID", F.col("forecast").alias("Vehicles"))


def forecast_accuracy(
    spark: SparkSession, export_csv: str, requests_csv: str, later: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Forecast the requests in one CSV export from the readings in another, and score them on a ``later`` export.

    Both are files or folders with a header row.  One row per junction that
    was asked for; see ``reports.forecast_accuracy``.
    """
    export, requests = read_csv(spark, export_csv, OBSERVATIONS), read_csv(spark, requests_csv, REQUESTS)
    answered = answer_requests(export, requests, output_dir or run_dir(spark, "forecast_accuracy"))
    return reports.forecast_accuracy(answered, series.hourly_series(later))


# ---------------------------------------------------------------------------
# Pooled and global regressions (MLlib)


def _linear_fit(rows: DataFrame, features: list[str], label: str):
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    lr = LinearRegression(featuresCol="features", labelCol=label, fitIntercept=True, regParam=0.0, solver="normal", maxIter=100)
    return lr.fit(assembled), assembled


def pooled_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (2,1,1) second-stage regression over the training rows of every junction pooled.

    MLlib's normal-equation solver aggregates the Gram matrix in one
    distributed pass; the solve is a 4x4 system.  Without training rows, the
    coefficients are null.
    """
    feats = cut_lineage(jobs.arima_features(spark, base_dir).filter("is_train"))
    columns = "intercept double, ar_1 double, ar_2 double, ma_1 double, n_obs bigint"
    if feats.isEmpty():
        return spark.createDataFrame([(None, None, None, None, 0)], columns)
    fitted, _ = _linear_fit(feats, ["ar_1", "ar_2", "ma_1"], "target")
    coef = fitted.coefficients.toArray()
    n = fitted.summary.numInstances
    return spark.createDataFrame(
        [(float(fitted.intercept), float(coef[0]), float(coef[1]), float(coef[2]), int(n))], columns
    )


def global_lag_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """One linear model for all junctions on ten lags plus hour and weekday indicators.

    Trained on the pooled training rows of the split; reports next-hour MAE
    per junction on its validation rows.  Indicators drop hour 0 and Sunday,
    which the intercept covers.  Without training rows, there is no result.
    """
    names = [f"lag_{i}" for i in range(1, 11)]
    lags = [F.lag("Vehicles", i).over(series.by_time()).alias(name) for i, name in enumerate(names, start=1)]
    rows = series.chronological_split(jobs._model(spark, base_dir).select("*", *lags), keep=names)
    hour, dow = F.hour("ts"), F.dayofweek("ts")
    indicators = [F.when(hour == h, 1.0).otherwise(0.0).alias(f"h{h}") for h in range(1, 24)]
    indicators += [F.when(dow == w, 1.0).otherwise(0.0).alias(f"w{w}") for w in range(2, 8)]
    lag_cols = [F.col(f"lag_{i}").cast("double").alias(f"lag_{i}") for i in range(1, 11)]
    design = cut_lineage(rows.select(KEY, "is_train", F.col("Vehicles").cast("double").alias("label"), *lag_cols, *indicators))
    features = [c for c in design.columns if c not in (KEY, "is_train", "label")]
    if design.filter("is_train").isEmpty():
        return spark.createDataFrame([], f"{KEY} bigint, n_val bigint, mae double")
    fitted, _ = _linear_fit(design.filter("is_train"), features, "label")
    val = VectorAssembler(inputCols=features, outputCol="features").transform(design.filter(~F.col("is_train")))
    scored = fitted.transform(val)
    return scored.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_val"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).cast("double").alias("mae"),
    )


# ---------------------------------------------------------------------------
# Replay


def replay_feed(spark: SparkSession, base_dir: str, batch_size: int = 1000, output_dir: str | None = None) -> DataFrame:
    """Readings in send order as JSON lines in batches of ``batch_size``, one folder per batch.

    The batches go to ``output_dir/batches`` (a fresh run folder when not given).
    """
    lines = sendable_lines(read_table(spark, base_dir, "traffic_counts"), batch_size)
    sinks.write_replay_batches(lines, f"{output_dir or run_dir(spark, 'replay_feed')}/batches")
    return lines


def sendable_lines(export: DataFrame, batch_size: int) -> DataFrame:
    return sinks.replay_lines(usable_rows(export).filter(F.col("Vehicles").isNotNull()), batch_size)


# ---------------------------------------------------------------------------
# Streaming feed jobs


def _feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    # A stream's plain path must be a folder; as a pattern it may also be a single file.
    return st.read_feed_stream(spark, table_path(base_dir, "{feed_lines}"))


def land(lines: DataFrame, out: str) -> DataFrame:
    """Drain what is new in a stream of feed lines into ``out/accepted`` and ``out/quarantine``; return all accepted records."""
    st.drain(st.land_feed(lines, f"{out}/accepted", f"{out}/quarantine", f"{out}/_checkpoints"))
    return st.read_landed(lines.sparkSession, f"{out}/accepted", st.ACCEPTED_SCHEMA)


def stream_ingest(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the feed as a stream and return the accepted records table.

    Tables and checkpoints lie in ``output_dir``, a fresh run folder when not
    given.  A later call with the same folder goes on where the last one
    stopped.  This holds for all streaming jobs here.
    """
    return land(_feed_stream(spark, base_dir), output_dir or run_dir(spark, "stream_ingest"))


def _run_keyed(spark: SparkSession, base_dir: str, out: str, updates, keys: list[str], schema: str) -> DataFrame:
    """Land the feed, then keep a keyed running table over the landed records."""
    landed = land(_feed_stream(spark, base_dir), out)
    if landed.isEmpty():
        return updates(landed)
    records = st.read_landed_stream(spark, f"{out}/accepted")
    st.drain([st.run_changelog(updates(records), f"{out}/changelog", f"{out}/_checkpoints/table")])
    return st.latest_version(spark, f"{out}/changelog", keys, schema)


def stream_hourly_counts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or run_dir(spark, "stream_hourly_counts")
    return _run_keyed(spark, base_dir, out, st.hourly_counts_updates, [KEY, "ts"], st.HOURLY_SCHEMA)


def stream_dedupe(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or run_dir(spark, "stream_dedupe")
    return _run_keyed(spark, base_dir, out, st.latest_record_updates, [KEY, "ts"], st.LATEST_SCHEMA)


def stream_profile(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row, also for an empty feed."""
    out = output_dir or run_dir(spark, "stream_profile")
    return _run_keyed(spark, base_dir, out, st.profile_updates, [], st.PROFILE_SCHEMA)


def train_when_complete(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drain the feed, then release the records of sessions that closed cleanly."""
    records = land(_feed_stream(spark, base_dir), output_dir or run_dir(spark, "train_when_complete"))
    return fr.train_when_complete(records, read_table(spark, base_dir, "feed_sessions"))


def forecast_records(records: DataFrame, out: str, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Profile feed records, fit (2,1,1) per junction and forecast 24 hours, with what ``score`` finds for each model series.

    Writes the profile and the forecasts (CSV under ``run_id=yyyyMMdd_HHmmss``) to ``out``.
    """
    reports.profile(records.select(KEY, "ts", "Vehicles").distinct()).write.mode("overwrite").parquet(f"{out}/profile")
    model = cut_lineage(series.model_series(fr.feed_series(records)))
    models = arima.fit_forecasting_models(model, [jobs.ORDER_211])
    result = cut_lineage(arima.forecast(models, jobs.HORIZON).join(score(model), KEY, "left"))
    stamp = records.sparkSession.range(1).select(sinks.run_stamp().alias("s")).first()["s"]
    sinks.write_run_csv(result, f"{out}/forecasts", stamp)
    return result


def ingest_and_forecast(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the feed, keep complete sessions, profile, score (2,1,1) and forecast 24 hours.

    Writes the landed records, the quarantine, the profile of the released
    records and the forecasts (CSV under ``run_id=yyyyMMdd_HHmmss``) in the
    run folder (``output_dir``, or a fresh one in the checkpoint folder).
    Returns Junction, step, ts, forecast, mae.
    """
    out = output_dir or run_dir(spark, "ingest_and_forecast")
    records = land(_feed_stream(spark, base_dir), out)
    released = fr.train_when_complete(records, read_table(spark, base_dir, "feed_sessions"))
    return forecast_records(released, out, lambda model: arima.holdout_scores(model, [jobs.ORDER_211]).select(KEY, "mae"))


def ingest_text_and_forecast(spark: SparkSession, lines_dir: str, output_dir: str, finished_only: bool = False) -> DataFrame:
    """Ingest a finished feed of JSON text files and forecast 24 hours per junction.

    ``lines_dir`` holds the files, in subfolders or not.  A later call with
    the same ``output_dir`` takes in only files that are new.  With
    ``finished_only``, only subfolders count whose writer left an empty file
    ``_SUCCESS`` at its end; without any, nothing is trained.  Returns Junction, step, ts, forecast, mae and mae_summed (see ``arima.summed_mae``).
    """
    if finished_only:
        ready = finished_folders(spark, lines_dir)
        if not ready:
            return forecast_records(st.read_landed(spark, f"{output_dir}/accepted", st.ACCEPTED_SCHEMA), output_dir, _both_errors)
        lines_dir = f"{lines_dir}/{{{','.join(ready)}}}"
    with few_listing_tasks(spark):
        records = land(st.read_text_stream(spark, lines_dir, session_id=1), output_dir)
    return forecast_records(records, output_dir, _both_errors)


def _both_errors(model: DataFrame) -> DataFrame:
    orders = [jobs.ORDER_211]
    frame = arima.model_frame(model, arima.frame_depth(orders))
    models = cut_lineage(arima.fit_orders(frame, orders))
    scores = arima.score_models(frame, models, [KEY], arima.max_lag(orders)).select(KEY, "mae")
    return scores.join(arima.summed_mae(frame, models, [KEY], arima.max_lag(orders)), KEY, "left")


def replay_and_forecast(spark: SparkSession, export_csv: str, output_dir: str | None = None) -> DataFrame:
    """Replay a CSV export as JSON text batches, then ingest these and forecast from them alone.

    ``output_dir`` must not hold an earlier replay; after a break, go on with
    ``ingest_text_and_forecast`` on its folder ``batches``.
    """
    out = output_dir or run_dir(spark, "replay_and_forecast")
    lines = sendable_lines(read_csv(spark, export_csv, OBSERVATIONS), batch_size=1000)
    sinks.write_replay_batches(lines, f"{out}/batches", mode="error")
    return ingest_text_and_forecast(spark, f"{out}/batches", out)


# ---------------------------------------------------------------------------
# Feeds that arrive day by day


def forecast_revisions(spark: SparkSession, days_dir: str, output_dir: str | None = None) -> DataFrame:
    """How late records changed the hourly totals from one arrival day to the next.

    ``days_dir`` holds the feed lines of each day in a Parquet file of its own.
    They are taken in as a stream, one file after the other by time of
    writing; see ``streaming.ingest.revisions`` for the result.  A later call
    with the same ``output_dir`` goes on with the days that are new.
    """
    out = output_dir or run_dir(spark, "forecast_revisions")
    lines = st.read_feed_stream(spark, days_dir, files_per_batch=1)
    st.drain([st.land_arrivals(lines, f"{out}/arrivals", f"{out}/_checkpoints/arrivals")])
    return st.revisions(spark, f"{out}/arrivals")


def feed_progress(spark: SparkSession, days_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records accepted and rejected per arrival day and so far, and the rate; also logged while the feed arrives.

    Takes in ``days_dir`` as ``forecast_revisions`` does, and lands the lines.
    A call without new files logs that and adds no row.
    """
    out = output_dir or run_dir(spark, "feed_progress")
    lines = st.read_feed_stream(spark, days_dir, files_per_batch=1)
    queries = st.land_feed(lines, f"{out}/accepted", f"{out}/quarantine", f"{out}/_checkpoints", progress_path=f"{out}/progress")
    st.drain(queries)
    received = sum(progress["numInputRows"] for query in queries for progress in query.recentProgress)
    if not received:
        st.logger.info("0 records accepted and 0 rejected: no new lines")
    return st.read_progress(spark, f"{out}/progress")


DAY_FORECASTS = "Junction bigint, batch_date date, last_ts timestamp, ts timestamp, forecast double, version int"


def daily_forecast_cycle(spark: SparkSession, days_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast 24 hours after each arrival day of a feed, and score the forecasts against what was counted in the end.

    ``days_dir`` holds a folder ``day=yyyy-MM-dd`` of feed lines for each day.
    A day is taken in once its folder holds an empty file ``_SUCCESS`` and
    those before it do.  Its models see only what had arrived by then, however
    many days are caught up with in one call.  A later call with the same
    ``output_dir`` goes on with the days that are new.

    ``output_dir`` gets the accepted records, the quarantine with reasons, and
    a version (yyyyMMdd) of ``models`` and of ``forecasts`` for each day.
    Returns Junction, batch_date, last_ts, scored (forecast hours with a count
    by now) and mae.
    """
    out = output_dir or run_dir(spark, "daily_forecast_cycle")
    models, forecasts = VersionedTable(spark, f"{out}/models"), VersionedTable(spark, f"{out}/forecasts")
    days = {name: date.fromisoformat(name.removeprefix("day=")) for name in finished_folders(spark, days_dir, in_turn=True)}
    done = set(models.versions())
    new = {name: day for name, day in days.items() if int(f"{day:%Y%m%d}") not in done}
    if new:
        records = land(st.read_feed_stream(spark, f"{days_dir}/{{{','.join(new)}}}"), out)
        keys = [KEY, "batch_date"]
        version = F.date_format("batch_date", "yyyyMMdd").cast("int").alias("version")
        fitted = arima.fit_forecasting_models(fr.series_by_day(records, list(new.values())), [jobs.ORDER_211], keys)
        fitted = cut_lineage(fitted.select("*", version))
        ahead = arima.forecast(fitted, jobs.HORIZON, keys).join(fitted.select(*keys, "last_ts"), keys)
        # The models come last, as they mark a day as done.
        forecasts.save_each(ahead.select(*keys, "last_ts", "ts", "forecast", version))
        models.save_each(fitted)
    published = st.read_landed_versions(spark, forecasts.path, DAY_FORECASTS)
    counted = series.model_series(fr.feed_series(st.read_landed(spark, f"{out}/accepted", st.ACCEPTED_SCHEMA)))
    error = F.abs(F.col("forecast") - F.col("Vehicles"))
    return published.join(counted, [KEY, "ts"], "left").groupBy(KEY, "batch_date").agg(
        F.first("last_ts").alias("last_ts"), F.count("Vehicles").alias("scored"), F.avg(error).alias("mae")
    )


def csv_quarantine(spark: SparkSession, export_csv: str, output_dir: str | None = None) -> DataFrame:
    """Load a CSV export whose records may be damaged, and list those that don't fit, with their fields and the reason.

    Writes the records that fit to ``output_dir/clean``, as text exactly as
    they were, and the others to ``output_dir/quarantine``.
    """
    out = output_dir or run_dir(spark, "csv_quarantine")
    records = read_csv_records(spark, export_csv, OBSERVATIONS)
    clean = [F.col("fields")[i].alias(name) for i, name in enumerate(OBSERVATIONS.names)]
    records.filter("reason is null").select(*clean).write.parquet(f"{out}/clean")
    records.filter("reason is not null").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")
