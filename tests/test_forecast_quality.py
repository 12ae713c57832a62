"""How far forecasts can be trusted: ranges, errors on later data, and forecasts from text files."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import arima, reports
from hourcast.plans import pipelines
from hourcast.sources import sinks
from tests.helpers import START, by_key, hourly

ORDER = [(2, 1, 1)]


def walk(seed: int, n: int) -> np.ndarray:
    return 200 + np.cumsum(np.random.default_rng(seed).integers(-9, 10, n)).astype(float)


def lagged(x: np.ndarray, lags: range, rows: range) -> np.ndarray:
    return np.array([[x[t - k] for k in lags] for t in rows])


def test_ranges_follow_the_residuals_and_the_shock_response(spark):
    y = walk(3, 300)
    models = arima.fit_forecasting_models(hourly(spark, {1: y, 2: np.full(300, 7.0)}), ORDER)
    got = by_key(arima.forecast_ranges(models, 24), "Junction", "step")
    z = np.diff(y)
    first = range(10, len(z))
    design = np.column_stack([np.ones(len(first)), lagged(z, range(1, 11), first)])
    e = np.zeros(len(z))
    e[10:] = z[10:] - design @ np.linalg.lstsq(design, z[10:], rcond=None)[0]
    x = np.column_stack([lagged(z, range(1, 3), range(11, len(z))), e[10:-1]])
    coef = np.linalg.lstsq(x, z[11:], rcond=None)[0]
    sigma2 = np.mean((z[11:] - x @ coef) ** 2)
    w = [1.0, coef[2] + coef[0]]
    for _ in range(22):
        w.append(coef[0] * w[-1] + coef[1] * w[-2])
    width = 1.96 * np.sqrt(sigma2 * np.cumsum(np.cumsum(w) ** 2))
    assert [r.upper - r.forecast for r in got[:24]] == pytest.approx(list(width))
    assert [r.forecast - r.lower for r in got[:24]] == pytest.approx(list(width))
    assert len(got) == 48 and all(r.lower == r.forecast == r.upper == 7.0 for r in got[24:])


def test_later_hours_are_scored_like_validation_rows(spark):
    y = walk(4, 150)
    n_train = int(0.8 * 140)
    whole = hourly(spark, {1: y})
    expected = arima.holdout_scores(whole, ORDER).first()
    border = START + timedelta(hours=10 + n_train)
    history = whole.filter(F.col("ts") < F.lit(border)).unionByName(hourly(spark, {2: y}))
    later = hourly(spark, {1: np.concatenate([[-1.0] * 3, y[10 + n_train :]])}, start=border - timedelta(hours=3))
    depth = arima.frame_depth(ORDER)
    sums = arima.level_moments(arima.model_frame(history, depth, with_split=False), ["Junction"], depth, with_tail=True)
    models = arima.fit_moments(sums, ["Junction"], depth, ORDER)
    got = arima.score_later(models, sums, later.unionByName(hourly(spark, {3: y})), depth, arima.max_lag(ORDER)).collect()
    assert [(r.Junction, r.n_val) for r in got] == [(1, 28)] and expected.n_val == 28
    assert got[0].mae == pytest.approx(expected.mae)


def test_summed_errors_build_up(spark):
    y = walk(5, 120)
    frame = arima.model_frame(hourly(spark, {1: y}), arima.frame_depth([(1, 1, 0)]))
    models = arima.fit_orders(frame, [(1, 1, 0)])
    fit = models.first()
    split = 10 + int(0.8 * 110)
    changes = [fit.intercept + fit.ar[0] * (y[t - 1] - y[t - 2]) for t in range(split, 120)]
    expected = np.mean(np.abs(y[split:] - (y[split - 1] + np.cumsum(changes))))
    assert arima.summed_mae(frame, models, k_max=1).first().mae_summed == pytest.approx(expected)


def test_accuracy_counts_each_requested_time_once(spark):
    at = [START + timedelta(hours=i) for i in range(4)]
    answered = [(1, at[0], 5.0), (1, at[0], 5.0), (1, at[1], 1.0), (1, at[2], None), (2, at[0], float("nan")), (3, None, None), (None, at[0], None)]
    rows = spark.createDataFrame(answered, "Junction bigint, ts timestamp, forecast double")
    actual = spark.createDataFrame([(1, at[0], 8), (1, at[1], None), (1, at[2], 3), (2, at[0], 1)], "Junction bigint, ts timestamp, Vehicles bigint")
    got = by_key(reports.forecast_accuracy(rows, actual), "Junction")
    assert [tuple(r) for r in got] == [(1, 3, 2, 1, 3.0, -3.0), (2, 1, 0, 0, None, None)]


def test_text_feed_goes_on_with_new_files_only(spark, scratch_dir):
    y = walk(6, 100)
    sent = hourly(spark, {1: y}).select(F.lit("x").alias("ID"), "ts", "Junction", F.col("Vehicles").cast("int").alias("Vehicles"))
    lines = sinks.replay_lines(sent, 30)
    sinks.write_replay_batches(lines.filter("batch < 3"), f"{scratch_dir}/feed/first")
    pipelines.ingest_text_and_forecast(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out/accepted").count() == 90
    sinks.write_replay_batches(lines.filter("batch >= 3"), f"{scratch_dir}/feed/second")
    # Made up for the test: a line that was cut off.
    spark.createDataFrame([('{"ID": "x", "Date',)], "value string").write.text(f"{scratch_dir}/feed/third")
    got = by_key(pipelines.ingest_text_and_forecast(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out"), "step")
    assert spark.read.parquet(f"{scratch_dir}/out/accepted").count() == 100
    assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()] == ["not_json"]
    expected = by_key(arima.forecast(arima.fit_forecasting_models(hourly(spark, {1: y}), ORDER), 24), "step")
    assert [r.forecast for r in got] == pytest.approx([r.forecast for r in expected])
