"""Cases that once gave wrong rows, with expected values worked out by hand or in NumPy."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import arima, reports, series
from hourcast.plans import jobs, pipelines
from hourcast.sources import feed
from hourcast.sources import observations as obs
from tests.helpers import START, by_key, hourly, raw_readings

LINES = "session_id bigint, line_no bigint, received_at timestamp, value string"
GOOD = '{"ID": "a", "DateTime": "2024-01-01 00:00:00", "Junction": 1, "Vehicles": 5}'


def test_baselines_keep_junctions_whose_day_before_is_missing(spark):
    values = [float(v) for v in np.random.default_rng(1).integers(0, 50, 60)]
    rows = [(1, START + timedelta(hours=i + (30 if i >= 45 else 0)), v) for i, v in enumerate(values)]
    model = spark.createDataFrame(rows, "Junction bigint, ts timestamp, Vehicles double")
    split = series.chronological_split(model)
    scores = arima.holdout_scores(model, [(2, 1, 1)])
    out = jobs.arima_naive_baselines(model, split, scores).collect()
    val = range(50, 60)  # ten warm-up rows, then 40 of 50 train
    by_ts = {ts: v for _, ts, v in rows}
    day = [abs(values[i] - by_ts[rows[i][1] - timedelta(hours=24)]) for i in val if rows[i][1] - timedelta(hours=24) in by_ts]
    assert [(r.Junction, r.n_val) for r in out] == [(1, 10)]
    assert out[0].mae_last == pytest.approx(np.mean([abs(values[i] - values[i - 1]) for i in val]))
    assert out[0].mae_day == (pytest.approx(np.mean(day)) if day else None)


def test_export_quality_of_a_junction_without_usable_times(spark):
    rows = [("a", "not a time", 7, 3), ("b", None, 7, None), ("c", "2024-01-01 00:00:00", 8, 1), ("c", "2024-01-01 00:00:00", 8, 1)]
    rows += [("d", "2024-01-01 00:00:00", 8, 2), ("e", "2024-01-01 00:00:00", None, 2)]
    got = {r.Junction: tuple(r)[1:] for r in reports.export_quality(obs.load_observations(raw_readings(spark, rows))).collect()}
    assert got == {7: (2, 2, 1, 0, 0, 0), 8: (3, 0, 0, 2, 1, 1), None: (1, 0, 0, 0, 0, 0)}


# Lines made up for the test: valid, and with text after the first value.
@pytest.mark.parametrize(
    ("line", "reason"),
    [
        (GOOD, None),
        (f"  {GOOD} ", None),
        (f"{GOOD} xyz", "not_json"),
        (f"{GOOD}{GOOD}", "not_json"),
        (f"{GOOD}, {GOOD}", "not_json"),
        (GOOD + "}", "not_json"),
        (GOOD + "]", "not_json"),
        (GOOD + ', "x": 1', "not_json"),
        ("1], [2", "not_json"),
        (GOOD[:-1], "not_json"),
        ("[]", "not_object"),
        ("null", "not_object"),
    ],
)
def test_only_whole_json_lines_are_accepted(spark, line, reason):
    row = feed.classify_lines(spark.createDataFrame([(1, 1, START, line)], LINES)).first()
    assert (row.state, row.reason) == ("accepted" if reason is None else "rejected", reason)


def test_fits_of_a_straight_line_and_of_a_short_series(spark):
    line = [0.1 * i for i in range(200)]
    short = [1.0, 5.0, 2.0, 9.0, 4.0, 7.0]
    frame = arima.model_frame(hourly(spark, {1: line, 2: short}), arima.frame_depth([(2, 1, 1)]), warmup=0)
    models = {r.Junction: r for r in arima.fit_orders(frame, [(2, 1, 1)]).collect()}
    assert models[1].status == "rank_deficient" and models[1].ar == pytest.approx([0, 0], abs=1e-6)
    assert models[2].status == "too_few_rows" and models[2].n_obs == 0


def test_far_forecasts_equal_the_recursion(spark):
    values = list(100 + np.cumsum(np.random.default_rng(3).normal(size=300)))
    models = arima.fit_forecasting_models(hourly(spark, {1: values}), [(2, 1, 1)])
    near = {r.step: r.forecast for r in arima.forecast(models, 400).collect()}
    asked = arima.forecast(models, F.array(F.lit(1), F.lit(7), F.lit(8), F.lit(400), F.lit(60_000_000))).collect()
    assert [r.step for r in asked] == [1, 7, 8, 400, 60_000_000]
    assert [r.forecast for r in asked[:4]] == pytest.approx([near[1], near[7], near[8], near[400]], rel=1e-9)
    fit = models.first()
    z, e, level, path = list(fit.z_recent), fit.e_recent[0], values[-1], []
    for _ in range(20):
        new = fit.ar[0] * z[0] + fit.ar[1] * z[1] + fit.ma[0] * e + (fit.intercept or 0)
        z, e, level = [new, z[0]], 0.0, level + new
        path.append(level)
    assert [near[k] for k in range(1, 21)] == pytest.approx(path)


def test_streaming_jobs_go_on_where_they_stopped(spark, scratch_dir):
    base, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"

    def arrive(session, hours):
        rows = [(session, n + 1, datetime(2024, 1, 2), GOOD.replace("00:00:00", f"{h:02}:00:00")) for n, h in enumerate(hours)]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{base}/feed_lines.parquet")

    arrive(1, [0, 1])
    assert pipelines.stream_profile(spark, base, f"{out}/p").first().records == 2
    assert pipelines.stream_hourly_counts(spark, base, f"{out}/h").count() == 2
    arrive(2, [1, 2])
    assert pipelines.stream_profile(spark, base, f"{out}/p").first().records == 4
    assert pipelines.stream_profile(spark, base, f"{out}/p").first().records == 4
    rows = by_key(pipelines.stream_hourly_counts(spark, base, f"{out}/h"), "ts")
    assert [(r.ts.hour, r.vehicles) for r in rows] == [(0, 5), (1, 5), (2, 5)]


def test_readings_are_scanned_once(spark, data_dir):
    for name in ("time_sort", "row_count", "export_quality", "dedupe_observations"):
        plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") <= 1, name
