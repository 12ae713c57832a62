"""Model operators against exact cases, NumPy least squares and known fixture values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import arima
from hourcast.plans import jobs
from tests.helpers import by_key, hourly


def full_fit(spark, values, order, keys_values=None, long_order=arima.LONG_ORDER):
    series = hourly(spark, keys_values or {1: values})
    return arima.fit_forecasting_models(series, [order], long_order=long_order)


def test_exact_ar1_fit_and_forecast(spark):
    models = full_fit(spark, [66, 34, 18, 10, 6, 4, 3], (1, 0, 0))
    m = models.first()
    assert m["status"] == "ok"
    assert m["intercept"] == pytest.approx(1.0, abs=1e-9)
    assert m["ar"][0] == pytest.approx(0.5, abs=1e-9)
    fc = [r["forecast"] for r in arima.forecast(models, 3).orderBy("step").collect()]
    assert fc == pytest.approx([2.5, 2.25, 2.125], abs=1e-9)


def test_second_differences_integrate_from_matching_anchors(spark):
    models = full_fit(spark, [1, 4, 9, 16, 25], (1, 2, 0))
    fc = [r["forecast"] for r in arima.forecast(models, 3).orderBy("step").collect()]
    assert fc == pytest.approx([36.0, 49.0, 64.0], abs=1e-9)


def test_constant_series_is_rank_deficient_but_usable(spark):
    models = full_fit(spark, [7] * 20, (1, 0, 0))
    m = models.first()
    assert m["status"] == "rank_deficient"
    assert m["intercept"] == pytest.approx(7.0) and m["ar"][0] == pytest.approx(0.0)
    assert arima.forecast(models, 2).first()["forecast"] == pytest.approx(7.0)


def test_short_series_fails_alone(spark):
    rng = np.random.default_rng(1)
    long_one = list(np.cumsum(rng.normal(size=200)))
    models = by_key(full_fit(spark, None, (2, 1, 1), {1: [1, 2, 4], 2: long_one}), "Junction")
    assert models[0]["status"] == "too_few_rows" and models[0]["ar"] is None
    assert models[1]["status"] == "ok"


def test_hannan_rissanen_recovers_arma11(spark):
    e = np.random.default_rng(0).standard_normal(20000)
    y = np.zeros(20000)
    for t in range(1, 20000):
        y[t] = 0.6 * y[t - 1] + e[t] + 0.5 * e[t - 1]
    m = full_fit(spark, list(y), (1, 0, 1)).first()
    assert m["ar"][0] == pytest.approx(0.607465, abs=1e-5)
    assert m["ma"][0] == pytest.approx(0.492253, abs=1e-5)


def test_two_stage_fit_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=400)) + 50
    series = hourly(spark, {1: list(y)})
    frame = arima.model_frame(series, arima.frame_depth([(2, 1, 1)]))
    m = arima.fit_orders(frame, [(2, 1, 1)]).first()
    # The same regression written out with NumPy on the training rows.
    n = len(y) - 10
    n_train = int(np.floor(0.8 * n))
    z = np.diff(y[10:])  # z[i] belongs to row i + 2 of the n rows (1-based)
    idx = [i for i in range(len(z)) if i >= 2 and i + 2 <= n_train]  # training rows with two earlier differences
    a = np.column_stack([np.ones(len(idx)), [z[i - 1] for i in idx], [z[i - 2] for i in idx]])
    c1 = np.linalg.lstsq(a, [z[i] for i in idx], rcond=None)[0]
    e = {i: z[i] - c1 @ [1, z[i - 1], z[i - 2]] for i in range(2, len(z))}
    idx2 = [i for i in idx if i - 1 in e]
    a2 = np.column_stack([np.ones(len(idx2)), [z[i - 1] for i in idx2], [z[i - 2] for i in idx2], [e[i - 1] for i in idx2]])
    coef = np.linalg.lstsq(a2, [z[i] for i in idx2], rcond=None)[0]
    assert m["n_obs"] == len(idx2)
    assert m["intercept"] == pytest.approx(coef[0], abs=1e-8)
    assert m["ar"] == pytest.approx(list(coef[1:3]), abs=1e-8)
    assert m["ma"] == pytest.approx([coef[3]], abs=1e-8)


def test_future_values_do_not_change_training_fit(spark):
    rng = np.random.default_rng(5)
    y = list(np.cumsum(rng.normal(size=300)) + 20)
    changed = y[:-5] + [v + 100 for v in y[-5:]]
    def fit(vals):
        frame = arima.model_frame(hourly(spark, {1: vals}), arima.frame_depth([(2, 1, 1)]))
        return arima.fit_orders(frame, [(2, 1, 1)]).first()

    a, b = fit(y), fit(changed)
    assert a["ar"] == pytest.approx(b["ar"], abs=1e-12) and a["ma"] == pytest.approx(b["ma"], abs=1e-12)


def test_best_order_rounds_then_prefers_smaller_orders(spark):
    scores = spark.createDataFrame(
        [(1, 2, 1, 1, 1.0000001, 5, "ok"), (1, 3, 1, 0, 1.0000002, 5, "ok"), (1, 1, 0, 0, None, 0, "too_few_rows"), (2, 1, 0, 0, None, 0, "too_few_rows")],
        "Junction bigint, p int, d int, q int, mae double, n_val bigint, status string",
    )
    rows = by_key(arima.best_order(scores), "Junction")
    assert (rows[0]["p"], rows[0]["d"], rows[0]["q"]) == (2, 1, 1)
    assert rows[1]["p"] is None


# Values for the events stand-in series at sf0.01 (five event types, 720 hours each).
MINIMUM_SLICE = {
    1: (0.007067, -0.543170, 1.782320),
    2: (-0.006144, -0.477559, 1.614256),
    3: (0.003397, -0.480679, 1.579872),
    4: (-0.001767, -0.454869, 1.658794),
    5: (0.000000, -0.483722, 1.898199),
}
GRID_WINNERS = {1: (1, 0, 0, 1.362397), 2: (3, 0, 2, 1.312199), 3: (1, 0, 1, 1.310503), 4: (1, 0, 1, 1.393257), 5: (1, 0, 1, 1.433121)}
FORECAST_211 = {
    1: (-0.124981, -0.048473, -0.818098, 2.808804, 2.582738, 2.541435),
    2: (0.000180, -0.056212, -0.862768, 2.579255, 2.691602, 2.708037),
    3: (0.027415, -0.024287, -0.899564, 3.059783, 3.113124, 3.087472),
    4: (0.092433, 0.008606, -0.949592, 2.924770, 2.917817, 2.916315),
    5: (-0.042785, -0.091132, -0.886383, 3.014039, 2.916744, 3.087845),
}


def test_events_minimum_slice(spark, data_dir):
    rows = by_key(jobs.events_minimum_slice(spark, f"{data_dir}/sf0.01"), "Junction")
    for r in rows:
        c, a, mae = MINIMUM_SLICE[r["Junction"]]
        assert (r["intercept"], r["ar_1"], r["mae"]) == pytest.approx((c, a, mae), abs=2e-6)
        assert (r["n_obs"], r["n_val"]) == (566, 142)


def test_events_grid_winners(spark, data_dir):
    for r in jobs.events_grid_winners(spark, f"{data_dir}/sf0.01").collect():
        p, d, q, mae = GRID_WINNERS[r["Junction"]]
        assert (r["p"], r["d"], r["q"]) == (p, d, q)
        assert r["mae"] == pytest.approx(mae, abs=2e-6)


def test_events_forecast_211(spark, data_dir):
    rows = jobs.events_forecast_211(spark, f"{data_dir}/sf0.01").filter(F.col("step").isin(1, 2, 24)).collect()
    for r in rows:
        a1, a2, m1, s1, s2, s24 = FORECAST_211[r["Junction"]]
        assert (r["ar_1"], r["ar_2"], r["ma_1"]) == pytest.approx((a1, a2, m1), abs=2e-6)
        assert r["forecast"] == pytest.approx({1: s1, 2: s2, 24: s24}[r["step"]], abs=2e-6)


def test_forecast_from_an_origin_equals_fit_on_truncated_series(spark):
    values = list(100 + np.cumsum(np.random.default_rng(11).normal(size=300)))
    series = hourly(spark, {1: values})
    keys = ["Junction", "share"]
    depth = arima.frame_depth([(2, 1, 1)], arima.LONG_ORDER)
    frame = arima.model_frame(series, depth, warmup=0, with_split=False).withColumn("share", F.lit(0.7))
    frame = arima.with_train_share(frame, F.col("share"))
    models = arima.fit_orders(
        frame, [(2, 1, 1)], keys, long_order=arima.LONG_ORDER, intercept="when_undifferenced", with_state=True, tail_at="train_end"
    )
    from_origin = [r["forecast"] for r in arima.forecast(models, 5, keys).orderBy("step").collect()]
    cut = int(np.floor(0.7 * 300))
    truncated = arima.fit_forecasting_models(hourly(spark, {1: values[:cut]}), [(2, 1, 1)])
    direct = [r["forecast"] for r in arima.forecast(truncated, 5).orderBy("step").collect()]
    assert from_origin == pytest.approx(direct, abs=1e-9)
