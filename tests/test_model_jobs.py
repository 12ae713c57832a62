"""Model jobs against the same regressions by least squares on plain arrays."""

from datetime import timedelta

import numpy as np
import pytest

from hourcast.plans import jobs
from tests.helpers import START, by_key, raw_readings

N = 260


@pytest.fixture(scope="module")
def y():
    rng = np.random.default_rng(12)
    return np.round(60 + 25 * np.sin(np.arange(N) / 4) + rng.normal(0, 6, N)).astype(int)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, y):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [("x", str(START + timedelta(hours=h)), 1, int(v)) for h, v in enumerate(y)]
    raw_readings(spark, rows).write.parquet(f"{folder}/traffic_counts.parquet")
    return folder


def shifted(x, k):
    return np.concatenate([np.full(k, np.nan), x[: len(x) - k]])


def fit(target, columns, train):
    """Least squares with an intercept on complete training rows; residuals of all rows."""
    x = np.column_stack([np.ones(len(target)), *columns])
    use = train & np.isfinite(x).all(axis=1) & np.isfinite(target)
    coefficients = np.linalg.lstsq(x[use], target[use], rcond=None)[0]
    return coefficients, target - x @ coefficients


def two_stages(values, p, d, q, n_train):
    z = np.concatenate([np.full(d, np.nan), np.diff(values.astype(float), d)])
    train = np.arange(len(z)) < n_train
    lags = [shifted(z, k) for k in range(1, p + 1)]
    _, e = fit(z, lags, train)
    coefficients, errors = fit(z, lags + [shifted(e, k) for k in range(1, q + 1)], train)
    return e, coefficients, errors


def test_residuals_and_their_lags(spark, tables, y):
    e, *_ = two_stages(y[10:], 2, 1, 0, int(0.8 * (N - 10)))
    got = by_key(jobs.ar_residuals(spark, tables), "ts")
    assert got[0].ts == START + timedelta(hours=13) and [r.e for r in got] == pytest.approx(list(e[3:]))
    rows = by_key(jobs.ma_terms(spark, tables), "ts")
    assert [r.e for r in rows] == pytest.approx(list(e[3:]))
    assert rows[0].ma_1 is None and rows[1].ma_2 is None
    assert [(r.ma_1, r.ma_2) for r in rows[2:]] == [pytest.approx(pair) for pair in zip(e[4:], e[3:])][: len(rows) - 2]


def test_errors_at_five_cuts(spark, tables, y):
    for r in jobs.rolling_backtest(spark, tables).collect():
        n_train = int(np.floor(r.train_share * (N - 10)))
        *_, errors = two_stages(y[10:], 2, 1, 1, n_train)
        assert r.n_val == N - 10 - n_train and r.mae == pytest.approx(np.abs(errors[n_train:]).mean())


def test_the_winner_is_fitted_to_the_whole_series(spark, tables, y):
    scores = {}
    for p in (1, 2, 3):
        for d in (0, 1):
            for q in (0, 1, 2):
                *_, errors = two_stages(y[10:], p, d, q, int(0.8 * (N - 10)))
                scores[p, d, q] = round(np.abs(errors[int(0.8 * (N - 10)) :]).mean(), 6)
    best = min(scores, key=lambda order: (scores[order], order))
    got = jobs.refit_best(spark, tables).first()
    _, coefficients, _ = two_stages(y, *best, N)
    assert (got.p, got.d, got.q) == best
    assert [got.intercept, *got.ar, *got.ma] == pytest.approx(list(coefficients))


def test_anomalies_and_charts(spark, tables, y):
    n_train = int(0.8 * (N - 10))
    *_, errors = two_stages(y[10:], 2, 1, 1, n_train)
    miss = np.abs(errors[n_train:])
    expected = [START + timedelta(hours=10 + n_train + int(i)) for i in np.flatnonzero(miss > 1.5 * miss.mean())]
    got = by_key(jobs.residual_anomalies(spark, tables, k=1.5), "ts")
    assert expected and [r.ts for r in got] == expected
    chart = by_key(jobs.history_with_forecast(spark, tables), "ts")
    ahead = by_key(jobs.forecast(spark, tables), "step")
    assert [(r.kind, r.value) for r in chart] == [("history", float(v)) for v in y] + [("forecast", r.forecast) for r in ahead]
