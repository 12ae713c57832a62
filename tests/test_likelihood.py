"""Exact maximum likelihood against the dense normal density, and on series of known models."""

import numpy as np
import pytest

from hourcast.operators import arima, likelihood
from tests.helpers import by_key, hourly


def simulated(n, ar, ma, seed=0):
    e = np.random.default_rng(seed).normal(size=n + 500)
    z = np.zeros(n + 500)
    for t in range(3, n + 500):
        z[t] = e[t] + sum(a * z[t - i] for i, a in enumerate(ar, 1)) + sum(m * e[t - j] for j, m in enumerate(ma, 1))
    return z[500:]


def dense(z, ar, ma, mean, variance):
    """Log-density with the full covariance matrix, from the effects of 4,000 past shocks."""
    effect = np.zeros(4000)
    for i in range(4000):
        effect[i] = (1.0 if i == 0 else ma[i - 1] if i <= len(ma) else 0.0) + sum(a * effect[i - j] for j, a in enumerate(ar, 1) if j <= i)
    n = len(z)
    together = np.array([effect[: 4000 - h] @ effect[h:] for h in range(n)])
    covariance = variance * together[np.abs(np.subtract.outer(range(n), range(n)))]
    off = z - mean
    return -0.5 * (n * np.log(2 * np.pi) + np.linalg.slogdet(covariance)[1] + off @ np.linalg.solve(covariance, off))


@pytest.mark.parametrize("ar, ma", [([0.5, 0.3], [0.4]), ([0.9], [-0.6, 0.3]), ([], [0.7]), ([1.1, -0.5], []), ([0.2, 0.1, -0.4], [0.5, 0.5])])
@pytest.mark.parametrize("with_mean", [False, True])
def test_likelihood_equals_the_dense_density(ar, ma, with_mean):
    z = simulated(40, ar, ma) + 3 * with_mean
    value, mean, variance, _ = likelihood.exact_likelihood(z, np.array(ar), np.array(ma), with_mean)
    assert value == pytest.approx(dense(z, ar, ma, mean, variance), abs=1e-8)
    for other_mean, other in ((mean, variance * 1.05), (mean, variance * 0.95), *([(mean + 0.05, variance)] if with_mean else [])):
        assert dense(z, ar, ma, other_mean, other) < value


@pytest.mark.parametrize("ar, ma", [([0.5, 0.3], [0.4]), ([0.9], [-0.6, 0.3]), ([], [0.7]), ([1.1, -0.5], []), ([0.2, 0.1, -0.4], [0.5, 0.5])])
@pytest.mark.parametrize("with_mean", [False, True])
def test_search_passes_over_the_series_once_for_each_moving_average(ar, ma, with_mean, monkeypatch):
    z, passes, shocks = simulated(400, ar, ma) + 50 * with_mean, [], likelihood.shocks
    others = [np.array(ar) * scale for scale in (1.0, 0.9, 0.5, 0.0)]
    expected = [likelihood.exact_likelihood(z, other, np.array(ma), with_mean)[0] for other in others]
    monkeypatch.setattr(likelihood, "shocks", lambda *given: passes.append(1) or shocks(*given))
    found = likelihood.likelihood_of_weights(z, len(ar), len(ma), with_mean)
    assert [found(other, np.array(ma)) for other in others] == pytest.approx(expected, abs=1e-7) and len(passes) == 1


def test_fit_finds_the_model_and_its_top():
    z = simulated(6000, [0.5, 0.3], [-0.7], seed=4)
    model = likelihood.fit_series(np.cumsum(z), 2, 1, 1)
    assert np.allclose(model["ar"] + model["ma"], [0.5, 0.3, -0.7], atol=0.1) and model["sigma2"] == pytest.approx(1, abs=0.05)
    own = np.array(model["ar"] + model["ma"])
    for nudge in 0.01 * np.vstack((np.eye(3), -np.eye(3))):
        near = own + nudge
        assert likelihood.exact_likelihood(z[1:], near[:2], near[2:], False)[0] < model["log_likelihood"]


def test_each_series_gets_a_model_and_forecasts(spark):
    walk = np.cumsum(simulated(300, [0.6], [0.3], seed=2)) + 50
    table = hourly(spark, {1: walk.tolist(), 2: [7.0] * 50, 3: [1.0, 5.0, 2.0]})
    models = likelihood.fit_models(table.repartition(3), (1, 1, 1))
    first, flat, short = by_key(models, "Junction")
    assert (first.status, flat.status, short.status) == ("ok", "rank_deficient", "too_few_rows") and short.ar is None
    ahead = by_key(arima.forecast(models, 3), "Junction", "step")
    change = first.ar[0] * (walk[-1] - walk[-2]) + first.ma[0] * first.e_recent[0]
    expected = walk[-1] + np.cumsum([change, first.ar[0] * change, first.ar[0] ** 2 * change])
    assert np.allclose([r.forecast for r in ahead[:3]], expected) and [r.forecast for r in ahead[3:]] == [7.0] * 3
