"""ARIMA by exact maximum likelihood, one series per task.

Two-stage least squares (``hourcast.operators.arima``) fits any number of
orders from a few sums.  The likelihood needs the series itself at every step
of its search, so each series is fitted where its hours meet; there is at most
one row per hour.

The differenced series z is taken as a stationary Gaussian process.  Its
shocks are those found with nothing before the first hour, plus a linear
effect of the p values and q shocks that came before it.  These unknowns have
a known covariance and are integrated out, so no hour is lost and nothing is
approximated.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hourcast.operators.arima import MODEL_FIELDS, STATE_FIELDS, STATUS_FEW, STATUS_NONFINITE, STATUS_OK, STATUS_RANK
from hourcast.operators.series import KEY

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = [f for f in MODEL_FIELDS if f.name not in ("c1", "a1", "b0", "beta")] + [T.StructField("log_likelihood", T.DoubleType())] + STATE_FIELDS


def shocks(rows: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve e[t] + ma_1 e[t-1] + ... = rows[t] for each column, with no shocks before the first row.

    Each root r of the moving average is undone by 1 + rL + r²L² + ... =
    (1 + rL)(1 + r²L²)(1 + r⁴L⁴)..., in about log2(n) passes over the rows.
    """
    roots = np.roots(np.append(1.0, ma))
    e = rows.astype(np.result_type(rows, roots))
    for weight in roots:
        back = 1
        while back < len(e) and abs(weight) > 1e-17:
            e[back:] += weight * e[:-back]
            weight, back = weight * weight, 2 * back
    return e.real


def start_covariance(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Covariance of the last p values and q shocks of a stationary series whose shocks have variance 1."""
    p, size = len(ar), len(ar) + len(ma)
    move, shock = np.eye(size, k=-1), np.zeros(size)
    move[p : p + 1] = 0.0
    move[:1] = np.concatenate((ar, ma)) if p else 0.0
    shock[[i for i in (0, p) if i < size]] = 1.0
    return np.linalg.solve(np.eye(size * size) - np.kron(move, move), np.outer(shock, shock).ravel()).reshape(size, size)


def exact_likelihood(z: np.ndarray, ar: np.ndarray, ma: np.ndarray, with_mean: bool) -> tuple[float, float, float, np.ndarray]:
    """Log-likelihood of ``z`` at the best mean and shock variance, then these two, and the expected shocks."""
    n, p, q = len(z), len(ar), len(ma)
    columns = np.zeros((n, 2 + p + q))
    columns[:, 0], columns[:, 1] = z, 1.0
    for i, weight in enumerate(ar, 1):
        columns[i:, 0] -= weight * z[:-i]
        columns[i:, 1] -= weight
    for first, weights in ((2, ar), (2 + p, ma)):
        for back in range(len(weights)):
            columns[: len(weights) - back, first + back] = -weights[back:]
    e = shocks(columns, ma)
    before = e[:, 2:]
    covariance = start_covariance(ar, ma)
    spread = np.eye(p + q) + covariance @ (before.T @ before)
    known = np.linalg.solve(spread, covariance)
    product = lambda a, b: a @ b - (before.T @ a) @ known @ (before.T @ b)
    mean = product(e[:, 1], e[:, 0]) / product(e[:, 1], e[:, 1]) if with_mean else 0.0
    own = e[:, 0] - mean * e[:, 1]
    variance = product(own, own) / n
    log_likelihood = -0.5 * (n * (np.log(2 * np.pi * variance) + 1) + np.linalg.slogdet(spread)[1])
    return log_likelihood, mean, variance, own - before @ (known @ (before.T @ own))


def likelihood_of_weights(z: np.ndarray, p: int, q: int, with_mean: bool) -> Callable[[np.ndarray, np.ndarray], float]:
    """The first value of ``exact_likelihood`` as a function of the weights, for a search that asks for many of them.

    All columns there are sums of a few lagged series that depend on ``ma``
    alone.  Their products are found once for each ``ma``; what remains for
    each ``ar`` doesn't grow with the length of ``z``.
    """
    n, starts = len(z), max(p, q)
    # A constant shift only moves the mean, and small numbers keep the products exact.
    plain = np.zeros((n, 2 + with_mean))
    plain[:, 0], plain[:1, 1], plain[:, 2:] = z - z.mean() * with_mean, 1.0, 1.0

    @lru_cache(maxsize=2 * q + 2)
    def products(ma: tuple[float, ...]) -> np.ndarray:
        found = shocks(plain, np.array(ma)).T
        lagged = np.zeros((starts + (1 + with_mean) * (p + 1), n))
        lags = [(1, i) for i in range(starts)] + [(column, i) for column in (0, 2)[: 1 + with_mean] for i in range(p + 1)]
        for row, (column, back) in zip(lagged, lags, strict=True):
            row[back:] = found[column, : n - back]
        return lagged @ lagged.T

    def log_likelihood(ar: np.ndarray, ma: np.ndarray) -> float:
        size = p + q
        parts = np.zeros((starts + (1 + with_mean) * (p + 1), size + 1 + with_mean))
        for first, weights in ((0, ar), (p, ma)):
            for back in range(len(weights)):
                parts[: len(weights) - back, first + back] = -weights[back:]
        for i in range(1 + with_mean):
            parts[starts + i * (p + 1) : starts + (i + 1) * (p + 1), size + i] = np.append(1.0, -ar)
        together = parts.T @ products(tuple(ma)) @ parts
        covariance = start_covariance(ar, ma)
        spread = np.eye(size) + covariance @ together[:size, :size]
        own = together[size:, size:] - together[size:, :size] @ np.linalg.solve(spread, covariance) @ together[:size, size:]
        variance = (own[0, 0] - (own[0, 1] ** 2 / own[1, 1] if with_mean else 0.0)) / n
        return -0.5 * (n * (np.log(2 * np.pi * variance) + 1) + np.linalg.slogdet(spread)[1])

    return log_likelihood


def stable_weights(free: np.ndarray) -> np.ndarray:
    """Weights of a recursion that dies out, from any numbers: each sets a partial autocorrelation between -1 and 1."""
    weights = np.zeros(0)
    for partial in free / np.sqrt(1 + free**2):
        weights = np.append(weights - partial * weights[::-1], partial)
    return weights


def least(f: Callable[[np.ndarray], float], x: np.ndarray, passes: int = 100) -> tuple[float, np.ndarray]:
    """A local minimum of ``f`` by BFGS, with slopes from central differences."""
    nudges = 1e-5 * np.eye(len(x))
    slope = lambda at: np.array([(f(at + h) - f(at - h)) / 2e-5 for h in nudges])
    value, g, inverse = f(x), slope(x), np.eye(len(x))
    for _ in range(passes):
        step = -inverse @ g
        if step @ g >= 0:
            inverse, step = np.eye(len(x)), -g
        if step @ g > -1e-13:
            break  # what is left to gain is lost in rounding
        # Weights near the edge of stability lie far out, so steps may grow on the way there.
        size = min(1.0, (2.0 + np.abs(x).max()) / max(np.abs(step).max(), 1e-300))
        while size > 1e-10 and not f(x + size * step) <= value + 1e-4 * size * (step @ g):
            size /= 2
        if size <= 1e-10 or np.abs(g).max() < 1e-8:
            break
        x, moved = x + size * step, size * step
        value, before, g = f(x), g, slope(x)
        change = g - before
        if change @ moved > 1e-300:
            turn = np.eye(len(x)) - np.outer(moved, change) / (change @ moved)
            inverse = turn @ inverse @ turn.T + np.outer(moved, moved) / (change @ moved)
    return value, x


def fit_series(y: np.ndarray, p: int, d: int, q: int) -> dict:
    """Fit one series in order of time: the fields of a model and the state that its forecasts start from."""
    levels = [y]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    z = levels[d]
    model = {"p": p, "d": d, "q": q, "n_obs": len(z)}
    if len(z) <= p + q + 2:
        return model | {"status": STATUS_FEW}
    scale = z.std() if d == 0 else np.sqrt(np.mean(z**2))
    if not np.isfinite(scale):
        return model | {"status": STATUS_NONFINITE}
    if scale <= 1e-12 * np.abs(y).max():
        # Nothing varies, so any weights would do.
        ar, ma, mean, variance, e, log_likelihood = np.zeros(p), np.zeros(q), z[0] if d == 0 else 0.0, 0.0, np.zeros(len(z)), None
    else:
        unpack = lambda x: (stable_weights(x[:p]), -stable_weights(x[p:]))
        log_likelihood_at = likelihood_of_weights(z / scale, p, q, d == 0)
        loss = lambda x: -log_likelihood_at(*unpack(x)) / len(z)
        # The likelihood may have several maxima, mostly where AR and MA parts nearly cancel out.
        starts = [np.append(np.zeros(p), np.full(q, at)) for at in ((0.0, 1.0, -1.0) if q else (0.0,))]
        _, best = min((least(loss, start) for start in starts), key=lambda found: found[0])
        ar, ma = unpack(best)
        log_likelihood, mean, variance, e = exact_likelihood(z, ar, ma, d == 0)
    return model | {
        "intercept": float(mean * (1 - ar.sum())) if d == 0 else None,
        "ar": ar.tolist(),
        "ma": ma.tolist(),
        "status": STATUS_OK if variance > 0 else STATUS_RANK,
        "sigma2": float(variance),
        "log_likelihood": log_likelihood,
        "z_recent": z[::-1][:p].tolist(),
        "e_recent": e[::-1][:q].tolist(),
        "anchors": [float(level[-1]) for level in levels[:d][::-1]],
    }


def fit_models(series: DataFrame, order: tuple[int, int, int], keys: Sequence[str] = (KEY,), value: str = "Vehicles") -> DataFrame:
    """The most likely model of each series, with its ``log_likelihood``, ready for ``arima.forecast``.

    Series that are too short have no weights and the status ``too_few_rows``;
    constant ones have zero weights and ``rank_deficient``.
    """
    keys = list(keys)
    schema = T.StructType([series.schema[k] for k in keys] + FIELDS)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        model = fit_series(rows[value].to_numpy(dtype=float), *order) | {"last_ts": rows["ts"].iloc[-1]}
        return pd.DataFrame([{k: rows[k].iloc[0] for k in keys} | {f.name: model.get(f.name) for f in FIELDS}])

    # The work lies in the fits, not in the bytes by which Spark would merge tasks; a set number of them is kept.
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.select(*keys, "ts", value).repartition(tasks, *keys).groupBy(*keys).applyInPandas(fit, schema)
