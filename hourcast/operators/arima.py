"""ARIMA by two-stage least squares, fitted for many series in one Spark plan.

Model, on z = the series differenced d times::

    z[t] = c + ar_1 z[t-1] + ... + ar_p z[t-p] + ma_1 e[t-1] + ... + ma_q e[t-q] + noise

Stage 1 regresses z on its own ``s`` previous values (with an intercept) and
calls the residuals ``e``; stage 2 regresses z on p lags of z and q lags of e.
For holdout scoring ``s = p``; for the forecasting fit of Hannan and Rissanen
(1982) ``s`` is a long order, max(10, p + q).

How it runs on Spark:

1. ``model_frame``: one window pass per series computes the level lags
   ``ys = [y_0, y_1, ..., y_D]`` of every row.  Lags count rows and never
   reach into the warm-up rows.  Differences of any order and every lag of z
   are then plain expressions of ``ys``.
2. ``level_moments``: one grouped aggregation per series keeps O(depth)
   plain sums: lag sums sum_u w[u] w[u-h], the total, and the values at the
   first and last training positions (w = y shifted by the series' first
   value).  Every cross-product over a run of rows is a lag sum minus a few
   end terms, every z column of every candidate is a fixed combination of
   level lags, and a stage-2 regressor e[t-j] = z_j - c1 - sum_i a_i z_{i+j}
   is linear in the z lags, so the moments of all candidates and both stages
   follow exactly from that one small table.
3. Candidate orders are a literal list, or per-series orders joined to the
   aggregated table (one row per series), never to the rows.
4. The small systems are solved per aggregated row with NumPy inside
   ``mapInPandas``; the solve cost does not grow with series length.
5. Scoring joins the fitted coefficients back to the validation rows.

Everything is keyed by the series key, so the only shuffle of row data is the
window's exchange on that key; later aggregates and joins reuse it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from math import comb

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.timefmt import plus_hours
from hourcast.operators.series import KEY, TRAIN_SHARE, WARMUP_ROWS
from hourcast.session import cut_lineage

# The 18 candidate orders of the order search: p 1..3, d 0..1, q 0..2.
GRID = [(p, d, q) for p in (1, 2, 3) for d in (0, 1) for q in (0, 1, 2)]
LONG_ORDER = 10
# Rounding error of a mean of squares, relative to it.
ROUNDING = 1e-12
# Eigenvalues below this share of the largest one count as zero: the system is
# singular and the minimum-norm solution is used.
RCOND = 1e-12

# The per-series solve and the forecast recursion run in Python workers.
# Pickling this module by value ships that code with each task, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_OK = "ok"
STATUS_RANK = "rank_deficient"
STATUS_FEW = "too_few_rows"
STATUS_NONFINITE = "non_finite"
USABLE = (STATUS_OK, STATUS_RANK)


# ---------------------------------------------------------------------------
# Row frame


def model_frame(
    series: DataFrame,
    depth: int,
    warmup: int = WARMUP_ROWS,
    keys: Sequence[str] = (KEY,),
    value: str = "Vehicles",
    with_split: bool = True,
    train_share: float | None = TRAIN_SHARE,
) -> DataFrame:
    """Per series row: keys, ts, y, pos, n, ys (level lags 0..depth), and the split.

    ``pos`` numbers the rows after the first ``warmup`` rows (warm-up rows have
    pos <= 0) and ``n`` is how many rows follow the warm-up.  Lag k is null when
    it would reach a warm-up row or before the series start.  With
    ``with_split`` the first floor(train_share * n) rows after the warm-up are
    training rows and the rest validation rows; without it every row trains.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ts")
    whole = Window.partitionBy(*keys)
    y = F.col(value).cast("double")
    base = series.select(
        *keys,
        "ts",
        y.alias("y"),
        F.row_number().over(w).alias("_position"),
        F.count(F.lit(1)).over(whole).alias("_count"),
        F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("double").alias("shift"),
        *[F.lag(value, k).over(w).cast("double").alias(f"_lag{k}") for k in range(1, depth + 1)],
    )
    pos = F.col("_position") - warmup
    ys = F.array(F.col("y"), *[F.when(F.col("_position") - k > warmup, F.col(f"_lag{k}")) for k in range(1, depth + 1)])
    framed = base.select(
        *keys,
        "ts",
        "y",
        pos.cast("bigint").alias("pos"),
        (F.col("_count") - warmup).cast("bigint").alias("n"),
        ys.alias("ys"),
        "shift",
    )
    if with_split:
        return with_train_share(framed, F.lit(float(train_share)))
    return (
        framed.withColumn("is_train", F.col("pos") >= 1)
        .withColumn("is_val", F.lit(False))
        .withColumn("n_train", F.greatest(F.col("n"), F.lit(0)).cast("bigint"))
    )


def with_train_share(frame: DataFrame, share: Column) -> DataFrame:
    """Mark the first floor(share * n) post-warm-up rows as training, later ones as validation."""
    n_train = F.greatest(F.floor(share.cast("double") * F.col("n")), F.lit(0)).cast("bigint")
    return (
        frame.withColumn("n_train", n_train)
        .withColumn("is_train", (F.col("pos") >= 1) & (F.col("pos") <= F.col("n_train")))
        .withColumn("is_val", (F.col("pos") >= 1) & (F.col("pos") > F.col("n_train")))
    )


def z_at(k: int | Column, d: Column | int, ys: Column | None = None) -> Column:
    """z lag k, the d-th difference (d in 0..2) of the level lags in ``ys``."""
    ys = F.col("ys") if ys is None else ys
    kk = k if isinstance(k, Column) else F.lit(k)
    if isinstance(d, int):
        terms = [(-1) ** m * comb(d, m) * ys[kk + m] for m in range(d + 1)]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out
    return (
        F.when(d == 0, ys[kk])
        .when(d == 1, ys[kk] - ys[kk + 1])
        .otherwise(ys[kk] - 2 * ys[kk + 1] + ys[kk + 2])
    )


# ---------------------------------------------------------------------------
# Candidate orders and level moments


def order_plan(p: int, d: int, q: int, long_order: int | None = None, intercept: str = "always") -> tuple[int, int, bool]:
    """Stage-1 order s, stage-2 lag depth K and whether stage 2 has an intercept.

    ``long_order=None`` gives the holdout rule s = p; a number gives the long
    first stage max(long_order, p + q).  ``intercept`` is "always" or
    "when_undifferenced" (an intercept only when d = 0).
    """
    s = p if long_order is None else max(long_order, p + q)
    k = max(p, s + q) if q > 0 else p
    return s, k, (True if intercept == "always" else d == 0)


def max_lag(orders: Iterable[tuple[int, int, int]], long_order: int | None = None) -> int:
    """The deepest z lag K any of these orders uses."""
    return max(order_plan(p, d, q, long_order)[1] for p, d, q in orders)


def frame_depth(orders: Iterable[tuple[int, int, int]], long_order: int | None = None) -> int:
    """Level lags a frame needs for these orders: K plus the difference order d."""
    return max(order_plan(p, d, q, long_order)[1] + d for p, d, q in orders)


def level_moments(frame: DataFrame, keys: Sequence[str], depth: int, with_tail: bool = False, tail_at: str = "end") -> DataFrame:
    """Per key, the few sums from which the solver rebuilds every regression's moments.

    A regression for difference order d and lag depth K reads the training
    rows at positions m+1..N (m = K + d, N the last training position), and
    its z columns are fixed combinations of the level lags y_0..y_m.  With
    w = y minus the key's first value (a shift that keeps sums well
    conditioned), a cross-product sum over those rows,

        sum_t w[t-i] w[t-j] = sum_u w[u] w[u-h],  h = j - i,

    differs from the lag-h sum S_h over all training rows only by terms at
    the two ends of the range.  So one aggregation keeps O(depth) plain sums
    per key: S_0..S_depth, the total of w, w at the first ``depth`` and last
    ``depth + 1`` training positions, and N.  With ``with_tail`` the last
    ``depth + 1`` values and the time a forecast starts from come along: the
    end of the series (``tail_at="end"``) or the last training row
    (``tail_at="train_end"``, for forecasts from a backtest origin).  Every
    value is a plain sum, so the aggregation stays in Spark's generated code.
    """
    ys = F.col("ys")
    pos = F.col("pos")
    train = F.col("is_train")
    w = [ys[i] - F.col("shift") for i in range(depth + 1)]
    values: list[tuple[str, Column]] = [
        ("total", F.when(train, w[0])),
    ]
    values += [(f"lagsum_{h}", F.when(train & ys[h].isNotNull(), w[0] * w[h])) for h in range(depth + 1)]
    values += [(f"head_{e}", F.when(train & (pos == e), w[0])) for e in range(1, depth + 1)]
    values += [(f"tail_{k}", F.when(train & (pos == F.col("n_train") - k), w[0])) for k in range(depth + 1)]
    if with_tail:
        last = pos == (F.col("n") if tail_at == "end" else F.col("n_train"))
        values += [(f"last_{k}", F.when(last, ys[k])) for k in range(depth + 1)]
        values += [("last_epoch", F.when(last, F.unix_micros("ts")))]
    constant = [F.max(name).alias(name) for name in ("shift", "n_train")]
    sums = frame.groupBy(*keys).agg(*constant, *[F.sum(v).alias(name) for name, v in values])
    cols = [
        *keys,
        "shift",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        "total",
        F.array(*[F.col(f"lagsum_{h}") for h in range(depth + 1)]).alias("lagsum"),
        F.array(*[F.col(f"head_{e}") for e in range(1, depth + 1)]).alias("head"),
        F.array(*[F.col(f"tail_{k}") for k in range(depth + 1)]).alias("tail_w"),
    ]
    if with_tail:
        cols += [
            F.timestamp_micros(F.col("last_epoch")).cast("timestamp").alias("last_ts"),
            F.array(*[F.col(f"last_{k}") for k in range(depth + 1)]).alias("tail"),
        ]
    return sums.select(*cols)


# ---------------------------------------------------------------------------
# The per-series solve (NumPy over aggregated rows)


def _floats(values, size: int) -> np.ndarray:
    if values is None:
        return np.zeros(size)
    return np.asarray([0.0 if v is None else v for v in values], dtype=float)


def _difference_matrix(d: int, k: int) -> np.ndarray:
    """Rows z_0..z_k of the d-th difference as combinations of y_0..y_{k+d}."""
    mat = np.zeros((k + 1, k + 1 + d))
    for row in range(k + 1):
        for m in range(d + 1):
            mat[row, row + m] = (-1) ** m * comb(d, m)
    return mat


class _Levels:
    """The moment sums of one key, answering moments of z_0..z_k for any d and k."""

    def __init__(self, row, depth: int):
        self.depth = depth
        self.shift = 0.0 if row["shift"] is None or pd.isna(row["shift"]) else float(row["shift"])
        self.n_train = int(row["n_train"]) if row["n_train"] is not None and not pd.isna(row["n_train"]) else 0
        self.total = 0.0 if row["total"] is None or pd.isna(row["total"]) else float(row["total"])
        self.lagsum = _floats(row["lagsum"], depth + 1)
        self.w = {}
        head = row["head"] if row["head"] is not None else []
        for e, v in enumerate(head, start=1):
            if v is not None and not pd.isna(v):
                self.w[e] = float(v)
        tail = row["tail_w"] if row["tail_w"] is not None else []
        for k, v in enumerate(tail):
            if v is not None and not pd.isna(v):
                self.w[self.n_train - k] = float(v)

    def _sum_w(self, lo: int, hi: int) -> float:
        return sum(self.w[u] for u in range(lo, hi + 1))

    def _sum_ww(self, lo: int, hi: int, h: int) -> float:
        return sum(self.w[u] * self.w[u - h] for u in range(lo, hi + 1))

    def y_stats(self, m: int):
        """Count, means and covariances of y_0..y_m over training rows m+1..N."""
        big_n = self.n_train
        count = big_n - m
        if count <= 0:
            return 0, None, None
        s1 = np.empty(m + 1)
        s2 = np.empty((m + 1, m + 1))
        for i in range(m + 1):
            s1[i] = self.total - self._sum_w(1, m - i) - self._sum_w(big_n - i + 1, big_n)
            for j in range(i, m + 1):
                h = j - i
                s2[i, j] = s2[j, i] = self.lagsum[h] - self._sum_ww(h + 1, m - i, h) - self._sum_ww(big_n - i + 1, big_n, h)
        mean = s1 / count
        return count, mean + self.shift, s2 / count - np.outer(mean, mean)

    def z_stats(self, d: int, k: int):
        n, mean, cov = self.y_stats(k + d)
        if n == 0:
            return 0, None, None
        dm = _difference_matrix(d, k)
        return n, dm @ mean, dm @ cov @ dm.T


def _min_norm_solve(gram: np.ndarray, rhs: np.ndarray, noise: float = 0.0) -> tuple[np.ndarray, bool]:
    """Minimum-norm solution of gram @ x = rhs for a symmetric PSD gram; flags singularity.

    Eigenvalues up to ``noise``, the rounding error of the moments, count as zero.
    """
    if gram.size == 0:
        return np.zeros(0), False
    w, v = np.linalg.eigh(gram)
    top = float(w.max())
    if top <= noise:
        return np.zeros(len(rhs)), True
    keep = w > max(top * RCOND, noise)
    coef = v[:, keep] @ ((v[:, keep].T @ rhs) / w[keep])
    return coef, bool(not keep.all())


def _finite(*arrays) -> bool:
    return all(a is not None and np.all(np.isfinite(a)) for a in arrays)


def _fit(levels: _Levels, p: int, d: int, q: int, s: int, k: int, fit_intercept: bool) -> dict:
    result = {"intercept": None, "ar": None, "ma": None, "status": STATUS_OK, "c1": None, "a1": None, "b0": None, "beta": None, "sigma2": None}
    n2, mu2, cov2 = levels.z_stats(d, k)
    result["n_obs"] = n2
    singular = False
    # Moments of differences come from sums over levels, so they carry the rounding error of those.
    noise = ROUNDING * levels.lagsum[0] / max(levels.n_train, 1) if len(levels.lagsum) else 0.0
    c1, a1 = 0.0, np.zeros(0)
    if q > 0:
        n1, mu1, cov1 = levels.z_stats(d, s)
        if n1 <= s + 1:
            result.update(status=STATUS_FEW, n_obs=0)
            return result
        if not _finite(mu1, cov1):
            result.update(status=STATUS_NONFINITE, n_obs=0)
            return result
        a1, sing1 = _min_norm_solve(cov1[1:, 1:], cov1[1:, 0], noise)
        c1 = float(mu1[0] - a1 @ mu1[1:])
        if not _finite(a1, np.array([c1])):
            result.update(status=STATUS_NONFINITE, n_obs=0)
            return result
        result.update(c1=c1, a1=[float(v) for v in a1])
        singular |= sing1
    if n2 <= p + q + (1 if fit_intercept else 0):
        result["status"] = STATUS_FEW
        return result
    if not _finite(mu2, cov2):
        result["status"] = STATUS_NONFINITE
        return result
    # Regressors x = tmat @ [z_0..z_K] + const: p lags of z, then q lags of e.
    tmat = np.zeros((p + q, k + 1))
    const = np.zeros(p + q)
    for i in range(1, p + 1):
        tmat[i - 1, i] = 1.0
    for j in range(1, q + 1):
        tmat[p + j - 1, j] = 1.0
        for i in range(1, s + 1):
            tmat[p + j - 1, i + j] -= a1[i - 1]
        const[p + j - 1] = -c1
    if fit_intercept:
        b, sing2 = _min_norm_solve(tmat @ cov2 @ tmat.T, tmat @ cov2[:, 0], noise)
        c2 = float(mu2[0] - b @ (tmat @ mu2 + const))
    else:
        second = cov2 + np.outer(mu2, mu2)
        tm = tmat @ mu2
        gram = tmat @ second @ tmat.T + np.outer(tm, const) + np.outer(const, tm) + np.outer(const, const)
        b, sing2 = _min_norm_solve(gram, tmat @ second[:, 0] + const * mu2[0], noise)
        c2 = 0.0
    singular |= sing2
    if not _finite(b, np.array([c2])):
        result["status"] = STATUS_NONFINITE
        return result
    b0, beta = float(c2 + b @ const), (b @ tmat)[1:]
    error = np.append(1.0, -beta)
    sigma2 = float(error @ cov2 @ error + (error @ mu2 - b0) ** 2)
    result.update(
        intercept=c2 if fit_intercept else None,
        ar=[float(v) for v in b[:p]],
        ma=[float(v) for v in b[p:]],
        status=STATUS_RANK if singular else STATUS_OK,
        b0=b0,
        beta=[float(v) for v in beta],
        sigma2=sigma2 if sigma2 > noise else 0.0,
    )
    return result


def _forecast_state(tail, fit: dict, p: int, d: int, q: int, s: int) -> dict:
    """The recent z, recent residuals and integration anchors a forecast starts from."""
    if fit["ar"] is None or tail is None:
        return {"z_recent": None, "e_recent": None, "anchors": None}
    y = np.asarray([np.nan if v is None else v for v in tail], dtype=float)
    diffs = [y]
    for _ in range(d):
        prev = diffs[-1]
        diffs.append(prev[:-1] - prev[1:])
    z = diffs[d]
    anchors = [float(diffs[order][0]) for order in range(d - 1, -1, -1)]
    e_recent = []
    if q > 0:
        a1 = np.asarray(fit["a1"])
        for j in range(q):
            e_recent.append(float(z[j] - fit["c1"] - a1 @ z[j + 1 : j + 1 + s]))
    return {"z_recent": [float(v) for v in z[:p]], "e_recent": e_recent, "anchors": anchors}


MODEL_FIELDS = [
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("ar", T.ArrayType(T.DoubleType())),
    T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("n_obs", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("c1", T.DoubleType()),
    T.StructField("a1", T.ArrayType(T.DoubleType())),
    T.StructField("b0", T.DoubleType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
]
STATE_FIELDS = [
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("z_recent", T.ArrayType(T.DoubleType())),
    T.StructField("e_recent", T.ArrayType(T.DoubleType())),
    T.StructField("anchors", T.ArrayType(T.DoubleType())),
]


def _solver(key_names: list[str], depth: int, orders, long_order: int | None, intercept: str, with_state: bool):
    columns = key_names + [f.name for f in MODEL_FIELDS] + ([f.name for f in STATE_FIELDS] if with_state else [])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                levels = _Levels(row, depth)
                todo = orders if orders is not None else [(int(row["p"]), int(row["d"]), int(row["q"]))]
                for p, d, q in todo:
                    s, k, fit_intercept = order_plan(p, d, q, long_order, intercept)
                    fit = _fit(levels, p, d, q, s, k, fit_intercept)
                    rec = {name: row[name] for name in key_names}
                    rec.update(p=p, d=d, q=q)
                    rec.update({f.name: fit[f.name] for f in MODEL_FIELDS if f.name not in ("p", "d", "q")})
                    if with_state:
                        rec["last_ts"] = row["last_ts"]
                        rec.update(_forecast_state(row["tail"], fit, p, d, q, s))
                    out.append(rec)
            yield pd.DataFrame(out, columns=columns)

    return solve


def fit_orders(
    frame: DataFrame,
    orders: Iterable[tuple[int, int, int]] | DataFrame,
    keys: Sequence[str] = (KEY,),
    long_order: int | None = None,
    intercept: str = "always",
    with_state: bool = False,
    max_order: tuple[int, int, int] | None = None,
    tail_at: str = "end",
) -> DataFrame:
    """Fit the two-stage regression for every key and candidate order.

    ``orders`` is a list of (p, d, q) fitted for every key, or a DataFrame of
    keys with p, d, q (then ``max_order`` bounds them).  ``frame`` comes from
    ``model_frame`` with at least ``frame_depth`` lags.  Returns one model row
    per key and order: p, d, q, intercept, ar, ma, n_obs (stage-2 training
    rows), status, and the internal columns c1, a1 (stage 1), b0 and beta
    (the one-step predictor: a constant plus weights on z lags 1..K) and
    sigma2 (its mean squared error on the stage-2 training rows).  With
    ``with_state`` it adds last_ts and the state a forecast starts from.
    """
    keys = list(keys)
    if isinstance(orders, DataFrame):
        if max_order is None:
            raise ValueError("max_order=(p, d, q) bounds are required with per-key orders")
        depth = frame_depth([max_order], long_order)
        moments = level_moments(frame, keys, depth, with_state, tail_at).join(orders.select(*keys, "p", "d", "q"), keys)
        plan = None
    else:
        plan = list(orders)
        depth = frame_depth(plan, long_order)
        moments = level_moments(frame, keys, depth, with_state, tail_at)
    return fit_moments(moments, keys, depth, plan, long_order, intercept, with_state)


def fit_moments(
    moments: DataFrame,
    keys: Sequence[str],
    depth: int,
    orders: list[tuple[int, int, int]] | None,
    long_order: int | None = None,
    intercept: str = "always",
    with_state: bool = False,
) -> DataFrame:
    """``fit_orders`` from the sums of ``level_moments``; without ``orders``, each row's own p, d and q."""
    schema = T.StructType([moments.schema[k] for k in keys] + MODEL_FIELDS + (STATE_FIELDS if with_state else []))
    return moments.mapInPandas(_solver(list(keys), depth, orders, long_order, intercept, with_state), schema)


# ---------------------------------------------------------------------------
# Going on from stored sums


def frame_after(sums: DataFrame, later: DataFrame, depth: int, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """The rows of ``model_frame`` for those hours of ``later`` that follow each series' end in ``sums``.

    ``sums`` comes from ``level_moments`` with its tail, of at least this
    depth.  Lags and positions go on from there, so the earlier rows aren't
    needed.  Every row counts as a training and as a validation row.  A series
    that ``sums`` doesn't know begins here.
    """
    keys = list(keys)
    kept = F.filter("tail", lambda v: v.isNotNull() & (F.col("n_train") > 0))
    ends = sums.select(
        *keys, "last_ts", F.col("shift").alias("_shift"), F.col("n_train").alias("_before"), kept.alias("_tail"), F.size(kept).alias("_held")
    )
    back = ends.select(*keys, "last_ts", F.posexplode("_tail").alias("_back", "Vehicles"))
    # Any times before the new hours will do, as lags count rows.
    back = back.select(*keys, plus_hours("last_ts", -F.col("_back")).alias("ts"), "Vehicles")
    known = F.coalesce(F.col("ts") <= F.col("last_ts"), F.lit(False))
    new = later.join(ends, keys, "left").filter(~known).select(*keys, "ts", F.col("Vehicles").cast("double").alias("Vehicles"))
    rows = model_frame(back.unionByName(new), depth, 0, keys, with_split=False).join(ends, keys, "left").filter(~known)
    moved = F.coalesce(F.col("_before") - F.col("_held"), F.lit(0))
    return rows.select(
        *keys,
        "ts",
        "y",
        (F.col("pos") + moved).alias("pos"),
        (F.col("n") + moved).alias("n"),
        "ys",
        F.coalesce("_shift", "shift").alias("shift"),
        F.lit(True).alias("is_train"),
        F.lit(True).alias("is_val"),
        (F.col("n") + moved).alias("n_train"),
    )


def extend_moments(sums: DataFrame, later: DataFrame, depth: int, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """``sums`` as if each series had gone on with ``later``, equal to those of all rows together.

    ``added`` says which series got rows.
    """
    keys = list(keys)
    more = level_moments(frame_after(sums, later, depth, keys), keys, depth, with_tail=True)
    old, new = sums.alias("old"), more.alias("new")

    def either(name: str) -> Column:
        return F.coalesce(f"new.{name}", f"old.{name}")

    def both(name: str, merge) -> Column:
        merged = F.zip_with(f"old.{name}", f"new.{name}", merge)
        return F.coalesce(merged, f"new.{name}", f"old.{name}").alias(name)

    def total(a: Column, b: Column) -> Column:
        return F.coalesce(a + b, a, b)

    shift = F.coalesce("old.shift", "new.shift")
    return old.join(new, keys, "full_outer").select(
        *keys,
        shift.alias("shift"),
        F.greatest("old.n_train", "new.n_train").alias("n_train"),
        total(F.col("old.total"), F.col("new.total")).alias("total"),
        both("lagsum", total),
        both("head", lambda a, b: F.coalesce(a, b)),
        F.transform(either("tail"), lambda v: v - shift).alias("tail_w"),
        either("last_ts").alias("last_ts"),
        either("tail").alias("tail"),
        F.col("new.n_train").isNotNull().alias("added"),
    )


# ---------------------------------------------------------------------------
# Prediction and scoring


def stage1_residual(j: int, s: int, d: int) -> Column:
    """Stage-1 residual of the row j rows earlier: z_j - c1 - sum_i a1_i z_{i+j}.

    Needs the joined model columns c1 and a1 (stage-1 order ``s``); null when
    that row lacks its s previous values.
    """
    fitted = F.col("c1")
    for i in range(1, s + 1):
        fitted = fitted + F.col("a1")[i - 1] * z_at(i + j, d)
    return (z_at(j, d) - fitted).cast("double")


def one_step_prediction(k_max: int) -> Column:
    """Prediction of y from actual history: y - z + z_hat (z_hat alone when d = 0).

    Null unless the row has every term of its model (z lag K is defined).
    """
    d = F.col("d")
    beta = F.col("beta")
    complete = F.col("ys")[F.size(beta) + d].isNotNull()
    z_hat = F.col("b0")
    for k in range(1, k_max + 1):
        z_hat = z_hat + F.coalesce(F.try_element_at(beta, F.lit(k)) * z_at(k, d), F.lit(0.0))
    return F.when(F.col("beta").isNotNull() & complete, F.col("y") - z_at(0, d) + z_hat)


def score_models(frame: DataFrame, models: DataFrame, keys: Sequence[str] = (KEY,), k_max: int = 5) -> DataFrame:
    """Holdout result per key and order: mae and n_val over scored validation rows, and status."""
    keys = list(keys)
    val = frame.filter("is_val").select(*keys, "y", "ys")
    scored = val.join(models.filter(F.col("status").isin(*USABLE)).select(*keys, "p", "d", "q", "b0", "beta"), keys)
    pred = one_step_prediction(k_max)
    errors = scored.select(*keys, "p", "d", "q", F.abs(F.col("y") - pred).alias("_err"))
    mae = errors.groupBy(*keys, "p", "d", "q").agg(
        F.avg("_err").alias("mae"), F.count("_err").alias("n_val")
    )
    out = models.select(*keys, "p", "d", "q", "status").join(mae, [*keys, "p", "d", "q"], "left")
    return out.select(
        *keys,
        "p",
        "d",
        "q",
        F.when(F.col("n_val") > 0, F.col("mae")).cast("double").alias("mae"),
        F.coalesce("n_val", F.lit(0)).cast("bigint").alias("n_val"),
        "status",
    )


def summed_mae(frame: DataFrame, models: DataFrame, keys: Sequence[str] = (KEY,), k_max: int = 5) -> DataFrame:
    """``mae_summed`` per key: the holdout error when predicted changes are added up from the last training value.

    Errors then build up over the validation rows.  For models with d = 1.
    """
    keys = list(keys)
    rows = frame.filter("is_val").join(models.filter(F.col("status").isin(*USABLE)).select(*keys, "d", "b0", "beta"), keys)
    so_far = Window.partitionBy(*keys).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("ys")[1]
    level = F.first(before).over(so_far) + F.sum(one_step_prediction(k_max) - before).over(so_far)
    return rows.select(*keys, F.abs(F.col("y") - level).alias("_err")).groupBy(*keys).agg(F.avg("_err").alias("mae_summed"))


def score_later(models: DataFrame, sums: DataFrame, later: DataFrame, depth: int, k_max: int = 5) -> DataFrame:
    """Score fitted models one step ahead on the hours of ``later`` that follow each series' end in ``sums``.

    Returns what ``score_models`` does, for series that have both parts.
    """
    frame = cut_lineage(frame_after(sums, later, depth))
    return score_models(frame, models.join(frame, KEY, "left_semi"), [KEY], k_max)


def best_order(scores: DataFrame, keys: Sequence[str] = (KEY,), digits: int = 6) -> DataFrame:
    """Winner per key: least mae rounded to ``digits``, then smallest p, d, q; nulls when none."""
    keys = list(keys)
    ok = F.col("mae").isNotNull() & ~F.isnan("mae") & (F.abs("mae") != float("inf"))
    rank_key = F.struct(F.round("mae", digits).alias("r"), "p", "d", "q")
    winners = (
        scores.filter(ok)
        .groupBy(*keys)
        .agg(F.min_by(F.struct("p", "d", "q", "mae"), rank_key).alias("_w"))
    )
    every = scores.select(*keys).distinct()
    return every.join(winners, keys, "left").select(
        *keys,
        F.col("_w.p").cast("int").alias("p"),
        F.col("_w.d").cast("int").alias("d"),
        F.col("_w.q").cast("int").alias("q"),
        F.col("_w.mae").cast("double").alias("mae"),
    )


# ---------------------------------------------------------------------------
# Forecasting


def _one_hour_ahead(ar: np.ndarray, ma: np.ndarray, constant: float, d: int) -> np.ndarray:
    """The matrix that moves a forecast's state on by one hour.

    The state holds the last p differences, the last q shocks, a one, and the
    d levels that undo the differencing, each a running sum of the one before.
    """
    p, q = len(ar), len(ma)
    one = p + q
    move = np.zeros((one + 1 + d, one + 1 + d))
    move[0, :p], move[0, p:one], move[0, one] = ar, ma, constant
    for i in range(1, p):
        move[i, i - 1] = 1.0
    for j in range(1, q):
        move[p + j, p + j - 1] = 1.0
    move[one, one] = 1.0
    for level in range(one + 1, one + 1 + d):
        move[level] = move[0] if level == one + 1 else move[level - 1]
        move[level, level] += 1.0
    return move


def _forecast_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        paths = []
        for row in pdf.itertuples(index=False):
            if row.ar is None or row.z_recent is None or row.steps is None:
                paths.append(None)
                continue
            ar = np.asarray(row.ar, dtype=float)
            ma = np.asarray(row.ma, dtype=float) if row.ma is not None else np.zeros(0)
            constant = 0.0 if row.intercept is None or pd.isna(row.intercept) else float(row.intercept)
            shocks = row.e_recent if row.e_recent is not None else []
            move = _one_hour_ahead(ar, ma, constant, len(row.anchors))
            state = np.concatenate((row.z_recent[: len(ar)], shocks[: len(ma)], [1.0], row.anchors)).astype(float)
            path, at = [], 0
            for step in row.steps:
                # A gap of n hours takes about log2(n) products, so a far hour costs no more than a near one.
                state = (move if step == at + 1 else np.linalg.matrix_power(move, int(step) - at)) @ state
                path.append(float(state[-1] if len(row.anchors) else state[0]))
                at = int(step)
            paths.append(path)
        yield pd.DataFrame({"_path": paths}).assign(**{c: pdf[c].values for c in pdf.columns if c != "_path"})


def forecast(models: DataFrame, horizon: int | Column = 24, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Point forecasts per key, future shocks zero, levels integrated.

    ``models`` come from ``fit_orders(..., with_state=True)``; only usable
    models forecast.  ``horizon`` is a number of hours, or a column with the
    hours ahead that each series is asked for, in ascending order; only those
    are returned.  Output: keys, step, ts (last_ts + step hours), forecast.
    """
    keys = list(keys)
    steps = horizon if isinstance(horizon, Column) else F.sequence(F.lit(1), F.lit(horizon))
    usable = models.filter(F.col("status").isin(*USABLE)).select(
        *keys, "last_ts", "intercept", "ar", "ma", "z_recent", "e_recent", "anchors", steps.alias("steps")
    )
    schema = T.StructType(
        [T.StructField("_path", T.ArrayType(T.DoubleType()))] + [usable.schema[c] for c in usable.columns]
    )
    paths = usable.mapInPandas(_forecast_paths, schema).filter(F.col("_path").isNotNull())
    each = paths.select(*keys, "last_ts", F.inline(F.arrays_zip("steps", "_path")).alias("step", "forecast"))
    step = F.col("step").cast("int")
    return each.select(*keys, step.alias("step"), plus_hours("last_ts", step).alias("ts"), "forecast")


def shock_growth(ar: Sequence[float], ma: Sequence[float], d: int, horizon: int) -> np.ndarray:
    """Error variance of forecasts 1..horizon steps ahead when shocks have variance 1."""
    effect = np.zeros(horizon)
    for i in range(horizon):
        effect[i] = 1.0 if i == 0 else (ma[i - 1] if i <= len(ma) else 0.0)
        effect[i] += sum(ar[j - 1] * effect[i - j] for j in range(1, min(i, len(ar)) + 1))
    for _ in range(d):
        effect = np.cumsum(effect)
    return np.cumsum(effect**2)


def forecast_ranges(models: DataFrame, horizon: int = 24, width: float = 1.96, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """``forecast`` with ``lower`` and ``upper``, ``width`` standard errors away; 1.96 covers 95% of normal errors."""
    keys = list(keys)
    models = cut_lineage(models.filter(F.col("status").isin(*USABLE)))

    @F.pandas_udf("array<double>")
    def growth(ar: pd.Series, ma: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series([shock_growth(*model, horizon) for model in zip(ar, ma, d)], dtype=object)

    spread = models.select(*keys, "sigma2", growth("ar", "ma", "d").alias("growth"))
    half = F.lit(width) * F.sqrt(F.col("sigma2") * F.col("growth")[F.col("step") - 1])
    ahead = forecast(models, horizon, keys).join(spread, keys)
    return ahead.select(*keys, "step", "ts", "forecast", (F.col("forecast") - half).alias("lower"), (F.col("forecast") + half).alias("upper"))


# ---------------------------------------------------------------------------
# Convenience wrappers used by the jobs


def holdout_scores(
    series: DataFrame,
    orders: Iterable[tuple[int, int, int]],
    keys: Sequence[str] = (KEY,),
    warmup: int = WARMUP_ROWS,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Fit every order on each series' training rows and score the validation rows."""
    orders = list(orders)
    frame = model_frame(series, frame_depth(orders), warmup, keys, train_share=train_share)
    # The model table (one row per key and order) is written once: scoring
    # reads it twice and must not repeat the fit.
    models = cut_lineage(fit_orders(frame, orders, keys))
    return score_models(frame, models, keys, max_lag(orders))


def fit_forecasting_models(
    series: DataFrame,
    orders: Iterable[tuple[int, int, int]] | DataFrame,
    keys: Sequence[str] = (KEY,),
    long_order: int = LONG_ORDER,
    max_order: tuple[int, int] | None = None,
) -> DataFrame:
    """Hannan–Rissanen fit on each whole series, with the state needed to forecast."""
    if isinstance(orders, DataFrame):
        depth = frame_depth([max_order], long_order)
    else:
        orders = list(orders)
        depth = frame_depth(orders, long_order)
    frame = model_frame(series, depth, warmup=0, keys=keys, with_split=False)
    return fit_orders(
        frame, orders, keys, long_order=long_order, intercept="when_undifferenced", with_state=True, max_order=max_order
    )


def radius(coefficients: pd.Series) -> pd.Series:
    """The greatest absolute root of x^n = c_1 x^(n-1) + ... + c_n for each list of coefficients; 0 for an empty one.

    A recursion with these weights dies out if it is below 1.
    """

    def greatest(weights) -> float | None:
        if weights is None:
            return None
        if not len(weights):
            return 0.0
        companion = np.eye(len(weights), k=-1)
        companion[0] = weights
        return float(np.abs(np.linalg.eigvals(companion)).max())

    return coefficients.map(greatest)


def stability(models: DataFrame, horizon: int = 24) -> DataFrame:
    """How each model behaves in the long run: Junction, p, d, q, ar_radius, ma_radius and verdict.

    The verdict is the first that applies: no_model, non_finite (one of the
    next ``horizon`` forecasts isn't a finite number), explosive (the weights
    of earlier values don't die out), not_invertible (those of earlier shocks
    don't), stable.  ``models`` come with the state that forecasts start from.
    """
    root = F.pandas_udf(radius, "double")
    usable = F.col("status").isin(*USABLE)
    finite = ~F.isnan("forecast") & (F.abs("forecast") != float("inf"))
    wild = forecast(models, horizon).filter(~F.coalesce(finite, F.lit(False))).select(KEY, F.lit(True).alias("wild")).distinct()
    rooted = models.select(
        KEY, "p", "d", "q", usable.alias("usable"), root("ar").alias("ar_radius"), root(F.transform("ma", lambda w: -w)).alias("ma_radius")
    )
    verdict = (
        F.when(~F.coalesce("usable", F.lit(False)), "no_model")
        .when(F.col("wild"), "non_finite")
        .when(F.col("ar_radius") >= 1, "explosive")
        .when(F.col("ma_radius") >= 1, "not_invertible")
        .otherwise("stable")
    )
    roots = [F.when(F.col("usable"), F.col(c)).alias(c) for c in ("ar_radius", "ma_radius")]
    return rooted.join(wild, KEY, "left").select(KEY, "p", "d", "q", *roots, verdict.alias("verdict"))
