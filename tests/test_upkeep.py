"""Stored models: updates without old readings, checks of stability, and versions of a table."""

import numpy as np
import pandas as pd
import pytest

from hourcast.operators import arima


def counts(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).poisson(40, n).astype(float)


def test_radius_is_the_greatest_root():
    # (x - 0.5)(x + 0.9) and a pair of complex roots with absolute value 1.2.
    lists = pd.Series([[-0.4, 0.45], [0.0, -1.44], [], None, [2.0]], dtype=object)
    got = arima.radius(lists)
    assert list(got[:3]) == pytest.approx([0.9, 1.2, 0.0]) and pd.isna(got[3]) and got[4] == 2.0


def test_verdicts(spark):
    rows = [
        (1, "ok", [1.1], [0.2]), (2, "ok", [0.5], [-1.0]), (3, "rank_deficient", [0.5], [0.1]),
        (4, "too_few_rows", None, None), (5, "ok", [1e200], [0.1]),
    ]
    fields = "Junction bigint, status string, ar array<double>, ma array<double>"
    models = spark.createDataFrame(rows, fields).selectExpr(
        "*", "1 p", "0 d", "1 q", "double(0) intercept", "timestamp'2024-01-01' last_ts", "array(double(9)) z_recent", "array(double(1)) e_recent",
        "cast(array() as array<double>) anchors",
    )
    got = {r.Junction: r for r in arima.stability(models).collect()}
    assert [got[j].verdict for j in range(1, 6)] == ["explosive", "not_invertible", "stable", "no_model", "non_finite"]
    assert got[1].ar_radius == 1.1 and got[2].ma_radius == 1.0 and got[4].ar_radius is None
