"""Approximate reports stay within their stated error bounds against exact answers."""

import math

import numpy as np
import pytest

from hourcast.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vehicle_quantiles_rank_error(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    model = jobs._model(spark, base).toPandas()
    result = {r["Junction"]: r for r in jobs.vehicle_quantiles(spark, base).collect()}
    for junction, group in model.groupby("Junction"):
        values = np.sort(group["Vehicles"].to_numpy())
        n = len(values)
        row = result[junction]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)  # 1-based rank of the exact quantile
            answer = row[col]
            assert answer in set(values.tolist())
            ranks = np.nonzero(values == answer)[0] + 1
            assert np.min(np.abs(ranks - exact_rank)) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_matches_profile(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exact = jobs.profile(spark, base).first()
    approx = jobs.approx_profile(spark, base).first()
    for col in ("rows", "first_ts", "last_ts", "min_vehicles", "max_vehicles"):
        assert approx[col] == exact[col]
    assert approx["mean_vehicles"] == pytest.approx(exact["mean_vehicles"], rel=1e-9)
    assert abs(approx["junctions_approx"] - exact["junctions"]) <= math.ceil(0.05 * exact["junctions"])
