"""Regular hourly series, weekly forecasts, groups of junctions, and series too long for one task."""

import itertools
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import arima, clusters, long_series, regular
from tests.helpers import START, by_key, hourly

HOUR = timedelta(hours=1)


def filled_by_hand(known: dict, limit):
    """Every hour by the definition, looking through all known hours."""
    first, last = min(known), max(known)
    out = {}
    for i in range(int((last - first) / HOUR) + 1):
        ts = first + i * HOUR
        if ts in known:
            out[ts] = (known[ts], False)
            continue
        low, high = max(t for t in known if t < ts), min(t for t in known if t > ts)
        if limit is not None and (high - low) / HOUR - 1 > limit:
            out[ts] = (None, False)
            continue
        same = [t for t in known if t.hour == ts.hour]
        before, after = max((t for t in same if t < ts), default=None), min((t for t in same if t > ts), default=None)
        if before is None and after is None:
            before, after = low, high
        if before is None or after is None:
            out[ts] = (known[before or after], True)
        else:
            out[ts] = (known[before] + (known[after] - known[before]) * ((ts - before) / (after - before)), True)
    return out


@pytest.mark.parametrize("limit", [None, 10])
def test_missing_hours_come_from_the_same_hour_of_other_days(spark, limit):
    rng = np.random.default_rng(7)
    series = {j: {START + int(h) * HOUR: float(rng.integers(0, 50)) for h in rng.choice(span, n, replace=False)} for j, span, n in ((1, 200, 90), (2, 40, 5), (3, 9, 1))}
    rows = [(j, ts, v) for j, known in series.items() for ts, v in known.items()]
    got = regular.regular_series(spark.createDataFrame(rows, "Junction bigint, ts timestamp, Vehicles double"), limit).collect()
    expected = {(j, ts): value for j, known in series.items() for ts, value in filled_by_hand(known, limit).items()}
    assert len(got) == len(expected)
    for r in got:
        value, filled = expected[r.Junction, r.ts]
        assert r.filled == filled and r.Vehicles == (None if value is None else pytest.approx(value))


def test_a_weekly_rhythm_goes_on(spark):
    week = np.random.default_rng(1).integers(10, 90, 168).astype(float)
    y = np.tile(week, 6) + np.repeat(np.arange(6), 168)  # one more vehicle an hour each week
    rows = hourly(spark, {1: y, 2: y[:300]}).filter(F.hour("ts") + F.dayofyear("ts") != 30)
    got = by_key(regular.seasonal_forecast(rows), "Junction", "step")
    own = [r for r in got if r.Junction == 1]
    assert len(own) == 168 and own[0].ts == START + 6 * 168 * HOUR
    assert [r.forecast for r in own] == pytest.approx(list(week + 6), abs=0.3)
    assert own[0].mae < 0.3 < own[0].mae_plain


def test_clusters_come_near_the_best_split(spark):
    rng = np.random.default_rng(2)
    shapes = rng.uniform(1, 5, (4, 24))
    days = {j: np.tile(shapes[j % 4 if j < 8 else 0] * rng.uniform(1, 20) + rng.uniform(0, 1.5, 24), 3) for j in range(9)}
    days |= {20: np.zeros(48), 21: days[0][:20]}
    got = {r.Junction: r for r in clusters.cluster_profiles(clusters.daily_profiles(hourly(spark, days))).collect()}
    assert set(got) == set(days) and got[20].cluster is None and got[21].distance is None
    profiles = np.array([got[j].profile for j in range(9)])
    assert profiles.mean(axis=1) == pytest.approx(np.ones(9))

    def cost(labels):
        return sum(((profiles[labels == c] - profiles[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels))

    labels = np.array([got[j].cluster for j in range(9)])
    least = min(cost(np.array(split)) for split in itertools.product(range(4), repeat=9) if len(set(split)) == 4)
    assert cost(labels) <= 1.25 * least and sum(got[j].distance ** 2 for j in range(9)) == pytest.approx(cost(labels))
    sizes = np.bincount(labels)
    assert len(sizes) == 4 and list(sizes) == sorted(sizes, reverse=True) and labels[0] == 0


def test_few_profiles_are_groups_of_their_own(spark):
    day = np.arange(24.0) + 1
    got = by_key(clusters.cluster_profiles(clusters.daily_profiles(hourly(spark, {1: day, 2: day[::-1], 3: day[::-1], 4: day[::-1] * 3}))), "Junction")
    assert [r.cluster for r in got] == [1, 0, 0, 0] and max(r.distance for r in got) < 1e-12
    assert clusters.cluster_profiles(clusters.daily_profiles(hourly(spark, {1: day[:3]}))).first().cluster is None


@pytest.mark.parametrize("stretch", [1 << 20, 16])
def test_a_long_series_in_stretches_equals_one_window(spark, monkeypatch, stretch):
    monkeypatch.setattr(long_series, "STRETCH", stretch)
    y = np.random.default_rng(3).integers(0, 60, 230).astype(float)
    order = (2, 1, 1)
    plain = hourly(spark, {1: y})
    rows = long_series.numbered(plain.repartition(3), ["ts"])
    frame = arima.model_frame(plain, arima.frame_depth([order]))
    models = arima.fit_orders(frame, [order])
    mae = arima.score_models(frame, models).first().mae
    summed = arima.summed_mae(frame, models).first().mae_summed
    expected = by_key(arima.forecast(arima.fit_forecasting_models(plain, [order]), 24), "step")
    got = by_key(long_series.forecast_long(rows), "step")
    assert [(r.step, r.ts) for r in got] == [(r.step, r.ts) for r in expected]
    assert [r.forecast for r in got] == pytest.approx([r.forecast for r in expected])
    assert {(round(r.mae, 8), round(r.mae_summed, 8)) for r in got} == {(round(mae, 8), round(summed, 8))}


def test_a_long_series_without_a_model(spark):
    for n in (0, 3):
        rows = hourly(spark, {1: np.arange(3.0)}).limit(n)
        assert long_series.forecast_long(long_series.numbered(rows, ["ts"])).count() == 0
