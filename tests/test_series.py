"""Hand-checked series operators on two short junction series."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hourcast.operators import reports, series
from hourcast.sources import observations as obs
from tests.helpers import by_key, col_values, hourly, raw_readings

J1 = [10, 12, 15, 14, 18, 21, 20, 24]
J2 = [5, 5, 6, 4, 7, 7, 9, 8]


@pytest.fixture
def two(spark):
    return hourly(spark, {1: J1, 2: J2})


def test_profile_of_two_junctions(spark, two):
    row = reports.profile(two).first()
    assert (row["rows"], row["junctions"], row["min_vehicles"], row["max_vehicles"]) == (16, 2, 4, 24)
    assert row["mean_vehicles"] == pytest.approx(11.5625)


def test_calendar_features_use_sunday_as_one(spark, two):
    first = series.calendar_features(two).orderBy("ts").first()
    assert (first["hour"], first["dayofweek"], first["month"], first["year"]) == (0, 2, 1, 2024)


def test_lags_count_rows_and_drop_warmup(spark, two):
    lagged = series.lag_features(two, 2)
    assert lagged.count() == 12
    row = lagged.filter((F.col("Junction") == 1) & (F.hour("ts") == 2)).first()
    assert (row["lag_1"], row["lag_2"]) == (12, 10)


def test_lags_never_cross_junctions(spark, two):
    lagged = series.lag_features(two, 1)
    for r in lagged.filter(F.col("Junction") == 2).collect():
        assert r["lag_1"] in J2


def test_difference_once_and_twice(spark, two):
    j1 = two.filter("Junction = 1")
    assert col_values(series.difference(j1, 1), "z") == [2, 3, -1, 4, 3, -1, 4]
    assert col_values(series.difference(j1, 2), "z") == [1, -4, 5, -1, -4, 5]


def test_integrate_restores_levels(spark, two):
    rebuilt = by_key(series.integrate(two), "Junction", "ts")
    original = {(r["Junction"], r["ts"]): r["Vehicles"] for r in two.collect()}
    assert all(r["y_rebuilt"] == original[(r["Junction"], r["ts"])] for r in rebuilt)
    assert len(rebuilt) == 14


def test_split_without_warmup(spark, two):
    split = series.chronological_split(two, warmup=0)
    train_hours = sorted({r["ts"].hour for r in split.filter("is_train").collect()})
    assert train_hours == [0, 1, 2, 3, 4, 5]
    assert split.filter(~F.col("is_train")).count() == 4


def test_holdout_except_is_the_validation_rows(spark, two):
    split = series.chronological_split(two, warmup=0)
    assert series.holdout_except(split).count() == 4


def test_split_uses_double_share(spark):
    df = hourly(spark, {1: list(range(39))})
    split = series.chronological_split(df, warmup=10)
    assert split.filter("is_train").count() == int(0.8 * 29)


def test_series_end_and_future_hours(spark, two):
    ends = by_key(series.series_end(two), "Junction")
    assert ends[0]["last_value"] == 24 and ends[0]["rows"] == 8
    fut = series.future_timestamps(series.series_end(two), 3).filter("Junction = 1").orderBy("step").collect()
    assert [r["ts"] for r in fut] == [datetime(2024, 1, 1, h) for h in (8, 9, 10)]


def test_hourly_series_merges_copies_and_sums_hour(spark):
    # Made-up readings: one copy, one conflicting count, one padded time, one bad date.
    raw = raw_readings(
        spark,
        [
            ("a", "2024-01-01 00:10:00", 1, 5),
            ("b", "2024-01-01 00:10:00", 1, 5),
            ("c", "2024-01-01T00:10:00", 1, 7),
            ("d", " 2024-01-01 00:40:00\t", 1, None),
            ("e", "2024-02-30 01:00:00", 1, 9),
            ("f", "2024-01-01 01:00:00", None, 9),
            ("g", "2024-01-01 02:00:00", 1, None),
        ],
    )
    rows = by_key(series.hourly_series(raw), "ts")
    assert [(r["ts"].hour, r["Vehicles"], r["readings"]) for r in rows] == [(0, 12, 3), (2, None, 1)]
    dedup = obs.dedupe_observations(raw)
    conflicts = {(r["Vehicles"], r["conflict"], r["copies"]) for r in dedup.collect() if r["ts"].hour == 0 and r["ts"].minute == 10}
    assert conflicts == {(5, True, 2), (7, True, 1)}


def test_time_sort_positions_do_not_depend_on_partitioning(spark):
    rows = [(f"r{i}", f"2024-01-{1 + i % 5:02d} {i % 24:02d}:{i % 60:02d}:00", 17, i % 7) for i in range(300)]
    raw = raw_readings(spark, rows)
    a = [(r["row_id"], r["ts"], r["Vehicles"]) for r in by_key(series.time_sort(raw), "row_id")]
    b = [(r["row_id"], r["ts"], r["Vehicles"]) for r in by_key(series.time_sort(raw.repartition(7)), "row_id")]
    assert a == b
    assert [x[0] for x in a] == list(range(1, len(a) + 1))
    assert [x[1] for x in a] == sorted(x[1] for x in a)
