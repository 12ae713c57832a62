"""Nearest junctions, and whether their traffic comes first."""

from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from hourcast.operators import neighbours
from tests.helpers import hourly


def metres(a, b):
    lat_a, lat_b, across = radians(a[1]), radians(b[1]), radians(b[2] - a[2])
    h = sin((lat_b - lat_a) / 2) ** 2 + cos(lat_a) * cos(lat_b) * sin(across / 2) ** 2
    return 2 * 6_371_000 * asin(sqrt(min(h, 1)))


def test_nearest_junctions_in_towns_and_at_the_ends_of_the_earth(spark):
    rng = np.random.default_rng(6)
    places = [(i, 50 + x, 8 + y) for i, (x, y) in enumerate(rng.normal(0, 0.01, (60, 2)).tolist())]
    places += [(100 + i, float(x), float(y)) for i, (x, y) in enumerate(zip(rng.uniform(-90, 90, 25), rng.uniform(-180, 180, 25)))]
    places += [(200, 0.0, 180.0), (201, 0.0, -180.0), (202, 0.001, 180.0), (203, 90.0, 10.0), (204, 90.0, -120.0), (205, 50.0, 8.0), (206, 50.0, 8.0)]
    table = spark.createDataFrame(places, "Junction bigint, latitude double, longitude double")
    got = {(r.Junction, r["rank"]): (r.distance_m, r.neighbour) for r in neighbours.nearest_junctions(table).collect()}
    assert len(got) == 5 * len(places)
    for a in places:
        near = sorted((round(metres(a, b)), b[0]) for b in places if b[0] != a[0])[:5]
        assert [got[a[0], rank] for rank in range(1, 6)] == near
    few = neighbours.nearest_junctions(table.filter("Junction in (1, 2, 200)"))
    assert few.count() == 6 and neighbours.nearest_junctions(table.limit(0)).count() == 0


def test_a_neighbour_that_is_an_hour_ahead(spark):
    rng = np.random.default_rng(9)
    first = rng.integers(0, 100, 600).astype(float)
    series = hourly(spark, {1: first, 2: np.append(50.0, first[:-1]), 3: np.full(600, 4.0), 4: first})
    rows = [(1, 50.0, 8.0), (2, 50.0, 8.001), (3, 50.0, 8.002), (4, None, 8.0), (5, 50.0, 8.0)]
    junctions = spark.createDataFrame(rows, "junction_id bigint, latitude double, longitude double")
    got = {(r.Junction, r.neighbour): r for r in neighbours.traffic_spillover(series, junctions).collect()}
    assert set(got) == {(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a != b}
    assert got[2, 1].n == 599 and got[2, 1].correlation > 0.8 and abs(got[1, 2].correlation) < 0.3 and got[1, 3].correlation is None
    deviation = {j: np.array([v - y[h % 168 :: 168].mean() for h, v in enumerate(y)]) for j, y in ((1, first), (2, np.append(50.0, first[:-1])))}
    assert got[2, 1].correlation == pytest.approx(np.corrcoef(deviation[2][1:], deviation[1][:-1])[0, 1])
