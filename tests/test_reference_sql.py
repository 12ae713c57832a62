"""Jobs compared with their DuckDB reference SQL on the sf0.01 tables."""

import math
import os
from datetime import datetime

import duckdb
import pandas as pd
import pytest

from hourcast.plans import jobs, pipelines, reference_sql

TABLES = ["traffic_counts", "junctions", "forecast_requests", "feed_lines", "feed_sessions", "events"]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


FOLDERS = ["sf0.01", "odd"]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, name, None) or getattr(pipelines, name)
    result = job(spark, path)
    got = _rows(tuple(r) for r in result.collect())
    rel = _duck(path).sql(reference_sql()[name])
    expected = _rows(rel.fetchall())
    assert list(result.columns) == list(rel.columns)
    assert len(got) == len(expected)
    assert got == expected
