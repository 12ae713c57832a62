"""Streaming jobs over the whole feed give the same tables as one batch read."""

import pytest
from pyspark.sql import functions as F
from hourcast.plans import jobs, pipelines


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_stream_ingest_equals_batch_scan(spark, base):
    cols = ["session_id", "line_no", "received_at", "ID", "ts", "Junction", "Vehicles"]
    assert _rows(pipelines.stream_ingest(spark, base), cols) == _rows(jobs.jsonl_scan(spark, base), cols)


def test_stream_dedupe_equals_batch_latest(spark, base):
    records = jobs.jsonl_scan(spark, base)
    newest = records.groupBy("Junction", "ts").agg(F.max_by(F.struct("ID", "Vehicles", "received_at", "session_id", "line_no"), F.struct("received_at", "session_id", "line_no")).alias("r"))
    batch = newest.select("Junction", "ts", "r.*")
    cols = ["Junction", "ts", "ID", "Vehicles", "received_at", "session_id", "line_no"]
    assert _rows(pipelines.stream_dedupe(spark, base), cols) == _rows(batch, cols)


def test_stream_profile_equals_batch_profile(spark, base):
    records = jobs.jsonl_scan(spark, base)
    exact = records.agg(F.count(F.lit(1)).alias("records"), F.countDistinct("Junction").alias("j"), F.avg("Vehicles").alias("mean")).first()
    got = pipelines.stream_profile(spark, base).first()
    assert got["records"] == exact["records"]
    assert got["mean_vehicles"] == pytest.approx(exact["mean"], rel=1e-9)
    assert abs(got["junctions_approx"] - exact["j"]) <= max(1, round(0.05 * exact["j"] + 0.5))
