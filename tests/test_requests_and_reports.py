"""Request matching, replay batches and reports on small hand-made inputs."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hourcast.operators import reports
from hourcast.sources import sinks
from tests.helpers import by_key

REQ_SCHEMA = "ID string, Datetime string, Junction bigint"


def test_replay_lines_are_numbered_in_send_order_and_batched(spark):
    # Made-up readings; two share a time and junction, one has no ID.
    sendable = spark.createDataFrame(
        [("b", datetime(2024, 1, 1, 1), 2, 4), (None, datetime(2024, 1, 1, 1), 2, 3), ("a", datetime(2024, 1, 1, 0), 7, 1), ("c", datetime(2024, 1, 1, 1), 1, 9), ("c", datetime(2024, 1, 1, 1), 1, 9)],
        "ID string, ts timestamp, Junction bigint, Vehicles int",
    ).repartition(3)
    lines = by_key(sinks.replay_lines(sendable, batch_size=2), "position")
    assert [r["position"] for r in lines] == [1, 2, 3, 4, 5]
    assert [r["batch"] for r in lines] == [0, 0, 1, 1, 2]
    parsed = [json.loads(r["line"]) for r in lines]
    assert [(p["ID"], p["Junction"], p["Vehicles"]) for p in parsed] == [("a", 7, 1), ("c", 1, 9), ("c", 1, 9), (None, 2, 3), ("b", 2, 4)]
    assert set(parsed[3]) == {"ID", "DateTime", "Junction", "Vehicles"} and parsed[0]["DateTime"] == "2024-01-01 00:00:00"


def test_replay_batches_are_written_in_order(spark, scratch_dir):
    sendable = spark.range(25).select(
        F.concat(F.lit("r"), F.col("id").cast("string")).alias("ID"),
        (F.lit(datetime(2024, 1, 1)).cast("timestamp") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("ts"),
        F.lit(1).cast("bigint").alias("Junction"),
        F.col("id").cast("int").alias("Vehicles"),
    )
    sinks.write_replay_batches(sinks.replay_lines(sendable, 10), f"{scratch_dir}/out")
    folders = spark.read.text(f"{scratch_dir}/out").groupBy("batch").count().orderBy("batch").collect()
    assert [(r["batch"], r["count"]) for r in folders] == [(0, 10), (1, 10), (2, 5)]
    text = spark.read.text(f"{scratch_dir}/out/batch=1").collect()
    assert [json.loads(r["value"])["Vehicles"] for r in text] == list(range(10, 20))


def test_gap_report_and_coverage(spark):
    hourly_rows = spark.createDataFrame(
        [(1, datetime(2024, 1, 1, h), v) for h, v in [(0, 5), (1, None), (4, 7), (5, 8), (9, 1)]],
        "Junction bigint, ts timestamp, Vehicles bigint",
    )
    gaps = [(r["gap_start"].hour, r["gap_end"].hour, r["missing_hours"]) for r in by_key(reports.gap_report(hourly_rows), "gap_start")]
    assert gaps == [(2, 3, 2), (6, 8, 3)]
    registry = spark.createDataFrame([(1, "X"), (2, "Y")], "junction_id bigint, city string")
    cov = {r["Junction"]: r for r in reports.junction_coverage(hourly_rows, registry).collect()}
    assert (cov[1]["span_hours"], cov[1]["present_hours"], cov[1]["null_hours"]) == (10, 5, 1)
    assert cov[1]["completeness"] == pytest.approx(0.5)
    assert (cov[2]["span_hours"], cov[2]["registered"], cov[2]["reporting"], cov[2]["completeness"]) == (0, True, False, None)


def test_city_names_are_normalised(spark):
    hourly_rows = spark.createDataFrame([(1, datetime(2024, 1, 1), 3), (2, datetime(2024, 1, 1), None), (3, datetime(2024, 1, 1), 4)], "Junction bigint, ts timestamp, Vehicles bigint")
    registry = spark.createDataFrame([(1, " Ålborg "), (2, "ÅLBORG\t"), (3, "  ")], "junction_id bigint, city string")
    rows = reports.city_hourly_totals(hourly_rows, registry).collect()
    assert [(r["city"], r["vehicles"], r["junctions"]) for r in rows] == [("ålborg", 3, 2)]


def test_busiest_ranking_breaks_ties_by_junction(spark):
    readings = spark.createDataFrame([(3, 10), (1, 10), (2, 5), (4, None)], "Junction bigint, Vehicles int").withColumn("ts", F.current_timestamp())
    ranked = [(r["rank"], r["Junction"], r["total"]) for r in by_key(reports.busiest_junctions(readings, top=2), "rank")]
    assert ranked == [(1, 1, 10), (2, 3, 10)]
