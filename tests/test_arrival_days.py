"""Feeds that arrive day by day, restarts between days, finished folders, and damaged CSV exports."""

import glob
import json
import logging
import os
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from hourcast.operators import arima
from hourcast.plans import pipelines
from hourcast.sources.tables import OBSERVATIONS, read_csv_records
from tests.helpers import START, by_key

DAY = timedelta(days=1)


def send(spark, folder, day, lines):
    """Write one day's made-up feed lines as one file; files are dated by day."""
    at = START + day * DAY
    rows = [(day, i, at + timedelta(seconds=10 * i), line if isinstance(line, str) else json.dumps(line)) for i, line in enumerate(lines)]
    path = f"{folder}/day={day}"
    spark.createDataFrame(rows, "session_id bigint, line_no bigint, received_at timestamp_ntz, value string").coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1e9 + day, 1e9 + day))


def record(hour, minute, vehicles, junction=1):
    return {"ID": "x", "DateTime": f"2024-01-01 {hour:02}:{minute:02}:00", "Junction": junction, "Vehicles": vehicles}


FIRST = [record(1, 0, 5), record(1, 15, 6), record(2, 0, None), record(3, 0, 0), record(1, 0, 5), " ", "{cut off"]
SECOND = [record(1, 15, 6), record(1, 30, 4), record(2, 15, 0), record(3, 15, 0), record(4, 0, 7, junction=2)]
THIRD = [record(1, 45, -4), record(4, 0, 7, junction=2), "[]"]


def revised(rows):
    return [(r.Junction, r.ts.hour, r.batch_date.day, r.revision, r.previous, r.vehicles, r.change) for r in by_key(rows, "Junction", "ts", "revision")]


def test_late_records_revise_totals_whenever_the_stream_restarts(spark, scratch_dir):
    expected = [
        (1, 1, 1, 0, None, 11, None), (1, 1, 2, 1, 11, 15, 4), (1, 1, 3, 2, 15, 11, -4),
        (1, 2, 1, 0, None, None, None), (1, 2, 2, 1, None, 0, None), (1, 3, 1, 0, None, 0, None), (2, 4, 2, 0, None, 7, None),
    ]
    for day, lines in enumerate((FIRST, SECOND, THIRD)):
        send(spark, f"{scratch_dir}/days", day, lines)
        step = pipelines.forecast_revisions(spark, f"{scratch_dir}/days/*", f"{scratch_dir}/steps")
        assert revised(step) == [row for row in expected if row[2] <= day + 1]
    assert revised(pipelines.forecast_revisions(spark, f"{scratch_dir}/days/*", f"{scratch_dir}/steps")) == expected
    assert revised(pipelines.forecast_revisions(spark, f"{scratch_dir}/days/*")) == expected
    # A day's cost doesn't depend on the days before it.
    assert os.listdir(f"{scratch_dir}/steps/_checkpoints") and not glob.glob(f"{scratch_dir}/steps/_checkpoints/*/state")


def test_progress_goes_on_after_a_restart(spark, scratch_dir, caplog):
    caplog.set_level(logging.INFO, logger="hourcast")
    send(spark, f"{scratch_dir}/days", 0, FIRST)
    send(spark, f"{scratch_dir}/days", 1, [" "])
    pipelines.feed_progress(spark, f"{scratch_dir}/days/*", f"{scratch_dir}/out")
    send(spark, f"{scratch_dir}/days", 2, THIRD)
    pipelines.feed_progress(spark, f"{scratch_dir}/days/*", f"{scratch_dir}/out")
    assert "7 records accepted and 2 rejected so far" in caplog.text and "no new lines" not in caplog.text
    got = by_key(pipelines.feed_progress(spark, f"{scratch_dir}/days/*", f"{scratch_dir}/out"), "batch_date")
    assert "0 records accepted and 0 rejected: no new lines" in caplog.text
    assert [tuple(r)[1:6] for r in got] == [(5, 1, 5, 1, 60), (0, 0, 5, 1, 86400), (2, 1, 7, 2, 172820)]
    assert [r.rate for r in got] == [5 / 60, 5 / 86400, 7 / 172820]


def test_folders_count_once_they_are_finished(spark, scratch_dir):
    times = [START + timedelta(hours=h) for h in range(90)]
    lines = [json.dumps({"ID": "x", "DateTime": str(ts), "Junction": 1, "Vehicles": i * i % 17}) for i, ts in enumerate(times)]
    feed = f"{scratch_dir}/feed"
    for part in ("a", "b"):
        os.makedirs(f"{feed}/{part}")
        with open(f"{feed}/{part}/lines.json", "w") as file:
            file.write("\n".join(lines[:60] if part == "a" else lines[60:]))
    run = lambda: pipelines.ingest_text_and_forecast(spark, feed, f"{scratch_dir}/out", finished_only=True)
    assert run().count() == 0
    for part, last in (("a", 59), ("b", 89)):
        open(f"{feed}/{part}/_SUCCESS", "w").close()
        assert run().agg(F.min("ts")).first()[0] == START + timedelta(hours=last + 1)


def test_each_day_forecasts_from_what_had_arrived(spark, scratch_dir):
    days, out, values = f"{scratch_dir}/days", f"{scratch_dir}/out", np.random.default_rng(3).integers(5, 90, 200)
    # Made-up counts by junction and hour, with their arrival day: every tenth comes a day late, and junction 2 falls silent.
    feed = {(j, h): (h // 24 + (h % 10 == 0), int(values[100 * j - 100 + h])) for j, last in ((1, 96), (2, 60)) for h in range(last)}
    folder = lambda day: f"{days}/day={(START + day * DAY).date()}"
    for day in range(5):
        sent = [(key, v) for key, (arrived, v) in feed.items() if arrived == day or (day == 3 and key == (1, 5))]
        lines = [{"ID": "x", "DateTime": str(START + timedelta(hours=h)), "Junction": j, "Vehicles": v} for (j, h), v in sent]
        send(spark, days, day, [*lines, "{cut off"])
        os.rename(f"{days}/day={day}", folder(day))
        if day >= 2:
            os.rename(f"{folder(day)}/_SUCCESS", f"{folder(day)}/unfinished")

    # What each day knew of each junction, as a series of its own.
    known = {10 * day + j: [h for (k, h), (arrived, _) in feed.items() if k == j and arrived <= day][:-1] for day in range(5) for j in (1, 2)}
    past = [(key, START + timedelta(hours=h), float(feed[key % 10, h][1])) for key, hours in known.items() for h in hours]
    models = arima.fit_forecasting_models(spark.createDataFrame(past, "Junction bigint, ts timestamp, Vehicles double"), [(2, 1, 1)])
    ahead = arima.forecast(models, 24).collect()

    def check(got, n):
        misses = {(r.Junction % 10, r.Junction // 10): [] for r in ahead if r.Junction // 10 < n}
        for r in ahead:
            arrived, count = feed.get((r.Junction % 10, (r.ts - START) // timedelta(hours=1)), (n, 0))
            if r.Junction // 10 < n and arrived < n:
                misses[r.Junction % 10, r.Junction // 10].append(abs(r.forecast - count))
        rows = {(r.Junction, (r.batch_date - START.date()).days): r for r in got.collect()}
        assert rows.keys() == misses.keys()
        for (junction, day), row in rows.items():
            found = misses[junction, day]
            assert row.last_ts == START + timedelta(hours=known[10 * day + junction][-1]) and row.scored == len(found)
            assert abs(row.mae - np.mean(found)) < 1e-6 if found else row.mae is None

    run = lambda: pipelines.daily_forecast_cycle(spark, days, out)
    finish = lambda day: os.rename(f"{folder(day)}/unfinished", f"{folder(day)}/_SUCCESS")
    finish(3)  # has to wait for the day before it
    check(run(), 2)
    published = spark.read.parquet(f"{out}/forecasts").collect()
    finish(2)
    check(run(), 4)
    finish(4)
    check(run(), 5)
    check(run(), 5)
    check(pipelines.daily_forecast_cycle(spark, days), 5)
    assert published and set(published) <= set(spark.read.parquet(f"{out}/forecasts").collect())
    assert spark.read.parquet(f"{out}/quarantine").count() == 5


def test_damaged_csv_records_keep_their_fields(spark, scratch_dir):
    # Made up for the test: records with missing, extra and malformed fields.
    text = 'ID,DateTime,Junction,Vehicles\nx,t,1,2\nshort,t\n"a\nb""q,",t,,n/a\n"line\nbreak",t2\n1,2,3,4,5\n,,,\n"",x,"5",\n sp , t ,3,4\n'
    text += f"big,t,{2**63},1\nbig,t,{-2**63},{2**31 - 1}\nbig,t,1,{2**31}\nno,t,1.0,2\nno,t,+1,2\nno,t, 1,2\none\n\"x,\"\"y\"\"\",,\n"
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/a.csv", "w", newline="") as file:
        file.write(text)
    got = {tuple(r["fields"]): r["reason"] for r in read_csv_records(spark, f"{scratch_dir}/csv", OBSERVATIONS).collect()}
    count, value = "field_count", "bad_value"
    assert got == {
        ("x", "t", "1", "2"): None, ("short", "t"): count, ('a\nb"q,', "t", "", "n/a"): value, ("line\nbreak", "t2"): count,
        ("1", "2", "3", "4", "5"): count, ("", "", "", ""): None, ("", "x", "5", ""): None, (" sp ", " t ", "3", "4"): None,
        ("big", "t", str(2**63), "1"): value, ("big", "t", str(-(2**63)), str(2**31 - 1)): None, ("big", "t", "1", str(2**31)): value,
        ("no", "t", "1.0", "2"): value, ("no", "t", "+1", "2"): value, ("no", "t", " 1", "2"): value, ("one",): count, ('x,"y"', "", ""): count,
    }
    bad = pipelines.csv_quarantine(spark, f"{scratch_dir}/csv", f"{scratch_dir}/out")
    clean = spark.read.parquet(f"{scratch_dir}/out/clean")
    assert bad.count() == 11 and {tuple(r) for r in clean.collect()} == {fields for fields, reason in got.items() if reason is None}
