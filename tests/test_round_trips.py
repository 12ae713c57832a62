"""Sinks read back by the library's own readers give the rows that were written."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.sources import feed, sinks
from hourcast.sources.observations import usable_rows
from hourcast.sources.tables import read_csv


def test_prediction_csv_round_trip(spark, scratch_dir):
    preds = spark.createDataFrame([("2025010100017", 1.25), ("x", None), ("", 3.0)], "ID string, Vehicles double")
    sinks.write_predictions_csv(preds, f"{scratch_dir}/pred")
    schema = T.StructType([T.StructField("ID", T.StringType()), T.StructField("Vehicles", T.DoubleType())])
    back = read_csv(spark, f"{scratch_dir}/pred", schema)
    # CSV readers map an empty field to null, so a blank ID comes back as null.
    expected = [(r["ID"] or None, r["Vehicles"]) for r in preds.collect()]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)


def test_replayed_lines_read_back_as_the_sent_readings(spark, scratch_dir):
    # Made-up export rows, with a padded time, a T separator and a null ID.
    raw = spark.createDataFrame(
        [("a", "2024-01-01 00:00:00", 1, 4), (None, " 2024-01-01T01:00:00", 2, 5), ("c", "2024-01-01 02:15:00", 1, 0), ("d", "bad", 1, 1), ("e", "2024-01-01 03:00:00", 1, None)],
        "ID string, DateTime string, Junction bigint, Vehicles int",
    )
    sent = usable_rows(raw).filter(F.col("Vehicles").isNotNull())
    sinks.write_replay_batches(sinks.replay_lines(sent, 2), f"{scratch_dir}/replay")
    text = spark.read.text(f"{scratch_dir}/replay").select(
        F.lit(1).cast("bigint").alias("session_id"),
        F.monotonically_increasing_id().alias("line_no"),
        F.lit(datetime(2024, 1, 2)).cast("timestamp").alias("received_at"),
        "value",
    )
    back = feed.jsonl_scan(text).select("ID", "ts", "Junction", "Vehicles")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, sent.collect()), key=repr)
    assert back.count() == 3
