"""Stand-in junction series built from a generic events table.

Each event type becomes one junction and every hour of the table's span one
row, holding the number of events of that type in the hour (0 when none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.timefmt import format_wall_time, hour_floor, plus_hours
from hourcast.operators.series import KEY

# Event type to stand-in junction number.
EVENT_JUNCTIONS = {"click": 1, "error": 2, "purchase": 3, "signup": 4, "view": 5}


def events_hourly_series(events: DataFrame) -> DataFrame:
    """ID, ts, Junction, Vehicles for every hour of the span and every mapped event type.

    The hour grid is generated with ``spark.range`` from the span's hour count
    (two scalars read on the driver), so it is distributed; the junction list
    is exploded per hour rather than cross-joined.
    """
    spark = events.sparkSession
    mapping = F.create_map(*[x for k, v in EVENT_JUNCTIONS.items() for x in (F.lit(k), F.lit(v))])
    typed = events.select(hour_floor("ts").alias("ts"), mapping[F.col("event_type")].cast("bigint").alias(KEY))
    typed = typed.filter(F.col(KEY).isNotNull())
    counts = typed.groupBy(KEY, "ts").agg(F.count(F.lit(1)).alias("_n"))
    span = events.agg(hour_floor(F.min("ts")).alias("lo"), hour_floor(F.max("ts")).alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "ID string, ts timestamp, Junction bigint, Vehicles bigint")
    hours = int((span["hi"] - span["lo"]).total_seconds() // 3600) + 1
    grid = spark.range(hours).select(
        plus_hours(F.lit(span["lo"]).cast("timestamp"), F.col("id")).alias("ts"),
        F.explode(F.array(*[F.lit(v).cast("bigint") for v in sorted(EVENT_JUNCTIONS.values())])).alias(KEY),
    )
    full = grid.join(counts, [KEY, "ts"], "left")
    return full.select(
        F.concat(format_wall_time("ts", "yyyyMMddHH"), F.col(KEY).cast("string")).alias("ID"),
        "ts",
        KEY,
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("Vehicles"),
    )
