"""Observation readings: parsing, cleaning and de-duplicating the export.

A *reading* is one traffic_counts row.  It is *usable* when its junction is
known and its reading time parses.  Rows equal in junction, time and count
(a null count equal to a null count) are copies of one reading, whatever
their ID says; the library works on distinct readings from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.timefmt import format_wall_time, parse_wall_time, strip_space


def load_observations(raw: DataFrame) -> DataFrame:
    """Every export row with its parsed time and a ``usable`` flag; repeats kept."""
    parsed = raw.select(
        F.col("ID").cast("string").alias("ID"),
        parse_wall_time("DateTime").alias("ts"),
        F.col("Junction").cast("bigint").alias("Junction"),
        F.col("Vehicles").cast("int").alias("Vehicles"),
    )
    # A second projection, so the parse is evaluated once per row.
    return parsed.select("*", (F.col("ts").isNotNull() & F.col("Junction").isNotNull()).alias("usable"))


def usable_rows(raw: DataFrame) -> DataFrame:
    """Rows with a known junction and a parsable time, copies not yet merged."""
    parsed = raw.select(
        F.col("ID").cast("string").alias("ID"),
        parse_wall_time("DateTime").alias("ts"),
        F.col("Junction").cast("bigint").alias("Junction"),
        F.col("Vehicles").cast("int").alias("Vehicles"),
    )
    return parsed.filter(F.col("ts").isNotNull() & F.col("Junction").isNotNull())


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct usable reading (Junction, ts, Vehicles).

    Columns: Junction, ts, Vehicles, ID (least trimmed non-null ID of the
    copies), copies (how many export rows the reading stands for).  The
    aggregation combines map-side, so a junction that sends a large share of
    all rows is spread over its (ts, Vehicles) keys, not sent to one task.
    """
    return _merge_copies(usable_rows(raw))


def _merge_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Junction", "ts", "Vehicles").agg(
        F.min(F.when(F.col("ID").isNotNull(), strip_space("ID"))).alias("ID"),
        F.count(F.lit(1)).alias("copies"),
    )


def dedupe_observations(raw: DataFrame) -> DataFrame:
    """Distinct readings with their copy count and a conflict flag.

    ``conflict`` is true when another distinct reading has the same junction
    and time but a different count.  Copies are merged before they cross the
    network, so a reading that was resent very often is no burden for the task
    that gets it.
    """
    readings = _merge_copies(usable_rows(raw))
    same_instant = Window.partitionBy("Junction", "ts")
    n_at_instant = F.count(F.lit(1)).over(same_instant)
    return readings.select(
        "ID",
        "ts",
        "Junction",
        "Vehicles",
        "copies",
        (n_at_instant > 1).alias("conflict"),
    )


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows whose ID, parsed time, junction and count are all present; nothing imputed."""
    return load_observations(raw).drop("usable").na.drop(how="any", subset=["ID", "ts", "Junction", "Vehicles"])


def cast_observations(raw: DataFrame) -> DataFrame:
    """The four-field wire record: ID text, DateTime re-written, Junction bigint, Vehicles int.

    Rows without a valid time, junction or count cannot be sent and are left out.
    """
    ts = parse_wall_time("DateTime")
    return raw.filter(ts.isNotNull() & F.col("Junction").isNotNull() & F.col("Vehicles").isNotNull()).select(
        F.col("ID").cast("string").alias("ID"),
        format_wall_time(ts).alias("DateTime"),
        F.col("Junction").cast("bigint").alias("Junction"),
        F.col("Vehicles").cast("int").alias("Vehicles"),
    )


def parse_time_texts(*texts: DataFrame) -> DataFrame:
    """How each distinct time text parses.  Each input has one string column ``raw``."""
    union = texts[0]
    for other in texts[1:]:
        union = union.unionByName(other)
    ts = parse_wall_time("raw")
    return (
        union.filter(F.col("raw").isNotNull())
        .distinct()
        .select("raw", ts.alias("ts"), ts.isNotNull().alias("usable"))
    )
