"""Writers: prediction and forecast CSVs and the replay feed as JSON-line batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.timefmt import format_wall_time


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Write (ID, Vehicles) with a header line, one part file per task."""
    predictions.select("ID", "Vehicles").write.mode("overwrite").option("header", True).csv(path)


def write_run_csv(df: DataFrame, path: str, run_id: str) -> None:
    """Append ``df`` as CSV under ``path/run_id=<run_id>``; a run never overwrites another."""
    df.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").option("header", True).csv(path)


def run_stamp(ts_col=None) -> F.Column:
    """The run time as ``yyyyMMdd_HHmmss``."""
    return format_wall_time(F.current_timestamp() if ts_col is None else ts_col, "yyyyMMdd_HHmmss")


def global_positions(ordered: DataFrame) -> DataFrame:
    """Number the rows of an ``orderBy``-sorted DataFrame 1..N without one task for all rows.

    After the range-partitioned sort, ``monotonically_increasing_id`` holds
    the partition index in its upper bits and the row's place inside the
    partition in its lower 33 bits.  Rows are counted per partition, each
    partition's offset is the running count of the partitions before it, and
    the offsets (one row per partition, so of bounded size) are broadcast
    back.  The tagged rows are checkpointed first so both uses see the same
    ids.
    """
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn("position", (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def replay_lines(sendable: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Rows in send order as JSON lines, numbered and cut into batches.

    ``sendable`` has ID, ts, Junction, Vehicles.  Order: ts, Junction, ID
    (nulls first), Vehicles.  Every line has all four keys; a null ID is
    written as JSON null.
    """
    ordered = sendable.orderBy(
        F.col("ts").asc(), F.col("Junction").asc(), F.col("ID").asc_nulls_first(), F.col("Vehicles").asc()
    )
    numbered = global_positions(ordered)
    record = F.struct(
        F.col("ID").alias("ID"),
        format_wall_time("ts").alias("DateTime"),
        F.col("Junction").alias("Junction"),
        F.col("Vehicles").alias("Vehicles"),
    )
    return numbered.select(
        "position",
        F.floor((F.col("position") - 1) / batch_size).cast("int").alias("batch"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("line"),
    )


def write_replay_batches(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One folder per batch (``batch=<n>``), its lines in order in one text file."""
    (
        lines.repartition("batch")
        .sortWithinPartitions("batch", "position")
        .select("batch", F.col("line").alias("value"))
        .write.mode(mode)
        .partitionBy("batch")
        .text(path)
    )
