"""The live feed of JSON lines: decoding, acceptance rules and quarantine.

A feed line is *blank* when it holds only white space; blank lines are
skipped.  Any other line is *accepted* when it is a JSON object whose
Junction is a JSON integer, whose DateTime is a string holding a valid
``yyyy-MM-dd HH:mm:ss`` time (after trimming), whose Vehicles is an integer,
null or absent, and whose ID is a string, null or absent.  Every other line is
*rejected* with the first reason that applies::

    not_json    not valid JSON (a truncated line, say)
    not_object  valid JSON but not an object
    bad_type    ID, Junction or Vehicles present with the wrong JSON type
    no_key      Junction absent or null
    no_time     DateTime absent, null, not a string, or not a valid time

All rules are column expressions, so the same code runs on a batch read and
on a streaming read of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.jsonfields import null_or_absent, present, typed_fields
from hourcast.functions.timefmt import is_blank, parse_wall_time

LINE_COLUMNS = ["session_id", "line_no", "received_at"]


def json_decode(lines: DataFrame) -> DataFrame:
    """Each line's four observation fields, typed but not validated."""
    t = typed_fields(lines)
    obj = F.col("_object")
    return t.select(
        "session_id",
        "line_no",
        obj.alias("parsed"),
        F.when(obj, F.col("ID_str")).alias("ID"),
        F.when(obj, F.col("DateTime_str")).alias("DateTime"),
        F.when(obj, F.col("Junction_int")).alias("Junction"),
        F.when(obj, F.col("Vehicles_int")).alias("Vehicles"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its outcome: ``state`` blank/accepted/rejected, ``reason`` and the typed fields."""
    t = typed_fields(lines).withColumn("ts", parse_wall_time("DateTime_str"))
    blank = is_blank("value")
    bad_type = (
        (present("ID") & F.col("ID_str").isNull() & ~null_or_absent("ID"))
        | (present("Junction") & F.col("Junction_int").isNull() & ~null_or_absent("Junction"))
        | (present("Vehicles") & F.col("Vehicles_int").isNull() & ~null_or_absent("Vehicles"))
    )
    reason = (
        F.when(blank, F.lit(None))
        .when(~F.col("_valid"), F.lit("not_json"))
        .when(~F.col("_object"), F.lit("not_object"))
        .when(bad_type, F.lit("bad_type"))
        .when(null_or_absent("Junction"), F.lit("no_key"))
        .when(F.col("ts").isNull(), F.lit("no_time"))
    )
    decided = t.select(*LINE_COLUMNS, "value", "ID_str", "ts", "Junction_int", "Vehicles_int", blank.alias("_blank"), reason.alias("reason"))
    state = F.when(F.col("_blank"), F.lit("blank")).when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return decided.select(
        *LINE_COLUMNS,
        "value",
        state.alias("state"),
        "reason",
        F.col("ID_str").alias("ID"),
        "ts",
        F.col("Junction_int").alias("Junction"),
        F.col("Vehicles_int").alias("Vehicles"),
    )


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed observation records."""
    return classified.filter(F.col("state") == "accepted").select(
        *LINE_COLUMNS, "ID", "ts", "Junction", "Vehicles"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with the raw text and the reason."""
    return classified.filter(F.col("state") == "rejected").select("session_id", "line_no", "value", "reason")


def jsonl_scan(lines: DataFrame) -> DataFrame:
    """One batch read of the feed into typed observation records."""
    return accepted_records(classify_lines(lines))


def text_lines(files: DataFrame, session_id: int) -> DataFrame:
    """Lines of JSON text files, from a batch or streaming read with ``text``, as feed lines of one session.

    A line counts as received when its file was written.  Text files don't
    number their lines, so ``line_no`` is null.
    """
    return files.select(
        F.lit(session_id).cast("bigint").alias("session_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp").alias("received_at"),
        "value",
    )
