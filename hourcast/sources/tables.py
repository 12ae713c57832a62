"""Explicit schemas for the input tables and a reader that uses them.

Reading with a declared schema skips inference (no extra pass over the
files) and fixes every column's type, so a column that happens to hold only
digits is never turned into a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBSERVATIONS = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("DateTime", T.StringType()),
        T.StructField("Junction", T.LongType()),
        T.StructField("Vehicles", T.IntegerType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("Datetime", T.StringType()),
        T.StructField("Junction", T.LongType()),
    ]
)

JUNCTIONS = T.StructType(
    [
        T.StructField("junction_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("counter_type", T.StringType()),
        T.StructField("installed_at", T.TimestampNTZType()),
        T.StructField("retired_at", T.TimestampNTZType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

FEED_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("sender_host", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("end_state", T.StringType()),
        T.StructField("lines_sent", T.LongType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "traffic_counts": OBSERVATIONS,
    "later_counts": OBSERVATIONS,
    "forecast_requests": REQUESTS,
    "junctions": JUNCTIONS,
    "feed_lines": FEED_LINES,
    "quarter_lines": FEED_LINES,
    "feed_sessions": FEED_SESSIONS,
    "events": EVENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Wall-clock timestamp columns stored without a zone are read as
    ``timestamp_ntz`` and converted to session ``timestamp`` values, the type
    the rest of the library uses.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    for field in schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            df = df.withColumn(field.name, df[field.name].cast("timestamp"))
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header and a declared schema; quotes within a quoted value are doubled.

    Values can't hold line breaks, so that one large file is read by many tasks.
    """
    return spark.read.options(header=True, escape='"').schema(schema).csv(path)


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of a CSV export with a header as text: ``fields``, and ``reason``, why it doesn't fit ``schema``.

    A record fits (null) if it has a field for each column, and those of
    numeric columns are empty or whole numbers that the type can hold; else the
    reason is ``field_count`` or ``bad_value``.  Quoted values may hold line
    breaks, so one file is read by one task.
    """
    names = [f.name for f in schema.fields]
    texts = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_record"]])
    options = {"header": True, "escape": '"', "multiLine": True, "columnNameOfCorruptRecord": "_record"}
    rows = spark.read.options(**options).schema(texts).csv(path)
    # Spark keeps the text of records with too few or too many fields.
    own = F.array(*[F.coalesce(n, F.lit("")) for n in names])
    records = rows.select(F.col("_record").isNull().alias("whole"), F.when(F.col("_record").isNull(), own).otherwise(_split_record("_record")).alias("fields"))
    numeric = [(i, f.dataType.simpleString()) for i, f in enumerate(schema.fields) if isinstance(f.dataType, T.IntegralType)]
    bad = F.lit(False)
    for i, kind in numeric:
        value = F.get("fields", F.lit(i))
        bad = bad | ((value != "") & ~(value.rlike(r"\A-?[0-9]+\z") & value.try_cast(kind).isNotNull()))
    return records.select("fields", F.when(~F.col("whole"), "field_count").when(bad, "bad_value").alias("reason"))


def _split_record(record: str) -> Column:
    """The fields of a CSV record without their quotes."""
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    fields = F.regexp_extract_all(record, F.lit(f"(?:^|,)({quoted}|[^,]*+)"), F.lit(1))
    inner = lambda field: F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda field: F.when(field.startswith('"') & (F.length(field) > 1), inner(field)).otherwise(field))
