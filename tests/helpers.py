from datetime import datetime, timedelta

from pyspark.sql import functions as F

START = datetime(2024, 1, 1)  # a Monday


def hourly(spark, series: dict[int, list[float]], start: datetime = START):
    """A model series (Junction, ts, Vehicles) from per-junction hourly values."""
    rows = [(j, start + timedelta(hours=i), float(v)) for j, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "Junction bigint, ts timestamp, Vehicles double")


def raw_readings(spark, rows):
    """An observation export from (ID, DateTime, Junction, Vehicles) tuples."""
    return spark.createDataFrame(rows, "ID string, DateTime string, Junction bigint, Vehicles int")


def by_key(df, *cols):
    return sorted(df.collect(), key=lambda r: tuple(r[c] for c in cols))


def col_values(df, col, order="ts"):
    return [r[col] for r in df.orderBy(order).collect()]


__all__ = ["F", "START", "by_key", "col_values", "hourly", "raw_readings"]
