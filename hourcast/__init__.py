"""hourcast: forecasting many hourly count series at once on Spark.

The library turns raw junction readings (a batch export or a live feed of JSON
lines) into clean hourly series, fits ARIMA-style models per series with
grouped least squares, chooses each series' order on a holdout, and writes
multi-step forecasts.  Every operator is a function from DataFrames to a
DataFrame; row data never passes through the driver.

Sub-packages:

* ``functions``  column expressions (time parsing, JSON field typing)
* ``sources``    readers and writers (Parquet tables, CSV, JSON lines)
* ``operators``  series building, profiling reports, the model operators
* ``streaming``  Structured Streaming ingest of the live feed
* ``plans``      end-to-end jobs that take a table folder and return results
"""

__version__ = "0.1.0"
