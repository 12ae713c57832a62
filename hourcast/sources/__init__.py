"""Readers and writers: the Parquet tables, CSV exports and JSON-line feeds."""
