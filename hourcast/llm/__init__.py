"""Operators for preparing text corpora that train language models.

Each module holds one operator: a function or small class from DataFrames to a
DataFrame, with its column names and parameters as arguments.  ``queries``
applies them to the tables of a folder.

Row data stays in Spark throughout.  Only results of a fixed or documented
size reach the driver or are broadcast: slot maps, model weights, index
boundaries and per-partition counts.
"""
