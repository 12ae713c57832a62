"""Helpers that carry per-row decisions back to whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names close to ``wanted`` that ``df`` doesn't use, whatever their case."""
    taken = {name.lower() for name in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"{name}_"
        taken.add(name.lower())
        names.append(name)
    return names


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null counts as empty.

    ``lower`` is fast but also changes letters beyond ASCII, so only texts
    without such letters go through it.
    """
    text = F.coalesce(text, F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower())
    )


def rows_chosen(docs: DataFrame, id_col: str, key: Column, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``chosen`` names, with all columns of ``docs``.

    ``chosen`` holds ``key``, ``id``, ``repeats`` and ``copies``: the value of
    ``key`` and of ``id_col`` that find a row, how many rows of ``docs`` share
    both, and how often the row is to be returned.  Rows that share both are
    one row delivered several times, so one of them is taken.  ``chosen`` is
    read twice and should be a checkpoint.
    """
    row_key, k, i, repeats, copies, turn = free_names(docs, "row_key", "k", "i", "repeats", "copies", "turn")
    named = chosen.select(
        F.col("key").alias(k), F.col("id").alias(i), F.col("repeats").alias(repeats), F.col("copies").alias(copies)
    ).filter(F.col(copies) > 0)
    keyed = docs.withColumn(row_key, key)
    found = (F.col(row_key) == F.col(k)) & F.col(id_col).eqNullSafe(F.col(i))
    rows = keyed.join(named.filter(F.col(repeats) == 1), found)
    repeated = named.filter(F.col(repeats) > 1)
    if not repeated.isEmpty():
        rows = rows.unionByName(keyed.join(repeated, found).dropDuplicates([row_key, id_col]))
    several = rows.withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
    return several.select(*[F.col(f"`{name}`") for name in docs.columns])
