"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by digest.  A new batch is reduced to its distinct digests, which a
sort-merge anti-join holds against the index; what is new is appended.  The
index side of that join is read in its buckets and is never shuffled, so the
cost of a batch follows the size of the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.rows import fold_ascii_case, rows_chosen
from hourcast.session import cut_lineage


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with A-Z in lower case, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(fold_ascii_case(text).cast("binary"), 256))


class DigestIndex:
    """Digests of all texts seen so far, and the id of the row that stands for each.

    ``path`` is a folder that every executor reaches.  An index that is
    already there is opened; ``buckets`` must then be what it was made with.
    ``name`` is the table's name in this session's catalogue.  ``id_type`` is
    the type of the row ids.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 200, id_type: str = "bigint"):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, batch: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Add a batch and return what was decided for each of its texts.

        The result has one row per distinct text of the batch: ``digest``,
        ``keep_id``, ``group_size`` (rows of the batch with this text) and
        ``repeats`` (those that also have the id ``keep_id``; 0 if the text
        was known from an earlier batch under another id).  Of equal texts in
        one batch the largest id stays, and a text that is already known
        keeps its first id.  Adding a batch again changes nothing and returns
        the same decisions.  Null ids lose to any other.
        """
        return self._decide(self._digests(batch, id_col, text_col))

    def label(self, batch: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Add a batch and return ``id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each row."""
        digests = cut_lineage(self._digests(batch, id_col, text_col))
        rows = digests.join(self._decide(digests), "digest")
        return rows.select("id", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))

    def keep_new(self, batch: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Add a batch and return its rows that stay, one for each new text, with all columns.

        Empty and null texts are equal to each other, so one of them stays.
        """
        decided = self.add(batch, id_col, text_col).filter("repeats > 0")
        chosen = decided.select(F.col("digest").alias("key"), F.col("keep_id").alias("id"), "repeats", F.lit(1).alias("copies"))
        return rows_chosen(batch, id_col, text_digest(F.col(text_col)), chosen)

    def _digests(self, batch: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return batch.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))

    def _decide(self, digests: DataFrame) -> DataFrame:
        # Two levels of counts, each combined before its shuffle, so a text with very many copies is no burden.
        per_id = digests.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n"))
        texts = cut_lineage(
            per_id.groupBy("digest").agg(F.sum("n").alias("group_size"), F.max(F.struct("id", "n")).alias("last"))
        )
        new = texts.hint("merge").join(self.spark.table(self.name), "digest", "left_anti")
        new.select("digest", F.col("last.id").alias("keep_id")).repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
        known = texts.hint("merge").join(self.spark.table(self.name), "digest")
        same = F.col("last.id").eqNullSafe(F.col("keep_id"))
        return cut_lineage(
            known.select("digest", "keep_id", "group_size", F.when(same, F.col("last.n")).otherwise(0).alias("repeats"))
        )
