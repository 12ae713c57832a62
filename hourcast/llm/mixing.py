"""Mix sources to target weights by systematic sampling.

Every source gets a target size.  The expected copies of its documents are
laid end to end, one random offset is added, and a document is taken once for
each whole number that its stretch crosses.  Documents lie in order of size,
so any stretch of the line holds short and long documents in their true
proportion, and a source's total stays within about one document of its
target.  Sizes rise along the line and fall again, so that what is taken too
much on the way up is mostly taken too little on the way down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.rows import rows_chosen
from hourcast.session import cut_lineage
from hourcast.sources.sinks import global_positions

WEIGHTS = (5, 2, 1)

#: Tasks that share the rows of one source in a join.
SPREAD = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most_copies: float = 2.0
) -> DataFrame:
    """Target size of each ``source`` of ``sized`` (``source``, ``size``).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times the total size by weight.  A target stops at
    ``most_copies`` times the size of its source, and what is left over is
    shared again by weight among the others.  Returns ``source``,
    ``source_size``, ``n_rows`` and ``target``.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    turn = (F.col("position") - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_copies))
    sources = cut_lineage(
        global_positions(sums.orderBy(F.col("source").asc_nulls_last())).select(
            "source", "source_size", "n_rows", weight.alias("weight"), cap.alias("cap")
        )
    )
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0) * share
    # What one unit of weight gets; it only rises, as each pass closes the sources that are full.
    unit = 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(unit)
        taken, open_weight = sources.agg(
            F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight or (total - (taken or 0.0)) / open_weight <= unit:
            break
        unit = (total - (taken or 0.0)) / open_weight
    target = F.least(F.col("cap"), F.col("weight") * F.lit(unit))
    return sources.select("source", "source_size", "n_rows", target.alias("target"))


def draw_copies(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    source_col: str,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most_copies: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each row of ``docs``: ``id``, ``key``, ``size``, ``source_size``, ``target``, ``copies``.

    Size is the number of words.  ``key`` is a hash of text and source.  The
    result depends on the rows and the seed alone, not on their order or
    partitions.  Rows of sources without any words are not taken.
    """
    sized = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            row_key(text_col, source_col).alias("key"),
            word_count(F.col(text_col)).alias("size"),
        )
    )
    targets = cut_lineage(source_targets(sized, weights, share, most_copies))
    ordered = global_positions(sized.orderBy(F.col("source").asc_nulls_last(), "size", F.xxhash64("id"), "id", "key"))
    starts = ordered.groupBy("source").agg((F.min("position") - 1).alias("start"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = cut_lineage(
        targets.join(starts, targets["source"].eqNullSafe(starts["source"])).drop(starts["source"]).withColumn("rate", rate)
    )
    rank = F.col("position") - F.col("start")
    # Every other document goes to the falling side of the line.
    place = F.when(rank % 2 == 1, F.floor((rank + 1) / 2)).otherwise(F.col("n_rows") + 1 - F.floor(rank / 2))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(place * F.col("rate") + offset) - F.floor((place - 1) * F.col("rate") + offset)
    return _match_source(ordered, sources).select("id", "key", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def _match_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join one row for each ``source`` to many, where null matches null; a source's rows go to ``SPREAD`` tasks."""
    rows = rows.withColumn("salt", F.pmod(F.col("position"), F.lit(SPREAD)).cast("int"))
    salted = sources.select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt"))
    same = rows["source"].eqNullSafe(salted["source"]) & (rows["salt"] == salted["salt"])
    return rows.join(salted, same).drop(salted["source"]).drop("salt")


def row_key(text_col: str, source_col: str) -> Column:
    return F.xxhash64(F.col(text_col), F.col(source_col))


def mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``draw_copies`` takes it, with all columns."""
    drawn = draw_copies(docs, id_col, text_col, source_col, **options)
    chosen = cut_lineage(
        drawn.groupBy("key", "id").agg(F.count(F.lit(1)).alias("repeats"), F.sum("copies").alias("copies"))
    )
    return rows_chosen(docs, id_col, row_key(text_col, source_col), chosen)
