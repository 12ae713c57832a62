"""Nearest neighbours by cosine through stable projections and a kd-tree.

Unit vectors are projected to a few dimensions with Gaussian weights.  Divided
by the true squared distance, the squared distance of two projections then
follows a chi-square distribution (Sun et al., 2014).  So a vector whose
projection lies far enough away is almost surely no neighbour, and needs no
comparison in full.

A kd-tree over the projections divides all vectors into cells, which Spark
searches side by side.  Each query first searches its own cell.  The distance
it finds there decides which other cells can hold anything nearer.  In a cell,
candidates are verified in order of projected distance until the chi-square
test says that the rest can wait.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.session import cut_lineage

#: Projected dimensions, an even number.
DIMENSIONS = 8
#: Vectors in a cell, about, and the largest number of cells; beyond it cells are searched in blocks.
CELL_ROWS, MOST_CELLS = 2048, 4096
#: Projections that the tree is fitted on, about.  Every vector is put into its cell, in this sample or not.
SAMPLED = 50_000
#: Candidates verified between two tests.
STEP = 128
#: Squared distances below this are rounding errors between vectors of one direction.
LEAST_REACH = 1e-12


def chi_square_quantile(p: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with chance ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))
        low, high = ((low + high) / 2, high) if 1 - above < p else (low, (low + high) / 2)
    return high


@dataclass(frozen=True)
class KdTree:
    """A balanced tree as arrays: node i parts at ``value[i]`` along ``axis[i]``, and its children are 2i+1 and 2i+2."""

    axis: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, cells: int) -> KdTree:
        """Halve the points at the median of their widest axis until there are ``cells`` cells, a power of two."""
        axis, value = np.zeros(cells - 1, dtype=np.int64), np.zeros(cells - 1)
        held = {0: points}
        for node in range(cells - 1):
            own = held.pop(node)
            if len(own):
                axis[node] = np.argmax(np.ptp(own, axis=0))
                value[node] = np.median(own[:, axis[node]])
            right = own[:, axis[node]] > value[node]
            held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]
        return cls(axis, value)

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range((len(self.axis) + 1).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def boxes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of each cell."""
        n = len(self.axis)
        low, high = np.full((2 * n + 1, dimensions), -np.inf), np.full((2 * n + 1, dimensions), np.inf)
        for node in range(n):
            for child in (2 * node + 1, 2 * node + 2):
                low[child], high[child] = low[node], high[node]
            high[2 * node + 1, self.axis[node]] = low[2 * node + 2, self.axis[node]] = self.value[node]
        return low[n:], high[n:]


def _unpacked(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, dimension)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search_cell(
    queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, projector: np.ndarray, k: int, quantile: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` nearest vectors of a cell for each query: query numbers, vector numbers and cosines.

    ``bounds`` are squared distances within which each query already knows
    ``k`` vectors.  Equal cosines are ranked by ``ids``.
    """
    of_query, of_vector, cosines = [], [], []
    projected_queries, projected_vectors = _unit(queries) @ projector, _unit(vectors) @ projector
    squares = (vectors**2).sum(1)
    for i, query in enumerate(queries):
        away = ((projected_vectors - projected_queries[i]) ** 2).sum(1)
        near = np.flatnonzero(away <= quantile * bounds[i])
        order = near[np.argsort(away[near], kind="stable")]
        own = (query**2).sum()
        reach, best, at = bounds[i], np.zeros(0), np.zeros(0, dtype=np.int64)
        for start in range(0, len(order), STEP):
            if away[order[start]] > quantile * reach:
                break  # with the chance asked for, none of the rest is as near as what is known
            step = order[start : start + STEP]
            # One row at a time, so equal vectors get equal cosines whatever lies around them.
            at, best = np.append(at, step), np.append(best, (vectors[step] * query).sum(1) / np.sqrt(squares[step] * own))
            first = np.lexsort((ids[at], -best))[:k]
            at, best = at[first], best[first]
            if len(best) == k:
                reach = min(reach, max(2 - 2 * best[-1], LEAST_REACH))
        if len(at):
            of_query.append(np.full(len(at), i))
            of_vector.append(at)
            cosines.append(best)
    if not of_query:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return np.concatenate(of_query), np.concatenate(of_vector), np.concatenate(cosines)


def nearest(
    vectors: DataFrame, id_col: str, vector_col: str, is_query: str, k: int = 5, chance: float = 0.99, seed: int = 17
) -> DataFrame:
    """The ``k`` nearest rows of each row for which the SQL condition ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the cosine in
    double precision; ties go to the smaller id.  ``chance`` is that with which
    a true neighbour passes the stopping test.  A query isn't its own
    neighbour, but other rows with the same vector are.  Rows take no part if
    their id or vector is null, if the vector is zero or has null, NaN or
    infinite components, or if its length isn't the most frequent one.  With
    fewer than ``k`` other rows, all are returned.
    """
    lengths = vectors.filter(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("n")).count()
    dimension = lengths.orderBy(F.desc("count"), "n").limit(1).select("n").first()
    result = T.StructType().add("query_id", vectors.schema[id_col].dataType).add("rank", "integer")
    result = result.add("id", vectors.schema[id_col].dataType).add("score", "double")
    if dimension is None:
        return vectors.sparkSession.createDataFrame([], result)
    dimension = dimension[0]
    quantile = chi_square_quantile(chance, DIMENSIONS)
    projector = np.random.default_rng(seed).normal(size=(dimension, DIMENSIONS))

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        rows = []
        for row in column.to_pylist():
            own = np.array(row, dtype=np.float64)  # null components become NaN
            rows.append(own.tobytes() if np.isfinite(own).all() and 0 < own @ own < np.inf else None)
        return pa.array(rows, pa.binary())

    usable = vectors.filter((F.size(vector_col) == dimension) & F.col(id_col).isNotNull())
    usable = usable.select(F.col(id_col).alias("id"), F.expr(is_query).alias("asks"), packed(vector_col).alias("vector"))
    rows = cut_lineage(usable.filter("vector IS NOT NULL").withColumn("key", F.unhex(F.md5("vector"))))

    # Equal vectors are one entry.  Only its k + 1 smallest ids can be among anyone's k nearest.
    smallest = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    ids = rows.select("key", "id", smallest.alias("place")).filter(F.col("place") <= k + 1)
    ids = cut_lineage(ids.groupBy("key").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    distinct = rows.groupBy("key").agg(F.first("vector").alias("vector"), F.coalesce(F.max("asks"), F.lit(False)).alias("asks"), F.min("id").alias("least"))

    total = rows.count()
    cells = 1 << max(0, min(MOST_CELLS, total // CELL_ROWS).bit_length() - 1) if total >= CELL_ROWS else 1
    share = int(min(1.0, SAMPLED / max(total, 1)) * (1 << 20))
    sample = rows.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share).select("vector").toArrow()
    tree = KdTree.fit(_unit(_unpacked(sample.column(0), dimension)) @ projector, cells)
    low, high = tree.boxes(DIMENSIONS)

    @F.arrow_udf("bigint")
    def cell_of(column: pa.Array) -> pa.Array:
        return pa.array(tree.cells(_unit(_unpacked(column, dimension)) @ projector))

    entries = cut_lineage(distinct.withColumn("cell", cell_of("vector")))
    queries = entries.filter("asks").select("key", "vector", "cell")
    # Blocks keep what one task holds of a cell, and the queries it holds at a time, within a few times CELL_ROWS.
    blocks = 1 + total // (cells * CELL_ROWS * 8)
    indexed = entries.select(
        "cell", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"), F.col("key").alias("near_key"), "vector", "least"
    )

    def search(asked: DataFrame) -> DataFrame:
        """Search the cells named in ``asked`` (key, vector, cell, reach)."""
        crowds = 1 + asked.count() // (cells * CELL_ROWS * 8)
        each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
        left = asked.select("cell", each_block, F.pmod(F.xxhash64("key", F.lit(1)), F.lit(crowds)).cast("int").alias("crowd"), "key", "vector", "reach")
        right = indexed.select("*", F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))).alias("crowd"))

        def one(asking: pa.Table, there: pa.Table) -> pa.Table:
            if not len(asking) or not len(there):
                return pa.table({"key": pa.array([], pa.binary()), "near_key": pa.array([], pa.binary()), "score": pa.array([], pa.float64())})
            query, vector, cosine = search_cell(
                _unpacked(asking["vector"], dimension),
                np.asarray(asking["reach"]),
                _unpacked(there["vector"], dimension),
                np.unique(np.array(there["least"].to_pylist()), return_inverse=True)[1],
                projector,
                k + 1,
                quantile,
            )
            return pa.table({"key": asking["key"].take(pa.array(query)), "near_key": there["near_key"].take(pa.array(vector)), "score": cosine})

        group = ("cell", "block", "crowd")
        return left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(one, "key binary, near_key binary, score double")

    at_home = cut_lineage(search(queries.withColumn("reach", F.lit(float("inf")))))
    by_score = Window.partitionBy("key").orderBy(F.desc("score"))
    kth = at_home.select("key", "score", F.row_number().over(by_score).alias("place")).filter(F.col("place") == k + 1)
    reach = kth.select("key", F.greatest(2 - 2 * F.col("score"), F.lit(LEAST_REACH)).alias("reach"))

    @F.arrow_udf("array<bigint>")
    def other_cells(column: pa.Array, own: pa.Array, reaches: pa.Array) -> pa.Array:
        points = _unit(_unpacked(column, dimension)) @ projector
        out = []
        for point, cell, far in zip(points, own.to_pylist(), reaches.to_pylist()):
            away = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)
            out.append([c for c in np.flatnonzero(away <= quantile * far).tolist() if c != cell])
        return pa.array(out, pa.list_(pa.int64()))

    known = queries.join(reach, "key", "left").fillna(float("inf"), ["reach"])
    further = known.select("key", "vector", F.explode(other_cells("vector", "cell", "reach")).alias("cell"), "reach")
    found = at_home.unionByName(search(cut_lineage(further)))

    # The best k + 1 ids for each distinct query vector, then for each query all but itself.
    named = found.join(ids.withColumnRenamed("key", "near_key"), "near_key").select("key", "score", F.explode("ids").alias("id"))
    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    short = cut_lineage(named.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1))
    asking = rows.filter("asks").select("key", F.col("id").alias("query_id"))
    pairs = asking.join(short, "key").filter("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return pairs.select("query_id", rank.alias("rank"), "id", "score").filter(F.col("rank") <= k)
