"""Sharding through a fixed set of virtual slots.

Records are hashed into a fixed number of slots, and a small map says which
shard holds each slot.  Bytes are summed per slot, so shards are balanced by
moving slots, not records.  The map is versioned: rebalancing writes a new
version that differs from the last one in as few slots as needed, and a
record's slot never changes.

The map has one row per slot, whatever the size of the data, so planning it in
the Spark driver and broadcasting it are of fixed cost.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot_col: str, bytes_col: str) -> dict[int, int]:
    """Bytes per slot that holds any record; at most one entry for each slot."""
    sums = records.groupBy(slot_col).agg(F.sum(bytes_col).alias("load"))
    return {row[0]: int(row[1] or 0) for row in sums.collect()}


def spread(loads: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A first map from slot to shard: the heaviest slot goes to the lightest shard, again and again."""
    shard_of = [0] * slots
    lightest = [(0, 0, shard) for shard in range(shards)]
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        load, held, shard = heapq.heappop(lightest)
        shard_of[slot] = shard
        heapq.heappush(lightest, (load + loads.get(slot, 0), held + 1, shard))
    return shard_of


def rebalance(shard_of: list[int], loads: dict[int, int], shards: int, tolerance: float = 0.02) -> list[int]:
    """Edit a map so that no shard holds over ``1 + tolerance`` times the mean load, moving few slots.

    Slots of shards that no longer exist move first.  Then the heaviest shard
    gives the lightest one its largest slot that narrows the gap between them,
    until all are within the tolerance or no such slot is left.
    """
    shard_of = list(shard_of)
    held: list[set[int]] = [set() for _ in range(shards)]
    total = [0] * shards
    homeless = []
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            held[shard].add(slot)
            total[shard] += loads.get(slot, 0)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        held[to].add(slot)
        total[to] += loads.get(slot, 0)
        shard_of[slot] = to

    for slot in sorted(homeless, key=lambda s: (-loads.get(s, 0), s)):
        move(slot, min(range(shards), key=lambda shard: (total[shard], len(held[shard]), shard)))
    most = sum(total) / shards * (1 + tolerance)
    while True:
        heavy = max(range(shards), key=total.__getitem__)
        light = min(range(shards), key=total.__getitem__)
        gap = total[heavy] - total[light]
        fitting = [slot for slot in held[heavy] if 0 < loads.get(slot, 0) < gap]
        if total[heavy] <= most or not fitting:
            return shard_of
        slot = min(fitting, key=lambda s: (abs(gap - 2 * loads[s]), s))
        held[heavy].remove(slot)
        total[heavy] -= loads[slot]
        move(slot, light)


class SlotMap:
    """The versions of a slot-to-shard map, kept as Parquet under ``path``, one folder for each version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def save(self, shard_of: list[int], version: int) -> None:
        """Write a version; one that is there already is an error, since versions don't change."""
        rows = self.spark.createDataFrame(list(enumerate(shard_of)), "slot int, shard int")
        rows.coalesce(1).write.parquet(f"{self.path}/version={version}")

    def load(self, version: int) -> DataFrame:
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.path}/version={version}")


def place(records: DataFrame, slot_col: str, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` to ``records`` from a version of the map."""
    named = slot_map.select(F.col("slot").alias(slot_col), "shard")
    return records.join(F.broadcast(named), slot_col)


def number_in_shard(placed: DataFrame, slot_col: str, order_by: list[str]) -> DataFrame:
    """Add ``place``: each record's position in its shard, from 0 without gaps.

    Records are numbered within their slot, and a slot begins where the slots
    before it in the same shard end.  So no task holds a whole shard.
    """
    counts = placed.groupBy("shard", slot_col).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy(slot_col).rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(slot_col, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy(slot_col).orderBy(*order_by)) - 1
    numbered = placed.withColumn("within", within).join(F.broadcast(first), slot_col)
    return numbered.withColumn("place", F.col("first") + F.col("within")).drop("first", "within")
