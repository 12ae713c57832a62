"""Near-duplicates by SimHash, found through an inverted index over byte positions.

A fingerprint has eight bytes.  Two fingerprints that differ in at most ``d``
bits differ in at most ``d`` bytes, so they share at least ``8 - d`` bytes at
the same positions.  The index therefore lists every distinct fingerprint
under each choice of ``8 - d`` positions and the bytes found there.  Two
fingerprints meet in a list exactly when their tally of shared positional
bytes reaches that guaranteed minimum, and are then compared bit by bit.
(Lists of single positional bytes would hold 1/256 of all fingerprints each,
and tallying their pairs would take a time that grows with the square of the
corpus.)

No list can grow beyond the values of its ``d`` free bytes, 65,536 for two
bits.  Equal fingerprints are one entry, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.graph import components
from hourcast.llm.rows import rows_chosen
from hourcast.session import cut_lineage

#: Lists up to this length are compared pair by pair, longer ones by looking up every fingerprint within reach.
SHORT_LIST = 300


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of the word shingles of a text, as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A shingle is hashed with XXH64 (seed 42), and a bit is set if
    it is set in over half of all shingles, repeats included.  A text of fewer
    words is one shingle.  Null texts and those without words give 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts.cast(pa.binary())):
            words = (text.as_py() or b"").lower().split()
            if words:
                shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
                hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype=">u8")
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
                out[i] = np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).view(">i8")[0]
        return pa.array(out)

    return simhash(text)


def _free_bytes(max_bits: int) -> list[tuple[int, ...]]:
    return list(combinations(range(8), max_bits))


def _mask(positions: tuple[int, ...]) -> int:
    """The bits of the bytes at ``positions``, as a signed number."""
    bits = sum(0xFF << (8 * p) for p in positions)
    return bits - (1 << 64) if bits >> 63 else bits


def _first_lists(max_bits: int) -> np.ndarray:
    """For each set of differing bytes, the first choice of free bytes that holds them all: there a pair is reported."""
    free = _free_bytes(max_bits)
    differing = [{p for p in range(8) if case >> p & 1} for case in range(256)]
    return np.array([next((k for k, f in enumerate(free) if own <= set(f)), -1) for own in differing])


def _within(a: np.ndarray, b: np.ndarray, which: np.ndarray, max_bits: int, first: np.ndarray) -> np.ndarray:
    """Pairs at most ``max_bits`` bits apart, each in one of the lists it occurs in."""
    apart = a ^ b
    case = np.zeros(len(a), dtype=np.int64)
    for p in range(8):
        case |= ((apart >> (8 * p) & 0xFF) != 0).astype(np.int64) << p
    return (np.bitwise_count(apart.view(np.uint64)) <= max_bits) & (first[case] == which)


def links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits (1 to 3).

    A value has at most 2,080 others within two bits, so the number of pairs
    is in proportion to the number of values.
    """
    free, first = _free_bytes(max_bits), _first_lists(max_bits)
    places = [8 * p for p in range(8)]

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate((rest, np.stack([np.asarray(c, dtype=np.int64) for c in batch.columns])), axis=1)
            cut = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
            done = int(cut[-1]) if len(cut) else 0  # the last list may go on in the next batch
            rest = rows[:, done:]
            yield from compare(rows[:, :done], cut)
        yield from compare(rest, np.array([rest.shape[1]]))

    def compare(rows: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        length = np.diff(ends, prepend=0)
        size = np.repeat(length, length)
        short = (size > 1) & (size <= SHORT_LIST)
        own, lists = rows[:, short], np.repeat(np.arange(len(ends)), length)[short]
        for step in range(1, int(size[short].max(initial=1))):
            same = lists[step:] == lists[:-step]
            yield from found(own[2, :-step][same], own[2, step:][same], own[0, step:][same])
        for at in np.flatnonzero(length > SHORT_LIST):
            part = rows[:, ends[at] - length[at] : ends[at]]
            values = np.sort(part[2])
            open_bits = [place + bit for place in (places[p] for p in free[part[0, 0]]) for bit in range(8)]
            for n in range(1, max_bits + 1):
                for bits in combinations(open_bits, n):
                    other = values ^ np.array(sum(1 << b for b in bits), dtype=np.uint64).view(np.int64)
                    there = values[np.minimum(np.searchsorted(values, other), len(values) - 1)] == other
                    there &= values < other
                    yield from found(values[there], other[there], np.full(there.sum(), part[0, 0]))

    def found(a: np.ndarray, b: np.ndarray, which: np.ndarray) -> Iterator[pa.RecordBatch]:
        near = _within(a, b, which, max_bits, first)
        if near.any():
            yield pa.record_batch({"a": a[near], "b": b[near]})

    lists = [
        F.struct(F.lit(k).cast("bigint").alias("free"), F.col("fingerprint").bitwiseAND(F.lit(~_mask(f))).alias("shared"))
        for k, f in enumerate(free)
    ]
    postings = fingerprints.select("fingerprint").distinct().select(F.explode(F.array(*lists)).alias("list"), "fingerprint")
    postings = postings.select("list.free", "list.shared", "fingerprint")
    ordered = postings.repartition("free", "shared").sortWithinPartitions("free", "shared")
    return ordered.mapInArrow(pairs_of, "a bigint, b bigint")


def group(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``id``, ``key``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows belong together if a chain of rows joins them whose fingerprints
    differ in at most ``max_bits`` bits from one to the next.  A component is
    named by its smallest id; null ids don't count, unless there is no other.
    ``key`` is a hash of the text.
    """
    prints = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("key"),
            fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    values = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("low")))
    roots = components(links(values, max_bits))
    rooted = values.join(roots, values["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    component = cut_lineage(rooted.join(named, "root").select("fingerprint", "component_id", "root"))
    return prints.join(component, "fingerprint").select("id", "key", "fingerprint", "component_id", "root")


def keep_one(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with one row for each component, that of the smallest id, with all columns."""
    grouped = group(docs, id_col, text_col, shingle_words, max_bits)
    rows = grouped.groupBy("root", "id", "key").agg(F.count(F.lit(1)).alias("repeats"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key", "repeats")).alias("first")
    chosen = rows.groupBy("root").agg(first).select("first.key", "first.id", "first.repeats", F.lit(1).alias("copies"))
    return rows_chosen(docs, id_col, F.xxhash64(text_col), cut_lineage(chosen))
