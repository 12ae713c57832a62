"""Remove long passages that occurred earlier in a corpus, byte for byte.

Every string of ``LENGTH`` bytes is judged: if it also starts earlier, in a
document with a smaller id or further up in its own, all its bytes go.

Prefix-free parsing (Boucher et al., 2019) avoids sorting all suffixes.  A
rolling hash over the text picks trigger strings, at least one in any string of
``LENGTH`` bytes, and always the same one in equal strings.  They cut a text into
phrases: runs of starting points that share a trigger.  Documents are sequences
of phrases, and the distinct phrases, each with the bytes that its strings
reach, are a dictionary that is small where text repeats.

Phrases are sorted by trigger, content and place.  A phrase that came before is
a repeat from end to end.  Only dictionary entries that share a trigger but
differ somewhere can hold further repeats: the suffixes that begin in them are
sorted in turn, by their first ``LENGTH`` bytes and then by place.  A phrase
whose trigger occurs once is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.rows import free_names
from hourcast.llm.words import mixed, text_bytes
from hourcast.session import run_dir

LENGTH = 100
#: Bytes of a trigger string.
TRIGGER = 24
#: Phrases with one trigger that are compared in one task; the strings of more are dealt out.
CROWD = 50_000
#: Bytes hashed at a time.
WINDOW = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _powers(base: int) -> np.ndarray:
    steps = np.full(WINDOW + LENGTH, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Hashes:
    """Hashes of any part of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_SYMBOLS[data] * _POWERS[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * _INVERSES[start])


def _stretches(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut texts that follow each other into stretches of starting points, long texts too."""
    start, stop = 0, int(offsets[-1])
    while start < stop:
        end = min(start + WINDOW, stop)
        if end < stop:
            whole = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            end = whole if whole > start else end
        yield start, end
        start = end


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The phrases of texts: trigger hash, content hash, where each starts in ``data``, and how many strings start in it."""
    found = [tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))]
    options = LENGTH - TRIGGER + 1  # triggers that a string could have
    for begin, end in _stretches(offsets):
        part = data[begin : min(end + LENGTH - 1, len(data))]
        starts = len(part) - LENGTH + 1
        if starts < 1:
            continue
        hashes = Hashes(part)
        at = np.arange(len(part) - TRIGGER + 1)
        triggers = hashes.of(at, at + TRIGGER)
        # The place in the low bits makes the leftmost of equal triggers the least.
        low = np.uint64((1 << 21) - 1)
        ranked = np.concatenate(((triggers & ~low) | at.astype(np.uint64), np.full(-len(at) % options, ~np.uint64(0))))
        blocks = ranked.reshape(-1, options)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        trigger = (np.minimum(behind[:starts], ahead[options - 1 : options - 1 + starts]) & low).astype(np.int64)
        # A string that reaches into the next text isn't one.
        first, last = np.searchsorted(offsets, (begin, begin + len(part)))
        for edge in offsets[first : last + 1] - begin:
            trigger[max(edge - LENGTH + 1, 0) : max(edge, 0)] = -1
        cuts = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1], [True])))
        start, stop = cuts[:-1], cuts[1:]
        real = trigger[start] >= 0
        start, stop, trigger = start[real], stop[real], trigger[start[real]]
        content = hashes.of(start, stop - 1 + LENGTH) + mixed((trigger - start).astype(np.uint64))
        found.append((triggers[trigger], content, start + begin, stop - start))
    return tuple(np.concatenate(column) for column in zip(*found))


_ROWS = "trigger bigint, content bigint, doc bigint, start bigint, count int, others array<struct<doc: bigint, start: bigint>>"


def _as_rows(docs: np.ndarray, offsets: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """One row for each distinct phrase, with its first place; its other places, repeats for sure, come along in a list."""
    trigger, content, start, count = found
    owner = np.searchsorted(offsets, start, side="right") - 1
    doc, start = docs[owner], start - offsets[owner]
    order = np.lexsort((start, doc, content, trigger))
    trigger, content, doc, start, count = (column[order] for column in (trigger, content, doc, start, count))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (content[1:] != content[:-1])
    first = np.flatnonzero(new)
    ends = np.cumsum(~new)
    others = pa.StructArray.from_arrays([pa.array(doc[~new]), pa.array(start[~new])], names=["doc", "start"])
    size = np.append(ends[first], ends[-1:]) if len(order) else np.zeros(1)
    columns = [trigger[first].view(np.int64), content[first].view(np.int64), doc[first], start[first], count[first].astype(np.int32)]
    lists = pa.ListArray.from_arrays(pa.array(size.astype(np.int32)), others, mask=pa.array(np.diff(size) == 0))
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], names=["trigger", "content", "doc", "start", "count", "others"])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        yield _as_rows(batch["doc"].to_numpy(), offsets, phrases(data, offsets))


def _judge(phrases_: DataFrame) -> DataFrame:
    """Phrases that are a ``repeat``, and the first ones of others that have the trigger in common, ``crowd`` phrases in all."""
    same = Window.partitionBy("trigger", "content").orderBy("doc", "start")
    alike = Window.partitionBy("trigger")
    judged = phrases_.repartition("trigger").select("*", (F.rank().over(same) > 1).alias("repeat"))
    judged = judged.select("*", (F.min("content").over(alike) < F.max("content").over(alike)).alias("open"), F.count("doc").over(alike).alias("crowd"))
    judged = judged.filter(F.col("repeat") | F.col("open") | F.col("others").isNotNull())
    first = F.struct("doc", "start")
    own = F.array(F.struct("doc", "start", "repeat"))
    # An equal place is the same document, delivered again.
    others = F.transform(F.filter("others", lambda o: o != first), lambda o: F.struct(o["doc"], o["start"], F.lit(True).alias("repeat")))
    places = F.concat(own, F.coalesce(others, F.array().cast("array<struct<doc: bigint, start: bigint, repeat: boolean>>")))
    return judged.select("trigger", "crowd", "count", "open", F.inline(places)).filter("repeat or open").drop("open")


def _repeated_strings(entries: DataFrame) -> DataFrame:
    """The first and last string of each dictionary entry (trigger, doc, start, data) that occurs earlier in another one."""
    each = F.transform(
        F.sequence(F.lit(1), F.octet_length("data") - LENGTH + 1),
        lambda i: F.struct((F.col("start") + i - 1).alias("at"), F.xxhash64(F.substring("data", i, F.lit(LENGTH))).alias("content")),
    )
    suffixes = entries.select("trigger", "doc", "start", F.inline(each))
    same = Window.partitionBy("trigger", "content").orderBy("doc", "at")
    repeats = suffixes.select("*", F.rank().over(same).alias("n")).filter("n > 1")
    # Strings of one entry overlap, so those between the first and last one reach no further bytes.
    ends = repeats.groupBy("trigger", "doc", "start").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return ends.select("doc", F.col("first").alias("start"), (F.col("last") - F.col("first") + 1).cast("int").alias("count"))


def find_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Where strings start that occurred earlier: doc, start (a byte of its text) and count, so that all bytes from the first string to the ``count``-th go."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text")).filter("doc is not null and text is not null")
    folder = run_dir(spark, "phrases")
    _judge(texts.mapInArrow(_parse, _ROWS)).write.parquet(folder)
    judged = spark.read.parquet(folder)
    found = judged.filter("repeat").select("doc", "start", "count")

    def entries(unsure: DataFrame) -> DataFrame:
        places = unsure.groupBy(F.col("doc").alias("owner")).agg(F.collect_set(F.struct("trigger", "start", "count")).alias("places"))
        data = F.col("text").cast("binary")
        cut = F.transform("places", lambda p: F.struct(p["trigger"], p["start"], F.substring(data, (p["start"] + 1).cast("int"), p["count"] + LENGTH - 1).alias("data")))
        return texts.join(places, F.col("doc") == F.col("owner")).select("doc", F.inline(cut))

    unsure = judged.filter("not repeat")
    found = found.unionByName(_repeated_strings(entries(unsure.filter(F.col("crowd") <= CROWD)).repartition("trigger")))
    crowded = unsure.filter(F.col("crowd") > CROWD)
    if not crowded.isEmpty():
        # Not dealt by trigger, the strings of a frequent one are spread by their content.
        found = found.unionByName(_repeated_strings(entries(crowded)))
    return found


def remove_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that stay, and ``removed``, the runs of bytes that went, as start and length.

    ``id_col`` holds integers.  Matches never reach from one text into the next.
    Null and empty texts keep no bytes.  Rows with the same id and text are one
    document delivered again and stay alike; a row without an id stays whole.
    If ``docs`` has a column ``kept`` or ``removed``, the new one gets a
    trailing underscore.
    """
    owner, spans, kept, removed = free_names(docs, "owner", "spans", "kept", "removed")
    found = find_repeats(docs, id_col, text_col).groupBy(F.col("doc").alias(owner)).agg(F.collect_list(F.struct("start", "count")).alias(spans))

    @F.pandas_udf("kept binary, removed array<struct<start: bigint, length: bigint>>")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        gone = places.map(_merged)
        return pd.DataFrame({"kept": [_without(text, runs) for text, runs in zip(texts, gone)], "removed": gone})

    joined = docs.join(found, F.col(id_col).cast("bigint") == F.col(owner), "left")
    joined = joined.withColumn(kept, cut(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), F.col(spans)))
    return joined.select(*[f"`{c}`" for c in docs.columns], F.col(kept)["kept"].alias(kept), F.col(kept)["removed"].alias(removed))


def _without(text: bytes, runs: list[dict]) -> bytes:
    starts = [0] + [run["start"] + run["length"] for run in runs]
    return b"".join(text[a:b] for a, b in zip(starts, [run["start"] for run in runs] + [len(text)])) if runs else text


def _merged(places) -> list[dict]:
    if places is None or not len(places):
        return []
    start = np.array([place["start"] for place in places])
    stop = start + [place["count"] + LENGTH - 1 for place in places]
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.append(True, start[1:] > reach[:-1])
    ends = np.append(reach[:-1][new[1:]], reach[-1])
    return [{"start": int(a), "length": int(b - a)} for a, b in zip(start[new], ends)]
