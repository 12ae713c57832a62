"""Pack documents into token sequences so that similar documents lie together.

A document's words are hashed into a vector, which is projected to four
dimensions.  A Hilbert curve through those dimensions gives each document a
key: near keys mean near vectors.  Documents are range-sorted by that key, and
every partition packs its stretch of the curve from end to end.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hourcast.llm.rows import free_names
from hourcast.llm.words import hash_words, slices

DIMENSIONS, BITS = 4, 8

#: Documents whose places on the curve decide where partitions begin, about.
SAMPLED = 20_000

#: Words whose ids a Python worker remembers; beyond that it starts afresh.
WORDS_KEPT = 150_000

#: Characters up to this one have a single normal form and the same lower case everywhere.
LAST_SIMPLE = "\u024f"

#: Byte-level vocabularies spell bytes as characters: a printable byte as itself, the others in order from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer cells, one row for each point (Skilling, 2004)."""
    x = cells.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in x:
            swap = np.where(axis & level, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(axis & level, low, swap)
            axis ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for k in range(1, bits):
        flip ^= np.where(x[-1] >> k & 1, (1 << k) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for k in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> k & 1)
    return key


def curve_place(text: Column, tie: Column, bounds: np.ndarray) -> Column:
    """The document's place on the curve and the stretch between ``bounds`` that it falls into, ``place`` and ``part``.

    Texts without words lie in the middle cell.  ``tie``, a number of 30 bits,
    orders documents of one cell, so texts with very many copies spread too.
    """

    @F.arrow_udf("place bigint, part int")
    def placed(texts: pa.Array, ties: pa.Array) -> pa.Array:
        places = np.concatenate([hilbert_keys(_cells(part)) for part in slices(texts)]) << 30 | np.asarray(ties)
        parts = np.searchsorted(bounds, places, side="right").astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(places), pa.array(parts)], names=["place", "part"])

    return placed(text, tie)


def _cells(texts: pa.Array) -> np.ndarray:
    words, starts = hash_words(texts)
    n = np.maximum(np.diff(starts), 1)
    cells = np.empty((len(texts), DIMENSIONS), dtype=np.int64)
    for axis in range(DIMENSIONS):
        # Each bit of the hashes is a random sign for every word: a random projection of the word counts.
        sums = np.concatenate(([0], np.cumsum(words >> np.uint64(40 + axis) & np.uint64(1), dtype=np.int64)))
        mean = np.where(np.diff(starts), 2 * np.diff(sums[starts]) / n - 1, 0)
        # The square root spreads out the middle, where most long texts lie.
        cells[:, axis] = np.minimum((np.sign(mean) * np.sqrt(np.abs(mean)) + 1) * (1 << (BITS - 1)), (1 << BITS) - 1)
    return cells


class WordTokenizer(dict):
    """Little-endian 32-bit token ids by word, for a tokenizer that lower-cases, drops white space and cuts by a pattern.

    A text's ids are then those of its words, and a word's are those of the
    parts that the pattern cuts it into.  Both are remembered: most words of a
    corpus are rare forms with common parts.  Words are bytes without ASCII
    white space, with A-Z in lower case; those with ``<|`` keep their case, since
    special tokens are only special as they are written.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.pattern = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if max(text) > LAST_SIMPLE or "<|" in text:
            ids = _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            ids = b"".join([self.parts.get(part) or self._part(part) for part in self.pattern.findall(text.lower())])
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        found = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(BYTE_LETTERS))
        ids = self.parts[part] = _as_bytes([token.id for token in found])
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a text, end to end."""
        if len(self) > WORDS_KEPT:
            self.clear()
        if len(self.parts) > 2 * WORDS_KEPT:
            self.parts.clear()
        words = text.encode()
        if b"<|" in words:
            words = [word if b"<|" in word else word.lower() for word in words.split()]
        else:
            words = words.lower().split()
        return b"".join(map(self.__getitem__, words))


def _as_bytes(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """Kept between the tasks of a Python worker."""
    return WordTokenizer(definition)


def pack(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer_file: str,
    partitions: int,
    length: int = 2048,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of ``length`` tokens, a power of two.

    Every document's ids are followed by ``end_id``; null texts count as
    empty.  Documents are cut where a sequence is full.  What is left at the
    end of a partition goes into sequences whose lengths are falling powers of
    two, so nothing needs padding.  Returns one row for each piece: the id
    column, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and, if ``with_ids``, ``ids`` (little-endian 32-bit).

    Every row is packed, whatever the sample that partitions are cut by.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        end = np.array(end_id, dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        waiting: list[tuple] = []  # pieces of the sequence that isn't full yet
        filled = 0

        def close() -> None:
            nonlocal sequence, filled
            offset = 0
            for doc, start, ids, total in waiting:
                out.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, *[ids] * with_ids))
                offset += len(ids) // 4
            waiting.clear()
            sequence, filled = sequence + 1, 0

        def put(doc: object, start: int, ids: bytes, total: int, room: int) -> bytes:
            """Fill up a sequence of ``room`` tokens and return what is left."""
            nonlocal filled
            part = ids[: 4 * (room - filled)]
            waiting.append((doc, start, part, total))
            filled += len(part) // 4
            if filled == room:
                close()
            return ids[len(part) :]

        id_type = pa.null()
        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + end
                total = len(ids) // 4
                while ids:
                    ids = put(doc.as_py(), total - len(ids) // 4, ids, total, length)
            yield record(out, id_type)
            out.clear()
        rest, left, filled = list(waiting), filled, 0
        waiting.clear()
        for doc, start, ids, total in rest:
            while ids:
                room = 1 << (left.bit_length() - 1)
                n = min(len(ids) // 4, room - filled)
                ids, start = put(doc, start, ids, total, room), start + n
                left -= room if filled == 0 else 0
        if out:
            yield record(out, id_type)

    counts = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
    schema = T.StructType(schema.fields + [T.StructField(name, T.LongType()) for name in counts])
    if with_ids:
        schema = schema.add("ids", "binary")

    def record(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema.names)
        types = [id_type, *[pa.int64()] * len(counts), *[pa.binary()] * with_ids]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    (at,) = free_names(docs.select(id_col, text_col), "at")
    tie = F.pmod(F.xxhash64(id_col), F.lit(1 << 30))
    bounds = _even_bounds(docs, id_col, text_col, tie, partitions)
    placed = docs.select(id_col, text_col, curve_place(F.col(text_col), tie, bounds).alias(at))
    spread = placed.repartitionById(partitions, F.col(f"{at}.part"))
    return spread.sortWithinPartitions(f"{at}.place", id_col).select(id_col, text_col).mapInArrow(pieces, schema)


def _even_bounds(docs: DataFrame, id_col: str, text_col: str, tie: Column, partitions: int) -> np.ndarray:
    """Places that cut the curve into stretches of about equal bytes, from about ``SAMPLED`` documents."""
    share = min(1.0, SAMPLED / max(1, docs.count()))
    some = docs.filter(F.pmod(F.xxhash64(F.lit(1), id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint")
    place = curve_place(F.col(text_col), tie, np.zeros(0, dtype=np.int64))["place"]
    places, sizes = (np.asarray(column, dtype=np.int64) for column in some.select(place, size).toArrow().columns)
    order = np.argsort(places)
    ends = np.cumsum(sizes[order])
    if not len(ends):
        return ends
    return places[order][np.searchsorted(ends, ends[-1] * np.arange(1, partitions) / partitions)]
