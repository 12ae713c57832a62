"""Score documents by masked pseudo-likelihood.

Every word is hidden in turn and predicted from the words on both sides.  The
sum of the log-probabilities is the document's score: fluent text scores high
for its length, shuffled or foreign text low.

Two predictions are mixed.  The first is how often the word follows its left
neighbour in the corpus.  Each pair's count is lowered by one, so a pair seen
once, perhaps only in the scored text itself, doesn't predict itself.  What
that takes away goes to the second prediction: a network gives the class of
the hidden word from the classes on both sides, and the word has its share of
its class.  Frequent words have a class each, other words share one by their
ending, and there are more classes the more words the corpus has.

Counts of words and pairs are exact and stay in a Spark table.  Its rows are
ranges of words with packed arrays, and it grows with the corpus.  For scoring,
documents are dealt into parts, and each part gets the counts that it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.llm.words import hash_words, mixed, slices
from hourcast.session import cut_lineage

#: Words are told apart by this many bits of their hash.
WORD_BITS = 48

#: The word before the first and after the last one of a text.
EDGE = 0

#: Bytes of text in a part, about.
PART_BYTES = 12 << 20

#: Words without a class of their own share one by so many last bytes.
ENDING = 3

#: Numbers counted in one row.
BLOCK = 1 << 12

PAIRS = "bucket int, part int, words binary, follows binary, right binary, n binary"
COUNTS = "n_words bigint, words binary, word_n binary, kept binary, left binary, right binary, n binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes as the largest needs, after how many those are.

    The lowest byte of all comes first, then the next one of all: like bytes
    side by side compress well when they are sent.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The numbers of all rows of a column, one row after the other."""
    out = [np.zeros(0, dtype="<u8")]
    for packed in column.to_pylist():
        places = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(packed[0], -1)
        values = np.zeros((places.shape[1], 8), dtype=np.uint8)
        values[:, : packed[0]] = places.T
        out.append(values.view("<u8").reshape(-1))
    return np.concatenate(out)


def numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return unpack(column).view(np.int64)


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, starts = hash_words(texts)
    return words >> np.uint64(64 - WORD_BITS), starts


def neighbours(words: np.ndarray, starts: np.ndarray, edge: int = EDGE) -> tuple[np.ndarray, np.ndarray]:
    """What stands left and right of every word; texts end at edges."""
    left, right = np.full_like(words, edge), np.full_like(words, edge)
    left[1:], right[:-1] = words[:-1], words[1:]
    filled = np.diff(starts) > 0
    left[starts[:-1][filled]], right[starts[1:][filled] - 1] = edge, edge
    return left, right


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(mixed(left * np.uint64(0x9E3779B97F4A7C15)) + right)


def sum_pairs(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its ``n``, in the order of ``left``."""
    if not len(left):
        return left, right, n
    keys = pair_keys(left, right)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    n, order = np.add.reduceat(n[order], first), order[first]
    by_left = np.argsort(left[order])
    order = order[by_left]
    return left[order], right[order], n[by_left]


@dataclass(frozen=True)
class Pairs:
    """Every pair of neighbours in some texts once, edges included.

    ``words`` are the different left words in order.  The first ``follows[0]``
    pairs have the first of them on the left, and so on; ``right`` and ``n``
    are each pair's right word and count.  For every word of the texts, ``own``
    and ``before`` are the places of itself and its left neighbour in ``words``,
    and ``pair`` is that of both in ``right``.
    """

    words: np.ndarray
    follows: np.ndarray
    right: np.ndarray
    n: np.ndarray
    own: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    starts: np.ndarray


def text_pairs(texts: pa.Array) -> Pairs:
    found, starts = word_ids(texts)
    words, own = np.unique(found, return_inverse=True)
    if len(words):
        words, own = np.insert(words, 0, EDGE), own + 1
    before, after = neighbours(own, starts, 0)
    last = after == 0
    # Places are in the order of words, so pairs come in the order of the left word.
    codes = np.concatenate((before, own[last])) * len(words) + np.concatenate((own, after[last]))
    codes, pair, n = np.unique(codes, return_inverse=True, return_counts=True)
    left, right = np.divmod(codes, max(len(words), 1))
    small = [x.astype(np.int32) for x in (own, before, pair[: len(own)])]
    return Pairs(words, np.bincount(left, minlength=len(words)), words[right], n, *small, starts)


def in_ranges(pairs: Pairs, part: int, buckets: int) -> pa.RecordBatch:
    """One row for each range of left words."""
    ends = np.searchsorted(pairs.words * np.uint64(buckets) >> np.uint64(WORD_BITS), np.arange(buckets + 1))
    at = np.concatenate(([0], np.cumsum(pairs.follows)))[ends]
    rows = [
        (bucket, part, pack(pairs.words[a:b]), pack(pairs.follows[a:b]), pack(pairs.right[c:d]), pack(pairs.n[c:d]))
        for bucket, (a, b, c, d) in enumerate(zip(ends, ends[1:], at, at[1:]))
        if a < b
    ]
    columns = list(zip(*rows)) or [()] * 6
    types = [pa.int32(), pa.int32()] + [pa.binary()] * 4
    names = [name.split()[0] for name in PAIRS.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def count_pairs(docs: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """For each range of words: the words with their counts, and all pairs that occur more than once.

    ``kept`` is what a word's pairs with a following word still count when
    each is lowered by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), PART_BYTES):
                yield in_ranges(text_pairs(part), 0, buckets)

    def merge(rows: pa.Table) -> pa.Table:
        left = np.repeat(unpack(rows["words"]), numbers(rows["follows"]))
        left, right, n = sum_pairs(left, unpack(rows["right"]), numbers(rows["n"]))
        words, first = np.unique(left, return_index=True)
        kept = np.add.reduceat(np.where(right == EDGE, 0, n - 1), first)
        often = (n > 1) & (right != EDGE)
        own = [words, np.add.reduceat(n, first), kept, left[often], right[often], n[often]]
        names = [name.split()[0] for name in COUNTS.split(", ")[1:]]
        packed = {name: pa.array([pack(x)], pa.binary()) for name, x in zip(names, own)}
        return pa.table({"bucket": rows["bucket"][:1], "n_words": [len(words)]} | packed)

    pairs = docs.select(text_col).mapInArrow(count, PAIRS)
    return cut_lineage(pairs.groupBy("bucket").applyInArrow(merge, f"bucket int, {COUNTS}"), free_shuffles=True)


def frequent_words(counts: DataFrame, most: int) -> np.ndarray:
    """The ``most`` frequent words, sorted by their number."""

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words, n = unpack(batch.column(0)[i : i + 1]), numbers(batch.column(1)[i : i + 1])
                best = np.argsort(-n, kind="stable")[: most + 1]
                yield pa.record_batch({"word": words[best].astype(np.int64), "n": n[best]})

    found = counts.select("words", "word_n").mapInArrow(top, "word bigint, n bigint").filter(F.col("word") != EDGE)
    rows = found.orderBy(F.desc("n"), "word").limit(most).toArrow()
    return np.sort(np.asarray(rows.column("word"), dtype=np.uint64))


@dataclass(frozen=True)
class Classes:
    """Classes of words: the edge, one for each of the words in ``frequent``, and ``endings`` for all others."""

    frequent: np.ndarray
    endings: int

    def __len__(self) -> int:
        return 1 + len(self.frequent) + self.endings

    def of(self, texts: pa.Array, words: np.ndarray) -> np.ndarray:
        """The class of each of the ``words`` of ``texts``."""
        classes = (hash_words(texts, ENDING)[0] % np.uint64(self.endings)).astype(np.int64) + 1 + len(self.frequent)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            classes = np.where(self.frequent[at] == words, at + 1, classes)
        return classes


def count_all(docs: DataFrame, text_col: str, found: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """Count the numbers from 0 to ``size`` that the texts of all of ``docs`` give; each task sends one row for each block of numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(found(part), minlength=size)
        blocks = [(i // BLOCK, pack(total[i : i + BLOCK])) for i in range(0, size, BLOCK) if total[i : i + BLOCK].any()]
        yield pa.record_batch([pa.array([b[0] for b in blocks], pa.int32()), pa.array([b[1] for b in blocks], pa.binary())], names=["block", "n"])

    def add(rows: pa.Table) -> pa.Table:
        total = numbers(rows["n"]).reshape(len(rows), -1).sum(0)
        return pa.table({"block": rows["block"][:1], "n": pa.array([pack(total)], pa.binary())})

    sums = docs.select(text_col).mapInArrow(count, "block int, n binary").groupBy("block").applyInArrow(add, "block int, n binary")
    rows = sums.toArrow()
    out = np.zeros(size, dtype=np.int64)
    for i, block in enumerate(rows["block"].to_pylist()):
        out[block * BLOCK : (block + 1) * BLOCK] = numbers(rows["n"][i : i + 1])
    return out


@dataclass(frozen=True)
class Network:
    """Log-probability of a hidden class: ``after[left, hidden] + before[right, hidden] - norm[left, right]``."""

    after: np.ndarray
    before: np.ndarray
    norm: np.ndarray

    def log_p(self, left: np.ndarray, hidden: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.after[left, hidden] + self.before[right, hidden] - self.norm[left, right]


def train_network(counts: np.ndarray, size: int, hidden: int = 32, steps: int = 600, rate: float = 0.03) -> Network:
    """Train on how often each class stands left of, right of and around a hidden word, in ``counts``.

    Both sides have embeddings of their own, whose products with those of the
    hidden class add up before the softmax.  So these three tables hold all that
    the corpus says about the likelihood.  Only its normaliser is estimated
    in each step, from contexts drawn by their frequency.
    """
    seen = counts.reshape(3, size, size) / max(counts[: size * size].sum(), 1)
    random = np.random.default_rng(11)
    own = seen[0].sum(0)
    params = [random.normal(0, 0.1, (size, hidden)) for _ in range(4)] + [np.log(own + 1e-9)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    likely = np.cumsum(seen[2].reshape(-1))
    for step in range(1, steps + 1 if likely[-1] else 1):
        left, right, out_left, out_right, bias = params
        drawn = np.searchsorted(likely, random.random(2048) * likely[-1], side="right")
        a, b = np.divmod(np.minimum(drawn, size * size - 1), size)
        p = left[a] @ out_left.T + right[b] @ out_right.T + bias
        p = np.exp(p - p.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True) * len(p)
        around_left, around_right = np.zeros((size, size)), np.zeros((size, size))
        np.add.at(around_left, a, p)
        np.add.at(around_right, b, p)
        off_left, off_right = around_left - seen[0], around_right - seen[1]
        slopes = [off_left @ out_left, off_right @ out_right, off_left.T @ left, off_right.T @ right, p.sum(0) - own]
        for value, g, m in zip(params, slopes, moments):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            value -= rate * (1 - step / (steps + 1)) * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    left, right, out_left, out_right, bias = params
    after, before = left @ out_left.T + bias, right @ out_right.T
    after[:, EDGE] = -np.inf  # the edge is never hidden
    tops = after.max(1), before.max(1)
    sums = np.exp(after - tops[0][:, None]) @ np.exp(before - tops[1][:, None]).T
    return Network(after, before, np.log(sums) + tops[0][:, None] + tops[1])


@dataclass(frozen=True)
class PseudoLikelihood:
    """A trained model; ``counts`` is the table of ``count_pairs``, ``class_n`` has the words of each class."""

    counts: DataFrame
    buckets: int
    n_words: int
    classes: Classes
    class_n: np.ndarray
    network: Network


def n_parts(docs: DataFrame, text_col: str) -> int:
    return 1 + (docs.agg(F.sum(F.octet_length(text_col).cast("bigint"))).first()[0] or 0) // PART_BYTES


def train(docs: DataFrame, text_col: str) -> PseudoLikelihood:
    """Train on all texts of ``docs``."""
    buckets = n_parts(docs, text_col)
    counts = count_pairs(docs, text_col, buckets)
    n_words = counts.agg(F.sum("n_words")).first()[0] or 0
    more = 16 + 2 * round(n_words ** (1 / 3))
    classes = Classes(frequent_words(counts, more), more)
    size = len(classes)

    def around(texts: pa.Array) -> np.ndarray:
        words, starts = word_ids(texts)
        own = classes.of(texts, words)
        left, right = neighbours(own, starts)
        return np.concatenate((left * size + own, (size + right) * size + own, (2 * size + left) * size + right))

    seen = count_all(docs, text_col, around, 3 * size * size)
    class_n = seen[: size * size].reshape(size, size).sum(0)
    return PseudoLikelihood(counts, buckets, n_words, classes, class_n, train_network(seen, size))


def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """For each part that asks, the counts of its left words and of its pairs, in the order asked; 0 for unknown ones."""
    words, word_n, kept = unpack(known["words"]), numbers(known["word_n"]), numbers(known["kept"])
    keys, n = pair_keys(unpack(known["left"]), unpack(known["right"])), numbers(known["n"])
    order = np.argsort(keys)
    keys, n = keys[order], n[order]

    def look_up(table: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[bytes]:
        at = np.minimum(np.searchsorted(table, wanted), max(len(table) - 1, 0))
        found = table[at] == wanted if len(table) else np.zeros(len(wanted), dtype=bool)
        counts = [np.zeros(len(wanted), dtype=np.int64) for _ in values]
        for count, value in zip(counts, values):
            count[found] = value[at[found]]
        return [pack(count) for count in counts]

    rows = []
    for i in range(len(asked)):
        own, follows, right = (unpack(asked[name][i : i + 1]) for name in ("words", "follows", "right"))
        left = np.repeat(own, follows.view(np.int64))
        rows.append(look_up(words, own, word_n, kept) + look_up(keys, pair_keys(left, right), n))
    columns = {name: pa.array(c, pa.binary()) for name, c in zip(("word_n", "kept", "n"), zip(*rows) if rows else [()] * 3)}
    return pa.table({"part": asked["part"], "bucket": asked["bucket"]} | columns)


def log_likelihoods(texts: pa.Array, answers: pa.Table, model: PseudoLikelihood) -> tuple[np.ndarray, np.ndarray]:
    """Word count and summed log-probability of each text, by what ``answer`` gave for its words and pairs."""
    answers = answers.sort_by("bucket")  # ranges of left words, so their order is that of the pairs
    word_n, kept, pair_n = (numbers(answers[name]) for name in ("word_n", "kept", "n"))
    found = text_pairs(texts)
    totals, row = [], 0
    for part in slices(texts):
        starts = found.starts[row : row + len(part) + 1]
        row += len(part)
        here, starts = slice(starts[0], starts[-1]), starts - starts[0]
        own, before = found.own[here], found.before[here]
        classes = model.classes.of(part, found.words[own])
        n = word_n[own]
        # Words that the corpus doesn't have count as one word together, in each class.
        share = np.where(n > 0, n, 1 / (model.n_words + 1)) / (model.class_n[classes] + 1)
        class_left, class_right = neighbours(classes, starts)
        p = np.exp(model.network.log_p(class_left, classes, class_right)) * share
        total = np.maximum(word_n[before], 1)
        p = np.maximum(pair_n[found.pair[here]] - 1, 0) / total + (1 - kept[before] / total) * p
        totals.append(np.diff(np.concatenate(([0.0], np.cumsum(np.log(p))))[starts]))
    return np.diff(found.starts), np.concatenate(totals)


def score(docs: DataFrame, id_col: str, text_col: str, model: PseudoLikelihood) -> DataFrame:
    """``id_col``, ``n_words``, ``log_likelihood`` and ``per_word`` (its mean) of each row.

    Texts without words, and null ones, have a ``log_likelihood`` of 0 and a
    null ``per_word``.
    """
    buckets = model.buckets
    own = PseudoLikelihood(None, buckets, model.n_words, model.classes, model.class_n, model.network)
    part = F.pmod(F.xxhash64(id_col), F.lit(n_parts(docs, text_col))).cast("int")
    parts = docs.select(part.alias("part"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartition("part")

    def ask(rows: pa.Table) -> pa.Table:
        pairs = text_pairs(pa.chunked_array(rows["text"]).combine_chunks())
        return pa.Table.from_batches([in_ranges(pairs, rows["part"][0].as_py(), buckets)]).drop_columns(["n"])

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = pa.chunked_array(rows["text"]).combine_chunks()
        n_words, total = log_likelihoods(texts, answers, own)
        return pa.table({"id": rows["id"], "n_words": n_words, "log_likelihood": total})

    asked = parts.groupBy("part").applyInArrow(ask, PAIRS.removesuffix(", n binary"))
    answers = asked.groupBy("bucket").cogroup(model.counts.groupBy("bucket")).applyInArrow(answer, "part int, bucket int, word_n binary, kept binary, n binary")
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]).add("n_words", "long").add("log_likelihood", "double")
    rows = parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(scored, schema)
    per_word = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return rows.select(F.col("id").alias(id_col), "n_words", "log_likelihood", per_word.alias("per_word"))
