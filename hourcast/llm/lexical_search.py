"""Find the documents that match queries best, by weighted term frequencies.

Terms are runs of letters, digits and non-ASCII characters; A-Z counts as a-z.
A document's score for a query adds up the impact of every query term in it,
which grows with the term's rarity and its frequency in the document, and
shrinks with the document's length.

Queries are taken in blocks of bounded size.  For each block, one pass over the
documents counts the block's terms.  Each task then keeps posting lists of its
documents, in order of their ids, with a table per list that gives the highest
impact in any range of it.  The search starts with all documents as one range.
Its bound is the sum of what the tables answer.  The range with the highest
bound is split at the document that has the highest impact, and that document
is scored.  Ranges that can't reach the best documents found are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.llm.words import hash_words, slices
from hourcast.session import cut_lineage

#: Queries answered at a time; their terms go to every task.
BLOCK = 1000
#: Ranges split at a time.
SPLITS = 256


def search(docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_id: str, query_text: str, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query_id, rank, id, score.

    ``id_col`` holds integers, each once.  Equal scores are ranked by id.
    Null and empty texts have no terms, so they are never found and find
    nothing.  Without documents or queries, there are no rows.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.coalesce(query_text, F.lit("")).alias("text")).toLocalIterator()
    query_type = queries.schema[query_id].dataType
    answers = docs.sparkSession.createDataFrame(
        [], T.StructType().add("query_id", query_type).add("rank", "integer").add("id", "long").add("score", "long")
    )
    while block := list(islice(asked, BLOCK)):
        found = _answer(texts, [row["text"] for row in block], k)
        names = docs.sparkSession.createDataFrame(
            [(i, row["query_id"]) for i, row in enumerate(block)], T.StructType().add("query", "integer").add("query_id", query_type)
        )
        answers = answers.unionByName(found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
    return answers


_COUNTS = "id bigint, n bigint, terms array<int>, counts array<int>"
_FOUND = "query int, id bigint, score bigint"


def _answer(texts: DataFrame, queries: list[str], k: int) -> DataFrame:
    hashes, starts = hash_words(pa.array(queries, pa.string()))
    vocabulary, term_of = np.unique(hashes, return_inverse=True)
    counted = cut_lineage(texts.mapInArrow(_counter(vocabulary), _COUNTS).filter("n > 0"))
    size, words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the block.
    having = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    for term, documents in having:
        df[term] = documents
    weights = np.floor(1000 * np.log((2 * size + 2) / (2 * df + 1))).astype(np.int64)
    wanted = [np.unique(term_of[a:b], return_counts=True) for a, b in zip(starts, starts[1:])]
    found = counted.mapInArrow(_searcher(wanted, weights, size, words, k), _FOUND)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return cut_lineage(found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def _counter(vocabulary: np.ndarray):
    """A function that counts, per document, all terms and those of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]) if len(batch) else ():
                hashes, starts = hash_words(texts)
                term = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                known = vocabulary[term] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
                doc = np.repeat(np.arange(len(texts)), np.diff(starts))
                pairs, counts = np.unique(doc[known] * max(len(vocabulary), 1) + term[known], return_counts=True)
                doc, term = np.divmod(pairs, max(len(vocabulary), 1))
                ends = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(done, len(texts)),
                        pa.array(np.diff(starts).astype(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                    ],
                    names=["id", "n", "terms", "counts"],
                )
                done += len(texts)

    return count


class Postings:
    """Posting lists of some documents, and for every list the place of the highest impact in any range."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int, terms: int):
        order = np.lexsort((doc, term))
        self.size, self.doc, self.impact = size, doc[order], np.append(impact[order], 0)
        self.keys = term[order].astype(np.int64) * size + self.doc
        self.starts = np.searchsorted(self.keys, np.arange(terms + 1) * size)
        longest = int(np.diff(self.starts).max(initial=1))
        best = np.arange(len(doc) + 1, dtype=np.int32)
        self.highest = [best]
        for level in range(longest.bit_length() - 1):
            later = np.append(best[1 << level :], np.full(1 << level, len(doc), dtype=np.int32))[: len(best)]
            best = np.where(self.impact[later] > self.impact[best], later, best)
            self.highest.append(best)
        self.highest = np.stack(self.highest)

    def top(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The place of the highest impact in each range of a list; for an empty range, a place with impact 0."""
        length = np.maximum(stop - start, 1)
        level = np.frexp(length.astype(float))[1] - 1
        a, b = self.highest[level, start], self.highest[level, np.maximum(stop - (1 << level), 0)]
        return np.where(stop > start, np.where(self.impact[b] > self.impact[a], b, a), len(self.doc))


def best_documents(lists: Postings, ids: np.ndarray, terms: np.ndarray, repeats: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
    """The ``k`` best pairs of negative score and id, among ``known`` ones and the documents in ``lists``, in order."""
    start, stop, first = lists.starts[terms][None, :], lists.starts[terms + 1][None, :], np.zeros(1, dtype=np.int64)
    peak = lists.top(start, stop)
    bound = (lists.impact[peak] * repeats).sum(axis=1)
    while True:
        least, last = (-known[k - 1, 0], known[k - 1, 1]) if len(known) >= k else (0, -1)
        # The least id of a range decides whether an equal score could still count.
        open_ = (bound > least) | ((bound == least) & (bound > 0) & (ids[np.minimum(first, len(ids) - 1)] < last))
        start, stop, first, peak, bound = start[open_], stop[open_], first[open_], peak[open_], bound[open_]
        if not len(bound):
            return known
        now = np.zeros(len(bound), dtype=bool)
        now[np.argpartition(-bound, SPLITS)[:SPLITS] if len(bound) > SPLITS else slice(None)] = True
        a, b, top = start[now], stop[now], peak[now]
        at = lists.doc[top[np.arange(len(top)), np.argmax(lists.impact[top] * repeats, axis=1)]]
        keys = terms[None, :] * lists.size + at[:, None]
        cut = np.searchsorted(lists.keys, keys)
        held = (cut < b) & (lists.keys[np.minimum(cut, len(lists.keys) - 1)] == keys)
        scores = (np.where(held, lists.impact[cut], 0) * repeats).sum(axis=1)
        known = np.concatenate((known, np.stack((-scores, ids[at]), axis=1)))
        known = known[np.lexsort((known[:, 1], known[:, 0]))][:k]
        left, right = np.concatenate((a, cut + held)), np.concatenate((cut, b))
        tops = lists.top(left, right)
        start, stop = np.concatenate((start[~now], left)), np.concatenate((stop[~now], right))
        first = np.concatenate((first[~now], first[now], at + 1))
        peak = np.concatenate((peak[~now], tops))
        bound = np.concatenate((bound[~now], (lists.impact[tops] * repeats).sum(axis=1)))


def _searcher(wanted: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, size: int, words: int, k: int):
    """A function that finds the best documents of a task for every query."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.zeros((0, 2), dtype=np.int64) for _ in wanted]
        for batch in batches:
            if not len(batch):
                continue
            batch = batch.take(np.argsort(batch["id"].to_numpy(), kind="stable"))
            ids = batch["id"].to_numpy()
            doc = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
            term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            if not len(term):
                continue
            length = 75 + 25 * batch["n"].to_numpy() * size // words
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
            lists = Postings(doc, term, impact, len(batch), len(weights))
            for query, (terms, repeats) in enumerate(wanted):
                if len(terms):
                    known[query] = best_documents(lists, ids, terms, repeats, k, known[query])
        rows = np.concatenate(known) if known else np.zeros((0, 2), dtype=np.int64)
        query = np.repeat(np.arange(len(known), dtype=np.int32), [len(best) for best in known])
        kept = rows[:, 0] < 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(query[kept]), pa.array(rows[kept, 1]), pa.array(-rows[kept, 0])], names=["query", "id", "score"]
        )

    return find
