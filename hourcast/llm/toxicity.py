"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-Proximal (McMahan et al., 2013): every coordinate
has its own learning rate, and an L1 penalty keeps most weights at exactly
zero.  What is left is small enough to go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.words import hash_words, mixed, slices

#: Labelled texts that a model is trained on, about; of more, a hash of the id picks that many.
TRAINING_ROWS = 20_000

#: A text with this score or more is taken to be toxic.
THRESHOLD = 0.7

_NEXT, _AFTER_NEXT = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def features(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit features of all texts and the text each belongs to: words, pairs of neighbours, pairs with a word between."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    parts, texts = [words], [text]
    for gap, factor in ((1, _NEXT), (2, _AFTER_NEXT)):
        same = text[:-gap] == text[gap:]
        parts.append(mixed(words[:-gap][same] * factor + words[gap:][same]))
        texts.append(text[gap:][same])
    return (np.concatenate(parts) >> np.uint64(32)).astype(np.uint32), np.concatenate(texts)


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that aren't zero, by feature in ascending order, and the constant."""

    feature: np.ndarray
    weight: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance from 0 to 1 that each text is toxic; a feature counts once, however often it occurs."""
        found, text = features(*hash_words(texts))
        # Few features have a weight, so a table of their last 20 bits turns nearly all others away.
        near = np.zeros(1 << 20, dtype=bool)
        near[self.feature & 0xFFFFF] = True
        some = near[found & 0xFFFFF]
        pairs = np.unique(np.stack((text[some], found[some].astype(np.int64))), axis=1)
        at = np.minimum(np.searchsorted(self.feature, pairs[1]), max(len(self.feature) - 1, 0))
        total = np.full(len(texts), self.constant)
        if len(self.feature):
            hit = self.feature[at] == pairs[1]
            np.add.at(total, pairs[0][hit], self.weight[at[hit]])
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    def score(self, text: Column) -> Column:
        """The scores as a column; null and empty texts get the score of a text without known words."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([self.scores(part) for part in slices(texts)]))

        return toxicity(text)


def fit_ftrl(
    examples: list[np.ndarray], labels: np.ndarray, passes: int = 8, alpha: float = 3.0, l1: float = 6.0, l2: float = 0.0
) -> ToxicityModel:
    """Train on texts given as arrays of distinct features; those seen in under three texts are left out."""
    known, seen = np.unique(np.concatenate([np.zeros(0, np.uint32), *examples]), return_counts=True)
    known = known[seen >= 3]
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    l1_of = np.full(len(known) + 1, l1)
    l1_of[-1] = 0.0  # the constant has no penalty

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(z[at]) - l1_of[at], 0)
        return -np.sign(z[at]) * over / ((1 + np.sqrt(n[at])) / alpha + l2)

    places = []
    for own in examples:
        at = np.searchsorted(known, own)
        inside = at < len(known)
        at = at[inside]
        places.append(np.append(at[known[at] == own[inside]], len(known)))
    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at = places[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(known[kept], w[:-1][kept], float(w[-1]))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` marks 0 or 1, on about ``rows`` of them at most.

    Null ids and labels are left out, and of several labels for one id the
    largest counts.  The texts' features are made where the texts are.  One
    task then learns from them, which ``rows`` bounds.  Without any label the
    model scores 0.5.
    """
    marked = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("marked")).agg(F.max(label_col).alias("label"))
    share = min(1.0, rows / max(1, marked.count()))
    some = marked.filter(F.pmod(F.xxhash64(F.lit(3), "marked"), F.lit(1 << 20)) < int(share * (1 << 20)))
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(some), F.expr("id = marked"))

    @F.arrow_udf("binary")
    def distinct_features(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            found, text = features(*hash_words(part))
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(1, len(part)))
            out += [np.unique(own).tobytes() for own in np.split(found[order], ends)][: len(part)]
        return pa.array(out, pa.binary())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            examples += [np.frombuffer(own, np.uint32) for own in batch.column(0).to_pylist()]
            labels += batch.column(1).to_pylist()
        model = fit_ftrl(examples, np.array(labels, dtype=float))
        yield pa.record_batch(
            {"feature": pa.array([model.feature.tobytes()]), "weight": pa.array([model.weight.tobytes()]), "constant": [model.constant]}
        )

    examples = picked.select(distinct_features("text").alias("own"), (F.col("label") > 0).cast("double").alias("label"))
    model = examples.repartition(1).mapInArrow(learn, "feature binary, weight binary, constant double").first()
    if model is None:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), 0.0)
    return ToxicityModel(np.frombuffer(model[0], np.uint32), np.frombuffer(model[1]), model[2])
