import math
import random
import re
from collections import Counter

from hourcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def rank_all(docs, queries, k):
    """Every score, by its definition."""
    counts = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    size, words = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = {}
    for query, text in queries:
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * sum(c.values()) * size // words
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)
            )
            if score > 0:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], start=1):
            out[query, rank] = (i, -score)
    return out


def test_finds_what_scoring_every_document_finds(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(120)] + ["Über", "straße", "x9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rnd.choices(words, weights, k=rnd.randrange(0, 60)))) for i in range(1500)]
    docs += [(5000 + i, "W1, w2-w3 same text w90") for i in range(300)]  # many equal scores
    docs += [(9000, None), (9001, ""), (9002, "..."), (9003, "w77 " * 30000), (-4, "w1 w2 w3 same text w90")]
    rnd.shuffle(docs)
    queries = [(f"q{i}", " ".join(rnd.choices(words, weights, k=rnd.randrange(1, 12)))) for i in range(25)]
    queries += [("copies", "same text w90"), ("none", None), ("blank", " ,"), ("unknown", "zzz"), ("repeats", "w5 w5 W5 w7"), (None, "w77")]
    table = spark.createDataFrame(docs, "id bigint, body string").repartition(5)
    asked = spark.createDataFrame(queries, "id string, body string")
    for block in (1000, 10):
        lexical_search.BLOCK = block
        found = lexical_search.search(table, "id", "body", asked, "id", "body", 20).collect()
        assert {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in found} == rank_all(docs, queries, 20)
        assert len(found) == len({(r["query_id"], r["rank"]) for r in found})


def test_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "id bigint, body string")
    one = spark.createDataFrame([(1, "a word")], "id bigint, body string")
    for docs, queries in ((none, one), (one, none), (none, none)):
        found = lexical_search.search(docs, "id", "body", queries, "id", "body")
        assert found.columns == ["query_id", "rank", "id", "score"] and found.count() == 0
