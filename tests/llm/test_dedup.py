import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import simhash_dedup
from hourcast.llm.exact_dedup import DigestIndex
from hourcast.llm.graph import components

SCHEMA = "doc_id bigint, text string, lang string, digest string, Row_Key int"


def docs(spark, *rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "en", f"own-{n}", n) for n, (i, text) in enumerate(rows)], SCHEMA)


@pytest.fixture
def index(spark, scratch_dir):
    return DigestIndex(spark, f"digests_{random.getrandbits(40)}", f"{scratch_dir}/index", buckets=4)


def test_largest_id_of_equal_texts_stays(spark, index):
    batch = docs(spark, (1, "Same Text"), (9, "same text"), (4, "SAME TEXT"), (2, "Ä"), (3, "ä"), (5, None), (6, ""))
    rows = {r.id: r for r in index.label(batch, "doc_id", "text").collect()}
    assert [i for i, r in rows.items() if r.kept] and {i for i, r in rows.items() if r.kept} == {9, 2, 3, 6}
    assert rows[1].keep_id == rows[4].keep_id == 9 and rows[1].group_size == 3
    assert rows[5].keep_id == 6


def test_later_batches_are_held_against_the_index(spark, index):
    first, second = docs(spark, (1, "a"), (2, "b")), docs(spark, (3, "A"), (4, "c"), (5, "c"))
    assert {r.doc_id for r in index.keep_new(first, "doc_id", "text").collect()} == {1, 2}
    assert {r.doc_id for r in index.keep_new(second, "doc_id", "text").collect()} == {5}
    again = index.keep_new(second, "doc_id", "text")
    assert {r.doc_id for r in again.collect()} == {5}
    assert again.columns == second.columns
    assert spark.table(index.name).count() == 3


def test_index_opens_again_under_another_name(spark, index):
    index.add(docs(spark, (1, "a")), "doc_id", "text")
    path = spark.sql(f"DESCRIBE FORMATTED {index.name}").filter("col_name = 'Location'").first().data_type
    other = DigestIndex(spark, f"{index.name}_again", path, buckets=4)
    assert other.keep_new(docs(spark, (2, "A"), (3, "b")), "doc_id", "text").collect()[0].doc_id == 3


def test_index_side_of_the_anti_join_is_not_shuffled(spark, index):
    index.add(docs(spark, (1, "a")), "doc_id", "text")
    plan = spark.table(index.name).groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_repeated_and_unnamed_rows(spark, index):
    batch = docs(spark, (7, "x"), (7, "x"), (None, "x"), (None, "y"), (None, "y"), (7, "z"))
    kept = index.keep_new(batch, "doc_id", "text").collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id) == [("x", 7), ("z", 7)]
    assert [(r.text, r.doc_id) for r in kept if not r.doc_id] == [("y", None)]


def test_empty_tables(spark, index):
    none = docs(spark, (1, "a")).limit(0)
    assert index.label(none, "doc_id", "text").count() == 0
    assert index.keep_new(none, "doc_id", "text").count() == 0
    assert simhash_dedup.keep_one(none, "doc_id", "text").count() == 0


def brute_components(values, max_bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_equal_a_comparison_of_all_pairs(spark, max_bits):
    rnd = random.Random(max_bits)
    values = {rnd.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for bits in (1, 2, 3, 4):
            values.add(v ^ sum(1 << b for b in rnd.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    found = [frozenset((r.a, r.b)) for r in simhash_dedup.links(table, max_bits).collect()]
    pairs = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert len(found) == len(set(found)) and set(found) == pairs


def test_links_in_a_long_list(spark):
    values = [v * 5 for v in range(900)]  # all in the lists of the two lowest bytes
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    found = {(min(r.a, r.b), max(r.a, r.b)) for r in simhash_dedup.links(table, 2).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}


def test_components_of_paths_and_stars(spark):
    path = [(n, n + 1) for n in range(0, 40)]
    star = [(100, n) for n in range(101, 160)]
    loop = [(200, 201), (201, 202), (202, 200), (200, 200)]
    links = spark.createDataFrame(path + star + loop, "a bigint, b bigint")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {**{n: 0 for n in range(1, 41)}, **{n: 100 for n in range(101, 160)}, 201: 200, 202: 200}


def test_fingerprint_of_short_and_odd_texts(spark):
    rows = docs(spark, (1, None), (2, " \n\t"), (3, "One two"), (4, "one\ttwo"), (5, "a b c d"), (6, "x" * 200_000))
    prints = {r.doc_id: r.f for r in rows.select("doc_id", simhash_dedup.fingerprint(F.col("text")).alias("f")).collect()}
    assert prints[1] == prints[2] == 0
    # Spark's own XXH64 has the same seed.
    assert prints[3] == prints[4] == spark.sql("SELECT xxhash64('one two')").first()[0]
    a, b = (np.uint64(v & (1 << 64) - 1) for v in spark.sql("SELECT xxhash64('a b c'), xxhash64('b c d')").first())
    assert prints[5] & (1 << 64) - 1 == int(a & b)  # of two, over half is both


def test_one_near_copy_stays(spark):
    rnd = random.Random(2)
    long = " ".join(f"w{rnd.randrange(10**6)}" for _ in range(4000))
    other = " ".join(f"w{rnd.randrange(10**6)}" for _ in range(4000))
    batch = docs(spark, (8, long), (5, long + " end"), (6, other), (6, other), (None, long), (3, None), (4, ""))
    kept = simhash_dedup.keep_one(batch, "doc_id", "text")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6]
    assert kept.columns == batch.columns
