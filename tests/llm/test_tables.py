import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import mixing, sharding, vector_search


def test_spread_is_even_and_rebalancing_moves_little():
    rnd = random.Random(1)
    loads = {slot: rnd.randrange(1, 1000) for slot in range(sharding.SLOTS)}

    def totals(shard_of, shards):
        return np.bincount(shard_of, weights=[loads[s] for s in range(sharding.SLOTS)], minlength=shards)

    first = sharding.spread(loads, 40)
    assert np.ptp(totals(first, 40)) < 1000
    more = sharding.rebalance(first, loads, 41)
    moved = [s for s in range(sharding.SLOTS) if first[s] != more[s]]
    assert all(more[s] == 40 for s in moved) and len(moved) < sharding.SLOTS / 40
    assert totals(more, 41).max() <= 1.021 * totals(more, 41).mean()
    fewer = sharding.rebalance(first, loads, 39)
    assert max(fewer) == 38 and totals(fewer, 39).max() <= 1.021 * totals(fewer, 39).mean()
    assert sharding.rebalance(first, loads, 40) == first
    assert sharding.rebalance(sharding.spread({}, 4), {}, 4) == sharding.spread({}, 4)


def test_slot_map_versions_and_places(spark, scratch_dir):
    records = spark.range(500).select("id", sharding.slot_of(F.col("id"), 16).alias("slot"), (F.col("id") % 7 + 1).alias("bytes"))
    slot_map = sharding.SlotMap(spark, scratch_dir + "/map")
    shard_of = sharding.spread(sharding.slot_loads(records, "slot", "bytes"), 3, slots=16)
    slot_map.save(shard_of, 1)
    with pytest.raises(Exception, match="already exists"):
        slot_map.save(shard_of, 1)
    rows = sharding.number_in_shard(sharding.place(records, "slot", slot_map.load(1)), "slot", ["id"]).toPandas()
    assert len(rows) == 500
    for _, own in rows.groupby("shard"):
        assert sorted(own.place) == list(range(len(own)))


DOCS = "doc_id bigint, text string, source string, size int, copies int"


def mixed_docs(spark):
    rnd = random.Random(5)
    rows = [(i, "w " * rnd.randrange(1, 60), f"s{i % 4}" if i % 4 else None, 1, 2) for i in range(800)]
    rows += [(900, None, "s1", 1, 2), (901, "", "empty", 1, 2), (7000, "same text", "s2", 1, 2), (7000, "same text", "s2", 1, 2)]
    return spark.createDataFrame(rows, DOCS)


def test_targets_by_weight_with_a_limit(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 100), ("c", 300), (None, 590)], "source string, size bigint")
    rows = {r.source: r.target for r in mixing.source_targets(sized, weights=(5, 2, 1), share=1.5).collect()}
    assert rows["a"] == 20 and rows["b"] == 200  # full
    # 1,500 - 220 is left for weights 1 and 5, of which the source without a name takes 5/6 up to its limit.
    assert rows[None] == pytest.approx(1280 * 5 / 6) and rows["c"] == pytest.approx(1280 / 6)


def test_mix_comes_near_its_targets(spark):
    docs = mixed_docs(spark)
    drawn = mixing.draw_copies(docs, "doc_id", "text", "source").toPandas()
    assert len(drawn) == docs.count() and drawn.copies.between(0, 2).all()
    for _, own in drawn[drawn["source_size"] > 0].groupby("source_size"):
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= 60
    again = mixing.draw_copies(docs.repartition(7), "doc_id", "text", "source").toPandas()
    order = ["id", "key", "copies"]
    assert drawn.sort_values(order)[order].values.tolist() == again.sort_values(order)[order].values.tolist()


def test_every_document_has_the_same_chance(spark):
    # Sources of equal documents, each with an offset of its own.
    rows = [(20 * s + i, "w " * (i + 1) ** 2, f"s{s:03}") for s in range(300) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    drawn = mixing.draw_copies(docs, "doc_id", "text", "source", weights=(1,), share=0.7).toPandas()
    assert (drawn.copies - 0.7).abs().max() < 1
    assert (drawn.groupby(drawn.id % 20).copies.mean() - 0.7).abs().max() < 0.11  # four standard errors


def test_mixed_corpus_repeats_rows(spark):
    docs = mixed_docs(spark)
    drawn = mixing.draw_copies(docs, "doc_id", "text", "source")
    expected = {r.id: r.n for r in drawn.groupBy("id").agg(F.sum("copies").alias("n")).collect() if r.n}
    mixed = mixing.mix(docs, "doc_id", "text", "source")
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == expected
    assert mixed.columns == docs.columns
    assert mixing.mix(docs.limit(0), "doc_id", "text", "source").count() == 0


def test_chi_square_quantile():
    assert vector_search.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert vector_search.chi_square_quantile(0.99, 2) == pytest.approx(9.210, abs=1e-3)


def test_nearest_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 100)
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    vectors = centres[random.integers(0, 40, 1500)] + 0.4 * random.normal(size=(1500, 16))
    vectors[1::5] = vectors[1]  # a vector with very many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "id bigint, v array<double>")
    found = vector_search.nearest(table, "id", "v", "id % 20 = 0 or id = 1").toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    queries = [*range(0, 1500, 20), 1]
    assert set(found.query_id) == set(queries)
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        cosine = unit @ unit[query]
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(own.id)
        assert own.score.values == pytest.approx(cosine[own.id.values], abs=1e-12)
        cosine[query] = -2
        hits += len(set(own.id) & set(np.lexsort((np.arange(1500), -cosine.round(12)))[:5]))
    assert hits >= 0.95 * 5 * len(queries)
    assert found[found.query_id == 1].sort_values("rank").id.tolist() == [6, 11, 16, 21, 26]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [3.0, 3.0])], "id bigint, v array<double>")
    rows = vector_search.nearest(few, "id", "v", "id = 0").orderBy("rank").collect()
    assert [r.id for r in rows] == [2, 1]
    assert vector_search.nearest(few.limit(0), "id", "v", "id = 0").count() == 0


def test_equal_cosines_are_ranked_by_id(spark):
    rnd = np.random.default_rng(8)
    direction = rnd.normal(size=16)
    # Powers of two change a vector's length but no digit of its direction.
    rows = [(i, [float(x) for x in direction * 2.0 ** (i % 9 - 4)]) for i in range(1, 400)] + [(i, rnd.normal(size=16).tolist()) for i in range(500, 3500)]
    rnd.shuffle(rows)
    table = spark.createDataFrame([(int(i), v) for i, v in rows], "id bigint, v array<double>")
    found = vector_search.nearest(table, "id", "v", "id in (3, 50)").orderBy("query_id", "rank").collect()
    assert [r["id"] for r in found] == [1, 2, 4, 5, 6, 1, 2, 3, 4, 5]
    assert len({r["score"] for r in found}) == 1
