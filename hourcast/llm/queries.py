"""The operators applied to the tables of a folder; each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import html_text, lexical_search, license_scan, lm_scoring, mixing, packing, repeated_passages, sharding, simhash_dedup, toxicity, vector_search
from hourcast.llm.exact_dedup import DigestIndex
from hourcast.session import cut_lineage, run_dir
from hourcast.sources.tables import table_path


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which row of the same text stays; equal but for the case of A-Z is the same text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = run_dir(spark, "digests")
    index = DigestIndex(spark, folder.rpartition("/")[2].replace("-", "_"), folder, shuffle_width(spark))
    return index.label(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Put every document into one of 40 shards of nearly equal bytes, and number the documents in each shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = cut_lineage(
        spark.read.parquet(table_path(tables_dir, "documents")).select(
            "doc_id",
            (F.octet_length(text) + 16).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            sharding.slot_of(F.col("doc_id")).alias("virtual_slot"),
        )
    )
    slot_map = sharding.SlotMap(spark, run_dir(spark, "slot-map"))
    slot_map.save(sharding.spread(sharding.slot_loads(records, "virtual_slot", "size"), shards), version=1)
    placed = sharding.place(records, "virtual_slot", slot_map.load(1))
    numbered = sharding.number_in_shard(placed, "virtual_slot", ["doc_id", "text_crc32"])
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn and hold 150% of all words."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    drawn = mixing.draw_copies(docs, "doc_id", "text", "source")
    return drawn.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees a third of the labels, which are there to measure it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = toxicity.train(docs, labels.filter(~held_out), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return simhash_dedup.group(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as pieces of 2,048-token sequences in which similar documents lie together.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, "doc_id", "text", file, shuffle_width(spark), with_ids=False)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings by cosine for every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    found = vector_search.nearest(vectors, "vec_id", "embedding", "vec_id % 50 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a language model trained on all documents predicts the words of each, from both sides."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return lm_scoring.score(docs, "doc_id", "text", lm_scoring.train(docs, "text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other boilerplate."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    texts = pages.select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence text or notice."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return license_scan.scan(docs, "doc_id", "text", license_scan.known_licenses(spark))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to see where benchmark texts leaked into the corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = lexical_search.search(docs, "doc_id", "text", items, "item_id", "text")
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without the passages of 100 bytes or more that occurred earlier in the corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    cut = repeated_passages.remove_repeats(docs, "doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
