"""Prepare a corpus for training a language model, from raw documents to packed token sequences.

Toxic documents go, then exact and near copies; what is left is mixed by
source and packed.  Each stage takes the documents that the one before it
kept, written as Parquet and read again.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import mixing, packing, simhash_dedup, toxicity
from hourcast.llm.exact_dedup import DigestIndex
from hourcast.session import run_dir
from hourcast.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under the threshold, by a model trained on the table ``labels``."""
    labelled = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.train(labelled, labels, "doc_id", "text", "toxic")
    return docs.filter(model.score(F.col("text")) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; the case of A-Z doesn't count."""
    folder = run_dir(spark, "digests")
    name = folder.rpartition("/")[2].replace("-", "_")
    index = DigestIndex(spark, name, folder, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return index.keep_new(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by steps of at most two bits, the one with the smallest id."""
    return simhash_dedup.keep_one(docs, "doc_id", "text", shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix takes them whose sources have target weights."""
    return mixing.mix(docs, "doc_id", "text", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens, with their token ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, "doc_id", "text", file, int(spark.conf.get("spark.sql.shuffle.partitions")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
