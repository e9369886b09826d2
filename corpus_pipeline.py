"""Turn raw documents into packed training sequences, one stage after the other.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` that reads what its predecessor kept.
All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from relgate.llm import mixing, packing, phrase_copies, simhash, toxicity
from relgate.session import run_dir
from relgate.sources.tables import load


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in small batches from here on, as whole rows with long texts pass through it."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones calls toxic."""
    bound_batches(spark)
    return toxicity.without_toxic(docs, toxicity.fit_documents(docs, load(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has."""
    return phrase_copies.cut_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their target weights."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048, with their ids."""
    return packing.packed(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next."""
    docs = load(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
