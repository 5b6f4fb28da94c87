"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all rows that the stage
before it kept; ``folder`` holds further tables, such as labels.  ``run``
applies them to the folder's documents, storing each stage's rows as Parquet in
the session's shared checkpoint folder, so that a lost executor costs one stage
at most.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import jobs, mixing, packing, quality, secret_scan, simhash
from marketlake.plans.session import ensure_checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that their text and site show to be of low quality."""
    return quality.good_documents(docs, jobs.table(spark, folder, "labels"), F.col("source"), F.col("lang"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, jobs.SHINGLE_WORDS, jobs.DIFFERING_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a sign."""
    return secret_scan.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and draw documents so that each source has its target weight."""
    return mixing.mixed(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_BUDGET, jobs.MOST_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences; the result holds their ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; the packed pieces."""
    ensure_checkpoint_dir(spark)
    store = posixpath.join(spark.sparkContext.getCheckpointDir(), f"corpus-{uuid.uuid4()}")
    docs = jobs.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(store, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
