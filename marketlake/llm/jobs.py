"""The text and vector operators applied to the tables of a folder.

Each job takes (spark, folder) and reads ``documents``, ``pages``,
``embeddings`` or ``labels`` there, as whole tables.  Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import landing_file
from . import (
    exact_search, lexical_search, merkle, mixing, nearest, packing, quality, secret_scan, simhash, token_counts, toxicity, url_filter, warc)

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048
DOCUMENT_TOKENS = 1_024
SHINGLE_WORDS, DIFFERING_BITS = 4, 4
SOURCE_WEIGHTS, MIX_BUDGET, MOST_EPOCHS = (5.0, 2.0, 1.0), 1.5, 2.0
EVERY_HUNDREDTH = "vec_id % 100 = 0"
NEIGHBOURS = 10
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
CAPTURED = "2024-01-01T00:00:00Z"
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(landing_file(folder, name, "parquet"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def warc_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text records of every page."""
    return warc.derivatives(warc.page_responses(table(spark, folder, "pages"), CAPTURED), key="page_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, DIFFERING_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    return exact_search.top_k(table(spark, folder, "embeddings"), EVERY_HUNDREDTH, NEIGHBOURS, scale=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS, keep_ids=False)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's address is allowed, and by which rule."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has secrets."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes from every document."""
    return mixing.mix(table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_BUDGET, MOST_EPOCHS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, judged by its text and its site.

    Documents carry no address: the source stands for the host, and a
    language within it for a path.
    """
    return quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"), F.col("source"), F.col("lang"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file(), DOCUMENT_TOKENS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    return nearest.nearest_neighbours(table(spark, folder, "embeddings"), EVERY_HUNDREDTH, NEIGHBOURS)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and its proof in the Merkle tree over all documents."""
    return merkle.manifest(document_digests(table(spark, folder, "documents")), "source", "doc_id")


def document_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, source, leaf): every document with the digest of its row."""
    return docs.select("doc_id", "source", merkle.row_digest([F.col(c) for c in DOCUMENT_COLUMNS]).alias("leaf"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), NEIGHBOURS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels; the others are held out to measure it."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.score_toxicity(docs, labels.where("toxic = 1"), prior).select("doc_id", held_out.alias("held_out"), "score", "predicted")
