"""Document quality from text and site evidence, by hierarchical empirical Bayes.

A logistic regression on shape features of the text - letters, symbols,
repetition - gives each document's own evidence.  Sites differ in quality, so a
document's prior should be its site's, not the corpus's; but most sites are too
sparse to be judged alone.  Grouped sums of the evidence give every host a
posterior that is shrunk towards the global mean, and every path level below it
a posterior shrunk towards its host's.  How strongly to shrink is itself
estimated, from how much the groups of each level differ beyond chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .frames import free_name, map_batches, numbered, stored

# The classifier is fitted on about this many labelled rows, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
# Bounds for the number of documents that a level's prior counts as.
LEAST_STRENGTH, MOST_STRENGTH = 10.0, 10_000.0

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_LOWER = np.arange(ord("a"), ord("z") + 1)
_DIGITS = np.arange(ord("0"), ord("9") + 1)
_POINTS = np.frombuffer(b".,;:'\"()-?", np.uint8)
_BREAKS = np.frombuffer(b" \t\n\r", np.uint8)


def features(text: str) -> list[float]:
    """Shape of a text: shares of character kinds, length, and how much it repeats itself."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    upper, lower, digits, points, breaks = (counts[k].sum() / size for k in (_UPPER, _LOWER, _DIGITS, _POINTS, _BREAKS))
    symbols = counts[:128].sum() / size - upper - lower - digits - points - breaks
    words = data.split()
    n = max(len(words), 1)
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    distinct = len(set(words)) / n
    return [float(x) for x in (upper, lower, digits, points, breaks, symbols, min(symbols, 0.05), min(upper, 0.2), repeats,
                               min(repeats, 0.05), distinct, np.log1p(len(words)), np.log1p(size / n))]


def text_features(docs: DataFrame) -> DataFrame:
    """``features`` of every row's ``text``, with all other columns of ``docs``; null counts as empty."""
    others = [c for c in docs.columns if c != "text"]
    schema = docs.select(*others).schema.add("features", ArrayType(DoubleType()))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [features(t or "") for t in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(rows, pa.list_(pa.float64()))],
                                              names=[*others, "features"])
        return apply

    return map_batches(docs, make, schema)


def _bounded(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))


def _log_odds(p: Column) -> Column:
    return F.ln(_bounded(p) / (1 - _bounded(p)))


def evidence(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``evidence``, the classifier's probability that a document is good.

    ``rows`` has doc_id and features, ``labels`` doc_id and quality (1 good, 0
    bad; null is ignored).  Without examples of both kinds it is the share of
    good labels, or 0.5 without labels.
    """
    marked = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label"))
    total, good = marked.agg(F.count("*"), F.sum("label")).first()
    if not total or good in (0, total):
        return rows.withColumn("evidence", F.lit(good / total if total else 0.5))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * TRAINING_ROWS / total)
    training = stored(rows.join(chosen, "doc_id").select("label", array_to_vector("features").alias("shape")))
    if training.select("label").distinct().count() < 2:
        return rows.withColumn("evidence", F.lit(good / total))
    model = LogisticRegression(featuresCol="shape", labelCol="label", maxIter=60, regParam=1e-4,
                               probabilityCol="both", rawPredictionCol="raw", predictionCol="class").fit(training)
    return model.transform(rows.withColumn("shape", array_to_vector("features"))).withColumn(
        "evidence", vector_to_array("both")[1]).drop("shape", "both", "raw", "class")


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior of a level counts as.

    By moments: groups that differ from their prior no more than chance would
    have it leave nothing to learn from them, so the prior is strong.  ``n``,
    ``good`` and ``spread`` are a group's documents, summed evidence and summed
    squares.
    """
    mean = F.col("good") / F.col("n")
    noise = (F.col("spread") / F.col("n") - mean * mean) / F.greatest(F.col("n") - 1, F.lit(1))
    between, within = groups.where("n > 1").agg(
        F.avg((mean - prior) ** 2 - noise), F.avg(F.col("spread") / F.col("n") - mean * mean)).first()
    if not between or between <= 0:
        return MOST_STRENGTH
    return min(max(within / between, LEAST_STRENGTH), MOST_STRENGTH)


def judge(docs: DataFrame, labels: DataFrame, host: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """(doc_id, evidence, host_quality, path_quality, quality, keep): one row per row of ``docs``.

    ``host`` and ``path`` are expressions over ``docs`` for a document's site
    and the part of it; nulls form a group of their own.  ``quality`` is the
    probability that the document is good after both kinds of evidence, and
    ``keep`` whether it reaches ``threshold``.  Null texts count as empty;
    repeated and null ids are judged like any other row.
    """
    slim = docs.select("doc_id", F.col("text").cast("string"), host.cast("string").alias("host"),
                       path.cast("string").alias("path"))
    rows = stored(evidence(stored(text_features(slim)), labels).select("doc_id", "host", "path", "evidence"))

    # Sums by path first; hosts and the whole are sums of these.
    paths = stored(rows.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("evidence").alias("good"), F.sum(F.col("evidence") ** 2).alias("spread")))
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "good", "spread")])
    everything = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(0.5 if everything is None else everything)

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("good") + strength * prior) / (F.col("n") + strength)

    hosts = hosts.withColumn("host_quality", shrunk(overall, _strength(hosts, overall)))
    below = stored(paths.join(hosts.select(F.col("host").alias("site"), "host_quality"), F.col("host").eqNullSafe(F.col("site"))))
    below = below.select(F.col("site"), F.col("path").alias("part"), "host_quality",
                         shrunk(F.col("host_quality"), _strength(below, F.col("host_quality"))).alias("path_quality"))
    # The site's posterior takes the place of the global prior in the document's odds.
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("path_quality")) - _log_odds(overall)
    return rows.join(below, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part"))).select(
        "doc_id", "evidence", "host_quality", "path_quality", (1 / (1 + F.exp(-odds))).alias("quality")).withColumn(
        "keep", F.col("quality") >= threshold)


def good_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    Repeated ids are judged row by row, and rows without an id like any other.
    """
    place = free_name(docs, "place")
    placed = numbered(docs, place)
    # Labels name documents by id; the judgement is wanted by place.
    known = placed.select(F.col(place), "doc_id").join(labels.select("doc_id", "quality"), "doc_id")
    kept = judge(placed.withColumn("doc_id", F.col(place)), known.select(F.col(place).alias("doc_id"), "quality"),
                 host, path, threshold).where("keep").select(F.col("doc_id").alias(place))
    return placed.join(kept.hint("shuffle_hash"), place, "left_semi").select(*docs.columns)
