"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Moderators confirm what is toxic, but hardly anybody certifies that a text is
not.  The classifiers therefore never see a clean example.  They minimise the
non-negative positive-unlabelled risk (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator"): unlabelled text counts as clean,
the toxic part that it must contain by the class prior is taken out again with
the help of the confirmed examples, and where that makes the clean part's risk
negative - a sign of overfitting - the step goes backwards.

A text is the set of its words.  Toxic words come inflected and joined, so a
word counts with its beginnings, too.  Several classifiers learn from different
bounded samples, each in a task of its own; being linear, they average to one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import id_and_text, map_batches, terms, texts

# Samples are chosen by a hash of the ids: about so many examples for each classifier.
CLASSIFIERS, CONFIRMED, UNLABELLED = 4, 1_500, 5_000
# A feature must mark the confirmed examples by so many standard errors, and occur in some of them.
STANDARD_ERRORS, LEAST_EXAMPLES = 8.0, 3
BEGINNINGS = range(4, 9)  # lengths in bytes
STEPS, RATE, DECAY = 400, 0.05, 1e-4
# Words whose scores a task keeps.
CACHE = 2_000_000


def features(word: bytes) -> list[bytes]:
    """A word and its beginnings, marked by a hyphen."""
    return [word, *(word[:n] + b"-" for n in BEGINNINGS if len(word) > n)]


def marking(confirmed: list[list[bytes]], unlabelled: list[list[bytes]]) -> list[bytes]:
    """Features that are clearly more frequent in confirmed examples, given each text's features."""
    toxic = Counter(f for text in confirmed for f in set(text))
    anywhere = Counter(f for text in unlabelled for f in set(text) if f in toxic)
    found = []
    for feature, count in toxic.items():
        share = (anywhere[feature] + 1) / (len(unlabelled) + 2)
        error = np.sqrt(share * (1 - share) / len(confirmed))
        if count >= LEAST_EXAMPLES and count / len(confirmed) - share > STANDARD_ERRORS * error:
            found.append(feature)
    return sorted(found)


def learn(confirmed: list[set[bytes]], unlabelled: list[set[bytes]], prior: float) -> dict[bytes, float]:
    """Weights of features, and under the empty name the intercept, for texts given as sets of words."""
    rows = [[f for word in text for f in features(word)] for text in (*confirmed, *unlabelled)]
    place = {f: i for i, f in enumerate(marking(rows[: len(confirmed)], rows[len(confirmed):]), start=1)}
    held = [[0, *(place[f] for f in row if f in place)] for row in rows]
    feature = np.concatenate(held).astype(np.int64)
    owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
    toxic = np.arange(len(held)) < len(confirmed)
    share = np.where(toxic, prior / max(len(confirmed), 1), 1 / max(len(unlabelled), 1))

    weights = np.zeros(len(place) + 1)
    weights[0] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = np.bincount(owner, weights[feature], len(held))
        chance = 1 / (1 + np.exp(-score))
        # Risk of calling clean text toxic: that of all text less that of its toxic part.
        sign = np.where(toxic, -1.0, 1.0) * share
        clean_risk = sign @ np.logaddexp(0, score)
        slope = sign * chance
        slope = slope + toxic * share * (chance - 1) if clean_risk >= 0 else -slope
        gradient = np.bincount(feature, slope[owner], len(weights)) + DECAY * np.r_[0, weights[1:]]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return dict(zip([b"", *place], weights.tolist()))


class WordScores(dict):
    """What each word adds to a text's score; computed once per word."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHE:
            self.clear()
        self[word] = score = sum(self._weights.get(f, 0.0) for f in features(word))
        return score

    def of(self, text: str) -> float:
        """Probability that a text is toxic."""
        total = self._weights[b""] + sum(map(self.__getitem__, set(terms(text))))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(docs: DataFrame, confirmed: DataFrame, prior: float) -> dict[bytes, float]:
    """Average weights of ``CLASSIFIERS`` classifiers; see ``learn``.

    ``confirmed`` has the doc_id of each confirmed toxic row of ``docs``; all
    rows of ``docs`` serve as unlabelled text, whatever they are.
    """
    def chosen(wanted: int, of: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * CLASSIFIERS * wanted / max(of, 1)

    confirmed = confirmed.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    known = confirmed.where(chosen(CONFIRMED, confirmed.count())).withColumn("toxic", F.lit(True))
    docs = id_and_text(docs)
    sample = docs.join(F.broadcast(known), "doc_id", "left").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(CLASSIFIERS)).alias("bag"), "text",
        F.coalesce("toxic", F.lit(False)).alias("toxic"), F.coalesce(chosen(UNLABELLED, docs.count()), F.lit(False)).alias("unlabelled"),
    ).where("toxic or unlabelled")

    def fit(rows: pa.Table) -> pa.Table:
        words = [set(terms(t or "")) for t in rows["text"].to_pylist()]

        def having(column: str) -> list[set[bytes]]:
            return [w for w, has in zip(words, rows[column].to_pylist()) if has]

        examples = having("toxic"), having("unlabelled")
        found = learn(*examples, prior) if all(examples) else {}
        return pa.table([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.float64())], names=["feature", "weight"])

    fitted = sample.groupBy("bag").applyInArrow(fit, "feature binary, weight double").collect()
    total: Counter = Counter()
    for feature, weight in fitted:
        total[bytes(feature)] += weight
    bags = sum(not feature for feature, _ in fitted)
    return {f: w / bags for f, w in total.items()}


def score_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float) -> DataFrame:
    """(doc_id, score, predicted): every row's probability of being toxic, and whether it reaches a half.

    ``confirmed`` names rows of ``docs`` that are known to be toxic, by doc_id,
    and ``prior`` is the share of toxic texts to expect, between 0 and 1.
    Without confirmed examples every score is the prior.  Only texts are
    looked at; a null text counts as empty.  Repeated and null ids are scored
    like any other row.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    weights = train(docs, confirmed, prior) or {b"": float(np.log(prior / (1 - prior)))}
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        score = WordScores(sent.value).of

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = np.array([score(t) for t in texts(batch)], np.float64)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])
        return apply

    return map_batches(id_and_text(docs), make, "doc_id long, score double, predicted int")
