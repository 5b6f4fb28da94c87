"""Ranked lexical search with range-maximum tables over posting lists.

Documents are scored like BM25, in whole numbers: a term's weight falls with the
documents that hold it, and its occurrences in a document count less the more
there are and the longer the document is.

Most documents never need a score.  Each block of documents has, for every term
of the queries, a posting list of impacts with a sparse table that answers "what
is the highest impact between these documents, and where?" in two look-ups.  The
sum of these answers over a query's terms bounds every score in an interval of
documents.  The search goes on best first: it takes the intervals with the
highest bounds, scores the document of highest impact in each, and splits them
there.  When no bound reaches the k-th best score, the rest is done with.

A block is one Arrow batch of a task, and a task carries its best scores from
block to block.  Texts are read once per ``ITEMS_TOGETHER`` queries and never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, stored, terms, texts
from .vectors import best_of_blocks, block_of, smallest

# Queries whose terms are sent to the tasks together.
ITEMS_TOGETHER = 5_000
# Postings of a block: its tables take about 100 bytes for each.
BLOCK_POSTINGS = 1_000_000
# Intervals split at once: few at first, while every score found may still raise the bar.
FIRST_STEP, LARGEST_STEP = 16, 2_048

_NONE = np.iinfo(np.int32).max  # number of all terms that no query has


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, occurrences: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to the score of documents with ``length`` terms, of ``total`` in all."""
    slowdown = 10 + 90 * length * documents // total
    return weights * (1_000_000_000 * occurrences // (1_000 * occurrences + 8 * slowdown))


class Postings:
    """Posting lists of one block of documents, numbered from 0, with their range maxima.

    ``term``, ``doc`` and ``impact`` have one value per posting.  Lists lie one
    behind the other; a table entry holds an impact and, in its lower bits, the
    document that has it.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, documents: int):
        self._bits = max(1, int(documents).bit_length())
        keys = term.astype(np.int64) << self._bits | doc
        order = np.argsort(keys, kind="stable")
        self._keys = np.r_[keys[order], np.iinfo(np.int64).max]
        level = np.r_[impact[order] << self._bits | doc[order], 0]
        self._levels = [level]
        longest = int(np.bincount(term).max(initial=1))
        for step in (1 << i for i in range(longest.bit_length() - 1)):
            wider = level.copy()
            np.maximum(level[:-step], level[step:], out=wider[:-step])
            self._levels.append(level := wider)
        self._table = np.concatenate(self._levels)
        # The power of two to look up for a range of each length.
        self._level_of = np.maximum(np.frexp(np.arange(longest + 1))[1] - 1, 0)

    def _highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Highest table entry of every range of postings; 0 if it is empty."""
        size = end - start
        level = self._level_of[size]
        at = level * len(self._keys) + start
        found = np.maximum(self._table[at], self._table[at + size - (1 << level)])
        return np.where(size > 0, found, 0)

    def best(self, wanted: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) with the ``k`` highest scores for the terms ``wanted``, ties to the smaller document.

        Documents that score below ``least`` may be left out, and those that score 0 are.
        """
        base = wanted.astype(np.int64) << self._bits
        start = np.searchsorted(self._keys, base)[None, :]
        end = np.searchsorted(self._keys, base + (1 << self._bits))[None, :]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least, step = max(least, 1), FIRST_STEP
        highest = self._highest(start, end)
        bound = (highest >> self._bits).sum(axis=1)
        while len(bound) and bound.max() >= least:
            if len(bound) > step:
                first = np.argpartition(-bound, step - 1)
                now, later = first[:step], first[step:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            # Score the document of highest impact in each interval, and split there.
            doc = highest[now].max(axis=1) & ((1 << self._bits) - 1)
            key = base + doc[:, None]
            at = np.searchsorted(self._keys, key)
            has = self._keys[at] == key
            docs = np.r_[docs, doc]
            scores = np.r_[scores, np.where(has, self._levels[0][at] >> self._bits, 0).sum(axis=1)]
            if len(docs) > k:
                kept = smallest(-scores, docs, k)
                docs, scores = docs[kept], scores[kept]
                least = max(least, int(scores[-1]))
            new_start, new_end = np.r_[start[now], at + has], np.r_[at, end[now]]
            new_highest = self._highest(new_start, new_end)
            new_bound = (new_highest >> self._bits).sum(axis=1)
            old, new = later[bound[later] >= least], new_bound >= least
            start, end = np.r_[start[old], new_start[new]], np.r_[end[old], new_end[new]]
            highest, bound = np.r_[highest[old], new_highest[new]], np.r_[bound[old], new_bound[new]]
            step = min(2 * step, LARGEST_STEP)
        kept = smallest(-scores, docs, k)
        kept = kept[scores[kept] > 0]
        return docs[kept], scores[kept]


class _Numbers(dict):
    """Term numbers; terms that no query has share one."""

    def __missing__(self, term: bytes) -> int:
        return _NONE


def query_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, occurrences): the numbered terms that every document holds, and how often."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def make():
        number = _Numbers(sent.value).__getitem__

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            for text in texts(batch):
                words = terms(text)
                held, often = np.unique(np.fromiter(map(number, words), np.int32, len(words)), return_counts=True)
                known = len(held) - (len(held) > 0 and held[-1] == _NONE)
                found.append((len(words), held[:known], often[:known]))
            ends = np.cumsum([0, *(len(f[1]) for f in found)]).astype(np.int32)
            columns = [np.concatenate([f[i] for f in found] or [[]]).astype(np.int32) for i in (1, 2)]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.int64()),
                 *[pa.ListArray.from_arrays(pa.array(ends), pa.array(c)) for c in columns]],
                names=["doc_id", "length", "terms", "occurrences"])
        return apply

    return map_batches(docs, make, "doc_id long, length long, terms array<int>, occurrences array<int>")


def _holding(postings: DataFrame, count: int) -> np.ndarray:
    """For each of ``count`` terms the number of documents that hold it; every task sums its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=count)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "held"])

    found = postings.select("terms").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held")).collect()
    out = np.zeros(count, np.int64)
    for term, held in found:
        out[term] = held
    return out


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most ``BLOCK_POSTINGS`` postings, or of one document."""
    ends = batch.column("terms").offsets.to_numpy()
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_POSTINGS, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _search(postings: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, total: int,
            k: int) -> DataFrame:
    """(query_id, vec_id, score): the best ``k`` documents that each task has for every query."""
    sent = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for block in (b for batch in batches for b in _blocks(batch)):
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")  # so that ties go to the smaller id
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            counts = np.diff(block.column("terms").offsets.to_numpy())
            term = block.column("terms").flatten().to_numpy()
            if not len(term):
                continue
            length = np.repeat(block.column("length").to_numpy(), counts)
            impact = impacts(weights[term], block.column("occurrences").flatten().to_numpy().astype(np.int64), length, documents, total)
            lists = Postings(term, np.repeat(place, counts), impact, len(ids))
            for i, (_, wanted) in enumerate(queries):
                known, scores = best[i]
                found, values = lists.best(wanted, k, int(scores[-1]) if len(scores) == k else 0)
                if len(found):
                    known, scores = np.r_[known, ids[order[found]]], np.r_[scores, values]
                    kept = smallest(-scores, known, k)
                    best[i] = known[kept], scores[kept]
        owner = np.repeat([q for q, _ in queries], [len(b[0]) for b in best]).astype(np.int64)
        columns = [np.concatenate([b[i] for b in best]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (owner, *columns)], names=["query_id", "vec_id", "score"])

    return postings.mapInArrow(run, "query_id long, vec_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for every item, ties to the smaller doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text; an item is the set
    of its terms.  Documents that share no weighted term with an item don't
    appear, so an item without terms has no rows; nor have items without an
    id.  Null texts have no terms, and documents without an id count in the
    statistics but can't be found.  Repeated documents each take a rank; of
    items with equal ids the one with the greatest text is searched for.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.max(F.col("text").cast("string")).alias("text"))
    items = stored(items.withColumn("block", block_of("item_id", -(-items.count() // ITEMS_TOGETHER) or 1)))
    found = None
    for block in sorted(r[0] for r in items.select("block").distinct().collect()):
        numbers: dict[bytes, int] = {}
        queries = []
        for item_id, text in items.where(F.col("block") == block).select("item_id", "text").toLocalIterator():
            held = {numbers.setdefault(t, len(numbers)) for t in terms(text or "")}
            queries.append((item_id, np.array(sorted(held), np.int32)))
        postings = stored(query_terms(docs, numbers))
        documents, total = postings.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        weights = np.array([weight(documents, int(n)) for n in _holding(postings, len(numbers))], np.int64)
        best = _search(postings.where("doc_id is not null"), queries, weights, documents, total or 1, k)
        found = best if found is None else found.union(best)
    if found is None:
        return items.selectExpr("item_id", "1 as rank", "item_id as doc_id", "item_id as score")
    return best_of_blocks(found, k, F.desc("score")).withColumnsRenamed({"query_id": "item_id", "vec_id": "doc_id"})
