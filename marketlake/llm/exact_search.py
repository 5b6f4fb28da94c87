"""Exact top-k search by inner product, term at a time.

Each dimension is a term with a posting for every vector that has weight in it.
A query scatters its own weight times the postings' weights into an array with
one score per vector, dimension after dimension; partition selection then finds
the best of the array.

The vectors stay where they are.  Queries are sent to them in blocks of bounded
size, and every task scans its own vectors a block at a time.  Only the best k
results per query leave a task and are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored
from .vectors import best_of_blocks, block_of, matrix, smallest, usable

QUERY_BLOCK, CANDIDATE_BLOCK = 8_192, 8_192


def postings(weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For every dimension the vectors with weight in it, and these weights.

    A dimension that at least a quarter of the vectors use is kept whole,
    which scatters faster.
    """
    out = []
    for column in np.ascontiguousarray(weights.T):
        at = np.flatnonzero(column)
        out.append((at, column[at]) if 4 * len(at) < len(column) else (slice(None), column))
    return out


def _search(query_ids: np.ndarray, queries: np.ndarray, candidates: pa.Table, k: int) -> pa.RecordBatch:
    """The ``k`` best of some candidates for each query."""
    ids = candidates["vec_id"].to_numpy()
    terms = postings(matrix(candidates["weights"]).astype(np.int64))
    found = [(np.zeros(0, np.int64),) * 3]
    for query_id, query in zip(query_ids, queries):
        scores = np.zeros(len(ids), np.int64)
        for weight, (at, of_vectors) in zip(query, terms):
            if weight:
                scores[at] += weight * of_vectors
        others = np.flatnonzero(ids != query_id)
        best = others[smallest(-scores[others], ids[others], k)]
        found.append((np.full(len(best), query_id), ids[best], scores[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], names=["query_id", "vec_id", "score"])


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches put together to tables of at least ``size`` rows, but for the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _scan(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) from every task's vectors, for one block of queries."""
    block = queries.toArrow()
    sent = rows.sparkSession.sparkContext.broadcast((block["vec_id"].to_numpy(), matrix(block["weights"]).astype(np.int64)))
    size = CANDIDATE_BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in _blocks(batches, size):
            yield _search(*sent.value, candidates, k)

    return rows.mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: str, k: int, scale: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest scores, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` is a SQL condition on
    vec_id.  Components become the integers floor(scale * x), and the score is
    their inner product; missing components of shorter vectors count as zero.
    Every vector but those with the query's own id is a candidate.  Vectors
    that are null or hold null or non-finite components take no part, nor do
    rows without an id.  A candidate with a repeated id counts once per row; of
    a repeated query the smallest row is searched for.
    """
    weights = F.transform("embedding", lambda x: F.floor(x * scale))
    rows = stored(usable(vectors).select("vec_id", weights.alias("weights")))
    queries = stored(rows.where(is_query).groupBy("vec_id").agg(F.min("weights").alias("weights")))
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    found = [_scan(rows, queries.where(block_of("vec_id", blocks) == n), k) for n in range(blocks)]
    return best_of_blocks(reduce(DataFrame.union, found), k, F.desc("score"))
