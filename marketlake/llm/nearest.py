"""Approximate nearest neighbours: probed lists scanned with adaptive dimensions.

An index of k-means lists says where to look.  Within a list, distances are
computed over growing numbers of dimensions (Gao and Long, "High-Dimensional
Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations").  All vectors are rotated at random first, so any first
dimensions are a fair sample of the distance.  After each column block a
hypothesis test compares the partial distance, scaled up, with the k-th best
distance known so far, and drops candidates that are too far with near
certainty.  Only survivors get an exact distance, from the original vectors.

The centres are fitted on a bounded sample; every vector is in the index.  Long
lists are split into blocks, and so are their queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, stored
from .vectors import best_of_blocks, block_of, matrix, search_blocks, smallest, usable

# About this many vectors, chosen by a hash of their ids, fit the centres.
SAMPLE = 20_000
VECTORS_PER_LIST, MOST_LISTS = 400, 4_096
PROBED, LEAST_PROBED = 0.7, 8  # share of the lists that a query looks in, and how many at least
BLOCK, QUERY_BLOCK = 8_192, 1_024
COLUMNS = 16  # dimensions between two tests
TOGETHER = 64  # queries that are scanned at once
DOUBT = 2.1  # the test's critical value: the larger, the fewer neighbours are lost


def _rotation(width: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _scan(query_ids: np.ndarray, queries: np.ndarray, rotated_queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
          rotated: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the (places, distances) of its ``k`` nearest vectors.

    Some queries go through the column blocks together, so that a block's
    distances are one matrix product.  An abandoned candidate has an infinite
    partial distance, and those that all queries abandoned leave the scan.
    """
    width = vectors.shape[1]
    places = np.arange(len(ids))
    partial = np.where(ids == query_ids[:, None], np.inf, 0.0)
    edge = np.full(len(queries), np.inf)
    rounding = 1e-12 * (queries ** 2).sum(axis=1)  # equal vectors differ by this much at most after rotation
    for start in range(0, width, COLUMNS):
        if len(places) <= k:
            break
        end = min(start + COLUMNS, width)
        some, block = rotated_queries[:, start:end], rotated[places, start:end]
        partial += (block ** 2).sum(axis=1) + (some ** 2).sum(axis=1)[:, None] - 2 * some @ block.T
        # The nearest so far, measured exactly, bound the k-th best distance from above.
        near = np.argpartition(partial, k - 1, axis=1)[:, :k]
        exact = _squares(vectors[places[near]], queries[:, None])
        exact[np.isinf(np.take_along_axis(partial, near, axis=1))] = np.inf
        edge = np.minimum(edge, exact.max(axis=1))
        doubt = DOUBT / np.sqrt(end) if end < width else 1e-9
        partial[partial > (edge * (end / width) * (1 + doubt) ** 2 + rounding)[:, None]] = np.inf
        going = np.isfinite(partial).any(axis=0)
        places, partial = places[going], partial[:, going]
    for query, row in zip(queries, partial):
        alive = places[np.isfinite(row)]
        distances = np.sqrt(_squares(vectors[alive], query))
        best = smallest(distances, ids[alive], k)
        yield alive[best], distances[best]


def _search(queries: pa.Table, candidates: pa.Table, k: int, width: int):
    ids, vectors = candidates["vec_id"].to_numpy(), matrix(candidates["embedding"], width)
    query_ids, query_vectors = queries["vec_id"].to_numpy(), matrix(queries["embedding"], width)
    rotation = _rotation(width)
    rotated, rotated_queries = vectors @ rotation, query_vectors @ rotation
    found = []
    for start in range(0, len(query_ids), TOGETHER):
        some = slice(start, start + TOGETHER)
        nearest = _scan(query_ids[some], query_vectors[some], rotated_queries[some], ids, vectors, rotated, k)
        found += [(np.full(len(at), query_id), ids[at], distances) for query_id, (at, distances) in zip(query_ids[some], nearest)]
    return tuple(np.concatenate(part) for part in zip(*found))


def _centres(vectors: DataFrame, count: int) -> np.ndarray:
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, 1_000_000 * SAMPLE // count))
    lists = min(MOST_LISTS, -(-count // VECTORS_PER_LIST))
    sample = stored(chosen.select(array_to_vector("embedding").alias("features")))
    if lists < 2 or sample.count() < lists:
        return np.zeros((1, len(vectors.first()["embedding"])))
    return np.array(KMeans(k=lists, seed=7, maxIter=10, initSteps=2).fit(sample).clusterCenters())


def _nearest_lists(vectors: DataFrame, centres: np.ndarray, count: int) -> DataFrame:
    """Add ``lists``: the ``count`` lists whose centres are nearest, nearest first."""
    sent = vectors.sparkSession.sparkContext.broadcast(centres)

    def make():
        centres = sent.value
        norms = (centres ** 2).sum(axis=1)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = matrix(pa.chunked_array([batch.column("embedding")]), centres.shape[1])
            near = np.argsort(norms - 2 * rows @ centres.T, axis=1, kind="stable")[:, :count]
            lists = pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "embedding", "lists"])
        return apply

    return map_batches(vectors, make, "vec_id long, embedding array<double>, lists array<int>")


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int, probed: float = PROBED) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found by Euclidean distance, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` is a SQL condition on
    vec_id.  Every vector but those with the query's own id is a candidate;
    ``score`` is the distance of the original vectors in double precision.
    Vectors that are null, all zero, or hold null or non-finite components take
    no part, nor do rows without an id.  Missing components of shorter vectors
    count as zero.  A candidate with a repeated id counts once per row; of a
    repeated query the smallest row is searched for.  ``probed`` is the share
    of the lists that each query looks in: more finds more, at more cost.
    """
    rows = stored(usable(vectors).where(F.exists("embedding", lambda x: x != 0)))
    count, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "double(0) as score")
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    rows = rows.select("vec_id", padded.alias("embedding"))
    centres = _centres(rows, count)

    listed = stored(_nearest_lists(rows, centres, 1).select("vec_id", "embedding", F.col("lists")[0].alias("list")))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = stored(_nearest_lists(queries, centres, max(LEAST_PROBED, int(np.ceil(probed * len(centres))))).select(
        "vec_id", "embedding", F.explode("lists").alias("list")))
    # One row per list, of which there are at most MOST_LISTS: in how many blocks each side lies.
    sizes = F.broadcast(stored(listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(
        queries.groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("query_blocks")), "list")))
    dealt = listed.join(sizes, "list").select(
        "vec_id", "embedding", "list", block_of("vec_id", F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("query_blocks").cast("int") - 1)).alias("query_block"))
    asked = queries.join(sizes, "list").select(
        "vec_id", "embedding", "list", block_of("vec_id", F.col("query_blocks")).alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block"))
    found = search_blocks(asked, dealt, ["list", "block", "query_block"], "double", lambda q, c: _search(q, c, k, width))
    return best_of_blocks(found, k, F.asc("score"))
