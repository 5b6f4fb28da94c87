"""What the vector searches share: clean vectors, blocks of bounded size, and merging."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows whose vector is there and has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of an array column as one matrix; shorter rows end in zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    width = max(width, int(sizes.max(initial=0)))
    values = rows.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(rows), width)
    out = np.zeros((len(rows), width))
    out[np.repeat(np.arange(len(rows)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def block_of(key: str | Column, blocks: int | Column) -> Column:
    """A block number from 0 to ``blocks`` - 1 by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(blocks) if isinstance(blocks, int) else blocks).cast("int")


def search_blocks(queries: DataFrame, candidates: DataFrame, keys: list[str], score: str,
                  search: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Run ``search`` on every pair of a query block and a candidate block with equal ``keys``.

    It returns query ids, vector ids and scores (of SQL type ``score``).
    """
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search(left, right) if len(left) and len(right) else (np.zeros(0, np.int64),) * 3
        kind = pa.float64() if score == "double" else pa.int64()
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2]).cast(kind)],
                        names=["query_id", "vec_id", "score"])

    return queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        run, f"query_id long, vec_id long, score {score}")


def best_of_blocks(found: DataFrame, k: int, best: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's first ``k`` rows by ``best``, ties to the smaller vec_id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def smallest(values: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest values, ties to the smaller id, in that order."""
    if len(values) > k:
        edge = np.partition(values, k - 1)[k - 1]
        below, equal = np.flatnonzero(values < edge), np.flatnonzero(values == edge)
        missing = k - len(below)
        if len(equal) > missing:
            equal = equal[np.argpartition(ids[equal], missing - 1)[:missing]]
        places = np.r_[below, equal]
    else:
        places = np.arange(len(values))
    return places[np.lexsort((ids[places], values[places]))]
