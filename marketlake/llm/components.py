"""Connected components of a graph given as links between long ids.

The links of one task are first reduced to a spanning forest, so a dense group
of n linked ids leaves a task as at most n rows, not as all its pairs.  The
forests are then joined by alternating star operations (Kiveris et al.,
"Connected Components in MapReduce and Beyond"): every step points neighbours
at the smallest id known near them, until each component is one star.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def _forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent[x]
        return top

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    rows = [(node, root(node)) for node in parent]
    yield pd.DataFrame([r for r in rows if r[0] != r[1]], columns=["a", "b"], dtype="int64")


def spanning_forest(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) with the same components, a above b, reduced within each task."""
    return links.select("a", "b").mapInPandas(_forest, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: root is the component's smallest node.

    ``links`` has long columns a and b in any order, repeats and self-links
    allowed.  Nodes without a link to another node don't appear.
    """
    edges = stored(spanning_forest(links).distinct())
    before = _state(edges)
    while True:
        edges = stored(_point_at_smaller(_point_at_smallest(edges)))
        now = _state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal only when nothing moved."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _point_at_smallest(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest id around that node."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _point_at_smaller(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()
