"""Working through each key's rows in order when one key may hold most of them.

A window function takes all rows of a key to one task.  Here rows are dealt out
in ranges of (key, order) instead, so that a large key spans many tasks.  Steps
run within a range; what the ranges before it leave behind - a last value, a
running total - is carried over from one small row per range and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..plans.session import ensure_checkpoint_dir

RANGE = "_range"
FIRST = Window.unboundedPreceding


def in_ranges(rows: DataFrame, key: str, order: str) -> DataFrame:
    """``rows`` in ranges of ``key`` and ``order``, numbered in ascending order in ``_range``.

    Stored, since the ranges must be the same whenever they are read.  Rows equal
    in both columns share a range, so sum them up first where there may be many.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.repartitionByRange(key, order).checkpoint(eager=True).withColumn(RANGE, F.spark_partition_id())


def within(key: str, order: str) -> Window:
    """A window over a key's rows in one range."""
    return Window.partitionBy(RANGE, key).orderBy(order)


def carried(ranges: DataFrame, key: str, left: dict[str, Column], before: dict[str, Column]) -> DataFrame:
    """One row per range and key with what the key's earlier ranges leave behind.

    ``left`` has aggregates over the rows of one range; ``before`` turns them
    into values over the earlier ranges, by window functions over ``earlier``.
    """
    return ranges.groupBy(RANGE, key).agg(*[c.alias(name) for name, c in left.items()]).select(
        RANGE, key, *[c.alias(name) for name, c in before.items()])


def earlier(key: str) -> Window:
    """A window over a key's ranges before the current one."""
    return Window.partitionBy(key).orderBy(RANGE).rowsBetween(FIRST, -1)
