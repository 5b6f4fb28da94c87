"""Dense integer ids for string keys, in key order, at any scale.

The recommender needs 32-bit integer user ids.  ``dense_index`` gives every
distinct non-null key the number of distinct keys sorting before it (ascending
byte order), so ids run 0..n-1 without gaps whatever the partitioning:

1. Range-partition the distinct keys and sort each partition.  Keys are
   distinct, so range partitions are balanced whatever the skew of the rows
   they came from; adaptive execution may merge neighbouring ranges of a
   small input, which keeps the partitions in key order.
2. Checkpoint that result (a reliable checkpoint in the session's checkpoint
   folder), so that counting and numbering see the same partitions and a lost
   executor cannot move a key between them.
3. Count keys per partition - one small row per partition - and turn the
   counts into running offsets.  The offsets table has exactly one row per
   partition, so broadcasting it is bounded by the partition count.
4. Id = partition offset + position inside the partition.  The position is the
   low 33 bits of ``monotonically_increasing_id`` (its documented layout: the
   partition index in the upper bits, the record number within the partition
   in the lower 33), read over the checkpointed, sorted partitions.

No key ever goes through the driver, and the only unpartitioned window runs
over the one-row-per-partition offsets.  More than 2**31 distinct keys raise
an error (the ids are 32-bit, as ALS requires) rather than wrap around.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..plans.session import ensure_checkpoint_dir

_RECORD_BITS = 33


def dense_index(
    df: DataFrame, key: str, out: str = "cid", num_partitions: int | None = None
) -> DataFrame:
    """Map each distinct non-null ``key`` of ``df`` to a dense int id ``out``."""
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    if num_partitions:
        ranged = keys.repartitionByRange(num_partitions, F.col(key).asc())
    else:
        # Without a fixed count, adaptive execution may merge neighbouring
        # ranges into fewer partitions, which keeps them ordered.
        ranged = keys.repartitionByRange(F.col(key).asc())
    ranged = ranged.sortWithinPartitions(key)
    stable = ranged.checkpoint(eager=True)

    tagged = stable.select(
        key,
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))).alias("_pos"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: an unpartitioned window over it is bounded by n.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_pos")).cast("int").alias(out)
    )


def dense_index_sql(relation: str, key: str, out: str = "cid") -> str:
    """The same ids as DuckDB SQL: row number over the sorted distinct keys."""
    return (
        f"SELECT {key}, CAST(row_number() OVER (ORDER BY {key}) - 1 AS INTEGER) AS {out} "
        f"FROM (SELECT DISTINCT {key} FROM {relation} WHERE {key} IS NOT NULL)"
    )
