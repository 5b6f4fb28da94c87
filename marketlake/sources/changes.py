"""What changed between two full deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def delivery_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows that two deliveries don't hold equally often, with ``copies_before``, ``copies_after`` and ``change``.

    All columns must agree for two rows to be equal, null being equal to null.
    ``change`` is 'added' where the earlier delivery has no row with the same
    ``key``, 'removed' where the later one has none, else 'changed': such a key
    shows its old rows and its new ones.  Taking away the copies before and
    adding those after turns one delivery into the other.

    Rows are counted, not compared in pairs or sorted, and copies are added up
    before they are shuffled.
    """
    columns = before.columns
    both = before.withColumn("_later", F.lit(0)).unionByName(after.withColumn("_later", F.lit(1)))
    counts = both.groupBy(*columns).agg(F.count_if(F.col("_later") == 0).alias("copies_before"), F.sum("_later").alias("copies_after"))
    same_key = Window.partitionBy(key)
    change = F.when(F.max("copies_before").over(same_key) == 0, "added").when(F.max("copies_after").over(same_key) == 0, "removed")
    return counts.withColumn("change", change.otherwise("changed")).where("copies_before != copies_after")
