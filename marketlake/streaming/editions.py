"""Small tables that a stream publishes anew with every micro-batch."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import path_exists

# A reader of an edition has so many micro-batches before its folder is written again.
KEPT = 10


class Editions:
    """Editions under ``root`` of a table with the columns ``schema``, one for each micro-batch.

    A batch that runs again after a crash starts from the edition before it and
    replaces its own, so nothing counts twice.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, batch_id: int) -> str:
        return posixpath.join(self.root, str(batch_id % KEPT))

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(*paths)

    def before(self, batch_id: int) -> DataFrame:
        """The edition that a micro-batch starts from."""
        if not batch_id:
            return self.spark.createDataFrame([], self.schema)
        return self._read(self._path(batch_id - 1)).where(F.col("batch") == batch_id - 1).drop("batch")

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Write the edition of a micro-batch as one file; only its finished rows meet in one task."""
        rows.withColumn("batch", F.lit(batch_id).cast("long")).repartition(1).write.mode("overwrite").parquet(self._path(batch_id))

    def current(self) -> DataFrame:
        """The newest complete edition."""
        done = [p for p in map(self._path, range(KEPT)) if path_exists(self.spark, posixpath.join(p, "_SUCCESS"))]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        newest = self._read(*done).agg(F.max("batch")).first()[0]
        return self._read(*done).where(F.col("batch") == newest).drop("batch")
