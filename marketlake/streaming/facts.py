"""Order facts maintained incrementally while the five entities stream in.

An item's payment, review, order or customer may arrive before or after it,
and left joins cannot take back a row once emitted.  So the clean rows of all
entities are stored in buckets by a hash of their order id, and a micro-batch
joins anew exactly those buckets that it touches:

* those of its new items, payments, reviews and orders;
* those of stored orders whose customer has just arrived.

The facts are published in the same buckets, and only touched ones are
replaced.  A bucket always holds everything that has arrived for its orders,
so no provisional row survives in it.  A batch that is replayed after a crash
replaces its own rows and writes the same buckets again, so nothing is doubled.

Every batch adds files, so old batches are merged: each run of ``MERGED``
batches into one span, each run of as many spans into a longer one, and so on.
Which spans a batch reads follows from its number alone, and a span is only
built from batches that are complete, so a replay builds it again unchanged.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import cleaning, facts
from ..sources import entities as E
from ..sources.files import path_exists
from .sources import deliveries, file_stream

MERGED = 16
_BUCKET, _SPAN = "bucket", "span"
_BY_ORDER = (E.ORDERS, E.ORDER_ITEMS, E.PAYMENTS, E.REVIEWS)


class FactsState:
    """Stored entities under ``root`` and the facts published in ``published``.

    ``buckets`` is fixed when a stream first starts: choose it so that the rows
    of one bucket make a few tasks' work.  So is ``merged``, the number of
    batches or spans that are merged at a time.
    """

    def __init__(self, spark: SparkSession, root: str, published: str, buckets: int = 64, merged: int = MERGED):
        self.spark = spark
        self.root = root.rstrip("/")
        self.published = published
        self.buckets = buckets
        self.merged = merged

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _path(self, name: str, level: int, number: int) -> str:
        """Folder of a span; those of level 0 are single batches."""
        return posixpath.join(self.root, name, f"{_SPAN}={level}-{number}")

    def spans(self, batch_id: int) -> list[tuple[int, int]]:
        """(level, number) of the spans that hold all batches up to ``batch_id``, the oldest first."""
        found, start, level = [], 0, 0
        while self.merged ** (level + 1) <= batch_id:
            level += 1
        for level in range(level, -1, -1):
            size = self.merged ** level
            while start + size <= batch_id:
                found.append((level, start // size))
                start += size
        return [*found, (0, batch_id)]

    def _store(self, rows: DataFrame, path: str) -> None:
        """Store rows, which have a bucket, in place of those of an earlier try."""
        rows.repartition(_BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(_BUCKET).parquet(path)

    def _read(self, name: str, schema: T.StructType, spans: list[tuple[int, int]]) -> DataFrame:
        with_bucket = T.StructType([*schema.fields, T.StructField(_BUCKET, T.IntegerType())])
        paths = [self._path(name, *span) for span in spans]
        return self.spark.read.schema(with_bucket).option("basePath", posixpath.join(self.root, name)).parquet(*paths).select(
            *with_bucket.names)

    def _stored(self, name: str, schema: T.StructType, buckets: list[int], batch_id: int) -> DataFrame:
        """Rows of some buckets stored up to a batch; files of other buckets are not read."""
        return self._read(name, schema, self.spans(batch_id)).where(F.col(_BUCKET).isin(buckets)).drop(_BUCKET)

    def _merge(self, name: str, schema: T.StructType, batch_id: int) -> None:
        """Build the spans that end right before a batch."""
        level = 1
        while batch_id and batch_id % self.merged ** level == 0:
            number = batch_id // self.merged ** level - 1
            parts = [(level - 1, number * self.merged + i) for i in range(self.merged)]
            self._store(self._read(name, schema, parts), self._path(name, level, number))
            level += 1

    def _numbers(self, rows: DataFrame, column: str = _BUCKET) -> list[int]:
        """Distinct bucket numbers, of which there are at most ``buckets``."""
        return sorted(r[0] for r in rows.select(column).distinct().collect())

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of envelopes and publish the facts that it changes."""
        batch.persist()
        try:
            new = {e.key: cleaning.clean(e, batch.where(F.col("entity") == e.key).select(f"{e.key}.*")) for e in E.CORE}
            by_customer = new["orders"].select(
                "customer_id", self._bucket("order_id").alias("order_bucket"), self._bucket("customer_id").alias(_BUCKET))
            customers = new["customers"].withColumn(_BUCKET, self._bucket("customer_id"))
            by_order = {e.key: new[e.key].withColumn(_BUCKET, self._bucket("order_id")) for e in _BY_ORDER}
            # Six small tables that don't depend on each other: store them as concurrent jobs.
            tables = by_order | {"customer_orders": by_customer.distinct(), "customers": customers}
            with ThreadPoolExecutor(max_workers=len(tables)) as pool:
                merged = [pool.submit(self._merge, name, rows.drop(_BUCKET).schema, batch_id) for name, rows in tables.items()]
                stored = [pool.submit(self._store, rows, self._path(name, 0, batch_id)) for name, rows in tables.items()]
                numbers = [pool.submit(self._numbers, rows) for rows in by_order.values()]
                for job in merged + stored:
                    job.result()
                touched = {b for found in numbers for b in found.result()}
            if arrived := self._numbers(customers):
                waiting = self._stored("customer_orders", by_customer.drop(_BUCKET).schema, arrived, batch_id)
                touched.update(self._numbers(waiting.join(customers, "customer_id", "left_semi"), "order_bucket"))
            if touched:
                self._publish({e.key: new[e.key].schema for e in E.CORE}, sorted(touched), batch_id)
        finally:
            batch.unpersist()

    def _publish(self, schemas: dict[str, T.StructType], touched: list[int], batch_id: int) -> None:
        t = {e.key: self._stored(e.key, schemas[e.key], touched, batch_id) for e in _BY_ORDER}
        buyers = self._numbers(t["orders"].select(self._bucket("customer_id").alias(_BUCKET)))
        customers = self._stored("customers", schemas["customers"], buyers, batch_id)
        current = facts.order_facts(t["order_items"], t["payments"], t["reviews"], t["orders"], customers)
        (current.withColumn(_BUCKET, self._bucket("order_id")).repartition(_BUCKET).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(_BUCKET).parquet(self.published))

    def current(self) -> DataFrame:
        """The published order facts."""
        schema = facts_schema(self.spark)
        if not path_exists(self.spark, self.published):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.published).select(*facts.FACT_COLUMNS)


def facts_schema(spark: SparkSession) -> T.StructType:
    """The schema of order facts, derived from the join itself."""
    empty = {e.key: cleaning.clean(e, spark.createDataFrame([], e.schema)) for e in E.CORE}
    return facts.order_facts(
        empty["order_items"], empty["payments"], empty["reviews"], empty["orders"], empty["customers"]
    ).schema


def envelopes(
    spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The five raw streams as one stream of (entity, one struct per entity)."""
    parts = []
    for e in E.CORE:
        stream = file_stream(spark, deliveries(landing, e), e.schema, fmt, max_files_per_trigger)
        parts.append(stream.select(F.lit(e.key).alias("entity"), F.struct(*stream.columns).alias(e.key)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def maintain_order_facts(
    spark: SparkSession,
    landing: str,
    state: FactsState,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental facts stream; read results with ``state.current``."""
    stream = envelopes(spark, landing, fmt, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: state.apply_batch(batch, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
