"""Orders that are overdue, while versions of orders stream in.

The clock is the latest purchase that has arrived.  An order becomes overdue when
the clock passes its estimated date, which needs no row of its own; so what is
stored are the orders, and the report is drawn from them and the clock.

Versions may arrive in any order and again, which rules out watermarks: they
would drop an old order's late rows.  Instead the current version of every order
is kept in buckets (see ``CurrentRows``), apart by what may still come of it:

* ``late``: delivered after the estimated date, and so in the report;
* ``waiting``: under way, and in the report once the clock says so;
* ``settled``: neither.  A later version can still change that, time can't.

The report reads the first two kinds only, whatever has been settled over the years.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.timelines import UNDER_WAY
from ..sources import entities as E
from ..sources.current_rows import CurrentRows
from .editions import Editions
from .sources import file_stream

COLUMNS = ("order_id", "customer_id", "order_status", "order_estimated_delivery_date", "order_delivered_customer_date")
VERSIONS = T.StructType([*E.ORDERS.schema.fields, T.StructField("version", T.IntegerType())])


class OverdueOrders:
    """The current orders under ``root``, in ``buckets``, and the clock."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
        under_way = delivered.isNull() & F.lower(F.trim("order_status")).isin(*UNDER_WAY)
        kind = F.when(delivered > estimated, "late").when(under_way, "waiting").otherwise("settled")
        self.spark = spark
        self.orders = CurrentRows(spark, posixpath.join(root, "orders"), key="order_id", buckets=buckets, kind=kind)
        self.clock = Editions(spark, posixpath.join(root, "clock"), "clock timestamp")

    def apply_batch(self, versions: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of order versions.  Running it again changes nothing."""
        versions.persist()
        try:
            self.orders.merge(versions)
            arrived = versions.select(F.col("order_purchase_timestamp").alias("clock")).unionByName(self.clock.before(batch_id))
            self.clock.publish(arrived.agg(F.max("clock").alias("clock")), batch_id)
        finally:
            versions.unpersist()

    def report(self) -> DataFrame:
        """The orders that are overdue by now."""
        orders = self.orders.current("late", "waiting")
        if orders is None:
            return self.spark.createDataFrame([], E.ORDERS.schema).select(*COLUMNS)
        now = self.clock.current().first()["clock"]
        delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
        return orders.where(delivered.isNotNull() | (estimated < F.lit(now))).select(*COLUMNS)


def maintain_overdue_orders(spark: SparkSession, folder: str, table: OverdueOrders, checkpoint: str, fmt: str = "parquet",
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from files of order versions in ``folder``; read results with ``table.report``."""
    stream = file_stream(spark, folder, VERSIONS, fmt, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.apply_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
