"""Orders and revenue per hour, kept up to date while orders and their items stream in.

An order may arrive before or after its lines, and any of them late or twice.
Streaming operators with state take care of that: one drops copies, however far
apart they arrive, and a stream-stream join emits a line once its order is there,
whichever comes last.  What comes out of them only ever adds to an hour, so each
micro-batch adds its sums to the hours published before.

No watermark is set, as it would drop what arrives late.  The price is that the
ids of all orders and lines stay in the state store, which for large streams
should be RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import cleaning
from ..sources import entities as E
from .editions import Editions
from .sources import deliveries, file_stream

HOURS = "hour timestamp, orders bigint, revenue double"


class HourlySales:
    """The hours published under ``root``, one row each."""

    def __init__(self, spark: SparkSession, root: str):
        self.editions = Editions(spark, root, HOURS)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Publish the hours after a micro-batch, given the (hour, orders, revenue) that it adds."""
        rows = changes.select("hour", "orders", "revenue").unionByName(self.editions.before(batch_id))
        self.editions.publish(rows.groupBy("hour").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")), batch_id)

    def current(self) -> DataFrame:
        """The hours as of the newest complete micro-batch."""
        return self.editions.current().withColumn("revenue", F.round("revenue", 2))


def changes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(hour, orders, revenue) to add for every new order and every line whose order is known.

    Both inputs are streams of raw rows.  Orders count whatever their status.
    Lines with a null or NaN in any column are left out.
    """
    placed = orders.select("order_id", F.date_trunc("hour", "order_purchase_timestamp").alias("hour")).dropDuplicates(["order_id"])
    lines = cleaning.drop_incomplete(items).select(
        F.col("order_id").alias("of"), "order_item_id", (F.col("price") + F.col("freight_value")).alias("revenue")).dropDuplicates(
        ["of", "order_item_id"])
    sold = lines.join(placed, F.col("of") == F.col("order_id"))
    return placed.select("hour", F.lit(1).cast("long").alias("orders"), F.lit(0.0).alias("revenue")).unionByName(
        sold.select("hour", F.lit(0).cast("long").alias("orders"), "revenue"))


def maintain_hourly_sales(spark: SparkSession, landing: str, table: HourlySales, checkpoint: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; read results with ``table.current``."""
    orders, items = (file_stream(spark, deliveries(landing, e), e.schema, fmt, max_files_per_trigger) for e in (E.ORDERS, E.ORDER_ITEMS))
    writer = changes(orders, items).writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(table.add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


HOURLY_SALES_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, date_trunc('hour', order_purchase_timestamp) AS hour FROM shop_orders
), l AS (
  SELECT order_id, sum(price + freight_value) AS revenue FROM (
    SELECT DISTINCT * FROM order_items
    WHERE product_id IS NOT NULL AND seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL AND order_item_id IS NOT NULL
      AND price IS NOT NULL AND NOT isnan(price) AND freight_value IS NOT NULL AND NOT isnan(freight_value)
  ) GROUP BY order_id
)
SELECT hour, count(*) AS orders, round(coalesce(sum(revenue), 0), 2) AS revenue FROM o LEFT JOIN l ON l.order_id = o.order_id GROUP BY hour
"""
