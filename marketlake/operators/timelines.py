"""What products and sellers looked like over time.

Both reports need every product's or seller's moments in order.  One of them may
hold a large share of all, so they go through ranges (see ``ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import ordered

# An order without a delivery date is under way in these states.
UNDER_WAY = ("created", "approved", "invoiced", "processing", "shipped")


def price_changes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For every item line the last earlier price of its product, and when it sold for that.

    Copies count once.  Lines without a product or a known order are left out.  An
    earlier sale is a line of the same product, by any seller, bought strictly
    before and with a price; of several at one moment the highest price counts.
    """
    sold = orders.select("order_id", F.col("order_purchase_timestamp").alias("sold_at")).dropDuplicates(["order_id"])
    lines = items.where("product_id is not null").select("order_id", "order_item_id", "product_id", "price").dropDuplicates(
        ["order_id", "order_item_id"]).join(sold, "order_id")
    priced = F.when(~F.isnan("price"), F.col("price"))
    rows = ordered.in_ranges(lines.groupBy("product_id", "sold_at").agg(F.max(priced).alias("best")), "product_id", "sold_at")

    sale = F.when(F.col("best").isNotNull(), F.struct("sold_at", "best"))
    before = ordered.carried(rows, "product_id", {"sale": F.max(sale)}, {
        "carried": F.max("sale").over(ordered.earlier("product_id"))})
    last = F.max(sale).over(ordered.within("product_id", "sold_at").rowsBetween(ordered.FIRST, -1))
    found = rows.withColumn("last", last).join(before, [ordered.RANGE, "product_id"]).select(
        "product_id", "sold_at", F.coalesce("last", "carried").alias("earlier"))
    return lines.join(found, ["product_id", "sold_at"]).select(
        "order_id", "order_item_id", "product_id", "sold_at", "price",
        F.col("earlier.sold_at").alias("earlier_sold_at"), F.col("earlier.best").alias("earlier_price"))


def open_orders_peak(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The most orders that each seller had under way at the same moment, and when that was first so.

    Copies count once, and an order once per seller however many of its lines
    they have.  It is under way from its purchase until just before its
    delivery; without a delivery date for good, if its status says so, else
    never.  Sellers without such an order are left out.

    No two orders are compared: purchases add one, deliveries take one away, and
    the highest running total is the answer.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    going = F.lower(F.trim("order_status")).isin(*UNDER_WAY)
    spans = orders.where((delivered > bought) | (delivered.isNull() & going)).select(
        "order_id", bought.alias("start"), delivered.alias("end")).dropDuplicates(["order_id"])
    steps = items.select("order_id", "seller_id").distinct().join(spans, "order_id").select("seller_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s"))
    moments = steps.where("s.at is not null").groupBy("seller_id", F.col("s.at").alias("at")).agg(F.sum("s.step").alias("step"))
    rows = ordered.in_ranges(moments, "seller_id", "at")

    before = ordered.carried(rows, "seller_id", {"total": F.sum("step")}, {
        "carried": F.coalesce(F.sum("total").over(ordered.earlier("seller_id")), F.lit(0))})
    running = rows.withColumn("open", F.sum("step").over(ordered.within("seller_id", "at"))).join(before, [ordered.RANGE, "seller_id"])
    peak = F.max(F.struct((F.col("open") + F.col("carried")).alias("orders"), (-F.unix_micros("at")).alias("earliest")))
    return running.groupBy("seller_id").agg(peak.alias("peak")).select(
        "seller_id", F.col("peak.orders").alias("peak_orders"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start"))


PRICE_CHANGES_SQL = """
WITH l AS (
  SELECT i.order_id, i.order_item_id, i.product_id, o.sold_at, i.price
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items WHERE product_id IS NOT NULL) i
  JOIN (SELECT DISTINCT order_id, order_purchase_timestamp AS sold_at FROM shop_orders) o ON o.order_id = i.order_id
), m AS (
  SELECT product_id, sold_at, max(price) AS price FROM l WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL
)
SELECT l.*, m.sold_at AS earlier_sold_at, m.price AS earlier_price
FROM l ASOF LEFT JOIN m ON l.product_id = m.product_id AND l.sold_at > m.sold_at
"""

OPEN_ORDERS_PEAK_SQL = f"""
WITH o AS (
  SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_timestamp AS a, coalesce(o.order_delivered_customer_date, 'infinity') AS b
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_delivered_customer_date > o.order_purchase_timestamp
     OR (o.order_delivered_customer_date IS NULL AND lower(trim(o.order_status)) IN {UNDER_WAY})
), p AS (
  SELECT x.seller_id, x.a, count(DISTINCT y.order_id) AS open
  FROM o x JOIN o y ON y.seller_id = x.seller_id AND y.a <= x.a AND x.a < y.b GROUP BY ALL
)
SELECT seller_id, max(open) AS peak_orders, arg_min(a, (-open, a)) AS peak_start FROM p GROUP BY seller_id
"""
