"""Marketplace sales and delivery reports over the raw exports.

Copies of a row count once in every report.  Where a figure allows it, rows
are summed per key before the join, so that a corporate customer or a large
seller arrives as one row; otherwise the join spreads hot keys (see ``skew``).
Every aggregate is partial-then-final, so no group is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import skew
from ..functions.columns import lenient_int, lenient_int_sql

# Percentiles are off by at most this share of a state's orders, in rank.
PERCENTILE_ERROR = 0.001


def category_revenue(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item lines, distinct orders, revenue and freight per product category.

    ``items`` are complete raw item lines; lines equal in order_id and
    order_item_id are copies and count once.  Money totals are rounded to
    cents.  Products without a category - or missing from the product table -
    form the group with a null local name; categories without a translation
    keep a null English name.  Largest revenue first.
    """
    hot = skew.hot_key_shares({"items": items.select("product_id")})["items"]
    lines = (
        items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    )
    categories = products.select("product_id", "product_category_name")
    named = skew.left_join(lines, categories, "product_id", hot, F.xxhash64("order_id"))
    return (
        named.groupBy("product_category_name")
        .agg(
            F.sum("lines").alias("item_lines"),
            F.count_distinct("order_id").alias("orders"),
            F.round(F.sum("price"), 2).alias("revenue"),
            F.round(F.sum("freight"), 2).alias("freight"),
        )
        .join(translation, "product_category_name", "left")
        .select("product_category_name", "product_category_name_english", "item_lines", "orders", "revenue", "freight")
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_category_name").asc_nulls_first())
    )


def _delivery_days() -> Column:
    delivered, bought = (F.col(c).cast("double") for c in ("order_delivered_customer_date", "order_purchase_timestamp"))
    return (delivered - bought) / 86400.0


def _delivered(orders: DataFrame) -> DataFrame:
    """Orders with a delivery date that isn't before the purchase, copies once."""
    return orders.where(F.col("order_delivered_customer_date") >= F.col("order_purchase_timestamp")).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).dropDuplicates(["order_id"])


def _customer_states(customers: DataFrame) -> DataFrame:
    """One row per customer id with its state, trimmed and in upper case; an empty state is null."""
    state = F.upper(F.trim("customer_state"))
    return customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.when(state != "", state)).alias("customer_state"))


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, late deliveries and mean delivery days per customer state.

    An order counts once however often its row is repeated.  It is delivered
    when its status reads 'delivered' (case and surrounding spaces ignored)
    and it has a delivery date; orders recorded as delivered before their
    purchase are wrong and left out.  An order is late when delivered after the
    estimated date.  The state is the customer's, trimmed and upper-cased;
    orders whose customer or state is unknown form the null group.  Most
    deliveries first.
    """
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    per_customer = (
        _delivered(orders).where(F.lower(F.trim("order_status")) == "delivered").groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late"), F.sum(_delivery_days()).alias("days"))
    )
    return (
        per_customer.join(_customer_states(customers), "customer_id", "left").groupBy("customer_state")
        .agg(F.sum("delivered").alias("delivered_orders"), F.sum("late").alias("late_orders"), F.sum("days").alias("days"))
        .select(
            "customer_state", "delivered_orders", "late_orders",
            (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
            (F.col("days") / F.col("delivered_orders")).alias("mean_delivery_days"),
        )
        .orderBy(F.col("delivered_orders").desc(), F.col("customer_state").asc_nulls_first())
    )


def delivery_delay_median(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Median and 90th percentile of the days from purchase to delivery, per customer state.

    Every order with a delivery date counts, whatever its status, except those
    recorded as delivered before their purchase.  States are read as in
    ``delivery_delay_by_state``.  Percentiles come from mergeable sketches, so
    no state is gathered in one task; their rank is off by at most
    ``PERCENTILE_ERROR`` of the state's orders.
    """
    hot = skew.hot_key_shares({"orders": orders.select("customer_id")})["orders"]
    delivered = _delivered(orders).select("order_id", "customer_id", _delivery_days().alias("days"))
    placed = skew.left_join(delivered, _customer_states(customers), "customer_id", hot, F.xxhash64("order_id"))
    days = F.percentile_approx("days", [0.5, 0.9], int(1 / PERCENTILE_ERROR))
    return placed.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), days.alias("days")).select(
        "customer_state", "orders", F.col("days")[0].alias("median_days"), F.col("days")[1].alias("p90_days"))


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Item lines, orders, revenue, late shipping and review score per seller.

    Inputs are the raw exports.  Repeated rows are copies and count once.  A
    line is shipped when its order has a carrier date, and late when that
    date is after the line's shipping limit.  Revenue sums the lines' prices
    (null and NaN skipped), rounded to cents.  The review score is the mean
    lenient score of the reviews of the seller's orders, each review counted
    once per seller and order however many of the seller's lines the order
    holds.  Largest revenue first.

    Items are read and dealt out by order once; removing copies, both joins and
    the sums per seller and order all use that partitioning.
    """
    lines = items.select("order_id", "order_item_id", "seller_id", "shipping_limit_date", "price").repartition(
        "order_id").distinct()
    carrier = orders.groupBy("order_id").agg(F.max("order_delivered_carrier_date").alias("shipped"))
    score = lenient_int("review_score", reviews.schema["review_score"].dataType)
    scores = reviews.select("order_id", "review_id", score.alias("score")).repartition("order_id").distinct().groupBy(
        "order_id").agg(F.sum("score").alias("score_sum"), F.count("score").alias("scores"))
    per_order = lines.join(carrier, "order_id", "left").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(~F.isnan("price"), F.col("price"))).alias("price"),
        F.count("shipped").alias("shipped"), F.count_if(F.col("shipped") > F.col("shipping_limit_date")).alias("late"))
    return (
        per_order.join(scores, "order_id", "left").groupBy("seller_id")
        .agg(
            F.sum("lines").alias("item_lines"), F.count(F.lit(1)).alias("orders"), F.round(F.sum("price"), 2).alias("revenue"),
            F.sum("shipped").alias("shipped_lines"), F.sum("late").alias("late_lines"),
            F.try_divide(F.sum("late"), F.sum("shipped")).alias("late_share"),
            F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_review_score"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id"))
    )


CATEGORY_REVENUE_SQL = """
SELECT p.product_category_name, t.product_category_name_english,
       count(*) AS item_lines, count(DISTINCT i.order_id) AS orders,
       round(sum(i.price), 2) AS revenue, round(sum(i.freight_value), 2) AS freight
FROM (SELECT DISTINCT * FROM order_items
      WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
        AND shipping_limit_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
        AND freight_value IS NOT NULL AND NOT isnan(freight_value)) i
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, p.product_category_name ASC NULLS FIRST
"""

DELIVERY_DELAY_BY_STATE_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date
  FROM shop_orders
  WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date >= order_purchase_timestamp
), s AS (
  SELECT DISTINCT customer_id, upper(trim(customer_state)) AS customer_state
  FROM customers WHERE customer_id IS NOT NULL
)
SELECT s.customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE d.order_delivered_customer_date > d.order_estimated_delivery_date) AS late_orders,
       count(*) FILTER (WHERE d.order_delivered_customer_date > d.order_estimated_delivery_date) / count(*)
         AS late_share,
       avg((epoch_us(d.order_delivered_customer_date) - epoch_us(d.order_purchase_timestamp)) / 86400e6)
         AS mean_delivery_days
FROM d LEFT JOIN s ON s.customer_id = d.customer_id
GROUP BY 1
ORDER BY delivered_orders DESC, s.customer_state ASC NULLS FIRST
"""

# Exact percentiles; the job's may differ by its stated error in rank.
DELIVERY_DAYS_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS days
  FROM shop_orders WHERE order_delivered_customer_date >= order_purchase_timestamp
), s AS (
  SELECT DISTINCT customer_id, nullif(upper(trim(customer_state)), '') AS customer_state FROM customers
)
SELECT s.customer_state, list(d.days ORDER BY d.days) AS days
FROM d LEFT JOIN s ON s.customer_id = d.customer_id GROUP BY 1
"""

SELLER_SCORECARD_SQL = f"""
WITH lines AS (
  SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date, price FROM order_items
), carrier AS (
  SELECT DISTINCT order_id, order_delivered_carrier_date FROM shop_orders
), per_line AS (
  SELECT l.seller_id, count(*) AS item_lines,
         round(sum(CASE WHEN NOT isnan(l.price) THEN l.price END), 2) AS revenue,
         count(*) FILTER (WHERE c.order_delivered_carrier_date IS NOT NULL) AS shipped_lines,
         count(*) FILTER (WHERE c.order_delivered_carrier_date > l.shipping_limit_date) AS late_lines
  FROM lines l LEFT JOIN carrier c ON c.order_id = l.order_id
  GROUP BY l.seller_id
), pairs AS (
  SELECT DISTINCT seller_id, order_id FROM lines
), scores AS (
  SELECT DISTINCT order_id, review_id, {lenient_int_sql("review_score")} AS score FROM order_reviews
), per_order AS (
  SELECT seller_id, count(*) AS orders FROM pairs GROUP BY seller_id
), per_review AS (
  SELECT p.seller_id, avg(s.score) AS mean_review_score
  FROM pairs p JOIN scores s ON s.order_id = p.order_id GROUP BY p.seller_id
)
SELECT l.seller_id, l.item_lines, o.orders, l.revenue, l.shipped_lines, l.late_lines,
       l.late_lines / l.shipped_lines AS late_share, r.mean_review_score
FROM per_line l JOIN per_order o ON o.seller_id = l.seller_id
LEFT JOIN per_review r ON r.seller_id = l.seller_id
ORDER BY l.revenue DESC NULLS LAST, l.seller_id
"""
