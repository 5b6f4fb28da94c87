"""Monthly business figures and payment reconciliation over the raw exports.

Copies of a row, told by their keys, count once.  Rows are summed per order or
per customer before they are joined, so large customers shrink first and every
join moves one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import lenient_int, lenient_int_sql
from .cleaning import drop_incomplete


def _month(column: str) -> Column:
    """First day of a timestamp's calendar month in UTC."""
    return F.to_date(F.date_trunc("month", F.to_utc_timestamp(column, F.current_timezone())))


def monthly_metrics(orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, buyers, new buyers, revenue, mean order value and mean review score per month of purchase.

    All orders count, whatever their status.  A buyer is a person, who may own
    several customer ids, and is new in the month of their first order.
    Revenue is price plus freight of complete item lines; the mean order value
    divides it by the orders with such a line.  Scores are read leniently, and
    a review filed for two orders counts for each.
    """
    placed = orders.select("order_id", "customer_id", _month("order_purchase_timestamp").alias("month")).dropDuplicates(["order_id"])
    sold = drop_incomplete(items).dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("value"))
    score = lenient_int("review_score", reviews.schema["review_score"].dataType)
    scored = reviews.select("order_id", "review_id", score.alias("score")).dropDuplicates(["order_id", "review_id"]).groupBy(
        "order_id").agg(F.sum("score").alias("score_sum"), F.count("score").alias("scores"))
    totals = placed.join(sold, "order_id", "left").join(scored, "order_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
        F.try_divide(F.sum("value"), F.count("value")).alias("mean_order_value"),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"))

    persons = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    active = placed.select("customer_id", "month").distinct().join(persons, "customer_id").select(
        "customer_unique_id", "month").distinct()
    buyers = active.groupBy("month").agg(F.count(F.lit(1)).alias("buyers"))
    new = active.groupBy("customer_unique_id").agg(F.min("month").alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("new_buyers"))
    # One row per month from here on.
    return totals.join(buyers, "month", "left").join(new, "month", "left").select(
        "month", "orders", F.coalesce("buyers", F.lit(0)).alias("buyers"), F.coalesce("new_buyers", F.lit(0)).alias("new_buyers"),
        "revenue", "mean_order_value", "mean_score").orderBy("month")


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments don't add up to their items plus freight, or can't be checked.

    ``due`` and ``paid`` are null if the order has no row on that side or an
    amount is null or NaN; then the order is listed with a null difference.
    Orders balanced to the cent are left out.
    """
    def total(rows: DataFrame, amount: Column, count: str, name: str) -> DataFrame:
        known = F.every(amount.isNotNull() & ~F.isnan(amount))
        return rows.groupBy("order_id").agg(
            F.count(F.lit(1)).alias(count), F.when(known, F.round(F.sum(amount), 2)).alias(name))

    due = total(items.dropDuplicates(["order_id", "order_item_id"]), F.col("price") + F.col("freight_value"), "item_lines", "due")
    paid = total(payments.dropDuplicates(["order_id", "payment_sequential"]), F.col("payment_value"), "payments", "paid")
    difference = F.round(F.col("paid") - F.col("due"), 2)
    return due.join(paid, "order_id", "full").select(
        "order_id", F.coalesce("item_lines", F.lit(0)).alias("item_lines"), F.coalesce("payments", F.lit(0)).alias("payments"),
        "due", "paid", difference.alias("difference")).where("difference is null or difference != 0")


MONTHLY_METRICS_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, customer_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM shop_orders
), i AS (
  SELECT order_id, sum(price + freight_value) AS value FROM (
    SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
      AND freight_value IS NOT NULL AND NOT isnan(freight_value)
  ) GROUP BY order_id
), r AS (
  SELECT order_id, sum(score) AS score_sum, count(score) AS scores FROM (
    SELECT DISTINCT order_id, review_id, {lenient_int_sql("review_score")} AS score FROM order_reviews
  ) GROUP BY order_id
), p AS (
  SELECT DISTINCT c.customer_unique_id AS person, o.month
  FROM o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c ON c.customer_id = o.customer_id
), n AS (
  SELECT month, count(*) AS new_buyers FROM (SELECT person, min(month) AS month FROM p GROUP BY person) GROUP BY month
), b AS (
  SELECT month, count(*) AS buyers FROM p GROUP BY month
)
SELECT o.month, count(*) AS orders, coalesce(any_value(b.buyers), 0) AS buyers, coalesce(any_value(n.new_buyers), 0) AS new_buyers,
       coalesce(sum(i.value), 0) AS revenue, sum(i.value) / nullif(count(i.value), 0) AS mean_order_value,
       sum(r.score_sum) / nullif(sum(r.scores), 0) AS mean_score
FROM o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
LEFT JOIN b ON b.month = o.month LEFT JOIN n ON n.month = o.month
GROUP BY o.month ORDER BY o.month
"""

RECONCILE_PAYMENTS_SQL = """
WITH i AS (
  SELECT order_id, count(*) AS item_lines,
         CASE WHEN bool_and(price + freight_value IS NOT NULL AND NOT isnan(price + freight_value))
              THEN round(sum(price + freight_value), 2) END AS due
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
), p AS (
  SELECT order_id, count(*) AS payments,
         CASE WHEN bool_and(payment_value IS NOT NULL AND NOT isnan(payment_value)) THEN round(sum(payment_value), 2) END AS paid
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
)
SELECT order_id, coalesce(item_lines, 0) AS item_lines, coalesce(payments, 0) AS payments, due, paid,
       round(paid - due, 2) AS difference
FROM i FULL JOIN p USING (order_id) WHERE round(paid - due, 2) IS DISTINCT FROM 0
"""
