"""Sales for every combination of customer state, product category and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import skew
from ..plans.session import ensure_checkpoint_dir
from .cleaning import drop_incomplete

LEVELS = {"by_state": "customer_state", "by_category": "category", "by_month": "month"}


def _rolled_up(rows: DataFrame, by_category: bool | None, **sums) -> DataFrame:
    """Aggregates for all combinations of the three columns; only those with or without the category if asked for."""
    grouped = rows.cube(*LEVELS.values()).agg(
        *[(F.grouping(c) == 0).alias(by) for by, c in LEVELS.items()], *[c.alias(name) for name, c in sums.items()])
    return grouped if by_category is None else grouped.where(F.col("by_category") == by_category)


def sales_cube(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders and buyers per state, category and month, with all subtotals and the total.

    Copies count once, and item lines with a null or NaN in any column not at all.
    An unknown customer, order, product or value gives a null, which is a group
    like any other; ``by_state``, ``by_category`` and ``by_month`` tell it from a
    subtotal's.  Buyers are persons, who may own several customer ids; unknown
    ones aren't counted.

    An order has one state and one month, so its counts add up from the finest
    level, once per category and once without.  Only buyers need a distinct count
    at each level, over rows that are already distinct at the finest.
    """
    hot = skew.hot_key_shares({"products": items.select("product_id"), "customers": orders.select("customer_id")})
    lines = drop_incomplete(items).dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id", "product_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    state = F.upper(F.trim("customer_state"))
    persons = customers.dropDuplicates(["customer_id"]).select(
        "customer_id", F.when(state != "", state).alias("customer_state"), F.col("customer_unique_id").alias("person"))
    placed = orders.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    spread = F.xxhash64("order_id")
    bought = skew.left_join(placed, persons, "customer_id", hot["customers"], spread).drop("customer_id")
    sold = skew.left_join(lines, categories, "product_id", hot["products"], spread).groupBy("order_id", "category").agg(
        F.sum("revenue").alias("revenue"))
    ensure_checkpoint_dir(items.sparkSession)
    sold = sold.join(bought, "order_id", "left").checkpoint(eager=True)

    keys = list(LEVELS.values())
    with_category = sold.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
    without = sold.groupBy("order_id", "customer_state", "month").agg(F.sum("revenue").alias("revenue")).groupBy(
        "customer_state", "month").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders")).withColumn(
        "category", F.lit(None).cast("string"))
    sums = {c: F.sum(c) for c in ("revenue", "orders")}
    none = {c: F.lit(None).cast("double") for c in sums}
    parts = [_rolled_up(with_category, True, **sums), _rolled_up(without, False, **sums),
             _rolled_up(sold.select(*keys, "person").distinct(), None, buyers=F.count_distinct("person")).withColumns(none)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*LEVELS, *keys).agg(
        F.round(F.max("revenue"), 2).alias("revenue"), F.max("orders").cast("long").alias("orders"), F.max("buyers").alias("buyers"))


SALES_CUBE_SQL = """
WITH l AS (
  SELECT DISTINCT * FROM order_items
  WHERE order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND freight_value IS NOT NULL AND NOT isnan(freight_value)
), r AS (
  SELECT l.order_id, l.price + l.freight_value AS amount, c.person, c.customer_state, p.product_category_name AS category,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM l
  LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders) o ON o.order_id = l.order_id
  LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id AS person, nullif(upper(trim(customer_state)), '') AS customer_state
             FROM customers) c ON c.customer_id = o.customer_id
)
SELECT grouping(customer_state) = 0 AS by_state, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month,
       customer_state, category, month, round(sum(amount), 2) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT person) AS buyers
FROM r GROUP BY CUBE (customer_state, category, month) HAVING count(*) > 0
"""
