"""Scoring buyers by how recently, how often and for how much they bought.

Scores compare each person with all others, but no sort of all persons is
needed: a score only depends on four values per measure, those at each fifth
of the persons.  They are found exactly, over ranges of the distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..plans.session import ensure_checkpoint_dir

SCORES = 5


def values_at_ranks(rows: DataFrame, columns: list[str], ranks: list[int]) -> dict[str, list[int]]:
    """For each integer column the values at the given ranks, counted from 1, in ascending order.

    Equal values are counted together first, and the distinct ones are dealt
    out in ranges, so a value held by most rows is no burden.  The driver gets
    one value per column and rank.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("long").alias("value")) for c in columns]))
    counted = rows.select(pairs.alias("pair")).groupBy("pair.measure", "pair.value").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that both passes see the same ranges.
    ranges = counted.repartitionByRange("measure", "value").checkpoint(eager=True).withColumn("range", F.spark_partition_id())
    sizes = ranges.groupBy("measure", "range").agg(F.sum("n").alias("size"))
    before = sizes.select("measure", "range", (
        F.sum("size").over(Window.partitionBy("measure").orderBy("range")) - F.col("size")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))
    upto = ranges.withColumn("inside", inside).join(before, ["measure", "range"]).withColumn(
        "upto", F.col("before") + F.col("inside"))
    found = upto.groupBy("measure").agg(*[F.min(F.when(F.col("upto") >= r, F.col("value"))).alias(f"at{i}") for i, r in enumerate(ranks)])
    by_measure = {row["measure"]: list(row[1:]) for row in found.collect()}
    return {c: by_measure.get(c, []) for c in columns}


def customer_segments(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Last purchase, orders, money spent and a score from 1 to 5 for each, per person with an order.

    A person may own several customer ids.  Orders of any status count, copies
    once; null and NaN payments count as 0.  A score is 1 plus the fifths of
    all persons that are strictly worse: equal persons score alike.
    """
    amount = F.coalesce(F.nanvl("payment_value", F.lit(0.0)), F.lit(0.0))
    paid = payments.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id").agg(F.sum(amount).alias("paid"))
    placed = orders.select("order_id", "customer_id", "order_purchase_timestamp").dropDuplicates(["order_id"])
    # Summed per customer id before the join, so that a corporate account is one row.
    per_customer = placed.join(paid, "order_id", "left").groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"))
    persons = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    ensure_checkpoint_dir(orders.sparkSession)
    bought = per_customer.join(persons, "customer_id").groupBy("customer_unique_id").agg(
        F.max("last").alias("last_purchase"), F.sum("orders").alias("orders"),
        F.round(F.coalesce(F.sum("paid"), F.lit(0.0)), 2).alias("spent")).checkpoint(eager=True)

    measures = {"recency_score": F.unix_micros("last_purchase"), "frequency_score": F.col("orders"),
                "monetary_score": F.round(F.col("spent") * 100).cast("long")}
    count = bought.count()
    # Fewer than r persons are worse exactly if the person at rank r is not.
    ranks = [-(-count * fifth // SCORES) for fifth in range(1, SCORES)]
    edges = values_at_ranks(bought.select(*[m.alias(name) for name, m in measures.items()]), list(measures), ranks)
    scores = [reduce(lambda total, edge, m=m: total + (m > edge).cast("int"), edges[name], F.lit(1)).alias(name)
              for name, m in measures.items()]
    return bought.select("*", *scores)


CUSTOMER_SEGMENTS_SQL = """
WITH p AS (
  SELECT order_id, sum(CASE WHEN isnan(payment_value) THEN 0 ELSE coalesce(payment_value, 0) END) AS paid
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY order_id
), b AS (
  SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(*) AS orders,
         round(coalesce(sum(p.paid), 0), 2) AS spent
  FROM (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders) o
  JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c ON c.customer_id = o.customer_id
  LEFT JOIN p ON p.order_id = o.order_id GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM b
"""
