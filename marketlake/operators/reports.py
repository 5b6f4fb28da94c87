"""Analyst reports over order facts.

The reports exist twice: as DataFrame functions over any facts DataFrame, and
as SQL text run by name against the catalog table (the analysts' interface).
Both are grouped aggregates with partial aggregation before the shuffle, so a
hot key (one corporate customer, one popular score) is collapsed map-side and
the shuffled data is one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .facts import ORDER_FACTS_SQL

REPORT_STATES = ("SP", "MG", "RJ")


def distinct_counts(facts: DataFrame) -> DataFrame:
    """Exact counts of distinct non-null customer ids and order ids."""
    return facts.agg(
        F.count_distinct("customer_id").alias("number_customers"),
        F.count_distinct("order_id").alias("number_orders"),
    )


def approx_distinct_counts(facts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimates of the two distinct counts; nulls never count.

    Each task folds its ids into a compact, mergeable sketch of 2^lg_config_k
    buckets and only the sketches are shuffled, so the cost is one pass over
    the rows whatever the number of distinct ids.  At the default 14 the
    relative standard error is about 0.8%, which keeps estimates within 5% of
    the exact count with a very wide margin (about six standard errors).
    """
    def estimate(column: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("bigint")

    return facts.agg(
        estimate("customer_id").alias("number_customers"),
        estimate("order_id").alias("number_orders"),
    )


def review_means(facts: DataFrame, states: Sequence[str] = REPORT_STATES) -> DataFrame:
    """Mean price, freight, total and payment per review score for some states.

    States compare exactly (case and spaces matter).  Null scores form a group
    of their own, each mean skips its own nulls, and rows repeated by the
    joins' fan-out weigh as often as they occur.  Best score first, the null
    group last.
    """
    return review_means_unordered(facts, states).orderBy(F.col("review_score").desc_nulls_last())


def review_means_unordered(facts: DataFrame, states: Sequence[str] = REPORT_STATES) -> DataFrame:
    """The review means groups without the final ordering (usable on streams)."""
    return (
        facts.where(F.col("customer_state").isin(list(states)))
        .groupBy("review_score")
        .agg(
            F.avg("price").alias("mean_price"),
            F.avg("freight_value").alias("mean_freight"),
            F.avg("price_total").alias("mean_price_total"),
            F.avg("payment_value").alias("mean_payment_value"),
        )
    )


# --- Analyst SQL, run by Spark against a catalog table. ----------------------

def report_all_sql(table: str) -> str:
    """Every row of the order facts table."""
    return f"SELECT * FROM {table}"


def report_counts_sql(table: str) -> str:
    """Distinct customers and orders."""
    return (
        "SELECT count(DISTINCT customer_id) AS number_customers, "
        f"count(DISTINCT order_id) AS number_orders FROM {table}"
    )


def report_review_means_sql(table: str, states: Sequence[str] = REPORT_STATES) -> str:
    """Review means for some states, best score first."""
    in_list = ", ".join("'" + s.replace("'", "''") + "'" for s in states)
    return f"""
SELECT review_score,
       avg(price) AS mean_price,
       avg(freight_value) AS mean_freight,
       avg(price_total) AS mean_price_total,
       avg(payment_value) AS mean_payment_value
FROM {table}
WHERE customer_state IN ({in_list})
GROUP BY review_score
ORDER BY review_score DESC NULLS LAST
"""


# --- The same reports as DuckDB SQL over the raw tables, for tests. ----------

REPORT_ALL_SQL = ORDER_FACTS_SQL

REPORT_COUNTS_SQL = report_counts_sql(f"({ORDER_FACTS_SQL}) AS facts")

REPORT_REVIEW_MEANS_SQL = report_review_means_sql(f"({ORDER_FACTS_SQL}) AS facts")
