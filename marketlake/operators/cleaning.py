"""Cleaning of the raw entities.

A raw row survives only when none of its columns is null (nor NaN, for
floating-point columns) - including columns the clean table does not keep, so
the completeness test runs before the projection.  Empty or blank strings are
values, not nulls.  Nothing is trimmed, re-cased or de-duplicated.  Every step
is a narrow filter and projection: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import complete_row, lenient_int, lenient_int_sql, price_total
from ..sources import entities as E


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with no null in any column and no NaN in a float column."""
    return df.where(complete_row(df.schema))


def fill_numeric(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace null and NaN by ``value`` in numeric columns; strings keep nulls."""
    return df.fillna(value)


def _clean_columns(entity: E.Entity, schema: T.StructType) -> list[Column]:
    types = {f.name: f.dataType for f in schema.fields}
    if entity is E.CUSTOMERS:
        return [F.col(c) for c in ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_state")]
    if entity is E.ORDERS:
        return [F.col(c) for c in ("order_id", "customer_id", "order_status")]
    if entity is E.ORDER_ITEMS:
        return [F.col("order_id"), F.col("product_id"), F.col("price"), F.col("freight_value"), price_total()]
    if entity is E.PAYMENTS:
        return [F.col(c) for c in ("order_id", "payment_type", "payment_value")]
    if entity is E.REVIEWS:
        return [
            F.col("review_id"),
            F.col("order_id"),
            lenient_int("review_score", types["review_score"]).alias("review_score"),
        ]
    raise ValueError(f"no cleaning rule for {entity.key}")


def clean(entity: E.Entity, raw: DataFrame) -> DataFrame:
    """Clean one raw entity: complete rows only, then the columns later jobs use."""
    return drop_incomplete(raw).select(*_clean_columns(entity, raw.schema))


def clean_customers(raw: DataFrame) -> DataFrame:
    """customer_id, customer_unique_id, customer_zip_code_prefix, customer_state."""
    return clean(E.CUSTOMERS, raw)


def clean_orders(raw: DataFrame) -> DataFrame:
    """order_id, customer_id, order_status of complete order rows."""
    return clean(E.ORDERS, raw)


def clean_order_items(raw: DataFrame) -> DataFrame:
    """order_id, product_id, price, freight_value and their sum price_total."""
    return clean(E.ORDER_ITEMS, raw)


def clean_payments(raw: DataFrame) -> DataFrame:
    """order_id, payment_type, payment_value of complete payment rows."""
    return clean(E.PAYMENTS, raw)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """review_id, order_id and the text score read as a lenient integer."""
    return clean(E.REVIEWS, raw)


def clean_row_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows in, rows kept and rows dropped by cleaning, one row per entity.

    Each raw table is scanned once: one aggregate counts all rows and the
    complete ones together.  ``raw_tables`` maps entity keys (customers,
    orders, order_items, payments, reviews) to raw DataFrames.
    """
    parts = []
    for key, raw in raw_tables.items():
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count_if(complete_row(raw.schema)).alias("clean_rows"),
            ).select(
                F.lit(key).alias("entity"),
                "raw_rows",
                "clean_rows",
                (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


# --- The same rules as DuckDB SQL over the raw tables, for tests. ----------

def _complete_sql(entity: E.Entity) -> str:
    terms = []
    for f in entity.schema.fields:
        terms.append(f"{f.name} IS NOT NULL")
        if isinstance(f.dataType, T.DoubleType):
            terms.append(f"NOT isnan({f.name})")
    return " AND ".join(terms)


CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_state
FROM customers WHERE {_complete_sql(E.CUSTOMERS)}
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status
FROM shop_orders WHERE {_complete_sql(E.ORDERS)}
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT order_id, product_id, price, freight_value, price + freight_value AS price_total
FROM order_items WHERE {_complete_sql(E.ORDER_ITEMS)}
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT order_id, payment_type, payment_value
FROM order_payments WHERE {_complete_sql(E.PAYMENTS)}
"""

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, order_id, {lenient_int_sql("review_score")} AS review_score
FROM order_reviews WHERE {_complete_sql(E.REVIEWS)}
"""

CLEAN_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e.key}' AS entity, count(*) AS raw_rows, "
    f"count(*) FILTER (WHERE {_complete_sql(e)}) AS clean_rows, "
    f"count(*) - count(*) FILTER (WHERE {_complete_sql(e)}) AS dropped_rows FROM {e.landing}"
    for e in E.CORE
)

REVIEW_SCORE_CAST_SQL = f"""
SELECT review_id, order_id, review_score, {lenient_int_sql("review_score")} AS score
FROM order_reviews
"""
