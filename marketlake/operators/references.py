"""Rows that name something which doesn't exist."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import entities as E


@dataclass(frozen=True)
class Reference:
    """A column of ``table`` whose values should occur in the same column of ``target``."""

    table: E.Entity
    column: str
    target: E.Entity


REFERENCES = (
    Reference(E.ORDERS, "customer_id", E.CUSTOMERS),
    Reference(E.ORDER_ITEMS, "order_id", E.ORDERS),
    Reference(E.PAYMENTS, "order_id", E.ORDERS),
    Reference(E.REVIEWS, "order_id", E.ORDERS),
    Reference(E.ORDER_ITEMS, "product_id", E.PRODUCTS),
    Reference(E.ORDER_ITEMS, "seller_id", E.SELLERS),
    Reference(E.PRODUCTS, "product_category_name", E.CATEGORY_TRANSLATION),
)


def orphans(rows: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` isn't null but has no equal in ``target``, as exact text."""
    return rows.where(F.col(column).isNotNull()).join(target.select(column).distinct(), column, "left_anti").select(*rows.columns)


def reference_report(reference: Reference, rows: DataFrame, found: DataFrame) -> DataFrame:
    """One row: how many ``rows`` there are, how many lack a value, and what ``orphans`` has found."""
    column = F.col(reference.column)
    counts = rows.agg(F.count("*").alias("row_count"), F.count_if(column.isNull()).alias("null_rows"))
    wrong = found.agg(F.count("*").alias("orphan_rows"), F.count_distinct(column).alias("orphan_values"))
    both = counts.unionByName(wrong, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in both.columns]).select(
        F.lit(reference.table.landing).alias("table_name"), F.lit(reference.column).alias("column_name"), "*")


ORPHANS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{r.table.landing}' AS table_name, '{r.column}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {r.column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {r.column} NOT IN (SELECT {r.column} FROM {r.target.landing} WHERE {r.column} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {r.column}) FILTER (
         WHERE {r.column} NOT IN (SELECT {r.column} FROM {r.target.landing} WHERE {r.column} IS NOT NULL)) AS orphan_values
FROM {r.table.landing}""" for r in REFERENCES)
