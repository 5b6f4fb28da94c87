"""Table inspection: schema reports, previews and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import entities as E


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type name, nullability."""
    rows = [
        (f.name, i, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, data_type string, nullable boolean"
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows, for a quick look (which rows is not specified)."""
    return df.limit(n)


def _present(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.count_if(c.isNotNull() & ~F.isnan(c))
    return F.count(c)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type and number of present (non-null, non-NaN) values, plus row count.

    One scan and one global aggregate per table; the single result row is then
    turned into one row per column with ``inline``.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[_present(f).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "non_null", "row_count"
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one plan: ``table_name -> DataFrame``."""
    return reduce(DataFrame.unionAll, [profile(df, name) for name, df in tables.items()])


def _profile_sql(entity: E.Entity) -> str:
    parts = []
    for f in entity.schema.fields:
        present = (
            f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND NOT isnan({f.name}))"
            if isinstance(f.dataType, T.DoubleType)
            else f"count({f.name})"
        )
        parts.append(
            f"SELECT '{entity.landing}' AS table_name, '{f.name}' AS column_name, "
            f"'{f.dataType.simpleString()}' AS data_type, {present} AS non_null, "
            f"count(*) AS row_count FROM {entity.landing}"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = "\nUNION ALL\n".join(_profile_sql(e) for e in E.ALL)
