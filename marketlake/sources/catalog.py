"""Make stored tables queryable by name in the session catalog.

One database per storage zone; each table is an external Parquet table over
its folder, so the catalog never copies data.  Registering is idempotent, and
tables already known are refreshed, so a read after an overwrite sees the new
files instead of failing on the old ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def register_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Register ``database.name`` as a Parquet table over ``path``, with the files' present schema."""
    full = f"{_quote(database)}.{_quote(name)}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        meta = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where(F.col("col_name") == "Location")
        location = meta.first()
        known = spark.table(full).schema.simpleString()
        if (location is not None and _same_path(location["data_type"], path)
                and known == spark.read.parquet(path).schema.simpleString()):
            spark.catalog.refreshTable(f"{database}.{name}")
            return f"{database}.{name}"
        # External: dropping it leaves the files alone.
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return f"{database}.{name}"


def register_tables(
    spark: SparkSession, database: str, tables: dict[str, str], location: str | None = None
) -> DataFrame:
    """Register every ``name -> path`` in ``database``; report row counts by name.

    Returns one row per table: database, table_name and the rows read through
    the catalog name.  The counts are lazy aggregates, unioned into one plan.
    """
    ensure_database(spark, database, location)
    # Tables are independent; registering one reads its files' footers, so
    # they are registered concurrently.
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(tables)))) as pool:
        names = list(pool.map(lambda item: register_table(spark, database, *item), tables.items()))
    counts = [
        spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(database).alias("database"), F.lit(name).alias("table_name"), "row_count"
        )
        for full, name in zip(names, tables)
    ]
    return reduce(DataFrame.unionAll, counts)


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p

    return norm(a) == norm(b)
