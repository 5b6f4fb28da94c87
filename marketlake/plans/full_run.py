"""The whole chain, landing exports to predictions, as one Spark application.

Stages run in data order and hand over through stored tables: each stage
reads what the previous one wrote, so no lineage spans the run and every
table is computed once.  Every write replaces its table, so a second run - or
a restart after a failure at any point - leaves the same tables and counts.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, recommend
from ..operators.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_REVIEWS_SQL,
)
from ..operators.facts import ORDER_FACTS_SQL
from ..operators.features import CUSTOMER_INDEX_SQL, RATINGS_SQL
from ..operators.recommend import TRAIN_TEST_SPLIT_SQL
from ..sources import entities as E
from ..sources.catalog import register_tables
from ..sources.files import convert_to_parquet, read_parquet, write_parquet
from .jobs import facts_from_clean, hot_keys, lake_for, publish_order_facts, publish_ratings
from .lake import Lake


log = logging.getLogger(__name__)


@contextmanager
def _stage(name: str) -> Iterator[None]:
    """Log how long a stage of the run took."""
    start = time.perf_counter()
    yield
    log.info("stage %s took %.1f s", name, time.perf_counter() - start)


def _processing_tables(lake: Lake) -> dict[str, str]:
    names = [e.raw for e in E.CORE] + [e.clean for e in E.CORE] + ["order_facts", "interactions"]
    return {n: lake.processing_path(n) for n in names}


def _delivery_tables(lake: Lake) -> dict[str, str]:
    names = ["order_facts", "customer_index", "ratings", "predictions"]
    return {n: lake.delivery_path(n) for n in names}


def register_zones(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register every table of a run in its zone database; rows read per name."""
    return register_tables(spark, lake.processing_db, _processing_tables(lake), lake.processing).unionAll(
        register_tables(spark, lake.delivery_db, _delivery_tables(lake), lake.delivery)
    )


def _each_entity(step: Callable[[E.Entity], DataFrame]) -> dict[str, DataFrame]:
    """Run ``step`` for the five entities as concurrent Spark jobs.

    The five are independent, so their jobs share the cluster instead of
    queueing behind each other; each one is still a parallel Spark job.
    """
    with ThreadPoolExecutor(max_workers=len(E.CORE)) as pool:
        futures = {e.key: pool.submit(step, e) for e in E.CORE}
        return {key: f.result() for key, f in futures.items()}


def run_all(spark: SparkSession, lake: Lake) -> DataFrame:
    """Run every stage; return (table_name, row_count) for every table written."""
    written: dict[str, str] = {}

    def convert(e: E.Entity) -> DataFrame:
        return convert_to_parquet(
            spark, lake.landing_path(e.landing), lake.processing_path(e.raw),
            schema=e.schema, fmt=lake.landing_format, multi_line=True,
        )

    with _stage("convert"):
        raw = _each_entity(convert)
    written.update({e.raw: lake.processing_path(e.raw) for e in E.CORE})

    def clean_one(e: E.Entity) -> DataFrame:
        write_parquet(cleaning.clean(e, raw[e.key]), lake.processing_path(e.clean))
        return read_parquet(spark, lake.processing_path(e.clean))

    with _stage("clean"):
        clean = _each_entity(clean_one)
    written.update({e.clean: lake.processing_path(e.clean) for e in E.CORE})

    with _stage("order facts"):
        publish_order_facts(spark, lake, facts_from_clean(clean, hot_keys(spark, lake)))
    written["order_facts"] = lake.processing_path("order_facts")
    written["interactions"] = lake.processing_path("interactions")

    with _stage("ratings"):
        base = read_parquet(spark, lake.processing_path("interactions"))
        rated = publish_ratings(spark, lake, base)
    written["customer_index"] = lake.delivery_path("customer_index")
    written["ratings"] = lake.delivery_path("ratings")

    with _stage("model"):
        train, test = recommend.train_test_split(rated)
        model = recommend.als_fit(train)
        recommend.log_rmse(recommend.rmse(recommend.score(model, test)).first()["rmse"])
    with _stage("predictions"):
        write_parquet(recommend.score(model, rated), lake.delivery_path("predictions"))
        read_parquet(spark, lake.delivery_path("predictions")).show(10)
    written["predictions"] = lake.delivery_path("predictions")

    with _stage("catalog"):
        register_zones(spark, lake)

    counts = [
        read_parquet(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in written.items()
    ]
    return reduce(DataFrame.unionAll, counts)


def run_all_job(spark: SparkSession, landing: str) -> DataFrame:
    """``run_all`` over the session's zones with exports read from ``landing``."""
    return run_all(spark, lake_for(spark, landing))


def register_tables_job(spark: SparkSession, landing: str) -> DataFrame:
    """Run the chain, then (re-)register its tables: rows read through each name."""
    lake = lake_for(spark, landing)
    run_all(spark, lake)
    return register_zones(spark, lake)


# --- Row counts of a run as DuckDB SQL over the raw tables, for tests. -------

def _run_counts_sql(with_database: bool) -> str:
    sources = {
        "raw_customers": "SELECT * FROM customers",
        "raw_orders": "SELECT * FROM shop_orders",
        "raw_order_items": "SELECT * FROM order_items",
        "raw_payments": "SELECT * FROM order_payments",
        "raw_reviews": "SELECT * FROM order_reviews",
        "customers": CLEAN_CUSTOMERS_SQL,
        "orders": CLEAN_ORDERS_SQL,
        "order_items": CLEAN_ORDER_ITEMS_SQL,
        "payments": CLEAN_PAYMENTS_SQL,
        "reviews": CLEAN_REVIEWS_SQL,
        "order_facts": ORDER_FACTS_SQL,
        "interactions": ORDER_FACTS_SQL,
    }
    delivery = {
        "order_facts": ORDER_FACTS_SQL,
        "customer_index": CUSTOMER_INDEX_SQL,
        "ratings": RATINGS_SQL,
        "predictions": f"""
            SELECT * FROM ({RATINGS_SQL}) r
            WHERE r.cid IN (SELECT cid FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train')
              AND r.priceId IN (SELECT priceId FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train')""",
    }
    parts = []
    if with_database:
        for db, tables in (("processing_zone", sources), ("delivery_zone", delivery)):
            for name, sql in tables.items():
                parts.append(f"SELECT '{db}' AS database, '{name}' AS table_name, count(*) AS row_count FROM ({sql})")
    else:
        merged = {**sources, **{k: v for k, v in delivery.items() if k != "order_facts"}}
        for name, sql in merged.items():
            parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


RUN_ALL_SQL = _run_counts_sql(with_database=False)

REGISTER_TABLES_SQL = _run_counts_sql(with_database=True)
