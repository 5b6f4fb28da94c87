"""Runnable streaming jobs, one per stream, each taking (spark, landing folder).

Each job drains the files that have arrived (``availableNow``) and returns its
table read back.  Progress and output folders are named after the landing
folder, so running a job again, also from a new application, resumes from its
saved progress: files already processed are not read again and nothing is
written twice.  The three jobs on order facts share one stream; run them one
after another.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, reports
from ..plans.lake import Lake
from ..plans.session import stream_root
from ..sources import entities as E
from ..sources.files import read_parquet
from .facts import FactsState, maintain_order_facts
from .hourly_sales import HourlySales, maintain_hourly_sales
from .ingest import ingest
from .sources import finish


def _stream_dir(lake: Lake, name: str) -> str:
    return lake.processing_path(posixpath.join("streams", f"{name}-{_tag(lake)}"))


def _tag(lake: Lake) -> str:
    return hashlib.md5(lake.landing.encode("utf-8")).hexdigest()[:10]


def _lake(spark: SparkSession, landing: str) -> Lake:
    return Lake.for_session(spark, landing, root=stream_root(spark))


def _ingest(spark: SparkSession, landing: str, entity: E.Entity, name: str, transform=None) -> DataFrame:
    lake = _lake(spark, landing)
    root = _stream_dir(lake, name)
    finish(ingest(spark, lake.landing, entity, posixpath.join(root, "table"), posixpath.join(root, "checkpoint"),
                  fmt=lake.landing_format, transform=transform))
    return read_parquet(spark, posixpath.join(root, "table"))


def stream_ingest_orders(spark: SparkSession, landing: str) -> DataFrame:
    """Append newly landed order files to the processing zone."""
    return _ingest(spark, landing, E.ORDERS, "raw_orders")


def stream_ingest_order_items(spark: SparkSession, landing: str) -> DataFrame:
    """Append newly landed order item files to the processing zone."""
    return _ingest(spark, landing, E.ORDER_ITEMS, "raw_order_items")


def stream_ingest_reviews(spark: SparkSession, landing: str) -> DataFrame:
    """Append newly landed review files to the processing zone."""
    return _ingest(spark, landing, E.REVIEWS, "raw_reviews")


def stream_clean_reviews(spark: SparkSession, landing: str) -> DataFrame:
    """Clean newly landed reviews by the batch rules and append them."""
    return _ingest(spark, landing, E.REVIEWS, "reviews", transform=cleaning.clean_reviews)


def stream_order_facts(spark: SparkSession, landing: str) -> DataFrame:
    """Maintain order facts in the delivery zone from the five landing streams."""
    lake = _lake(spark, landing)
    root = _stream_dir(lake, "order_facts")
    state = FactsState(spark, posixpath.join(root, "state"), lake.delivery_path(f"order_facts_current-{_tag(lake)}"))
    finish(maintain_order_facts(spark, lake.landing, state, posixpath.join(root, "checkpoint"), fmt=lake.landing_format))
    return state.current()


def stream_review_means(spark: SparkSession, landing: str) -> DataFrame:
    """The review means report over the maintained order facts.

    Late payments and reviews change facts already reported, so the report is
    taken from the current facts instead of adding up what streams by.
    """
    return reports.review_means(stream_order_facts(spark, landing))


def stream_report_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Exact distinct customers and orders in the maintained order facts."""
    return reports.distinct_counts(stream_order_facts(spark, landing))


def stream_hourly_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Orders and revenue per hour, in the delivery zone, from the order and item streams."""
    lake = _lake(spark, landing)
    table = HourlySales(spark, lake.delivery_path(f"hourly_sales-{_tag(lake)}"))
    checkpoint = posixpath.join(_stream_dir(lake, "hourly_sales"), "checkpoint")
    finish(maintain_hourly_sales(spark, lake.landing, table, checkpoint, fmt=lake.landing_format))
    return table.current()
