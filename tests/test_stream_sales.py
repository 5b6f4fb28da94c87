import os
import shutil

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from marketlake.sources import entities as E
from marketlake.streaming import stream_jobs
from marketlake.streaming.editions import Editions
from marketlake.streaming.hourly_sales import HOURLY_SALES_SQL, HourlySales, maintain_hourly_sales
from marketlake.streaming.sources import finish
from tests.conftest import assert_same, bag


def deliver(spark, landing, folder, entity, part, of=3):
    """Land one of ``of`` parts of an export, dealt by row, so that copies arrive together or apart."""
    raw = spark.read.schema(entity.schema).parquet(os.path.join(folder, f"{entity.landing}.parquet"))
    place = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(of))
    raw.where(place == part).coalesce(1).write.parquet(os.path.join(landing, f"{entity.landing}-{part}.parquet"))


def test_hours_match_sql(spark, small):
    assert_same(stream_jobs.stream_hourly_sales(spark, small), small, HOURLY_SALES_SQL)


@pytest.mark.parametrize("first", [E.ORDERS, E.ORDER_ITEMS])
def test_any_order_of_arrival_and_restarts(spark, scratch, odd, first):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    table = HourlySales(spark, os.path.join(scratch, "hours"))
    assert table.current().count() == 0
    later = E.ORDER_ITEMS if first is E.ORDERS else E.ORDERS
    for wave in ([(first, 0), (first, 1), (later, 2)], [(later, 0)], [(later, 1), (first, 2)], []):
        for entity, part in wave:
            deliver(spark, landing, odd, entity, part)
        finish(maintain_hourly_sales(spark, landing, table, checkpoint, max_files_per_trigger=1))
    assert_same(table.current(), odd, HOURLY_SALES_SQL)


def test_a_repeated_batch_counts_once(spark, scratch):
    table = HourlySales(spark, scratch)

    def hours(*rows):
        return spark.createDataFrame(rows, "h string, orders bigint, revenue double").withColumn("hour", F.to_timestamp("h"))
    table.add(hours(("2024-01-01 10:00:00", 1, 2.5)), 0)
    for _ in range(2):  # as after a crash between publishing and recording the batch
        table.add(hours(("2024-01-01 10:00:00", 1, 1.0), ("2024-01-01 11:00:00", 1, 0.0)), 1)
    assert bag(table.current().select("orders", "revenue").collect()) == [(1, 0.0), (2, 3.5)]
    # An edition that a crash has left unfinished isn't read.
    shutil.copytree(os.path.join(scratch, "1"), os.path.join(scratch, "2"), ignore=shutil.ignore_patterns("_SUCCESS"))
    assert table.current().count() == 2


def test_an_edition_is_computed_by_many_tasks(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    editions = Editions(spark, scratch, "task int")
    editions.publish(spark.range(0, 40, numPartitions=4).select(task("id").alias("task")), 0)
    assert {r["task"] for r in editions.current().collect()} == {0, 1, 2, 3}
    assert len([f for f in os.listdir(os.path.join(scratch, "0")) if f.endswith(".parquet")]) == 1
