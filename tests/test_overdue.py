import datetime
import itertools
import os

from marketlake.sources.current_rows import CurrentRows
from marketlake.streaming.overdue import VERSIONS, OverdueOrders, maintain_overdue_orders
from marketlake.streaming.sources import finish

DAY = datetime.datetime(2024, 3, 1)


def version(order_id, number, status, bought, estimated, delivered=None):
    days = [None if d is None else DAY + datetime.timedelta(days=d) for d in (bought, estimated, delivered)]
    return (order_id, "c", status, days[0], None, None, days[2], days[1], number)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, VERSIONS).coalesce(1).write.parquet(os.path.join(folder, "landing", name))


def run(spark, folder, **options):
    table = OverdueOrders(spark, os.path.join(folder, "table"), buckets=3)
    finish(maintain_overdue_orders(spark, os.path.join(folder, "landing", "*"), table, os.path.join(folder, "checkpoint"), **options))
    return sorted(r["order_id"] for r in table.report().collect())


def test_reports_follow_the_clock_and_are_withdrawn(spark, scratch):
    land(spark, scratch, "1", [version("slow", 1, "created", 0, 10), version("lost", 1, " Shipped ", 0, 5), version("gone", 1, "created", 1, 9)])
    assert run(spark, scratch) == []
    # Another order's purchase moves the clock past two estimated dates.
    land(spark, scratch, "2", [version("new", 1, "created", 9.5, 30), version("gone", 2, "canceled", 1, 9)])
    assert run(spark, scratch) == ["lost"]
    land(spark, scratch, "3", [version("new", 2, "delivered", 12, 30, 31), version("lost", 2, "delivered", 0, 5, 4)])
    assert run(spark, scratch) == ["new", "slow"]
    # Old versions and copies change nothing, and neither does a restart.
    land(spark, scratch, "4", [version("lost", 1, "shipped", 0, 5), version("new", 2, "delivered", 12, 30, 31)])
    assert run(spark, scratch) == ["new", "slow"]
    assert run(spark, scratch) == ["new", "slow"]


def test_order_of_arrival_does_not_matter(spark, scratch):
    rows = [version("a", 1, "created", 0, 5), version("a", 2, "delivered", 0, 5, 6), version("b", 1, "created", 7, 8), version("b", 2, "shipped", 20, 8)]
    for number, order in enumerate(itertools.islice(itertools.permutations(rows), 0, 24, 11)):
        folder = os.path.join(scratch, str(number))
        for i, row in enumerate(order):
            land(spark, folder, str(i), [row])
        assert run(spark, folder, max_files_per_trigger=1) == ["a", "b"]


def test_a_merge_writes_only_what_it_touches(spark, scratch):
    table = CurrentRows(spark, scratch, key="id", buckets=8)
    table.merge(spark.createDataFrame([(str(i), 1) for i in range(100)], "id string, version int"))
    before = set(table.current().inputFiles())
    after = table.merge(spark.createDataFrame([("7", 2)], "id string, version int"))
    assert after.count() == 100 and after.where("version = 2").count() == 1
    assert len(before - set(after.inputFiles())) <= len(before) / 4
    assert table.unused() == []
    for number in (2, 3):  # every bucket anew, twice
        table.merge(spark.createDataFrame([(str(i), number) for i in range(100)], "id string, version int"))
    assert len(table.unused()) == 3
    assert table.merge(after.limit(0)).count() == 100
