import datetime
import os

import pytest

from marketlake.operators import buyers, routes
from marketlake.plans import jobs
from marketlake.sources import entities as E
from marketlake.sources.current_rows import CurrentRows
from tests.conftest import assert_same, bag


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.customer_segments(spark, folder), folder, buyers.CUSTOMER_SEGMENTS_SQL)
    assert_same(jobs.freight_by_route(spark, folder), folder, routes.FREIGHT_BY_ROUTE_SQL)


def test_values_at_ranks(spark):
    rows = spark.createDataFrame([(i % 7, -i) for i in range(100)], "a int, b int").repartition(5)
    expected = {"a": sorted(i % 7 for i in range(100)), "b": sorted(-i for i in range(100))}
    ranks = [1, 20, 50, 100]
    assert buyers.values_at_ranks(rows, ["a", "b"], ranks) == {c: [v[r - 1] for r in ranks] for c, v in expected.items()}


def test_segments_of_few_and_no_buyers(spark):
    day = datetime.datetime(2024, 3, 1)
    customers = spark.createDataFrame([("c1", "u1", 1, "x", "SP"), ("c2", "u1", 1, "x", "SP"), ("c3", "u2", 1, "x", "SP")],
                                      E.CUSTOMERS.schema)
    orders = spark.createDataFrame([(f"o{i}", c, "created", day, None, None, None, day) for i, c in enumerate(["c1", "c2", "c3"])],
                                   E.ORDERS.schema)
    payments = spark.createDataFrame([("o0", 1, "card", 1, 2.5), ("o0", 2, "card", 1, float("nan")), ("o1", 1, "card", 1, None)],
                                     E.PAYMENTS.schema)
    got = buyers.customer_segments(customers, orders, payments).drop("last_purchase")
    # Half of two buyers are worse than the better one: 1 + floor(5 / 2).
    assert bag(got.collect()) == [("u1", 2, 2.5, 1, 3, 3), ("u2", 1, 0.0, 1, 1, 1)]
    assert buyers.customer_segments(customers, orders.limit(0), payments).collect() == []


def test_distance(spark):
    # A quarter of a meridian.
    point = spark.createDataFrame([(0.0, 10.0, 90.0, 10.0)], "a double, b double, c double, d double")
    assert point.select(routes.distance_km(point.a, point.b, point.c, point.d)).first()[0] == pytest.approx(6371 * 3.14159265 / 2)


def test_merging_versions(spark, scratch):
    def delivery(*rows):
        return spark.createDataFrame(rows, "id string, state string, version int")

    first, second = delivery(("a", "new", 1), ("b", "sent", 2)), delivery(("a", "sent", 2), ("b", "new", 1), ("c", None, 1))
    expected = [("a", "sent", 2), ("b", "sent", 2), ("c", None, 1)]
    for name, order in {"in order": [first, second], "reversed": [second, first], "repeated": [first, second, first]}.items():
        table = CurrentRows(spark, os.path.join(scratch, name), key="id")
        assert table.current() is None
        for d in order:
            table.merge(d)
        assert bag(table.current().collect()) == bag(expected)


def test_unfinished_merge_is_not_read(spark, scratch):
    table = CurrentRows(spark, scratch, key="id")
    rows = spark.createDataFrame([("a", 1)], "id string, version int")
    table.merge(rows)
    os.makedirs(os.path.join(scratch, "000000002"))  # as a merge that stopped leaves it
    assert bag(table.current().collect()) == [("a", 1)]
    table.merge(rows.withColumn("version", rows.version + 1))
    assert bag(table.current().collect()) == [("a", 2)]
