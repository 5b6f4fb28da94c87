import datetime
import random

import pytest

from marketlake.operators import timelines, visits
from marketlake.plans import jobs
from marketlake.sources import entities as E
from tests.conftest import assert_same, bag

DAY = datetime.datetime(2024, 3, 1)


def at(minutes):
    return DAY + datetime.timedelta(minutes=minutes)


@pytest.fixture(params=[1, 7])
def ranges(request, spark):
    """Few and many ranges, so that keys lie in one or span several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(name)
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set(name, "false")
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before[0])
    spark.conf.set(name, before[1])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reports_match_sql(spark, request, ranges, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.user_sessions(spark, folder), folder, visits.USER_SESSIONS_SQL)
    assert_same(jobs.price_changes(spark, folder), folder, timelines.PRICE_CHANGES_SQL)
    assert_same(jobs.open_orders_peak(spark, folder), folder, timelines.OPEN_ORDERS_PEAK_SQL)


def sessions_one_by_one(events):
    out = {}
    for _, ts, user, kind, *_ in sorted({e for e in events if e[1] and e[2]}, key=lambda e: (e[2], e[1])):
        visits = out.setdefault(user, [])
        if not visits or ts - visits[-1][2] > datetime.timedelta(minutes=30):
            visits.append([user, ts, ts, 0, 0])
        visits[-1][2] = ts
        visits[-1][3] += 1
        visits[-1][4] += kind == "purchase"
    return [tuple(v) for user in out.values() for v in user]


def test_one_user_with_half_of_all_events(spark, ranges):
    rng = random.Random(1)
    events = [(i, at(rng.choice([30, 31, 1]) * rng.randint(0, 900)), 1 if i % 2 else rng.randint(2, 40),
               rng.choice(["purchase", "Purchase", "view", None]), 0.0, None) for i in range(2000)]
    events += events[:50] + [(1, None, 1, "view", 0.0, None), (2, DAY, None, "view", 0.0, None)]
    df = spark.createDataFrame(events, E.EVENTS.schema)
    assert bag(visits.user_sessions(df).collect()) == bag(sessions_one_by_one(events))
    assert visits.user_sessions(df.limit(0)).collect() == []


def test_a_gap_of_exactly_half_an_hour(spark):
    def starts(*minutes):
        df = spark.createDataFrame([(i, at(m), 1, "view", 0.0, None) for i, m in enumerate(minutes)], E.EVENTS.schema)
        return sorted(r["session_start"] for r in visits.user_sessions(df).collect())
    assert starts(0, 30, 60) == [at(0)]
    assert starts(0, 30, 60 + 1 / 60_000_000) == [at(0), at(60 + 1 / 60_000_000)]


def order(order_id, bought, delivered=None, status="delivered"):
    return (order_id, "c", status, at(bought), None, None, delivered and at(delivered), at(0))


def test_open_orders(spark, ranges):
    orders = [order("a", 0, 10), order("b", 10, 20), order("c", 12, 13), order("d", 30, None, " Shipped"), order("e", 31, None, "canceled"),
              order("f", 32, 32), order("g", 33, 5), order("a", 0, 10)]
    lines = [(o[0], n, "p", s, DAY, 1.0, 1.0) for o in orders for n, s in enumerate(["s", "s", o[0]])]
    found = timelines.open_orders_peak(spark.createDataFrame(orders, E.ORDERS.schema), spark.createDataFrame(lines, E.ORDER_ITEMS.schema))
    expected = [("s", 2, at(12)), ("a", 1, at(0)), ("b", 1, at(10)), ("c", 1, at(12)), ("d", 1, at(30))]
    assert bag(found.collect()) == bag(expected)


def test_earlier_prices_of_a_common_product(spark, ranges):
    rng = random.Random(2)
    orders = [order(f"o{i}", rng.randint(0, 60)) for i in range(300)]
    prices = [None, float("nan"), 1.0, 2.0, 3.0]
    lines = [(o[0], n, "p" if i % 3 else f"q{i % 4}", "s", DAY, rng.choice(prices), 1.0) for i, o in enumerate(orders) for n in (1, 2)]
    found = timelines.price_changes(spark.createDataFrame(orders, E.ORDERS.schema), spark.createDataFrame(lines, E.ORDER_ITEMS.schema))
    sold = {o[0]: o[3] for o in orders}
    expected = []
    for order_id, n, product, _, _, price, _ in lines:
        sales = [(sold[x[0]], x[5]) for x in lines if x[2] == product and sold[x[0]] < sold[order_id] and x[5] in (1.0, 2.0, 3.0)]
        expected.append((order_id, n, product, sold[order_id], price, *max(sales, default=(None, None))))
    assert bag(found.collect()) == bag(expected)
