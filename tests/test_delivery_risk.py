import datetime
import random

import pytest
from pyspark.sql import functions as F

from marketlake.operators import delivery_risk
from marketlake.plans import jobs
from marketlake.sources import entities as E
from marketlake.sources.files import read_parquet
from tests.conftest import bag, duck

UNDER_WAY_SQL = """
SELECT DISTINCT order_id, order_estimated_delivery_date FROM shop_orders WHERE order_delivered_customer_date IS NULL
AND lower(trim(order_status)) IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_order_under_way_has_a_risk(spark, request, which):
    folder = request.getfixturevalue(which)
    risks = jobs.late_delivery_risk(spark, folder)
    assert risks.columns == ["order_id", "order_estimated_delivery_date", "risk"]
    rows = risks.collect()
    assert bag(r[:2] for r in rows) == bag(duck(folder, UNDER_WAY_SQL)[0])
    assert all(0 <= r["risk"] <= 1 for r in rows)
    errors = read_parquet(spark, jobs.lake_for(spark, folder).delivery_path("late_delivery_risk_error")).first()
    assert errors["held_out_orders"] > 0 and errors["squared_error"] <= errors["squared_error_of_share"]


DAY = datetime.timedelta(days=1)
START = datetime.datetime(2024, 1, 1)


def shop(spark, orders):
    """Tables of a shop with these orders and nothing else known about them."""
    empty = [spark.createDataFrame([], e.schema) for e in (E.CUSTOMERS, E.ORDER_ITEMS, E.PRODUCTS, E.SELLERS)]
    return empty[0], spark.createDataFrame(orders, E.ORDERS.schema), *empty[1:]


def order(name, promised, taken, approved=None):
    """An order placed on the first day, promised within some days and delivered after ``taken`` days, if at all."""
    delivered = None if taken is None else START + taken * DAY
    return name, None, "delivered" if taken else " Shipped ", START, approved, approved, delivered, START + promised * DAY


def test_short_promises_are_risky_whatever_the_approval(spark):
    rng = random.Random(3)
    past = [order(f"o{i}", rng.choice([5, 15, 45]), rng.randrange(1, 30)) for i in range(400)]
    found = []
    for approved in (None, START + 9 * DAY):
        waiting = [order("short", 5, None, approved), order("medium", 15, None, approved), order("long", 45, None, approved)]
        risks, errors = delivery_risk.late_delivery_risk(*shop(spark, past + waiting + waiting[:1]))
        found.append({r["order_id"]: r["risk"] for r in risks.collect()})
        assert risks.count() == 3
        assert errors.first()["squared_error"] < 0.8 * errors.first()["squared_error_of_share"]
    assert found[0]["short"] > 0.7 > found[0]["medium"] > 0.3 > found[0]["long"]
    assert found[0] == pytest.approx(found[1], abs=1e-6)


def test_without_examples_all_orders_get_one_risk(spark):
    waiting = [order("a", 5, None), order("b", 45, None)]
    for past, expected in ([], 0.5), ([order(f"o{i}", 10, 12) for i in range(30)], 1.0):
        risks, _ = delivery_risk.late_delivery_risk(*shop(spark, past + waiting))
        assert {r["risk"] for r in risks.collect()} == {expected}
    assert delivery_risk.late_delivery_risk(*shop(spark, []))[0].count() == 0


def test_held_out_orders_do_not_train(spark):
    known = delivery_risk.known_at_purchase(*shop(spark, [order(f"o{i}", 5 + i % 40, 1 + i * 7 % 30) for i in range(300)]))
    changed = known.withColumn("late", F.when(delivery_risk.held_out(), 1 - F.col("late")).otherwise(F.col("late")))
    models = [delivery_risk.fit(k.where(~delivery_risk.held_out())).stages[-1] for k in (known, changed)]
    assert models[0].coefficients.toArray() == pytest.approx(models[1].coefficients.toArray(), abs=1e-9)
