"""A small made-up pipeline with hand-computed results for every stage.

Each entity has one column the clean table drops; a null there (``None``
below) must still remove the row.
"""

import datetime
import os

import pytest

from marketlake.plans import jobs
from marketlake.sources import entities as E
from tests.conftest import bag

T = datetime.datetime(2024, 5, 6, 7, 8, 9)


def _order(order_id, customer, status, extra):
    return (order_id, customer, status, T, T, T, T if extra else None, T)


ROWS = {
    E.CUSTOMERS: [
        ("c1", "u1", 1001, "x", "SP"), ("c2", "u2", 2002, "x", "RJ"),
        ("c3", "u3", 3003, "x", "BA"), ("c4", "u4", 4004, None, "MG"),
    ],
    E.ORDERS: [
        _order("o1", "c1", "delivered", True), _order("o2", "c2", "delivered", True),
        _order("o3", "c3", "shipped", True), _order("o4", "c4", "delivered", True),
        _order("o5", "c1", "canceled", False), _order("o6", "c2", "delivered", True),
    ],
    E.ORDER_ITEMS: [
        ("o1", 1, "p1", "x", T, 10.00, 2.0), ("o1", 2, "p2", "x", T, 10.01, 3.0),
        ("o2", 1, "p1", "x", T, 150.00, 5.0), ("o2", 2, "p4", "x", T, None, 1.0),
        ("o3", 1, "p3", "x", T, 150.01, 0.0), ("o4", 1, "p2", "x", T, 25.0, 5.0),
        ("o5", 1, "p1", "x", T, 40.0, 4.0),
    ],
    E.PAYMENTS: [
        ("o1", 1, "card", 1, 20.0), ("o1", 2, "voucher", 1, 6.0),
        ("o2", 1, "card", 1, 155.0), ("o4", 1, "card", 1, 30.0),
    ],
    E.REVIEWS: [
        ("r1", "o1", "5", "x", "m", T, T), ("r2", "o1", "3", "x", "m", T, T),
        ("r3", "o2", "4", None, "m", T, T), ("r4", "o3", "bad", "x", "m", T, T),
        ("r5", "o4", "2", "x", "m", T, T),
    ],
}


@pytest.fixture()
def landing(spark, scratch):
    folder = os.path.join(scratch, "landing")
    for entity, rows in ROWS.items():
        spark.createDataFrame(rows, entity.schema).write.parquet(os.path.join(folder, f"{entity.landing}.parquet"))
    return folder


def test_order_facts_rows(spark, landing):
    rows = jobs.order_facts(spark, landing).collect()
    assert len(rows) == 12
    per_order = {}
    for r in rows:
        per_order[r["order_id"]] = per_order.get(r["order_id"], 0) + 1
    assert per_order == {"o1": 8, "o2": 1, "o3": 1, "o4": 1, "o5": 1}
    by_order = {r["order_id"]: r for r in rows}
    assert by_order["o2"]["review_id"] is None
    assert by_order["o3"]["payment_type"] is None and by_order["o3"]["review_score"] is None
    assert by_order["o4"]["customer_id"] == "c4" and by_order["o4"]["customer_state"] is None
    assert by_order["o5"]["customer_id"] is None


def test_reports(spark, landing):
    counts = jobs.report_counts(spark, landing).first()
    assert (counts["number_customers"], counts["number_orders"]) == (4, 5)
    means = [tuple(round(v, 6) if isinstance(v, float) else v for v in r)
             for r in jobs.review_means_from_raw(spark, landing).collect()]
    assert means == [(5, 10.005, 2.5, 12.505, 13.0), (3, 10.005, 2.5, 12.505, 13.0), (None, 150.0, 5.0, 155.0, 155.0)]


def test_ratings(spark, landing):
    got = bag(jobs.ratings(spark, landing).collect())
    assert got == bag([(0, 1, 3), (0, 1, 5), (0, 2, 3), (0, 2, 5), (1, 15, 0), (2, 16, 0), (3, 3, 2)])
