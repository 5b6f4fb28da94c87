"""A tiny made-up marketplace with the awkward cases in it.

o1 has two items, two payments and two reviews (8 fact rows); o2 loses an
item to a null price and its review to a null title; o3 has no payment and an
unreadable score; o4's customer has no state; o5's customer never appears;
o6 has no item; o7's item names an order that does not exist.
"""

import datetime
import os

from marketlake.sources import entities as E

T0 = datetime.datetime(2024, 1, 2, 3, 4, 5, 123456)

CUSTOMERS = [
    ("c1", "u1", 1001, "town a", "SP"),
    ("c2", "u2", 2002, "town b", "RJ"),
    ("c3", "u3", 3003, "town c", "BA"),
    ("c4", "u4", 4004, "town d", None),
    ("c5", "u5", 5005, "town e", "sp"),
    ("c1", "u1", 1001, "town a", "SP"),
]

ORDERS = [
    ("o1", "c1", "delivered", T0, T0, T0, T0, T0),
    ("o2", "c2", "delivered", T0, T0, T0, T0, T0),
    ("o3", "c3", "shipped", T0, T0, T0, T0, T0),
    ("o4", "c4", "delivered", T0, T0, T0, T0, T0),
    ("o5", "c9", "delivered", T0, T0, T0, T0, T0),
    ("o6", "c2", "delivered", T0, T0, T0, T0, T0),
    ("o8", "c5", "delivered", T0, T0, T0, T0, T0),
    ("o9", "c1", "canceled", T0, None, None, None, T0),
]

ITEMS = [
    ("o1", 1, "p1", "s1", T0, 10.00, 2.0),
    ("o1", 2, "p2", "s1", T0, 10.01, 3.0),
    ("o2", 1, "p1", "s2", T0, 150.00, 5.0),
    ("o2", 2, "p4", "s2", T0, None, 1.0),
    ("o3", 1, "p3", "s1", T0, 150.01, 0.0),
    ("o4", 1, "p2", "s1", T0, 25.0, 5.0),
    ("o5", 1, "p1", "s3", T0, 40.0, 4.0),
    ("o7", 1, "p9", "s3", T0, 12.0, 1.0),
    ("o8", 1, "p9", "s3", T0, float("nan"), 1.0),
    ("o8", 2, "p9", "s3", T0, 7.5, 1.0),
    ("o9", 1, "p1", "s1", T0, 60.0, 1.0),
]

PAYMENTS = [
    ("o1", 1, "card", 1, 20.0),
    ("o1", 2, "voucher", 1, 6.0),
    ("o2", 1, "card", 1, 155.0),
    ("o4", 1, "card", 2, 30.0),
    ("o8", 1, "boleto", 1, None),
]

REVIEWS = [
    ("r1", "o1", "5", "t", "m", T0, T0),
    ("r2", "o1", " 3 ", "t", "m", T0, T0),
    ("r3", "o2", "4", None, "m", T0, T0),
    ("r4", "o3", "bad", "t", "m", T0, T0),
    ("r5", "o4", "2.0", "t", "m", T0, T0),
    ("r6", "o8", "4", "t", "m", T0, T0),
    ("r6", "o9", "1", "t", "m", T0, T0),
]

ROWS = {
    E.CUSTOMERS: CUSTOMERS,
    E.ORDERS: ORDERS,
    E.ORDER_ITEMS: ITEMS,
    E.PAYMENTS: PAYMENTS,
    E.REVIEWS: REVIEWS,
}


def write_landing(spark, folder):
    """Write the five exports as ``<folder>/<landing name>.parquet``."""
    for entity, rows in ROWS.items():
        spark.createDataFrame(rows, entity.schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{entity.landing}.parquet")
        )
    return folder
