"""The wide order facts table: one row per item x payment x review of an order.

Items drive the table.  Payments and reviews are joined without aggregating
first, so an order with 2 items, 2 payments and 2 reviews gives 8 rows; the
order adds its customer id and status, and the customer its attributes.  All
joins are left equi-joins on one key, where a null key never matches.

Plan shape: the three ``order_id`` joins are adjacent, so a sort-merge plan
shuffles each input once on ``order_id`` and chains the joins inside one
partitioning; only the customer join re-partitions, on ``customer_id``.  No
side is hinted for broadcast: every table grows with sales, so the choice is
left to adaptive execution, which broadcasts a side only when its measured
size is under the threshold.  Adaptive skew splitting does not reach joins
chained inside one stage, so hot order ids and hot customer ids (one
corporate customer places a large share of all orders) are spread with
salts instead (see ``skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import skew
from .cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_REVIEWS_SQL,
)

_POSITION = "_position"

FACT_COLUMNS = (
    "customer_id",
    "order_id",
    "product_id",
    "price",
    "freight_value",
    "price_total",
    "payment_type",
    "payment_value",
    "review_id",
    "review_score",
    "order_status",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_state",
)


def join_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Pair every item with every payment of its order; keep unpaid items."""
    return items.join(payments, "order_id", "left")


def join_reviews(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pair every row with every review of its order; keep unreviewed rows."""
    return df.join(reviews, "order_id", "left")


def join_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's customer id and status."""
    return df.join(orders, "order_id", "left")


def join_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's attributes; a null customer id matches nothing."""
    return df.join(customers, "customer_id", "left")


def order_facts(
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    hot_orders: dict[str, dict] | None = None,
    hot_customers: dict[str, dict] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Build the 14-column order facts from the five clean entities.

    The inputs should come straight from storage (a scan, filters and
    projections): salts use each row's position in its partition.

    ``hot_orders`` maps input names (``items``, ``payments``, ``reviews``,
    ``orders``) to ``{order_id: share}``, as ``skew.hot_key_shares`` returns.
    ``hot_customers`` does the same for the customer join, with inputs
    ``facts`` and ``customers``.  Each hot key is salted in the input where it
    is largest and repeated per salt in the others; where a right side is
    salted, the padding rows a left join adds for salts without a match are
    dropped (that side has rows for the key, so every left row still meets all
    of them).  Rows without a customer are always spread over all tasks.  The
    rows are the same as without salting, but no key is left to one task.
    """
    n = partitions or skew.partitions_of(items)
    # Salts come from each row's position at the scan (carried through the
    # joins for the items), so a re-run task always salts a row the same way.
    positioned = items.withColumn(_POSITION, skew.scan_position())
    joined = _salted_chain(
        positioned, "order_id",
        [("payments", payments), ("reviews", reviews), ("orders", orders)],
        "items", hot_orders or {}, n, F.col(_POSITION), spread_nulls=False,
    )
    joined = _salted_chain(
        joined, "customer_id", [("customers", customers)], "facts", hot_customers or {}, n,
        F.xxhash64(F.col(_POSITION)), spread_nulls=True,
    )
    return joined.select(*FACT_COLUMNS)


_MATCHED = "_matched"


def _salted_chain(left: DataFrame, key: str, rights: list, left_name: str, shares: dict[str, dict],
                  partitions: int, left_spread, spread_nulls: bool) -> DataFrame:
    """Left-join ``rights`` in turn on ``key``, salting the hot keys in ``shares`` and, if asked, nulls."""
    if not any(shares.values()) and not spread_nulls:
        for _, right in rights:
            left = left.join(right, key, "left")
        return left
    names = [left_name] + [name for name, _ in rights]
    # Cleaning may have dropped every row of a key that is hot in the export.
    shares = shares | {name: _present(right, key, shares[name]) for name, right in rights if shares.get(name)}
    owned = skew.owners({name: shares.get(name, {}) for name in names})

    def others(name: str) -> dict:
        return {k: share for other in names if other != name for k, share in owned[other].items()}

    out = skew.salt(left, key, owned[left_name], others(left_name), partitions, left_spread, spread_nulls)
    for name, right in rights:
        marked = right.withColumn(_MATCHED, F.lit(True)) if owned[name] else right
        out = out.join(skew.salt(marked, key, owned[name], others(name), partitions, skew.scan_position()),
                       [key, skew.SALT], "left")
        if owned[name]:
            # Null keys are never hot: coalesce keeps their rows.
            padded = F.coalesce(F.col(key).isin(list(owned[name])), F.lit(False)) & F.col(_MATCHED).isNull()
            out = out.where(~padded).drop(_MATCHED)
    return out.drop(skew.SALT)


def _present(df: DataFrame, key: str, shares: dict) -> dict:
    """The hot keys that ``df`` really has rows of."""
    found = {r[0] for r in df.where(F.col(key).isin(list(shares))).select(key).distinct().collect()}
    return {k: share for k, share in shares.items() if k in found}


def interactions(facts: DataFrame) -> DataFrame:
    """The recommender's base table: customer, product, score and price per fact row."""
    return facts.select("customer_id", "product_id", "review_score", "price")


ORDER_FACTS_SQL = f"""
WITH i AS ({CLEAN_ORDER_ITEMS_SQL}), p AS ({CLEAN_PAYMENTS_SQL}), r AS ({CLEAN_REVIEWS_SQL}),
     o AS ({CLEAN_ORDERS_SQL}), c AS ({CLEAN_CUSTOMERS_SQL})
SELECT o.customer_id, i.order_id, i.product_id, i.price, i.freight_value, i.price_total,
       p.payment_type, p.payment_value, r.review_id, r.review_score, o.order_status,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_state
FROM i
LEFT JOIN p ON p.order_id = i.order_id
LEFT JOIN r ON r.order_id = i.order_id
LEFT JOIN o ON o.order_id = i.order_id
LEFT JOIN c ON c.customer_id = o.customer_id
"""

INTERACTIONS_SQL = f"""
SELECT customer_id, product_id, review_score, price FROM ({ORDER_FACTS_SQL})
"""
