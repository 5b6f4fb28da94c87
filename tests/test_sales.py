import datetime

import pytest
from pyspark.sql import functions as F

from marketlake.operators import business, sales
from marketlake.plans import jobs
from marketlake.sources import entities as E
from tests.conftest import assert_same, bag, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sales_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.seller_scorecard(spark, folder), folder, sales.SELLER_SCORECARD_SQL)
    assert_same(jobs.monthly_metrics(spark, folder), folder, business.MONTHLY_METRICS_SQL)
    assert_same(jobs.reconcile_payments(spark, folder), folder, business.RECONCILE_PAYMENTS_SQL)
    assert_same(jobs.category_revenue(spark, folder), folder, sales.CATEGORY_REVENUE_SQL)
    assert_same(jobs.delivery_delay_by_state(spark, folder), folder, sales.DELIVERY_DELAY_BY_STATE_SQL)


def test_report_order(spark, small):
    rows = jobs.category_revenue(spark, small).collect()
    revenue = [r["revenue"] for r in rows]
    assert revenue == sorted(revenue, reverse=True)
    expected, _ = duck(small, sales.DELIVERY_DELAY_BY_STATE_SQL)
    assert [r[0] for r in jobs.delivery_delay_by_state(spark, small).collect()] == [r[0] for r in expected]


def test_delivery_delay_rules(spark):
    day = datetime.datetime(2024, 3, 1)
    later = datetime.datetime(2024, 3, 4)
    promised = datetime.datetime(2024, 3, 3)
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", day, day, day, later, promised),
        ("o1", "c1", "delivered", day, day, day, later, promised),   # a copy counts once
        ("o2", "c1", " Delivered ", day, day, day, promised, promised),
        ("o3", "c2", "shipped", day, day, day, None, promised),
        ("o4", "c9", "delivered", day, day, day, later, later),
        ("o5", "c2", "delivered", day, day, None, None, promised),
    ], E.ORDERS.schema)
    customers = spark.createDataFrame([
        ("c1", "u1", 1, "x", " sp"), ("c1", "u1", 1, "x", " sp"), ("c2", "u2", 2, "y", "RJ"),
    ], E.CUSTOMERS.schema)
    got = {r["customer_state"]: r for r in sales.delivery_delay_by_state(orders, customers).collect()}
    assert set(got) == {"SP", None}
    assert (got["SP"]["delivered_orders"], got["SP"]["late_orders"]) == (2, 1)
    assert got["SP"]["late_share"] == 0.5 and got["SP"]["mean_delivery_days"] == 2.5
    assert (got[None]["delivered_orders"], got[None]["late_orders"]) == (1, 0)


def test_category_revenue_with_hot_product(spark):
    ids = F.col("id")
    # Made-up items where one product sells a third of all lines.
    items = spark.range(3000).select(
        F.format_string("o%04d", ids % 900).alias("order_id"), ids.cast("int").alias("order_item_id"),
        F.when(ids % 3 == 0, F.lit("hot")).otherwise(F.format_string("p%02d", ids % 40)).alias("product_id"),
        (ids % 11).cast("double").alias("price"), F.lit(1.5).alias("freight_value"),
    )
    products = spark.range(40).select(
        F.format_string("p%02d", "id").alias("product_id"),
        F.when(F.col("id") % 9 == 0, F.lit(None)).otherwise(F.format_string("cat%d", F.col("id") % 4))
        .alias("product_category_name"),
    ).unionAll(spark.createDataFrame([("hot", "cat0")], "product_id string, product_category_name string"))
    translation = spark.createDataFrame([("cat0", "zero"), ("cat1", "one")], "product_category_name string, "
                                        "product_category_name_english string")
    copies = items.where(ids % 5 == 0)  # count once
    got = sales.category_revenue(items.unionAll(copies).repartition(3), products, translation)
    plain = (items.join(products, "product_id", "left").join(translation, "product_category_name", "left")
             .groupBy("product_category_name", "product_category_name_english")
             .agg(F.count("*"), F.count_distinct("order_id"), F.round(F.sum("price"), 2),
                  F.round(F.sum("freight_value"), 2)))
    assert bag(got.collect()) == bag(plain.collect())


def test_seller_scorecard_rules(spark):
    t0 = datetime.datetime(2024, 1, 1)
    t1 = datetime.datetime(2024, 1, 5)
    items = spark.createDataFrame([
        ("o1", 1, "p", "s1", t0, 10.0, 1.0), ("o1", 1, "p", "s1", t0, 10.0, 1.0),   # a copy counts once
        ("o1", 2, "p", "s1", t1, float("nan"), 1.0), ("o2", 1, "p", "s1", t1, 5.0, 1.0),
        ("o3", 1, "p", "s2", t0, 7.0, 1.0),
    ], E.ORDER_ITEMS.schema)
    orders = spark.createDataFrame([
        ("o1", "c", "delivered", t0, t0, datetime.datetime(2024, 1, 3), t1, t1),
        ("o2", "c", "delivered", t0, t0, datetime.datetime(2024, 1, 3), t1, t1),
        ("o3", "c", "processing", t0, t0, None, None, t1),
    ], E.ORDERS.schema)
    reviews = spark.createDataFrame([
        ("r1", "o1", "5", None, None, t0, t0), ("r1", "o1", "5", None, None, t0, t0),
        ("r2", "o2", " 2 ", None, None, t0, t0), ("r3", "o3", "n/a", None, None, t0, t0),
    ], E.REVIEWS.schema)
    got = {r["seller_id"]: r for r in sales.seller_scorecard(items, orders, reviews).collect()}
    s1, s2 = got["s1"], got["s2"]
    assert (s1["item_lines"], s1["orders"], s1["revenue"]) == (3, 2, 15.0)
    assert (s1["shipped_lines"], s1["late_lines"], s1["late_share"]) == (3, 1, 1 / 3)
    assert s1["mean_review_score"] == 3.5
    assert (s2["shipped_lines"], s2["late_lines"], s2["late_share"], s2["mean_review_score"]) == (0, 0, None, None)


def test_category_revenue_counts_copied_lines_once(spark):
    items = spark.createDataFrame([
        ("o1", 1, "p1", 10.0, 1.0), ("o1", 1, "p1", 10.0, 1.0), ("o1", 2, "p1", 10.0, 2.0), ("o2", 1, "p2", 5.0, 0.0),
    ], "order_id string, order_item_id int, product_id string, price double, freight_value double")
    products = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string")
    names = spark.createDataFrame([("toys", "toys_en")], "product_category_name string, product_category_name_english string")
    rows = sales.category_revenue(items, products, names).collect()
    assert [tuple(r) for r in rows] == [("toys", "toys_en", 2, 1, 20.0, 3.0), (None, None, 1, 1, 5.0, 0.0)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_delivery_percentiles_stay_within_their_error(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {state: days for state, days in duck(folder, sales.DELIVERY_DAYS_SQL)[0]}
    got = {r["customer_state"]: r for r in jobs.delivery_delay_median(spark, folder).collect()}
    assert set(got) == set(expected)
    for state, days in expected.items():
        n = len(days)
        assert got[state]["orders"] == n
        for column, p in (("median_days", 0.5), ("p90_days", 0.9)):
            low, high = days[max(0, int((p - 0.01) * n) - 1)], days[min(n - 1, -int(-(p + 0.01) * n // 1) - 1)]
            assert low - 1e-9 <= got[state][column] <= high + 1e-9
