import os

import pytest
from pyspark.sql import functions as F

from marketlake.operators import facts, reports
from marketlake.plans import jobs
from marketlake.sources.catalog import register_tables
from marketlake.sources.files import write_parquet
from tests.conftest import assert_same, bag, duck
from tests.fixtures import write_landing


def test_order_facts_fixture(spark, scratch):
    landing = write_landing(spark, os.path.join(scratch, "landing"))
    got = jobs.order_facts(spark, landing)
    assert got.columns == list(facts.FACT_COLUMNS)
    by_order = {r["order_id"]: r["n"] for r in got.groupBy("order_id").agg(F.count("*").alias("n")).collect()}
    assert by_order == {"o1": 16, "o2": 1, "o3": 1, "o4": 1, "o5": 1, "o7": 1, "o8": 1, "o9": 1}
    o7 = got.where("order_id = 'o7'").first()
    assert o7["customer_id"] is None and o7["order_status"] is None
    o5 = got.where("order_id = 'o5'").first()
    assert o5["customer_id"] == "c9" and o5["customer_state"] is None
    o1_c = got.where("order_id = 'o1'").select("customer_state").distinct().collect()
    assert [r[0] for r in o1_c] == ["SP"]


def test_order_facts_sql(spark, odd):
    assert_same(jobs.order_facts(spark, odd), odd, facts.ORDER_FACTS_SQL)
    assert_same(jobs.interactions(spark, odd), odd, facts.INTERACTIONS_SQL)


def test_review_means_fixture(spark, scratch):
    landing = write_landing(spark, os.path.join(scratch, "landing"))
    rows = jobs.review_means_from_raw(spark, landing).collect()
    # o1: items 10.00/10.01 x payments 20/6 x scores 5 and 3 (x2: c1 is listed twice).
    assert [r["review_score"] for r in rows] == [5, 3, None]
    five = rows[0]
    assert abs(five["mean_price"] - 10.005) < 1e-9 and abs(five["mean_payment_value"] - 13.0) < 1e-9
    assert rows[2]["mean_price"] == 150.0
    assert bag(rows) == bag(jobs.report_review_means(spark, landing).collect())


def test_review_means_order_and_sql(spark, odd):
    df = jobs.review_means_from_raw(spark, odd)
    expected, columns = duck(odd, reports.REPORT_REVIEW_MEANS_SQL)
    assert df.columns == columns
    scores = [r["review_score"] for r in df.collect()]
    assert scores == [r[0] for r in expected]
    assert scores[-1] is None or None not in scores
    assert_same(jobs.report_review_means(spark, odd), odd, reports.REPORT_REVIEW_MEANS_SQL)


def test_review_means_plan_prunes_and_pushes(spark, small):
    plan = jobs.review_means_from_raw(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # The state filter makes the order and customer joins inner joins ...
    assert plan.count("Join Inner") == 2 and plan.count("Join LeftOuter") == 2
    df = jobs.review_means_from_raw(spark, small)
    physical = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # ... and reaches the customers scan, which reads only the columns it needs.
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(customer_unique_id)" in physical
    assert "In(customer_state, [MG,RJ,SP])" in physical


def test_counts(spark, scratch, odd):
    landing = write_landing(spark, os.path.join(scratch, "landing"))
    row = jobs.report_counts(spark, landing).first()
    # customers c1, c2, c3, c4, c9, c5 (o7 and o9 have none); orders o1-o5, o7-o9.
    assert (row["number_customers"], row["number_orders"]) == (6, 8)
    assert_same(jobs.report_counts(spark, odd), odd, reports.REPORT_COUNTS_SQL)


def test_approx_counts_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = jobs.report_counts(spark, folder).first()
    approx = jobs.report_counts_approx(spark, folder).first()
    for c in ("number_customers", "number_orders"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    empty = spark.createDataFrame([], "customer_id string, order_id string")
    assert tuple(reports.approx_distinct_counts(empty).first()) == (0, 0)


def test_report_all_sees_overwrites(spark, scratch, small):
    got = jobs.report_all(spark, small)
    assert_same(got, small, reports.REPORT_ALL_SQL)
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(3).withColumnRenamed("id", "x"), path)
    register_tables(spark, "scratch_db", {"t": path}).collect()
    assert spark.table("scratch_db.t").count() == 3
    write_parquet(spark.range(5).withColumnRenamed("id", "x"), path)
    counts = register_tables(spark, "scratch_db", {"t": path}).collect()
    assert counts[0]["row_count"] == 5
    assert spark.sql(reports.report_counts_sql("scratch_db.t").replace("customer_id", "x").replace(
        "order_id", "x")).first()[0] == 5


def test_schema_and_preview(spark, small):
    schema = jobs.schema_report(spark, small).orderBy("position").collect()
    assert [r["column_name"] for r in schema] == list(facts.FACT_COLUMNS)
    assert [r["data_type"] for r in schema][:6] == ["string", "string", "string", "double", "double", "double"]
    assert schema[9]["data_type"] == "int" and schema[12]["data_type"] == "int"
    preview = jobs.preview_order_facts(spark, small)
    assert preview.count() == 20 and preview.columns == list(facts.FACT_COLUMNS)
    assert jobs.preview_order_facts(spark, small, n=100000).count() == jobs.order_facts(spark, small).count()


def test_csv_export_round_trip(spark, odd):
    assert_same(jobs.csv_export_order_facts(spark, odd), odd, facts.ORDER_FACTS_SQL)


def test_salted_joins_equal_plain_joins(spark):
    from marketlake.operators import skew

    ids = F.col("id")
    # A made-up hot order holding a third of the items, with repeated rows.
    items = spark.range(3000).select(
        F.when(ids % 3 == 0, F.lit("HOT")).otherwise(F.format_string("o%03d", ids % 400)).alias("order_id"),
        F.format_string("p%d", ids % 7).alias("product_id"), (ids % 5).cast("double").alias("price"),
        F.lit(1.0).alias("freight_value"), ((ids % 5) + 1).cast("double").alias("price_total"))
    keys = spark.range(400).select(F.format_string("o%03d", "id").alias("order_id")).unionAll(
        spark.createDataFrame([("HOT",), ("o999",)], "order_id string"))
    payments = keys.where("order_id <> 'o007'").select(
        "order_id", F.lit("card").alias("payment_type"), F.lit(3.0).alias("payment_value")).unionAll(
        spark.createDataFrame([("HOT", "voucher", 1.0), ("HOT", "voucher", 1.0)], payments_schema()))
    reviews = keys.where("order_id <> 'o011'").select(
        F.concat("order_id", F.lit("-r")).alias("review_id"), "order_id", F.lit(4).alias("review_score"))
    orders = keys.select("order_id", F.lit("c1").alias("customer_id"), F.lit("delivered").alias("order_status"))
    customers = spark.createDataFrame([("c1", "u1", 1, "SP")], "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix int, customer_state string")
    hot = skew.hot_key_shares({"items": items.select("order_id"), "orders": orders.select("order_id")}, share=0.2)
    assert list(hot["items"]) == ["HOT"] and 0.3 < hot["items"]["HOT"] < 0.37 and hot["orders"] == {}
    plain = facts.order_facts(items, payments, reviews, orders, customers)
    salted = facts.order_facts(items.repartition(4), payments, reviews, orders, customers, hot_orders=hot, partitions=12)
    assert bag(salted.collect()) == bag(plain.collect())


def test_unknown_customers_are_spread_over_tasks(spark):
    from marketlake.operators import skew

    df = spark.range(4000).select(F.when(F.col("id") % 4 > 0, F.lit("c")).alias("customer_id"), "id")
    salted = skew.salt(df, "customer_id", {}, {}, 50, F.col("id"), spread_nulls=True)
    per_salt = salted.where("customer_id IS NULL").groupBy(skew.SALT).count().collect()
    assert len(per_salt) >= 12 and max(r["count"] for r in per_salt) <= 4000 / 12


def test_repeats_follow_the_share_of_a_key(spark):
    from marketlake.operators import skew

    df = spark.range(1000).select(F.when(F.col("id") < 100, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    for partitions, most in ((200, 32), (2000, 256)):
        repeated = skew.salt(df, "k", {}, {"hot": 0.1}, partitions, F.lit(0)).count()
        assert repeated == 900 + 100 * most


def payments_schema():
    return "order_id string, payment_type string, payment_value double"


def _skewed_inputs(spark):
    """Made-up inputs: order HOT has a third of the items, PAY a third of the
    payments, REV most reviews and payments; customer CORP is copied many times."""
    ids = F.col("id")
    items = spark.range(600).select(
        F.when(ids % 3 == 0, F.lit("HOT")).when(ids % 50 == 1, F.lit("PAY")).when(ids % 50 == 2, F.lit("REV"))
        .otherwise(F.format_string("o%03d", ids % 90)).alias("order_id"),
        F.format_string("p%d", ids % 7).alias("product_id"), (ids % 5).cast("double").alias("price"),
        F.lit(1.0).alias("freight_value"), ((ids % 5) + 1).cast("double").alias("price_total"))
    keys = spark.range(90).select(F.format_string("o%03d", "id").alias("order_id"))
    # Items of order o089 and of ORPHAN have no order row, so their customer is null.
    items = items.unionAll(spark.createDataFrame(
        [("ORPHAN", "p1", 1.0, 1.0, 2.0), ("ORPHAN", "p1", 1.0, 1.0, 2.0)], items.schema))
    for k in ("HOT", "PAY", "REV", "NONE"):
        keys = keys.unionAll(spark.createDataFrame([(k,)], "order_id string"))
    payments = keys.where("order_id NOT IN ('o007', 'HOT')").select(
        "order_id", F.lit("card").alias("payment_type"), F.lit(3.0).alias("payment_value")).unionAll(
        spark.range(120).select(F.when(F.col("id") % 4 == 0, "REV").otherwise("PAY").alias("order_id"),
                                F.lit("voucher").alias("payment_type"), (F.col("id") % 3).cast("double")))
    reviews = keys.where("order_id <> 'o011'").select(
        F.concat("order_id", F.lit("-r")).alias("review_id"), "order_id", F.lit(4).alias("review_score")).unionAll(
        spark.range(60).select(F.format_string("rv%d", "id"), F.lit("REV"), (F.col("id") % 5).cast("int")))
    corporate = F.col("order_id").startswith("o") & (F.col("order_id") < "o050")
    orders = keys.where("order_id <> 'o089'").select("order_id", F.when(corporate, "CORP").otherwise(
        F.concat(F.lit("c"), "order_id")).alias("customer_id"), F.lit("delivered").alias("order_status"))
    customers = spark.range(90).select(F.format_string("co%03d", "id").alias("customer_id"),
                                       F.lit("u").alias("customer_unique_id"), F.lit(1).alias("customer_zip_code_prefix"),
                                       F.lit("SP").alias("customer_state")).unionAll(
        spark.range(20).select(F.lit("CORP"), F.lit("u"), F.lit(2), F.lit("RJ")))
    return items.repartition(3), payments.repartition(2), reviews.repartition(2), orders, customers


@pytest.mark.parametrize("hot_orders, hot_customers", [
    ({"items": {"HOT": 0.33}}, None),
    ({"payments": {"PAY": 0.6}}, None),
    ({"payments": {"REV": 0.2, "PAY": 0.6}, "reviews": {"REV": 0.8}}, None),
    ({"items": {"HOT": 0.33, "PAY": 0.05}, "payments": {"PAY": 0.6}, "orders": {"HOT": 0.01}}, None),
    (None, {"customers": {"CORP": 0.35}}),
    (None, {"facts": {"CORP": 0.5}, "customers": {"CORP": 0.35}}),
    ({"items": {"HOT": 0.33}, "reviews": {"REV": 0.8}}, {"customers": {"CORP": 0.35}}),
])
def test_salting_any_side_equals_plain(spark, hot_orders, hot_customers):
    items, payments, reviews, orders, customers = _skewed_inputs(spark)
    plain = facts.order_facts(items, payments, reviews, orders, customers)
    salted = facts.order_facts(items, payments, reviews, orders, customers,
                               hot_orders=hot_orders, hot_customers=hot_customers, partitions=6)
    expected = plain.collect()
    assert any(r["customer_id"] is None for r in expected)
    assert bag(salted.collect()) == bag(expected)


def test_hot_key_without_clean_rows_keeps_left_rows(spark):
    items, payments, reviews, orders, customers = _skewed_inputs(spark)
    gone = reviews.where("order_id <> 'REV'")
    plain = facts.order_facts(items, payments, gone, orders, customers)
    salted = facts.order_facts(items, payments, gone, orders, customers, hot_orders={"reviews": {"REV": 0.8}}, partitions=6)
    assert bag(salted.collect()) == bag(plain.collect())
