import pytest

from marketlake.operators import cleaning
from marketlake.plans import jobs
from tests.conftest import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL),
        (jobs.clean_orders, cleaning.CLEAN_ORDERS_SQL),
        (jobs.clean_order_items, cleaning.CLEAN_ORDER_ITEMS_SQL),
        (jobs.clean_payments, cleaning.CLEAN_PAYMENTS_SQL),
        (jobs.clean_reviews, cleaning.CLEAN_REVIEWS_SQL),
        (jobs.clean_row_counts, cleaning.CLEAN_ROW_COUNTS_SQL),
        (jobs.review_score_cast, cleaning.REVIEW_SCORE_CAST_SQL),
    ],
)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_cleaning_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_clean_tables_have_no_nulls(spark, odd):
    for job in (jobs.clean_customers, jobs.clean_orders, jobs.clean_payments):
        df = job(spark, odd)
        for c in df.columns:
            assert df.where(df[c].isNull()).count() == 0


def test_null_in_dropped_column_removes_row(spark):
    raw = spark.createDataFrame(
        [("c1", "u1", 1001, "town", "SP"), ("c2", "u2", 2002, None, "RJ"), ("c3", "u3", 3003, "", "BA")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string",
    )
    assert sorted(r[0] for r in cleaning.clean_customers(raw).collect()) == ["c1", "c3"]


def test_clean_rewrite_replaces(spark, small):
    first = jobs.clean_payments(spark, small).count()
    second = jobs.clean_payments(spark, small).count()
    expected, _ = duck(small, cleaning.CLEAN_PAYMENTS_SQL)
    assert first == second == len(expected)
