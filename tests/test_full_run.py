import os

from marketlake.plans.full_run import REGISTER_TABLES_SQL, RUN_ALL_SQL, register_tables_job, run_all_job
from marketlake.sources import entities as E
from tests.conftest import assert_same
from tests.fixtures import write_landing


def test_run_all_twice_same_counts(spark, scratch, small):
    first = {r["table_name"]: r["row_count"] for r in run_all_job(spark, small).collect()}
    second = {r["table_name"]: r["row_count"] for r in run_all_job(spark, small).collect()}
    assert first == second
    assert set(first) == {e.raw for e in E.CORE} | {e.clean for e in E.CORE} | {
        "order_facts", "interactions", "customer_index", "ratings", "predictions"}
    assert first["raw_customers"] == spark.read.parquet(os.path.join(small, "customers.parquet")).count()
    assert spark.table("delivery_zone.predictions").count() == first["predictions"]
    assert spark.table("processing_zone.order_facts").count() == first["order_facts"]


def test_register_tables_counts_by_name(spark, scratch):
    landing = write_landing(spark, os.path.join(scratch, "landing"))
    rows = register_tables_job(spark, landing).collect()
    got = {(r["database"], r["table_name"]): r["row_count"] for r in rows}
    assert len(got) == 16
    assert got[("processing_zone", "order_facts")] == got[("delivery_zone", "order_facts")] == 23


def test_run_counts_match_sql(spark, odd):
    assert_same(run_all_job(spark, odd), odd, RUN_ALL_SQL)
    assert_same(register_tables_job(spark, odd), odd, REGISTER_TABLES_SQL)


def test_command_line(spark, scratch, small):
    from marketlake.__main__ import JOBS, main

    out = os.path.join(scratch, "means")
    assert main(["review_means_from_raw", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("review_score").distinct().count()
    assert {"run_all", "register_tables", "stream_order_facts"} <= set(JOBS)


def test_recommended_settings():
    from marketlake.plans.session import recommended_settings

    big = recommended_settings(100 * 1024**4, 4000)
    assert big["spark.sql.shuffle.partitions"] == str(20 * 4000)
    small = recommended_settings(10 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_run_all_from_csv_landing(spark, scratch, odd):
    """The exports delivered as CSV text give the same tables as Parquet ones."""
    from marketlake.sources.files import write_csv

    landing = os.path.join(scratch, "csv_landing")
    for e in E.CORE:
        raw = spark.read.schema(e.schema).parquet(os.path.join(odd, f"{e.landing}.parquet"))
        write_csv(raw.repartition(2), os.path.join(landing, f"{e.landing}.csv"))
    expected = {r["table_name"]: r["row_count"] for r in run_all_job(spark, odd).collect()}
    spark.conf.set("spark.marketlake.landingFormat", "csv")
    try:
        got = {r["table_name"]: r["row_count"] for r in run_all_job(spark, landing).collect()}
    finally:
        spark.conf.unset("spark.marketlake.landingFormat")
    assert got == expected
