import os

from marketlake.sources import entities as E
from marketlake.sources.files import (
    convert_to_parquet,
    publish,
    read_csv,
    read_parquet,
    write_csv,
    write_parquet,
    zone_table,
)
from tests.conftest import bag


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up review texts with the characters that break naive CSV readers.
    rows = [
        ("r1", "o1", "5", "title, with comma", 'he said "great"\nsecond line'),
        ("r2", "o2", " 4", "  padded  ", "carriage\r\nreturn and emoji \U0001f600"),
        ("r3", "o3", None, None, "ends with quote\""),
        ("r4", "o4", "n/a", "ação", "semi;colon"),
    ]
    schema = "review_id string, order_id string, review_score string, title string, message string"
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(scratch, "csv")
    write_csv(df, path, quoteAll="true")
    back = read_csv(spark, path, schema=schema, multi_line=True)
    assert bag(back.collect()) == bag(rows)


def test_semicolon_inference(spark, scratch):
    rows = [("a", 1310, " Sao Paulo "), ("b", 20000, None), ("c", 7, "x;y")]
    df = spark.createDataFrame(rows, "id string, zip int, city string")
    path = os.path.join(scratch, "semi")
    write_csv(df, path, sep=";")
    back = read_csv(spark, path, sep=";")
    assert dict(back.dtypes) == {"id": "string", "zip": "int", "city": "string"}
    assert bag(back.collect()) == bag(rows)


def test_convert_overwrites(spark, scratch, small):
    target = os.path.join(scratch, "raw_orders")
    source = os.path.join(small, "shop_orders.parquet")
    first = convert_to_parquet(spark, source, target, schema=E.ORDERS.schema).count()
    second = convert_to_parquet(spark, source, target, schema=E.ORDERS.schema).count()
    assert first == second == spark.read.parquet(source).count()
    assert read_parquet(spark, target).columns == E.ORDERS.schema.fieldNames()


def test_convert_csv_landing(spark, scratch, odd):
    raw = spark.read.schema(E.PAYMENTS.schema).parquet(os.path.join(odd, "order_payments.parquet"))
    landing = os.path.join(scratch, "payments_csv")
    write_csv(raw, landing)
    out = convert_to_parquet(spark, landing, os.path.join(scratch, "p"), schema=E.PAYMENTS.schema, fmt="csv")
    assert bag(out.collect()) == bag(raw.collect())


def test_write_parquet_replaces(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(10), path)
    write_parquet(spark.range(4), path)
    assert read_parquet(spark, path).count() == 4


def test_publish_to_two_zones(spark, scratch):
    df = spark.range(7).withColumnRenamed("id", "x")
    first, second = os.path.join(scratch, "processing"), os.path.join(scratch, "delivery")
    stored = publish(spark, df, [os.path.join(first, "t"), os.path.join(second, "t")])
    assert stored.count() == 7
    assert bag(zone_table(spark, second, "t").collect()) == bag(zone_table(spark, first, "t").collect())


def test_csv_scan_edges(spark, scratch):
    folder = os.path.join(scratch, "edges")
    os.makedirs(folder)
    # Made-up rows: a zip with a leading zero, a quoted empty field, a quoted
    # line break and a doubled quote before a comma.
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write('id,zip,note\n')
        f.write('a,01234,"plain"\n')
        f.write('b,20000,""\n')
        f.write('c,30000,"two\nlines"\n')
        f.write('d,40000,"say ""hi"", twice"\n')
    inferred = read_csv(spark, folder, multi_line=True)
    assert dict(inferred.dtypes)["zip"] == "int"
    rows = {r["id"]: r for r in inferred.collect()}
    assert rows["a"]["zip"] == 1234
    assert rows["b"]["note"] is None
    assert rows["c"]["note"] == "two\nlines"
    assert rows["d"]["note"] == 'say "hi", twice'
    kept = read_csv(spark, folder, schema="id string, zip string, note string", multi_line=True)
    assert {r["id"]: r["zip"] for r in kept.collect()}["a"] == "01234"
    split = read_csv(spark, folder, schema="id string, zip string, note string")
    assert split.count() == 5


def test_csv_columns_go_by_each_files_header(spark, scratch):
    from pathlib import Path

    from marketlake.sources.files import read_csv

    Path(scratch, "a.csv").write_text("x,y\n1,one\n")
    Path(scratch, "b.csv").write_text("y,extra,x\ntwo,?,2\n")
    Path(scratch, "c.csv").write_text("x\n3\n")
    rows = read_csv(spark, scratch, schema="x int, y string").collect()
    assert sorted(map(tuple, rows)) == [(1, "one"), (2, "two"), (3, None)]


def test_registered_table_follows_its_files_columns(spark, scratch):
    from marketlake.sources.catalog import register_tables

    for columns in ("1 as x, 2 as y", "3 as y, 4 as z"):
        spark.sql(f"select {columns}").write.mode("overwrite").parquet(f"{scratch}/t")
        register_tables(spark, "changing_zone", {"t": f"{scratch}/t"}).collect()
    assert [r.asDict() for r in spark.table("changing_zone.t").collect()] == [{"y": 3, "z": 4}]


def test_profiles_match_sql(spark, odd):
    from marketlake.operators import profiling
    from marketlake.plans import jobs
    from tests.conftest import assert_same

    assert_same(jobs.profile_tables(spark, odd), odd, profiling.PROFILE_TABLES_SQL)
