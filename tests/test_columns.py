import math

import pytest
from pyspark.sql import functions as F

from marketlake.functions import complete_row, lenient_int, price_band
from marketlake.operators.cleaning import drop_incomplete, fill_numeric


def test_lenient_int_text(spark):
    values = ["4", " 4 ", "4.0", "4.7", "-1", "10", "+3", "-0.5", "\t5\n", "", "n/a", "1e1",
              "99999999999", "3.", ".5", "2147483647", "2147483648", None]
    expected = [4, 4, 4, 4, -1, 10, 3, 0, 5, None, None, None, None, None, None, 2147483647, None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r["n"] for r in df.orderBy("i").select(lenient_int("s").alias("n")).collect()]
    assert got == expected


def test_lenient_int_numbers(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(4.7,), (-4.7,), (float("nan"),), (None,), (1e12,)], "d double")
    got = [r["n"] for r in df.select(lenient_int("d", T.DoubleType()).alias("n")).collect()]
    assert got == [4, -4, None, None, None]


def test_price_band_edges(spark):
    prices = [-1.0, 0.0, 10.0, 10.01, 20.0, 149.99, 150.0, 150.01, 5000.0, None, float("nan")]
    expected = [1, 1, 1, 2, 2, 15, 15, 16, 16, 16, 16]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, p double")
    got = [r["b"] for r in df.orderBy("i").select(price_band("p").alias("b")).collect()]
    assert got == expected


def test_drop_incomplete_and_fill(spark):
    rows = [(1, "a", 1.0), (2, None, 1.0), (3, "", 1.0), (4, "a", float("nan")), (5, "a", None)]
    df = spark.createDataFrame(rows, "id int, s string, x double")
    kept = sorted(r["id"] for r in drop_incomplete(df).collect())
    assert kept == [1, 3]
    filled = {r["id"]: (r["s"], r["x"]) for r in fill_numeric(df).collect()}
    assert filled[4] == ("a", 0.0) and filled[5] == ("a", 0.0) and filled[2] == (None, 1.0)


def test_complete_row_is_pushed_to_parquet(spark, scratch):
    df = spark.createDataFrame([(1, "a", 1.0)], "id int, s string, x double")
    df.write.parquet(scratch + "/t")
    scan = spark.read.parquet(scratch + "/t")
    plan = scan.where(complete_row(scan.schema))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(s)" in plan


@pytest.mark.parametrize("value", [math.inf, -math.inf])
def test_price_band_infinite(spark, value):
    df = spark.createDataFrame([(value,)], "p double")
    assert df.select(price_band("p")).first()[0] == (16 if value > 0 else 1)


def test_price_total_unrounded(spark):
    from marketlake.functions import price_total

    df = spark.createDataFrame([(0.1, 0.2)], "price double, freight_value double")
    assert df.select(price_total()).first()[0] == 0.1 + 0.2


def test_lenient_int_keeps_rows(spark):
    df = spark.createDataFrame([("x",), ("5",)], "s string")
    assert df.select(lenient_int(F.col("s"))).count() == 2
