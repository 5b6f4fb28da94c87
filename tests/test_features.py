import os

import pytest
from pyspark.sql import functions as F

from marketlake.operators import features
from marketlake.operators.indexing import dense_index
from marketlake.plans import jobs
from tests.conftest import assert_same, bag
from tests.fixtures import write_landing


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_dense_index_any_partitioning(spark, partitions):
    keys = spark.range(50_000).select(F.format_string("k%07d", (F.col("id") * 7919) % 50_000).alias("k"))
    keys = keys.unionAll(keys.limit(100)).unionAll(spark.createDataFrame([(None,)], "k string"))
    idx = dense_index(keys.repartition(partitions), "k", "cid", num_partitions=partitions)
    rows = idx.orderBy("k").collect()
    assert [r["cid"] for r in rows] == list(range(50_000))
    assert rows[0]["k"] == "k0000000" and rows[-1]["k"] == "k0049999"


def test_dense_index_byte_order(spark):
    keys = spark.createDataFrame([("b",), ("B",), ("a",), ("é",), ("ab",), ("",)], "k string")
    got = [r["k"] for r in dense_index(keys, "k").orderBy("cid").collect()]
    assert got == sorted(["b", "B", "a", "é", "ab", ""], key=lambda s: s.encode("utf-8"))


def test_ratings_fixture(spark, scratch):
    landing = write_landing(spark, os.path.join(scratch, "landing"))
    got = bag(jobs.ratings(spark, landing).collect())
    # Customers in key order: c1 -> 0, c2 -> 1, c3 -> 2, c4 -> 3, c5 -> 4, c9 -> 5.
    # c1: bands 1 and 2, scores 5 and 3; c2: 150.00 is band 15, no review -> 0;
    # c3: 150.01 -> 16, unreadable score -> 0; c4: 25 -> 3, score 2;
    # c5: 7.5 -> 1, score 4; c9: 40 -> 4, no review -> 0.
    assert got == bag([(0, 1, 3), (0, 1, 5), (0, 2, 3), (0, 2, 5), (1, 15, 0), (2, 16, 0),
                       (3, 3, 2), (4, 1, 4), (5, 4, 0)])


def test_null_price_gets_band_one(spark):
    base = spark.createDataFrame([("c1", None, None), ("c1", float("nan"), 3), ("c2", 12.0, 1)],
                                 "customer_id string, price double, review_score int")
    assert bag(features.ratings(base).collect()) == bag([(0, 1, 0), (0, 1, 3), (1, 2, 1)])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_features_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.customer_index(spark, folder), folder, features.CUSTOMER_INDEX_SQL)
    assert_same(jobs.ratings(spark, folder), folder, features.RATINGS_SQL)
    assert_same(jobs.model_input_sample(spark, folder), folder, features.MODEL_INPUT_SAMPLE_SQL)
    assert_same(jobs.ratings_capped(spark, folder), folder, features.RATINGS_CAPPED_SQL)
    assert_same(jobs.price_band(spark, folder), folder, features.PRICE_BAND_SQL)


def test_sample_cap_applies(spark):
    base = spark.range(120).select(
        F.format_string("c%03d", F.col("id") % 40).alias("customer_id"),
        (F.col("id") * 1.5).alias("price"),
        (F.col("id") % 5).cast("int").alias("review_score"),
    )
    a = features.model_input_sample(base.repartition(3), n=50)
    b = features.model_input_sample(base.repartition(11), n=50)
    assert a.count() == 50 and bag(a.collect()) == bag(b.collect())


def test_ratings_sorted_in_storage(spark, small):
    rows = jobs.ratings(spark, small).collect()
    cids = [r["cid"] for r in rows]
    assert cids == sorted(cids)


@pytest.mark.parametrize("n", [1, 7, 100, 333, 1000, 5000])
@pytest.mark.parametrize("prefix_hex", [1, 3])
def test_sample_equals_sorted_limit(spark, n, prefix_hex):
    ids = F.col("id")
    base = spark.range(3000).select(
        # One customer holds a third of the rows; nulls and repeats elsewhere.
        F.when(ids % 3 == 0, F.lit("hot")).when(ids % 97 == 0, F.lit(None))
        .otherwise(F.format_string("c%04d", ids % 400)).alias("customer_id"),
        F.when(ids % 50 == 0, F.lit(None)).when(ids % 71 == 0, F.lit(float("nan")))
        .otherwise((ids % 13) * 2.5).alias("price"),
        F.when(ids % 40 == 0, F.lit(None)).otherwise(ids % 6).cast("int").alias("review_score"),
    )
    brute = base.orderBy(
        F.md5(F.coalesce(F.col("customer_id"), F.lit(""))).asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(), F.col("price").asc_nulls_first(),
        F.col("review_score").asc_nulls_first(),
    ).limit(n)
    got = features.model_input_sample(base.repartition(5), n=n, prefix_hex=prefix_hex)
    assert bag(got.collect()) == bag(brute.collect())


def test_dense_index_with_adaptive_ranges(spark):
    """Many shuffle partitions over few keys: merged ranges stay in key order."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        keys = spark.range(3000).select(F.format_string("k%05d", (F.col("id") * 37) % 3000).alias("k"))
        rows = dense_index(keys.repartition(9), "k").orderBy("k").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r["cid"] for r in rows] == list(range(3000))
