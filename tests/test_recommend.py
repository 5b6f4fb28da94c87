import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from marketlake.operators import recommend
from marketlake.plans import jobs
from tests.conftest import assert_same, bag


def test_split_matches_sql(spark, small):
    assert_same(jobs.train_test_split(spark, small), small, recommend.TRAIN_TEST_SPLIT_SQL)


def test_split_disjoint_complete_and_stable(spark):
    ratings = spark.range(5000).select(
        (F.col("id") % 500).cast("int").alias("cid"),
        (F.col("id") % 16 + 1).cast("int").alias("priceId"),
        (F.col("id") % 6).cast("int").alias("review_score"),
    ).distinct()
    train, test = recommend.train_test_split(ratings)
    a, b = bag(train.collect()), bag(test.collect())
    assert not set(a) & set(b) and len(a) + len(b) == ratings.count()
    assert 0.75 < len(a) / (len(a) + len(b)) < 0.85
    again, _ = recommend.train_test_split(ratings.repartition(13))
    assert bag(again.collect()) == a
    r_train, r_test = recommend.train_test_split(ratings, method="random")
    ra, rb = bag(r_train.collect()), bag(r_test.collect())
    assert not set(ra) & set(rb) and sorted(ra + rb) == sorted(a + b)


def _planted(spark, users=60, bands=8, seed=7):
    rng = np.random.default_rng(seed)
    u = rng.uniform(0.2, 1.0, (users, 2))
    v = rng.uniform(0.2, 1.0, (bands, 2))
    full = u @ v.T * 2.0
    rows = [(i, j + 1, float(full[i, j])) for i in range(users) for j in range(bands)]
    return spark.createDataFrame(rows, "cid int, priceId int, review_score double")


def test_als_recovers_low_rank(spark):
    data = _planted(spark)
    train, test = recommend.train_test_split(data)
    model = recommend.als_fit(train, rank=4, max_iter=15, reg_param=0.01)
    scored = recommend.score(model, test)
    ours = recommend.rmse(scored).first()["rmse"]
    mean = test.select(F.avg("review_score")).first()[0]
    assert ours < 0.1 * mean
    theirs = RegressionEvaluator(metricName="rmse", labelCol="review_score").evaluate(
        model.transform(test))
    assert abs(ours - theirs) < 1e-9


def test_prediction_is_factor_dot_product(spark):
    data = _planted(spark, users=20, bands=5)
    model = recommend.als_fit(data)
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    for r in recommend.score(model, data).collect():
        assert r["prediction"] >= 0
        assert abs(float(users[r["cid"]] @ items[r["priceId"]]) - r["prediction"]) < 1e-4


def test_cold_start_rows_dropped(spark):
    train = spark.createDataFrame([(0, 1, 5), (0, 2, 3), (1, 1, 4)], "cid int, priceId int, review_score int")
    test = spark.createDataFrame([(1, 2, 2), (9, 1, 5), (0, 7, 1)], "cid int, priceId int, review_score int")
    model = recommend.als_fit(train)
    got = [(r["cid"], r["priceId"]) for r in recommend.score(model, test).collect()]
    assert got == [(1, 2)]
    empty = test.where("cid = 42")
    assert recommend.rmse(recommend.score(model, empty)).first()["rmse"] is None


def test_top_bands_ranks_and_ties(spark):
    train = spark.createDataFrame(
        [(c, b, 3) for c in range(4) for b in (1, 2, 3)], "cid int, priceId int, review_score int")
    model = recommend.als_fit(train)
    top = recommend.top_bands(model, k=2).collect()
    per_user = {}
    for r in top:
        per_user.setdefault(r["cid"], []).append((r["rank"], r["priceId"], r["prediction"]))
    assert sorted(per_user) == [0, 1, 2, 3]
    for rows in per_user.values():
        rows.sort()
        assert [x[0] for x in rows] == [1, 2]
        assert rows[0][2] >= rows[1][2]
        if rows[0][2] == rows[1][2]:
            assert rows[0][1] < rows[1][1]
    all_bands = recommend.top_bands(model, k=10).groupBy("cid").count().collect()
    assert {r["count"] for r in all_bands} == {3}


def test_holdout_rows_are_trained_pairs(spark, small):
    held = jobs.als_holdout_predictions(spark, small)
    split = jobs.train_test_split(spark, small)
    train = split.where("split = 'train'")
    expected = (split.where("split = 'test'")
                .join(train.select("cid").distinct(), "cid", "left_semi")
                .join(train.select("priceId").distinct(), "priceId", "left_semi"))
    assert bag(held.select("cid", "priceId", "review_score").collect()) == bag(
        expected.select("cid", "priceId", "review_score").collect())
    assert held.where(F.isnan("prediction") | (F.col("prediction") < 0)).count() == 0


def test_tuning_grid_and_disjoint_folds(spark):
    from pyspark.sql import functions as F

    from marketlake.operators import recommend

    ids = F.col("id")
    rated = spark.range(400).select((ids % 60).cast("int").alias("cid"), (ids % 7).cast("int").alias("priceId"),
                                    (ids % 5 + 1).cast("int").alias("review_score")).distinct()
    folds = {tuple(r)[:3]: r["fold"] for r in recommend.with_folds(rated, 3).collect()}
    assert folds == {tuple(r)[:3]: r["fold"] for r in recommend.with_folds(rated.repartition(9), 3).collect()}
    assert set(folds.values()) == {0, 1, 2}
    grid = recommend.tune(rated, ranks=(2, 3), reg_params=(0.1, 1.0), folds=2).collect()
    assert {(r["rank"], r["reg_param"]) for r in grid} == {(2, 0.1), (2, 1.0), (3, 0.1), (3, 1.0)}
    assert [r["rmse"] for r in grid if r["best"]] == [min(r["rmse"] for r in grid)]


def test_folding_in_gives_trained_customers_their_factors(spark, small):
    model, train, *_ = jobs.fitted_model(spark, jobs.lake_for(spark, small))
    extra = spark.createDataFrame([(-1, 99, 5), (-2, 99, 5), (-2, 1, 5)], "cid int, priceId int, review_score int")  # no band is 99
    found = {r["id"]: r["features"] for r in recommend.fold_in(model, train.unionByName(extra)).collect()}
    old = {r["id"]: r["features"] for r in model.userFactors.collect()}
    assert found.keys() == old.keys() | {-2}
    for cid, features in old.items():
        assert features == pytest.approx(found[cid], abs=1e-3)


def test_new_customers_get_bands(spark, small):
    found = jobs.recommend_new_customers(spark, small)
    labels = jobs.train_test_split(spark, small)
    trained = {r["cid"] for r in labels.where("split = 'train'").collect()}
    held_out = {r["cid"] for r in labels.where("split = 'test'").collect()}
    rows = found.collect()
    assert {r["cid"] for r in rows} == held_out - trained
    by_customer = {}
    for r in sorted(rows, key=lambda r: (r["cid"], r["rank"])):
        by_customer.setdefault(r["cid"], []).append((-r["prediction"], r["priceId"]))
    assert all(len(bands) == 5 and bands == sorted(bands) and bands[-1][0] <= 0 for bands in by_customer.values())
