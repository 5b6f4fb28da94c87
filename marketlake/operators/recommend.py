"""Matrix factorisation of customers by price bands (Spark ML ALS).

The split into training and hold-out rows hashes each triple instead of
drawing random numbers, so it does not move when the partitioning does.  The
model is explicit-feedback ALS with non-negative factors; rows whose customer
or band the training set never saw are dropped when scoring (cold start).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PRICE_BAND_EDGES
from .features import RATINGS_SQL

log = logging.getLogger(__name__)

SEED = 2020
TRAIN_PERCENT = 80
RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1

# Rounds over all factors in which a new customer's fit must settle; it takes far fewer.
_MOST_ROUNDS = 5_000


def split_labels(ratings: DataFrame, seed: int = SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``split``: 'train' or 'test', from a hash of seed|cid|priceId|score.

    The first eight hex digits of the MD5 of the text, read as an unsigned
    integer, decide: below ``train_percent`` modulo 100 is training.
    """
    text = F.concat_ws("|", F.lit(str(seed)), "cid", "priceId", "review_score")
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100
    return ratings.select(
        "cid", "priceId", "review_score",
        F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def train_test_split(ratings: DataFrame, seed: int = SEED, train_percent: int = TRAIN_PERCENT,
                     method: str = "hash"):
    """(train, test): disjoint, together all of ``ratings``, about 80/20.

    ``method="hash"`` (the default) labels each triple by its hash, so the
    split is the same on every run and partitioning.  ``method="random"`` uses
    ``randomSplit``, whose result moves when the partitioning does.
    """
    if method == "random":
        fraction = train_percent / 100
        train, test = ratings.randomSplit([fraction, 1 - fraction], seed=seed)
        return train, test
    if method != "hash":
        raise ValueError(f"unknown split method: {method}")
    labelled = split_labels(ratings, seed, train_percent)

    def part(name: str) -> DataFrame:
        return labelled.where(F.col("split") == name).drop("split")

    return part("train"), part("test")


def als_estimator(rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
                  seed: int = SEED, parallelism: int = 10) -> ALS:
    """Explicit ALS on cid x priceId with non-negative factors.

    Customers are split into ``parallelism`` blocks.  Items are price bands,
    so more item blocks than bands would only add empty tasks.
    """
    return ALS(
        numUserBlocks=parallelism,
        numItemBlocks=min(parallelism, len(PRICE_BAND_EDGES) + 1),
        userCol="cid",
        itemCol="priceId",
        ratingCol="review_score",
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
    )


# Customer blocks of the factorisation.  ALS draws its starting factors per
# block, so the count is a fixed setting: predictions don't change when the
# data grows.  Raise it with the cluster, about one block per core.
ALS_BLOCKS = 8


def als_fit(train: DataFrame, **params) -> ALSModel:
    """Fit the factorisation model on training triples, in ``ALS_BLOCKS`` blocks unless told otherwise."""
    params.setdefault("parallelism", ALS_BLOCKS)
    return als_estimator(**params).fit(train)


def model_factors(model: ALSModel) -> DataFrame:
    """The fitted factors as rows: side ('customer' or 'band'), id, features."""
    users = model.userFactors.select(F.lit("customer").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("band").alias("side"), "id", "features")
    return users.unionAll(items)


def score(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Predict ``rows`` (cid, priceId, review_score), dropping cold-start rows."""
    return model.transform(rows).select("cid", "priceId", "review_score", "prediction")


def rmse(predictions: DataFrame) -> DataFrame:
    """One row: root mean squared error of prediction vs review_score (null if none)."""
    err = F.col("prediction").cast("double") - F.col("review_score").cast("double")
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def log_rmse(value: float | None) -> None:
    """Report the hold-out error in the run's log."""
    log.info("hold-out RMSE: %s", value)
    print(f"hold-out RMSE: {value}")


def fold_in(model: ALSModel, ratings: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """(id, features): factors for customers whom a fitted model never saw, from their ratings.

    The band factors stay as they are.  A customer's factors are what training
    would give them in its last step: the non-negative least squares fit to
    their ratings, with ``reg_param`` per rating as penalty.  Ratings of unknown
    bands are left out, and so are customers without any other.

    Customers are solved many at a time, one factor after the other until none
    moves.  Bands and scores are few, so a customer's ratings are, too.
    """
    known = ratings.select(F.col("cid").alias("id"), F.col("priceId").alias("band"), F.col("review_score").cast("double").alias("score")).join(
        F.broadcast(model.itemFactors.select(F.col("id").alias("band"), "features")), "band")
    customers = known.groupBy("id").agg(F.collect_list(F.struct("features", "score")).alias("ratings")).select(
        "id", F.col("ratings.features").alias("features"), F.col("ratings.score").alias("scores"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            bands, scores = batch.column("features"), batch.column("scores")
            counts = np.diff(bands.offsets.to_numpy())
            starts = np.cumsum(counts) - counts
            rated = bands.flatten().flatten().to_numpy().astype(float).reshape(counts.sum(), -1)
            wanted = np.add.reduceat(rated * scores.flatten().to_numpy()[:, None], starts)
            square = np.add.reduceat(rated[:, :, None] * rated[:, None, :], starts)
            square += reg_param * counts[:, None, None] * np.eye(rated.shape[1])
            found = np.zeros_like(wanted)
            for _ in range(_MOST_ROUNDS):
                before = found.copy()
                for i in range(found.shape[1]):
                    slope = (square[:, i] * found).sum(axis=1) - wanted[:, i]
                    found[:, i] = np.maximum(found[:, i] - slope / np.maximum(square[:, i, i], 1e-12), 0)
                if np.abs(found - before).max() < 1e-9:
                    break
            features = pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), features], names=["id", "features"])

    return customers.mapInArrow(solve, "id int, features array<float>")


def top_bands(model: ALSModel, k: int = 5, factors: DataFrame | None = None) -> DataFrame:
    """For every customer, the k bands with the highest predictions.

    ``factors`` has the customers' ids and features, by default those of training.

    Items are price bands, so the model has at most 16 band factor vectors -
    a bound set by the band rule, not by the data, and checked here.  They are
    embedded in the plan as a literal array, and every customer's factor
    vector is scored against all of them inside one projection: no join, no
    shuffle, work linear in the number of customers.  Scores are ordered by
    prediction descending, then band ascending (a deterministic tie-break),
    and cut to k; ``rank`` runs from 1.
    """
    max_bands = len(PRICE_BAND_EDGES) + 1
    bands = model.itemFactors.orderBy("id").limit(max_bands + 1).collect()
    if len(bands) > max_bands:
        raise ValueError(f"the model has more than {max_bands} item factors; items must be price bands")
    band_array = F.array(*[
        F.struct(
            F.lit(int(b["id"])).alias("priceId"),
            F.array(*[F.lit(float(x)) for x in b["features"]]).alias("features"),
        )
        for b in bands
    ])

    def scored(band):
        dot = F.aggregate(
            F.zip_with(F.col("features"), band["features"], lambda u, v: u.cast("double") * v),
            F.lit(0.0), lambda acc, x: acc + x,
        ).cast("float")
        return F.struct((-dot).alias("neg"), band["priceId"].alias("priceId"), dot.alias("prediction"))

    ranked = F.slice(F.array_sort(F.transform(band_array, scored)), 1, k)
    top = (model.userFactors if factors is None else factors).select(F.col("id").alias("cid"), F.posexplode(ranked).alias("pos", "rec"))
    return top.select(
        F.col("cid").cast("int").alias("cid"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.priceId").cast("int").alias("priceId"),
        F.col("rec.prediction").alias("prediction"),
    )


def with_folds(ratings: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, from a hash of the rating: a re-read row stays in its fold."""
    number = F.xxhash64(F.lit(seed), "cid", "priceId", "review_score")
    return ratings.withColumn("fold", F.pmod(number, F.lit(folds)).cast("int"))


def tune(train: DataFrame, ranks: Sequence[int] = (5, 10), reg_params: Sequence[float] = (0.01, 0.1, 1.0),
         folds: int = 3, seed: int = SEED, parallelism: int = 2) -> DataFrame:
    """Cross-validated grid search over rank and regularisation.

    Returns one row per grid point with its mean RMSE over the folds and a
    ``best`` flag on the lowest.
    """
    als = als_estimator(seed=seed, parallelism=ALS_BLOCKS)
    folded = with_folds(train, folds, seed)
    grid = ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(reg_params)).build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="review_score", predictionCol="prediction")
    cv = CrossValidator(estimator=als, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", seed=seed, parallelism=parallelism)
    fitted = cv.fit(folded)
    metrics = list(fitted.avgMetrics)
    best = min(range(len(metrics)), key=metrics.__getitem__)
    rows = [
        (int(p[als.rank]), float(p[als.regParam]), float(m), i == best)
        for i, (p, m) in enumerate(zip(grid, metrics))
    ]
    spark = train.sparkSession
    return spark.createDataFrame(rows, "rank int, reg_param double, rmse double, best boolean")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT cid, priceId, review_score,
       CASE WHEN CAST(('0x' || substr(md5('{SEED}|' || cid || '|' || priceId || '|' || review_score), 1, 8))
                      AS BIGINT) % 100 < {TRAIN_PERCENT} THEN 'train' ELSE 'test' END AS split
FROM ({RATINGS_SQL})
"""
