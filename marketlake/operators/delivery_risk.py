"""How likely an order under way arrives late, learned from delivered orders.

Everything that the model sees is known when the order is placed.  The model is
a logistic regression: its size is fixed, and it learns in passes over all
orders without gathering them anywhere.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.session import ensure_checkpoint_dir
from . import skew

log = logging.getLogger(__name__)

UNDER_WAY = ("created", "approved", "invoiced", "processing", "shipped")
# One delivered order in so many measures the model instead of training it.
HELD_OUT_ONE_IN = 5

# The effect of promised days may bend at these.
_BENDS = (10, 20, 30, 40)
_LONGEST_PROMISE = 90
_NUMBERS = ["promised", *[f"promised_over_{b}" for b in _BENDS], "to_ship", "lines", "weight", "no_lines"]
_TEXTS = ["customer_state", "seller_state", "same_state", "category", "month", "weekday"]
_HASHED_TEXTS = 4096
# Strength of the pull towards no effect, in orders: rare categories stay near zero.
_PULL = 10.0


def _days(start: str, end: str) -> Column:
    """Tens of days from ``start`` to ``end``, between none and the longest promise."""
    days = F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 86400
    return F.least(F.greatest(days, F.lit(0.0)), F.lit(float(_LONGEST_PROMISE))) / 10


def _state(column: str) -> Column:
    return F.upper(F.trim(column))


def known_at_purchase(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order: order_id, its status, estimated date, ``late`` and the model's inputs.

    ``late`` is 1 or 0 for delivered orders and null for others.  Copies count
    once.  The dearest item line stands for the order's category and seller.
    Missing numbers are zero, missing texts have no effect.
    """
    hot = skew.hot_key_shares({
        "products": items.select("product_id"), "sellers": items.select("seller_id"), "customers": orders.select("customer_id")})
    line = F.xxhash64("order_id", "order_item_id")
    price = F.when(~F.isnan("price"), F.col("price"))
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", price.alias("price")).dropDuplicates(
        ["order_id", "order_item_id"])
    sold = products.select("product_id", F.col("product_category_name").alias("category"), F.col("product_weight_g").alias("weight"))
    lines = skew.left_join(lines, sold.dropDuplicates(["product_id"]), "product_id", hot["products"], line)
    homes = sellers.select("seller_id", _state("seller_state").alias("seller_state")).dropDuplicates(["seller_id"])
    lines = skew.left_join(lines, homes, "seller_id", hot["sellers"], line)
    baskets = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("weight").alias("grams"), F.max("shipping_limit_date").alias("ship_by"),
        F.max_by(F.struct("category", "seller_state"), F.struct("price", "order_item_id")).alias("dearest"))

    placed = orders.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", F.lower(F.trim("order_status")).alias("status"), "order_purchase_timestamp", "order_estimated_delivery_date",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("late"))
    buyers = customers.select("customer_id", _state("customer_state").alias("customer_state")).dropDuplicates(["customer_id"])
    placed = skew.left_join(placed, buyers, "customer_id", hot["customers"], F.xxhash64("order_id"))

    promised = _days("order_purchase_timestamp", "order_estimated_delivery_date")
    numbers = {
        "promised": promised,
        **{f"promised_over_{b}": F.greatest(promised - b / 10, F.lit(0.0)) for b in _BENDS},
        "to_ship": _days("order_purchase_timestamp", "ship_by"),
        "lines": F.log1p("line_count"),
        "weight": F.log1p(F.greatest("grams", F.lit(0)) / 1000),
        "no_lines": F.col("line_count").isNull().cast("double"),
    }
    texts = {
        "customer_state": F.col("customer_state"),
        "seller_state": F.col("dearest.seller_state"),
        "same_state": (F.col("customer_state") == F.col("dearest.seller_state")).cast("string"),
        "category": F.col("dearest.category"),
        "month": F.month("order_purchase_timestamp").cast("string"),
        "weekday": F.dayofweek("order_purchase_timestamp").cast("string"),
    }
    return placed.join(baskets, "order_id", "left").select(
        "order_id", "status", "order_estimated_delivery_date", "late",
        *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in numbers.items()], *[value.alias(name) for name, value in texts.items()])


def held_out() -> Column:
    """Whether an order measures the model: a hash of its id decides, so reruns agree."""
    return F.pmod(F.xxhash64("order_id"), F.lit(HELD_OUT_ONE_IN)) == 0


def fit(known: DataFrame) -> PipelineModel | None:
    """A model trained on the delivered orders in ``known``; None unless some were late and some in time."""
    delivered = known.where("late is not null")
    count, late = delivered.agg(F.count(F.lit(1)), F.sum("late")).first()
    if not count or late in (0, count):
        return None
    steps = PipelineModel([
        FeatureHasher(inputCols=_TEXTS, outputCol="texts", numFeatures=_HASHED_TEXTS),
        VectorAssembler(inputCols=[*_NUMBERS, "texts"], outputCol="features"),
    ])
    model = LogisticRegression(labelCol="late", regParam=_PULL / count, standardization=False).fit(steps.transform(delivered))
    return PipelineModel([*steps.stages, model])


def with_risk(known: DataFrame, model: PipelineModel | None, share: float) -> DataFrame:
    """Add ``risk``: the model's probability of a late delivery, or ``share`` for all without a model."""
    if model is None:
        return known.withColumn("risk", F.lit(share))
    return model.transform(known).withColumn("risk", vector_to_array("probability")[1]).select(*known.columns, "risk")


def late_delivery_risk(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                       sellers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(risks, errors): the risk of late delivery of every order under way, and how good such risks are.

    An order is under way if it has no delivery date and its status is one of
    ``UNDER_WAY``.  ``errors`` has one row: how many delivered orders were kept
    out of training, the mean squared error of their risks, and that of giving
    each the share of late orders among them.  If the model isn't better than
    that share, every order gets the share.  Without any delivered order, the
    risk is one half.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    known = known_at_purchase(customers, orders, items, products, sellers).checkpoint(eager=True)
    model = fit(known.where(~held_out()))
    measured = known.where(held_out() & F.col("late").isNotNull())
    share = measured.agg(F.avg("late")).first()[0]
    if share is None:
        share = known.agg(F.coalesce(F.avg("late"), F.lit(0.5))).first()[0]

    def error(of: PipelineModel | None) -> DataFrame:
        miss = F.col("risk") - F.col("late")
        return with_risk(measured, of, share).agg(F.count(F.lit(1)).alias("held_out_orders"), F.avg(miss * miss).alias("squared_error"))

    orders_measured, of_share = error(None).first()
    of_model = error(model).first()["squared_error"] if model is not None else None
    if of_model is None or of_model > of_share:
        model, of_model = None, of_share
    log.info("late deliveries: squared error %s on %s held-out orders, %s for their share", of_model, orders_measured, of_share)
    errors = orders.sparkSession.createDataFrame(
        [(orders_measured, of_model, of_share)], "held_out_orders bigint, squared_error double, squared_error_of_share double")
    waiting = known.where(F.col("late").isNull() & F.col("status").isin(*UNDER_WAY))
    return with_risk(waiting, model, share).select("order_id", "order_estimated_delivery_date", "risk"), errors
