"""What sells together: companions of a product, and recommendations built on them.

Orders are small, so counting the pairs of products in each is cheap - but one
order of a million products would have a million million pairs.  Orders above
``LARGE_ORDER`` products are therefore counted without listing their pairs:
products that are in the same large orders differ in nothing but their ids, so
the first few of each such kind are all that can reach anyone's best list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..plans.session import ensure_checkpoint_dir
from . import skew
from .indexing import dense_index

LARGE_ORDER = 200
# Companions per product that recommendations are learned from.
LEARNED = 20


def _first(rows: DataFrame, of: str, order: list[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows of each ``of``, with their rank; tasks drop the others before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(of).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _stored(rows: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def _kinds(large: DataFrame) -> DataFrame:
    """(product_id, kind): products have one kind if they are in the same large orders.

    A kind is the number of its orders and two sums of hashes of their ids,
    128 bits in all, so no product's orders are gathered.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), "order_id").cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return large.groupBy("product_id").agg(F.concat_ws(" ", F.count(F.lit(1)).cast("string"), *sums).alias("kind"))


def _companions_in_large_orders(kinds: DataFrame, kind_orders: DataFrame, k: int) -> DataFrame:
    """For products with their kind: the ``k`` that share most large orders with them, or more."""
    order = [F.col("together").desc(), "companion_id"]
    # One more than wanted, as a product may be among its own candidates.
    few = _first(kinds, "kind", ["product_id"], k + 1).select("kind", F.col("product_id").alias("companion_id"))
    shared = kind_orders.join(few.join(kind_orders, "kind").drop("kind"), "order_id").groupBy("kind", "companion_id").agg(
        F.count(F.lit(1)).alias("together"))
    best = _first(shared, "kind", order, k + 1).groupBy("kind").agg(F.collect_list(F.struct("companion_id", "together")).alias("best"))
    hot = skew.hot_key_shares({"kinds": kinds.select("kind")})["kinds"]
    return skew.left_join(kinds, best, "kind", hot, F.xxhash64("product_id")).select("product_id", F.inline("best")).where(
        "product_id != companion_id")


def _with_large_orders(pairs: DataFrame, kinds: DataFrame, kind_orders: DataFrame) -> DataFrame:
    """Add the large orders that hold both products of a pair to its count ``together``."""
    theirs = kinds.select(F.col("product_id").alias("companion_id"), F.col("kind").alias("their_kind"))
    pairs = pairs.join(kinds, "product_id", "left").join(theirs, "companion_id", "left")
    met = pairs.where("kind is not null and their_kind is not null").select("kind", "their_kind").distinct()
    also = met.join(kind_orders, "kind").join(kind_orders.withColumnRenamed("kind", "their_kind"), ["their_kind", "order_id"]).groupBy(
        "kind", "their_kind").agg(F.count(F.lit(1)).alias("also"))
    return pairs.join(also, ["kind", "their_kind"], "left").select(
        "product_id", "companion_id", (F.col("together") + F.coalesce("also", F.lit(0))).alias("together"))


def companions(held: DataFrame, k: int, large_order: int = LARGE_ORDER) -> DataFrame:
    """For each product the ``k`` others that most orders hold together with it.

    ``held`` has distinct pairs of order_id and product_id without nulls.
    Returns product_id, rank (from 1), companion_id, orders_together and share,
    the part of the product's orders that hold the companion too.  Ties go to
    the smaller companion_id; products only bought alone are absent.
    """
    held = _stored(held.select("order_id", "product_id"))
    hot = skew.hot_key_shares({"held": held.select("order_id")})["held"]
    large = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > large_order)
    marked = _stored(skew.left_join(held, large, "order_id", hot, F.xxhash64("product_id")))

    # No more than ``large_order`` products are gathered here.
    small = marked.where("products is null").groupBy("order_id").agg(F.collect_list("product_id").alias("basket")).where("size(basket) > 1")
    pairs = small.select(F.explode("basket").alias("product_id"), "basket").select(
        "product_id", F.explode("basket").alias("companion_id")).where("product_id != companion_id").groupBy(
        "product_id", "companion_id").agg(F.count(F.lit(1)).alias("together"))
    in_large = marked.where("products is not null").select("order_id", "product_id")
    kinds = _stored(_kinds(in_large))
    one_of_each = kinds.groupBy("kind").agg(F.min("product_id").alias("product_id"))
    kind_orders = _stored(in_large.join(one_of_each, "product_id").select("kind", "order_id"))
    pairs = _with_large_orders(pairs, kinds, kind_orders)

    order = [F.col("together").desc(), "companion_id"]
    best = _first(pairs, "product_id", order, k).drop("rank").unionByName(_companions_in_large_orders(kinds, kind_orders, k))
    # A pair found both ways has its full count from the first.
    best = _first(best.groupBy("product_id", "companion_id").agg(F.max("together").alias("together")), "product_id", order, k)
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return best.join(orders, "product_id").select(
        "product_id", "rank", "companion_id", F.col("together").alias("orders_together"), (F.col("together") / F.col("orders")).alias("share"))


def products_bought_together(items: DataFrame, k: int = 5) -> DataFrame:
    """``companions`` of the products in raw item lines; copies and repeated lines count once."""
    return companions(items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct(), k)


def purchases(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (person, order_id, product_id) of all item lines whose order, customer and product are known."""
    hot = skew.hot_key_shares({"orders": orders.select("customer_id")})["orders"]
    persons = customers.select("customer_id", F.col("customer_unique_id").alias("person")).dropDuplicates(["customer_id"])
    placed = orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    buyers = skew.left_join(placed, persons, "customer_id", hot, F.xxhash64("order_id")).where("person is not null")
    lines = items.where("product_id is not null").select("order_id", "product_id").distinct()
    return lines.join(buyers, "order_id").select("person", "order_id", "product_id")


def recommend_products(bought: DataFrame, k: int = 5) -> DataFrame:
    """For each person the ``k`` products with the highest scores among those they haven't bought.

    ``bought`` has person, order_id and product_id.  A product's score is its
    popularity - the share of orders that hold it - plus, for everything the
    person bought, the share of that product's orders that hold this one too,
    learned from its ``LEARNED`` closest companions.  Most products are no
    companions of a person's purchases and score by popularity alone; of these
    only the most popular can be among the best, so nobody is compared with
    every product.
    """
    bought = _stored(bought)
    order_count = bought.select("order_id").distinct().count()
    own = _stored(bought.select("person", "product_id").distinct())
    popular = bought.groupBy("product_id").agg((F.count_distinct("order_id") / F.lit(max(order_count, 1))).alias("popularity"))
    # Places by popularity, most popular first: digits that fall as it rises, then the id.
    digits = F.lpad(F.round((1 - F.col("popularity")) * 10**15).cast("long").cast("string"), 16, "0")
    popular = _stored(popular.withColumn("key", F.concat(digits, "product_id")))
    places = _stored(popular.join(dense_index(popular, "key", "place"), "key").drop("key"))

    learned = companions(bought.select("order_id", "product_id").distinct(), LEARNED).join(
        popular.select(F.col("product_id").alias("companion_id"), "popularity"), "companion_id").groupBy("product_id").agg(
        F.collect_list(F.struct("companion_id", "share", "popularity")).alias("learned"))
    hot = skew.hot_key_shares({"own": own.select("product_id")})["own"]
    related = skew.left_join(own, learned, "product_id", hot, F.xxhash64("person")).select("person", F.inline("learned")).select(
        "person", F.col("companion_id").alias("product_id"), "share", "popularity", F.lit(False).alias("bought"))

    # Whoever bought m products finds k others among the first m + k.
    products = places.count()
    last = F.least(F.count(F.lit(1)) + k, F.lit(products)) - 1
    asked = own.groupBy("person").agg(last.cast("int").alias("last")).select("person", F.explode(F.sequence(F.lit(0), "last")).alias("place"))
    taken = own.join(places.select("product_id", "place"), "product_id").select("person", "place")
    free = _stored(_first(asked.join(taken, ["person", "place"], "left_anti"), "person", ["place"], k).drop("rank"))
    hot = skew.hot_key_shares({"free": free.select("place")})["free"]
    general = skew.left_join(free, places, "place", hot, F.xxhash64("person")).select(
        "person", "product_id", F.lit(0.0).alias("share"), "popularity", F.lit(False).alias("bought"))

    # All that is known of a person is sent once, to one task unless they bought a large part of everything.
    known = related.unionByName(general).unionByName(own.select(
        "person", "product_id", F.lit(0.0).alias("share"), F.lit(0.0).alias("popularity"), F.lit(True).alias("bought")))
    hot = skew.hot_key_shares({"own": own.select("person")})["own"]
    known = skew.salt(known, "person", hot, {}, skew.partitions_of(own), F.xxhash64("product_id")).repartition("person", skew.SALT)
    scored = known.groupBy("person", skew.SALT, "product_id").agg(
        (F.sum("share") + F.max("popularity")).cast("float").alias("score"), F.max("bought").alias("bought")).where("not bought")
    return _first(scored, "person", [F.col("score").desc(), "product_id"], k).select(
        F.col("person").alias("customer_unique_id"), "rank", "product_id", "score")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (
  SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL
), p AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM h a JOIN h b ON b.order_id = a.order_id AND b.product_id != a.product_id GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS rank FROM p
)
SELECT r.product_id, r.rank, r.companion_id, r.orders_together, r.orders_together / n.orders AS share
FROM r JOIN (SELECT product_id, count(*) AS orders FROM h GROUP BY 1) n ON n.product_id = r.product_id
WHERE r.rank <= 5
"""
