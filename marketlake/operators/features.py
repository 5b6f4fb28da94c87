"""From interactions to the recommender's rating triples.

Users are customer ids, items are price bands, ratings are review scores; a
missing score counts as a real rating of 0.  The triples are de-duplicated by
customer *before* the integer ids are attached: at most 16 bands x a handful
of scores survive per customer, so even a customer holding a large share of
all rows shrinks to a few rows in the map-side aggregate, and the id join
moves only distinct triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import price_band, price_band_sql
from .facts import INTERACTIONS_SQL
from .indexing import dense_index, dense_index_sql

# The recommender's model input is capped at this many interaction rows.
SAMPLE_ROWS = 50_000


def model_input_sample(interactions: DataFrame, n: int = SAMPLE_ROWS, prefix_hex: int = 5) -> DataFrame:
    """A repeatable cap of ``n`` interaction rows (all rows when fewer).

    Rows are ordered by the MD5 of the customer id (of '' when null) - which
    spreads customers evenly - then by customer, price and score, ascending
    with nulls first, and the first ``n`` are kept.  Rows tying on all of
    these are identical, so the kept multiset does not depend on partitioning.

    A plain ``orderBy(...).limit(n)`` would merge every task's best ``n`` rows
    in one final task, which grows with the number of input tasks.  Instead:

    1. Count rows per bucket of the digest's first ``prefix_hex`` hex digits
       (at most 16**prefix_hex rows, aggregated map-side) and find the first
       bucket where the running count reaches ``n``.
    2. Keep only rows up to that bucket - a filter, no shuffle.
    3. Collapse identical rows into (row, count), so a customer with a huge
       number of repeated rows becomes a few keyed rows.
    4. Take the first ``n`` keys (each stands for at least one row) and expand
       each to its copies, stopping at ``n`` rows in total.
    """
    digest = F.md5(F.coalesce(F.col("customer_id"), F.lit("")))
    keyed = interactions.select("customer_id", "price", "review_score", digest.alias("_digest"))
    bucket = F.conv(F.substring("_digest", 1, prefix_hex), 16, 10).cast("long")
    order = [
        F.col("_digest").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("review_score").asc_nulls_first(),
    ]

    histogram = keyed.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    # At most 16**prefix_hex histogram rows: a window over all of them is bounded.
    running = F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    cut = histogram.select("_bucket", running.alias("_running")).where(F.col("_running") >= n).agg(
        F.min("_bucket")
    ).first()[0]
    candidates = keyed if cut is None else keyed.where(bucket <= F.lit(cut))

    collapsed = candidates.groupBy("_digest", "customer_id", "price", "review_score").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    first_keys = collapsed.orderBy(*order).limit(n)
    # At most n keys: the running total over them is bounded by n.
    before = F.coalesce(
        F.sum("_copies").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    kept = first_keys.select("*", before.alias("_before")).where(F.col("_before") < n)
    copies = F.least(F.col("_copies"), F.lit(n) - F.col("_before"))
    return kept.select(
        "customer_id", "price", "review_score", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))).alias("_c")
    ).drop("_c")


def rating_inputs(base: DataFrame) -> DataFrame:
    """customer_id, priceId, review_score per row with a customer.

    A null score becomes 0, a null or NaN price becomes 0 (band 1).
    """
    price = F.coalesce(F.nanvl(F.col("price").cast("double"), F.lit(0.0)), F.lit(0.0))
    return base.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        price_band(price).alias("priceId"),
        F.coalesce(F.col("review_score").cast("int"), F.lit(0)).alias("review_score"),
    )


def customer_index(base: DataFrame) -> DataFrame:
    """customer_id -> cid: dense ids in ascending customer order."""
    return dense_index(base, "customer_id", "cid")


def ratings(base: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Distinct (cid, priceId, review_score) triples of a customer/price/score table.

    ``index`` is the customer index to use; by default it is built from the
    customers of ``base``.
    """
    triples = rating_inputs(base).distinct()
    if index is None:
        index = customer_index(base)
    return triples.join(index, "customer_id").select(
        "cid", F.col("priceId").cast("int").alias("priceId"), "review_score"
    )


# --- The same rules as DuckDB SQL, for tests. ------------------------------

def _ratings_sql(base: str) -> str:
    price = "CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END"
    return f"""
WITH base AS ({base}),
idx AS ({dense_index_sql("base", "customer_id")})
SELECT DISTINCT idx.cid, CAST({price_band_sql(price)} AS INTEGER) AS priceId,
       CAST(coalesce(review_score, 0) AS INTEGER) AS review_score
FROM base JOIN idx ON idx.customer_id = base.customer_id
"""


MODEL_INPUT_SAMPLE_SQL = f"""
SELECT customer_id, price, review_score FROM ({INTERACTIONS_SQL})
ORDER BY md5(coalesce(customer_id, '')) ASC NULLS FIRST, customer_id ASC NULLS FIRST,
         price ASC NULLS FIRST, review_score ASC NULLS FIRST
LIMIT {SAMPLE_ROWS}
"""

CUSTOMER_INDEX_SQL = dense_index_sql(f"({INTERACTIONS_SQL})", "customer_id")

RATINGS_SQL = _ratings_sql(INTERACTIONS_SQL)

RATINGS_CAPPED_SQL = _ratings_sql(MODEL_INPUT_SAMPLE_SQL)

PRICE_BAND_SQL = f"""
SELECT order_id, order_item_id, price, {price_band_sql("price")} AS price_band FROM order_items
"""
