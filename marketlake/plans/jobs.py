"""Runnable jobs, one per report or table, each taking (spark, landing folder).

The landing folder holds the marketplace's exports, one Parquet file per
entity (``customers.parquet``, ``shop_orders.parquet``, ...).  Processing and
delivery zones live under the session's lake root (``spark.marketlake.lakeRoot``,
by default inside the shared checkpoint folder).  Jobs that must store a table
replace it whole and return it read back from storage; the others return a
lazy DataFrame for the caller to collect or write.
"""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import lenient_int
from ..functions.columns import price_band as band
from ..operators import (
    baskets, business, buyers, cleaning, cube, delivery_risk, facts, features, places, privacy, profiling, recommend, references, reports,
    review_words, routes, sales, skew, timelines, visits)
from ..sources import entities as E
from ..sources.catalog import register_tables
from ..sources.files import convert_to_parquet, read_csv, read_parquet, write_csv, write_parquet
from .lake import Lake
from .session import ensure_checkpoint_dir

# Session setting with the key of pseudonyms.  Spark hides settings named "secret" in its logs.
PSEUDONYM_KEY_CONF = "spark.marketlake.pseudonymSecret"

# ---------------------------------------------------------------- building blocks


def lake_for(spark: SparkSession, landing: str) -> Lake:
    """The zones of this session, with exports read from ``landing``."""
    return Lake.for_session(spark, landing)


def raw_table(spark: SparkSession, lake: Lake, entity: E.Entity) -> DataFrame:
    """A landing export read with its declared schema."""
    if lake.landing_format == "csv":
        return read_csv(spark, lake.landing_path(entity.landing), schema=entity.schema, multi_line=True)
    return read_parquet(spark, lake.landing_path(entity.landing), schema=entity.schema)


def clean_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The five clean entities as lazy DataFrames over the landing exports."""
    return {e.key: cleaning.clean(e, raw_table(spark, lake, e)) for e in E.CORE}


def facts_plan(spark: SparkSession, lake: Lake) -> DataFrame:
    """Order facts as one lazy plan from the landing exports (nothing stored)."""
    return facts_from_clean(clean_tables(spark, lake), hot_keys(spark, lake))


def hot_keys(spark: SparkSession, lake: Lake) -> dict[str, dict]:
    """Order ids and customer ids that hold a large share of some input of the facts.

    One pass over the key columns of the exports.  Hot customers are looked for
    in the orders, which stand for the facts, and in the customers.
    """
    def keys(entity: E.Entity, key: str) -> DataFrame:
        return raw_table(spark, lake, entity).select(key)

    return skew.hot_key_shares({
        "items": keys(E.ORDER_ITEMS, "order_id"), "payments": keys(E.PAYMENTS, "order_id"),
        "reviews": keys(E.REVIEWS, "order_id"), "orders": keys(E.ORDERS, "order_id"),
        "facts": keys(E.ORDERS, "customer_id"), "customers": keys(E.CUSTOMERS, "customer_id"),
    })


def facts_from_clean(t: dict[str, DataFrame], hot: dict[str, dict] | None = None) -> DataFrame:
    """Order facts from the five clean entities, keyed by entity key, given the inputs' hot keys."""
    hot = hot or {}
    return facts.order_facts(
        t["order_items"], t["payments"], t["reviews"], t["orders"], t["customers"],
        hot_orders={name: hot.get(name, {}) for name in ("items", "payments", "reviews", "orders")},
        hot_customers={name: hot.get(name, {}) for name in ("facts", "customers")})


def publish_order_facts(spark: SparkSession, lake: Lake, source: DataFrame | None = None) -> DataFrame:
    """Write order facts to the processing zone, copy them to delivery, and
    write the recommender's interactions table from the stored facts."""
    df = source if source is not None else facts_plan(spark, lake)
    write_parquet(df, lake.processing_path("order_facts"))
    stored = read_parquet(spark, lake.processing_path("order_facts"))
    # The delivery copy and the interactions both read the stored facts and
    # are independent, so they run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        copies = [
            pool.submit(write_parquet, stored, lake.delivery_path("order_facts")),
            pool.submit(write_parquet, facts.interactions(stored), lake.processing_path("interactions")),
        ]
        for c in copies:
            c.result()
    return stored


def store_order_facts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Write order facts to the processing zone only, and read them back."""
    write_parquet(facts_plan(spark, lake), lake.processing_path("order_facts"))
    return read_parquet(spark, lake.processing_path("order_facts"))


def stored_interactions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Interactions written to the processing zone and read back."""
    write_parquet(facts.interactions(facts_plan(spark, lake)), lake.processing_path("interactions"))
    return read_parquet(spark, lake.processing_path("interactions"))


def interactions_frame(spark: SparkSession, lake: Lake) -> DataFrame:
    """Interactions computed once and kept in a reliable checkpoint.

    Later steps read it more than once (index and triples); the checkpoint is
    private to this call, so publishing jobs that run meanwhile cannot
    overwrite it.
    """
    ensure_checkpoint_dir(spark)
    return facts.interactions(facts_plan(spark, lake)).checkpoint(eager=True)


def publish_ratings(spark: SparkSession, lake: Lake, base: DataFrame, name: str = "ratings",
                    index_name: str = "customer_index") -> DataFrame:
    """Build ratings from a customer/price/score table; write the customer
    index and the ratings (sorted by cid) to the delivery zone."""
    index = features.customer_index(base)
    write_parquet(index, lake.delivery_path(index_name))
    stored_index = read_parquet(spark, lake.delivery_path(index_name))
    rated = features.ratings(base, stored_index)
    write_parquet(rated.orderBy("cid"), lake.delivery_path(name))
    return read_parquet(spark, lake.delivery_path(name))


def ratings_frame(spark: SparkSession, lake: Lake) -> DataFrame:
    """Ratings over all interactions (nothing published).

    Its inputs - interactions and the customer index - are checkpointed, so
    re-reading it is a cheap, deterministic join of stored data.
    """
    return features.ratings(interactions_frame(spark, lake))


def fitted_model(spark: SparkSession, lake: Lake):
    """(model, train, test, ratings): ALS fitted on the hashed training split."""
    rated = ratings_frame(spark, lake)
    train, test = recommend.train_test_split(rated)
    return recommend.als_fit(train), train, test, rated


# ---------------------------------------------------------------- conversion


def _convert(spark: SparkSession, landing: str, entity: E.Entity) -> DataFrame:
    lake = lake_for(spark, landing)
    return convert_to_parquet(
        spark, lake.landing_path(entity.landing), lake.processing_path(entity.raw),
        schema=entity.schema, fmt=lake.landing_format, multi_line=True,
    )


def convert_customers(spark: SparkSession, landing: str) -> DataFrame:
    """Copy the customers export into the processing zone as Parquet."""
    return _convert(spark, landing, E.CUSTOMERS)


def convert_orders(spark: SparkSession, landing: str) -> DataFrame:
    """Copy the orders export into the processing zone as Parquet."""
    return _convert(spark, landing, E.ORDERS)


def convert_order_items(spark: SparkSession, landing: str) -> DataFrame:
    """Copy the order items export into the processing zone as Parquet."""
    return _convert(spark, landing, E.ORDER_ITEMS)


def convert_payments(spark: SparkSession, landing: str) -> DataFrame:
    """Copy the payments export into the processing zone as Parquet."""
    return _convert(spark, landing, E.PAYMENTS)


def convert_reviews(spark: SparkSession, landing: str) -> DataFrame:
    """Copy the reviews export into the processing zone as Parquet."""
    return _convert(spark, landing, E.REVIEWS)


# ---------------------------------------------------------------- cleaning


def _clean(spark: SparkSession, landing: str, entity: E.Entity) -> DataFrame:
    lake = lake_for(spark, landing)
    write_parquet(cleaning.clean(entity, raw_table(spark, lake, entity)), lake.processing_path(entity.clean))
    return read_parquet(spark, lake.processing_path(entity.clean))


def clean_customers(spark: SparkSession, landing: str) -> DataFrame:
    """Complete customer rows, four columns, stored in the processing zone."""
    return _clean(spark, landing, E.CUSTOMERS)


def clean_orders(spark: SparkSession, landing: str) -> DataFrame:
    """Complete order rows, three columns, stored in the processing zone."""
    return _clean(spark, landing, E.ORDERS)


def clean_order_items(spark: SparkSession, landing: str) -> DataFrame:
    """Complete item rows with price_total, stored in the processing zone."""
    return _clean(spark, landing, E.ORDER_ITEMS)


def clean_payments(spark: SparkSession, landing: str) -> DataFrame:
    """Complete payment rows, three columns, stored in the processing zone."""
    return _clean(spark, landing, E.PAYMENTS)


def clean_reviews(spark: SparkSession, landing: str) -> DataFrame:
    """Complete review rows with integer scores, stored in the processing zone."""
    return _clean(spark, landing, E.REVIEWS)


def clean_row_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Rows in, kept and dropped by cleaning, per entity."""
    lake = lake_for(spark, landing)
    return cleaning.clean_row_counts({e.key: raw_table(spark, lake, e) for e in E.CORE})


def review_score_cast(spark: SparkSession, landing: str) -> DataFrame:
    """Every review with its text score and the score read leniently."""
    lake = lake_for(spark, landing)
    raw = raw_table(spark, lake, E.REVIEWS)
    return raw.select("review_id", "order_id", "review_score",
                      lenient_int("review_score", raw.schema["review_score"].dataType).alias("score"))


def price_band(spark: SparkSession, landing: str) -> DataFrame:
    """Every item line with its price band."""
    lake = lake_for(spark, landing)
    raw = raw_table(spark, lake, E.ORDER_ITEMS)
    return raw.select("order_id", "order_item_id", "price", band("price").alias("price_band"))


def profile_tables(spark: SparkSession, landing: str) -> DataFrame:
    """Type and present-value count per column of the nine raw exports."""
    lake = lake_for(spark, landing)
    return profiling.profile_tables({e.landing: raw_table(spark, lake, e) for e in E.ALL})


# ---------------------------------------------------------------- order facts and reports


def order_facts(spark: SparkSession, landing: str) -> DataFrame:
    """Build order facts, publish them to both zones, write interactions."""
    return publish_order_facts(spark, lake_for(spark, landing))


def interactions(spark: SparkSession, landing: str) -> DataFrame:
    """The recommender's base table, stored in the processing zone."""
    return stored_interactions(spark, lake_for(spark, landing))


def schema_report(spark: SparkSession, landing: str) -> DataFrame:
    """Column names, positions and types of the stored order facts."""
    return profiling.schema_report(store_order_facts(spark, lake_for(spark, landing)))


def preview_order_facts(spark: SparkSession, landing: str, n: int = 20) -> DataFrame:
    """Some ``n`` rows of order facts.

    Every item gives at least one fact, so ``n`` items are enough: only their
    orders' rows are joined.
    """
    t = clean_tables(spark, lake_for(spark, landing))
    first = t["order_items"].limit(n)
    wanted = [r["order_id"] for r in first.select("order_id").distinct().collect()]
    for name in ("order_items", "payments", "reviews", "orders"):
        t[name] = t[name].where(F.col("order_id").isin(wanted))
    return profiling.preview(facts_from_clean(t), n)


def report_all(spark: SparkSession, landing: str) -> DataFrame:
    """All order facts, read through the processing database's catalog name."""
    lake = lake_for(spark, landing)
    store_order_facts(spark, lake)
    register_tables(spark, lake.processing_db, {"order_facts": lake.processing_path("order_facts")})
    return spark.sql(reports.report_all_sql(f"{lake.processing_db}.order_facts"))


def counted_ids(spark: SparkSession, lake: Lake) -> DataFrame:
    """(customer_id, order_id) of every item line: what the distinct counts of order facts need.

    Payments, reviews and customers add no ids, so only orders are joined.
    """
    t = clean_tables(spark, lake)
    return t["order_items"].select("order_id").join(t["orders"].select("order_id", "customer_id"), "order_id", "left")


def report_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct customers and orders in order facts, exact."""
    return spark.sql(reports.report_counts_sql("{facts}"), facts=counted_ids(spark, lake_for(spark, landing)))


def report_counts_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct customers and orders in order facts, estimated within 5%."""
    return reports.approx_distinct_counts(counted_ids(spark, lake_for(spark, landing)))


def report_review_means(spark: SparkSession, landing: str) -> DataFrame:
    """The analysts' review means SQL, run over order facts."""
    return spark.sql(reports.report_review_means_sql("{facts}"), facts=facts_plan(spark, lake_for(spark, landing)))


def review_means_from_raw(spark: SparkSession, landing: str) -> DataFrame:
    """Review means straight from the five raw exports in one plan.

    Catalyst sees the whole chain: the state filter turns the customer and
    order joins into inner joins and reaches the customers scan, and only the
    columns the report needs are read.
    """
    return reports.review_means(facts_plan(spark, lake_for(spark, landing)))


def csv_export_order_facts(spark: SparkSession, landing: str) -> DataFrame:
    """Export order facts as header-led CSV and read the export back."""
    lake = lake_for(spark, landing)
    path = lake.delivery_path("order_facts_csv")
    df = facts_plan(spark, lake)
    write_csv(df, path)
    # Nulls are empty fields and empty strings quoted ones: read both back as they were.
    return read_csv(spark, path, schema=df.schema, multi_line=True, nullValue="\u0000", emptyValue="")


def category_revenue(spark: SparkSession, landing: str) -> DataFrame:
    """Item lines, orders, revenue and freight per product category."""
    lake = lake_for(spark, landing)
    return sales.category_revenue(
        cleaning.drop_incomplete(raw_table(spark, lake, E.ORDER_ITEMS)), raw_table(spark, lake, E.PRODUCTS),
        raw_table(spark, lake, E.CATEGORY_TRANSLATION)
    )


def delivery_delay_median(spark: SparkSession, landing: str) -> DataFrame:
    """Median and 90th percentile of delivery days per customer state."""
    lake = lake_for(spark, landing)
    return sales.delivery_delay_median(raw_table(spark, lake, E.ORDERS), raw_table(spark, lake, E.CUSTOMERS))


def delivery_delay_by_state(spark: SparkSession, landing: str) -> DataFrame:
    """Delivered and late orders and mean delivery days per customer state."""
    lake = lake_for(spark, landing)
    return sales.delivery_delay_by_state(raw_table(spark, lake, E.ORDERS), raw_table(spark, lake, E.CUSTOMERS))


def monthly_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Orders, buyers, revenue and review scores month by month."""
    lake = lake_for(spark, landing)
    return business.monthly_metrics(*[raw_table(spark, lake, e) for e in (E.ORDERS, E.CUSTOMERS, E.ORDER_ITEMS, E.REVIEWS)])


def reconcile_payments(spark: SparkSession, landing: str) -> DataFrame:
    """Orders whose payments don't match their items, or can't be checked."""
    lake = lake_for(spark, landing)
    return business.reconcile_payments(raw_table(spark, lake, E.ORDER_ITEMS), raw_table(spark, lake, E.PAYMENTS))


def customer_segments(spark: SparkSession, landing: str) -> DataFrame:
    """Recency, frequency and spending of every buyer, each scored from 1 to 5."""
    lake = lake_for(spark, landing)
    return buyers.customer_segments(*[raw_table(spark, lake, e) for e in (E.CUSTOMERS, E.ORDERS, E.PAYMENTS)])


def freight_by_route(spark: SparkSession, landing: str) -> DataFrame:
    """Mean distance and freight per seller state and customer state."""
    lake = lake_for(spark, landing)
    return routes.freight_by_route(*[
        raw_table(spark, lake, e) for e in (E.CUSTOMERS, E.ORDERS, E.ORDER_ITEMS, E.SELLERS, E.GEOLOCATION)])


def seller_scorecard(spark: SparkSession, landing: str) -> DataFrame:
    """Lines, orders, revenue, late shipping and review score per seller."""
    lake = lake_for(spark, landing)
    return sales.seller_scorecard(
        raw_table(spark, lake, E.ORDER_ITEMS), raw_table(spark, lake, E.ORDERS), raw_table(spark, lake, E.REVIEWS)
    )


def products_bought_together(spark: SparkSession, landing: str) -> DataFrame:
    """For each product the five that are most often in the same order."""
    return baskets.products_bought_together(raw_table(spark, lake_for(spark, landing), E.ORDER_ITEMS))


def user_sessions(spark: SparkSession, landing: str) -> DataFrame:
    """Every user's visits to the shop, with their events and purchases."""
    return visits.user_sessions(raw_table(spark, lake_for(spark, landing), E.EVENTS))


def price_changes(spark: SparkSession, landing: str) -> DataFrame:
    """For every item sold what the same product last sold for before."""
    lake = lake_for(spark, landing)
    return timelines.price_changes(raw_table(spark, lake, E.ORDERS), raw_table(spark, lake, E.ORDER_ITEMS))


def open_orders_peak(spark: SparkSession, landing: str) -> DataFrame:
    """The most orders that each seller had under way at once."""
    lake = lake_for(spark, landing)
    return timelines.open_orders_peak(raw_table(spark, lake, E.ORDERS), raw_table(spark, lake, E.ORDER_ITEMS))


def quarantine_orphans(spark: SparkSession, landing: str) -> DataFrame:
    """Check every reference between the exports; rows that break one are set aside in the processing zone.

    Each reference has a table of its own there, ``quarantine/<table>-<column>``.
    """
    lake = lake_for(spark, landing)

    def check(reference: references.Reference) -> DataFrame:
        rows = raw_table(spark, lake, reference.table)
        path = lake.processing_path(f"quarantine/{reference.table.landing}-{reference.column}")
        write_parquet(references.orphans(rows, raw_table(spark, lake, reference.target), reference.column), path)
        return references.reference_report(reference, rows, read_parquet(spark, path, schema=reference.table.schema))

    with ThreadPoolExecutor(max_workers=len(references.REFERENCES)) as pool:
        return reduce(DataFrame.unionAll, list(pool.map(check, references.REFERENCES)))


def anonymised_facts(spark: SparkSession, landing: str) -> DataFrame:
    """Publish order facts without personal data to the delivery zone.

    The key comes from ``spark.marketlake.pseudonymSecret``.  Without one, a
    random key is drawn, and the pseudonyms match those of no other run.
    """
    lake = lake_for(spark, landing)
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None) or secrets.token_hex(32)
    path = lake.delivery_path("order_facts_anonymised")
    write_parquet(privacy.anonymised(store_order_facts(spark, lake), key), path)
    return read_parquet(spark, path)


def complaint_words(spark: SparkSession, landing: str) -> DataFrame:
    """Words that set bad reviews apart from good ones."""
    return review_words.complaint_words(raw_table(spark, lake_for(spark, landing), E.REVIEWS))


def late_delivery_risk(spark: SparkSession, landing: str) -> DataFrame:
    """How likely each order under way arrives late, published to the delivery zone.

    The model's error on delivered orders kept out of training is stored beside
    it, as ``late_delivery_risk_error``.
    """
    lake = lake_for(spark, landing)
    risks, errors = delivery_risk.late_delivery_risk(*[
        raw_table(spark, lake, e) for e in (E.CUSTOMERS, E.ORDERS, E.ORDER_ITEMS, E.PRODUCTS, E.SELLERS)])
    write_parquet(risks, lake.delivery_path("late_delivery_risk"))
    write_parquet(errors, lake.delivery_path("late_delivery_risk_error"))
    return read_parquet(spark, lake.delivery_path("late_delivery_risk"))


def sales_cube(spark: SparkSession, landing: str) -> DataFrame:
    """Revenue, orders and buyers per state, category and month, with subtotals."""
    lake = lake_for(spark, landing)
    return cube.sales_cube(*[raw_table(spark, lake, e) for e in (E.CUSTOMERS, E.ORDERS, E.ORDER_ITEMS, E.PRODUCTS)])


def customers_within_reach(spark: SparkSession, landing: str) -> DataFrame:
    """How many customers live within 50 km of each seller."""
    lake = lake_for(spark, landing)
    return places.customers_within_reach(*[raw_table(spark, lake, e) for e in (E.CUSTOMERS, E.SELLERS, E.GEOLOCATION)])


def city_spellings(spark: SparkSession, landing: str) -> DataFrame:
    """City names of a state that are probably one town."""
    lake = lake_for(spark, landing)
    return places.city_spellings(*[raw_table(spark, lake, e) for e in (E.CUSTOMERS, E.SELLERS, E.GEOLOCATION)])


# ---------------------------------------------------------------- recommender


def recommend_products(spark: SparkSession, landing: str) -> DataFrame:
    """Five products for every buyer, written to the delivery zone."""
    lake = lake_for(spark, landing)
    bought = baskets.purchases(*[raw_table(spark, lake, e) for e in (E.CUSTOMERS, E.ORDERS, E.ORDER_ITEMS)])
    write_parquet(baskets.recommend_products(bought), lake.delivery_path("recommended_products"))
    return read_parquet(spark, lake.delivery_path("recommended_products"))


def customer_index(spark: SparkSession, landing: str) -> DataFrame:
    """Dense customer ids, written to the delivery zone next to the ratings."""
    lake = lake_for(spark, landing)
    write_parquet(features.customer_index(interactions_frame(spark, lake)), lake.delivery_path("customer_index"))
    return read_parquet(spark, lake.delivery_path("customer_index"))


def model_input_sample(spark: SparkSession, landing: str) -> DataFrame:
    """The repeatable 50,000-row cap of the interactions.

    The interactions are checkpointed first: on large inputs the sample reads
    them twice (a histogram pass, then the cut), and the joins behind them
    should run once.
    """
    return features.model_input_sample(interactions_frame(spark, lake_for(spark, landing)))


def ratings(spark: SparkSession, landing: str) -> DataFrame:
    """Rating triples over all interactions, published sorted by cid."""
    lake = lake_for(spark, landing)
    return publish_ratings(spark, lake, interactions_frame(spark, lake))


def ratings_capped(spark: SparkSession, landing: str) -> DataFrame:
    """Rating triples over the 50,000-row sample, published sorted by cid."""
    lake = lake_for(spark, landing)
    ensure_checkpoint_dir(spark)
    base = features.model_input_sample(interactions_frame(spark, lake)).checkpoint(eager=True)
    return publish_ratings(spark, lake, base, name="ratings_capped", index_name="customer_index_capped")


def train_test_split(spark: SparkSession, landing: str) -> DataFrame:
    """Every rating with its 'train' or 'test' label."""
    return recommend.split_labels(ratings_frame(spark, lake_for(spark, landing)))


def als_fit(spark: SparkSession, landing: str) -> DataFrame:
    """Fit ALS on the training ratings; return the fitted factors."""
    model, *_ = fitted_model(spark, lake_for(spark, landing))
    return recommend.model_factors(model)


def als_holdout_predictions(spark: SparkSession, landing: str) -> DataFrame:
    """Predictions for held-out ratings whose customer and band were trained."""
    model, _, test, _ = fitted_model(spark, lake_for(spark, landing))
    return recommend.score(model, test)


def als_rmse(spark: SparkSession, landing: str) -> DataFrame:
    """Hold-out RMSE, also printed to the run's log."""
    model, _, test, _ = fitted_model(spark, lake_for(spark, landing))
    value = recommend.rmse(recommend.score(model, test)).first()["rmse"]
    recommend.log_rmse(value)
    return spark.createDataFrame([(value,)], "rmse double")


def als_predictions(spark: SparkSession, landing: str) -> DataFrame:
    """Predictions for every observed rating, published to the delivery zone."""
    lake = lake_for(spark, landing)
    model, _, _, rated = fitted_model(spark, lake)
    write_parquet(recommend.score(model, rated), lake.delivery_path("predictions"))
    stored = read_parquet(spark, lake.delivery_path("predictions"))
    stored.show(10)
    return stored


def recommend_top_bands(spark: SparkSession, landing: str, k: int = 5) -> DataFrame:
    """The k best-rated price bands for each trained customer."""
    model, *_ = fitted_model(spark, lake_for(spark, landing))
    return recommend.top_bands(model, k)


def recommend_new_customers(spark: SparkSession, landing: str, k: int = 5) -> DataFrame:
    """The k best price bands for customers who only occur in the hold-out ratings, from the stored model."""
    lake = lake_for(spark, landing)
    fitted, train, test, _ = fitted_model(spark, lake)
    path = lake.processing_path("price_band_model")
    fitted.write().overwrite().save(path)
    model = ALSModel.load(path)
    new = test.join(train.select("cid").distinct(), "cid", "left_anti")
    write_parquet(recommend.top_bands(model, k, recommend.fold_in(model, new)), lake.delivery_path("new_customer_bands"))
    return read_parquet(spark, lake.delivery_path("new_customer_bands"))


def als_tuning_cv(spark: SparkSession, landing: str) -> DataFrame:
    """Cross-validated choice of rank and regularisation."""
    train, _ = recommend.train_test_split(ratings_frame(spark, lake_for(spark, landing)))
    return recommend.tune(train)

