"""The marketplace's raw exports: declared schemas and table names per zone.

One specification per entity replaces a family of near-identical per-entity
jobs.  ``landing`` is the export's file name, ``raw`` the name of its Parquet
copy in the processing zone and ``clean`` the name of its cleaned table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class Entity:
    key: str
    landing: str
    raw: str
    clean: str
    ddl: str

    @property
    def schema(self) -> T.StructType:
        """The declared schema; ``ddl`` lists ``name type`` pairs."""
        fields = []
        for part in self.ddl.split(","):
            name, type_name = part.split()
            fields.append(T.StructField(name, _TYPES[type_name], True))
        return T.StructType(fields)


CUSTOMERS = Entity(
    key="customers",
    landing="customers",
    raw="raw_customers",
    clean="customers",
    ddl="customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
    "customer_city string, customer_state string",
)
ORDERS = Entity(
    key="orders",
    landing="shop_orders",
    raw="raw_orders",
    clean="orders",
    ddl="order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp, order_approved_at timestamp, "
    "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
    "order_estimated_delivery_date timestamp",
)
ORDER_ITEMS = Entity(
    key="order_items",
    landing="order_items",
    raw="raw_order_items",
    clean="order_items",
    ddl="order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date timestamp, price double, freight_value double",
)
PAYMENTS = Entity(
    key="payments",
    landing="order_payments",
    raw="raw_payments",
    clean="payments",
    ddl="order_id string, payment_sequential int, payment_type string, "
    "payment_installments int, payment_value double",
)
REVIEWS = Entity(
    key="reviews",
    landing="order_reviews",
    raw="raw_reviews",
    clean="reviews",
    ddl="review_id string, order_id string, review_score string, review_comment_title string, "
    "review_comment_message string, review_creation_date timestamp, "
    "review_answer_timestamp timestamp",
)

# Lookup tables that are profiled but never joined.
PRODUCTS = Entity(
    key="products",
    landing="products",
    raw="raw_products",
    clean="products",
    ddl="product_id string, product_category_name string, product_name_length int, "
    "product_description_length int, product_photos_qty int, product_weight_g int, "
    "product_length_cm int, product_height_cm int, product_width_cm int",
)
SELLERS = Entity(
    key="sellers",
    landing="sellers",
    raw="raw_sellers",
    clean="sellers",
    ddl="seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
)
GEOLOCATION = Entity(
    key="geolocation",
    landing="geolocation",
    raw="raw_geolocation",
    clean="geolocation",
    ddl="geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
    "geolocation_city string, geolocation_state string",
)
CATEGORY_TRANSLATION = Entity(
    key="category_translation",
    landing="category_translation",
    raw="raw_category_translation",
    clean="category_translation",
    ddl="product_category_name string, product_category_name_english string",
)

# What users do in the shop: a log that only the visit report reads.
EVENTS = Entity(
    key="events",
    landing="events",
    raw="raw_events",
    clean="events",
    ddl="event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
)

# The five entities the order facts are built from, in join order of use.
CORE = (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS)
# Every raw input that the profiling report covers.
ALL = CORE + (PRODUCTS, SELLERS, GEOLOCATION, CATEGORY_TRANSLATION)
BY_KEY = {e.key: e for e in ALL}
