"""Freight charges against shipping distance, per pair of states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import skew

EARTH_RADIUS_KM = 6371.0
# Points outside the country are typing errors.
LATITUDES, LONGITUDES = (-34.0, 6.0), (-74.0, -34.0)


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """(zip, lat, lng): the mean of each zip prefix's distinct points within the country."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    inside = F.col("lat").between(*LATITUDES) & F.col("lng").between(*LONGITUDES)
    return points.where(inside).distinct().groupBy("zip").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between two points given in degrees (haversine formula)."""
    north = F.sin(F.radians(lat2 - lat1) / 2)
    east = F.sin(F.radians(lng2 - lng1) / 2)
    square = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    # Rounding may lift opposite points above 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(square > 1, 1.0).otherwise(F.sqrt(square)))


def _state(column: str) -> Column:
    state = F.upper(F.trim(column))
    return F.when(state != "", state)


def freight_by_route(customers: DataFrame, orders: DataFrame, items: DataFrame, sellers: DataFrame,
                     geolocation: DataFrame) -> DataFrame:
    """Item lines, mean distance and mean freight per seller state and customer state.

    Copies count once.  An unknown seller, order, customer or state gives a null
    state, which forms a group of its own.  Lines with an unknown place at
    either end have no part in the mean distance, and null or NaN freight none
    in the mean freight.

    Lines are summed per order and seller, then per seller and customer zip, so
    distances are computed once per pair of zips and large sellers stay small.
    """
    hot = skew.hot_key_shares({"orders": orders.select("customer_id")})["orders"]
    placed = orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    homes = customers.dropDuplicates(["customer_id"]).select(
        "customer_id", F.col("customer_zip_code_prefix").alias("to"), _state("customer_state").alias("customer_state"))
    targets = skew.left_join(placed, homes, "customer_id", hot, F.xxhash64("order_id")).drop("customer_id")

    freight = F.when(~F.isnan("freight_value"), F.col("freight_value"))
    sums = ("lines", "freight", "charged")
    routes = (
        items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(freight).alias("freight"), F.count(freight).alias("charged"))
        .join(targets, "order_id", "left").groupBy("seller_id", "to", "customer_state").agg(*[F.sum(c).alias(c) for c in sums])
        .join(sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from"), _state("seller_state").alias("seller_state")),
              "seller_id", "left")
        .groupBy("from", "to", "seller_state", "customer_state").agg(*[F.sum(c).alias(c) for c in sums])
    )
    places = zip_locations(geolocation)
    start, end = (places.select(F.col("zip").alias(name), F.col("lat").alias(f"{name}_lat"), F.col("lng").alias(f"{name}_lng"))
                  for name in ("from", "to"))
    distance = distance_km(*[F.col(c) for c in ("from_lat", "from_lng", "to_lat", "to_lng")])
    located = F.when(F.col("km").isNotNull(), F.col("lines"))
    return routes.join(start, "from", "left").join(end, "to", "left").withColumn("km", distance).groupBy(
        "seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum(located), F.lit(0)).alias("located_lines"),
        F.try_divide(F.sum(F.col("km") * F.col("lines")), F.sum(located)).alias("mean_distance_km"),
        F.try_divide(F.sum("freight"), F.sum("charged")).alias("mean_freight"))


FREIGHT_BY_ROUTE_SQL = """
WITH g AS (
  SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
    WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
  ) GROUP BY zip
), l AS (
  SELECT nullif(upper(trim(s.seller_state)), '') AS seller_state, nullif(upper(trim(c.customer_state)), '') AS customer_state,
         CASE WHEN NOT isnan(i.freight_value) THEN i.freight_value END AS freight,
         2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
  FROM (SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM order_items) i
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o ON o.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix, customer_state FROM customers) c ON c.customer_id = o.customer_id
  LEFT JOIN g a ON a.zip = s.seller_zip_code_prefix
  LEFT JOIN g b ON b.zip = c.customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS lines, count(km) AS located_lines, avg(km) AS mean_distance_km,
       avg(freight) AS mean_freight
FROM l GROUP BY 1, 2
"""
