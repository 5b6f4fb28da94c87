"""Who lives near whom, and which towns are spelled in more than one way."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.session import ensure_checkpoint_dir
from .routes import EARTH_RADIUS_KM, LATITUDES, zip_locations

RADIUS_KM = 50.0
# What a task holds in memory: sets of homes, and distances between places.
_HOMES_AT_ONCE, _PAIRS_AT_ONCE = 50_000, 2_000_000
MOST_EDITS = 2


def _cell(radius_km: float) -> Column:
    """The cell of a map square at least as wide as the radius: only the nine cells around a place can hold its neighbours."""
    reach = math.degrees(radius_km / EARTH_RADIUS_KM)
    # Meridians are closest where the country is farthest from the equator.
    edge = max(map(abs, LATITUDES))
    across = math.degrees(math.asin(min(1.0, math.sin(math.radians(min(reach, 90))) / math.cos(math.radians(edge)))))
    return F.struct(*[F.floor(F.col(c) / width).cast("int").alias(name) for c, width, name in (
        ("lat", reach * 1.001, "row"), ("lng", across * 1.001, "column"))])


def homes_by_cell(customers: DataFrame, places: DataFrame, cells: DataFrame, radius_km: float) -> DataFrame:
    """(cell, homes, persons): how many persons have just these homes in or next to a cell of ``cells``.

    Persons with the same homes around a cell are counted together, so most of a
    city's persons come down to one row for each of its zips.
    """
    sets = customers.where("customer_zip_code_prefix is not null").groupBy("customer_unique_id").agg(
        F.array_sort(F.collect_set("customer_zip_code_prefix")).alias("zips")).groupBy("zips").agg(F.count("*").alias("persons"))
    placed = sets.select("zips", "persons", F.explode("zips").alias("zip")).join(places, "zip").groupBy("zips").agg(
        F.first("persons").alias("persons"), F.array_sort(F.collect_list(F.struct("lat", "lng", _cell(radius_km).alias("cell")))).alias("homes"))
    around = F.array_distinct(F.flatten(F.transform("homes", lambda home: F.array(*[
        F.struct((home["cell"]["row"] + i).alias("row"), (home["cell"]["column"] + j).alias("column")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))))

    def close(home: Column) -> Column:
        return (F.abs(home["cell"]["row"] - F.col("cell.row")) <= 1) & (F.abs(home["cell"]["column"] - F.col("cell.column")) <= 1)
    return placed.select("homes", "persons", F.explode(around).alias("cell")).join(cells, "cell", "left_semi").select(
        "cell", F.transform(F.filter("homes", close), lambda home: F.struct(home["lat"].alias("lat"), home["lng"].alias("lng"))).alias("homes"),
        "persons").groupBy("cell", "homes").agg(F.sum("persons").alias("persons"))


def _on_sphere(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(lat), np.radians(lng)
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def persons_near(homes: DataFrame, wanted: DataFrame, radius_km: float) -> DataFrame:
    """(zip, persons): persons with a home at most ``radius_km`` from each zip of ``wanted``, which has zip, lat, lng and cell.

    ``homes`` is as ``homes_by_cell`` returns.  Each cell's zips meet the homes
    around it in parts of bounded size, where distances are measured once per
    pair of places, not per person.  Zips near nobody may be absent.
    """
    # Two points are near each other if the straight line between them is short enough.
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)

    def count(homes: pa.Table, zips: pa.Table) -> pa.Table:
        found = np.zeros(len(zips), np.int64)
        if len(homes) and len(zips):
            rows, persons = homes["homes"].combine_chunks(), homes["persons"].to_numpy()
            sizes = np.diff(rows.offsets.to_numpy())
            points = np.stack([rows.flatten().field(c).to_numpy() for c in ("lat", "lng")], axis=1)
            points, place = np.unique(points, axis=0, return_inverse=True)
            place = place.reshape(-1)
            one = np.repeat(sizes == 1, sizes)
            alone = np.bincount(place[one], persons[sizes == 1], len(points))
            several, weights = place[~one], persons[sizes > 1].astype(float)
            starts = np.cumsum(sizes[sizes > 1]) - sizes[sizes > 1]
            there, here = _on_sphere(*points.T), _on_sphere(*[zips[c].to_numpy() for c in ("lat", "lng")])
            step = max(1, _PAIRS_AT_ONCE // max(len(points), len(several)))
            for i in range(0, len(zips), step):
                near = sum((a[:, None] - b[None, i:i + step]) ** 2 for a, b in zip(there, here)) <= chord ** 2
                total = alone @ near
                if len(several):
                    total += weights @ np.logical_or.reduceat(near[several], starts, axis=0)
                found[i:i + step] = np.rint(total)
        return pa.table([zips["zip"], pa.array(found)], names=["zip", "persons"])

    ensure_checkpoint_dir(homes.sparkSession)
    homes = homes.checkpoint(eager=True)
    parts = homes.groupBy("cell").agg(F.ceil(F.count("*") / _HOMES_AT_ONCE).cast("int").alias("parts"))
    left = homes.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("homes"), "parts").cast("int"))
    right = wanted.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return left.groupBy("cell", "part").cogroup(right.select("cell", "part", "zip", "lat", "lng").groupBy("cell", "part")).applyInArrow(
        count, "zip int, persons long").groupBy("zip").agg(F.sum("persons").alias("persons"))


def customers_within_reach(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """How many persons live within ``radius_km`` of each seller; null if the seller's place is unknown.

    Places are those of zip prefixes.  A person with customer ids in several
    places counts once if any of them is near.  Sellers of one zip are treated
    as one.
    """
    places = zip_locations(geolocation)
    zips = sellers.select(F.col("seller_zip_code_prefix").alias("zip")).distinct().join(places, "zip").withColumn("cell", _cell(radius_km))
    homes = homes_by_cell(customers, places, zips.select("cell").distinct(), radius_km)
    reached = zips.select("zip").join(persons_near(homes, zips, radius_km), "zip", "left").select(
        "zip", F.coalesce("persons", F.lit(0)).alias("customers"))
    return sellers.dropDuplicates(["seller_id"]).select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).join(
        reached, "zip", "left").select("seller_id", "customers")


def _names(table: DataFrame, city: str, state: str) -> DataFrame:
    rows = table.select(F.upper(F.trim(state)).alias("state"), F.lower(F.trim(city)).alias("city"))
    return rows.where("state != '' and city != ''").groupBy("state", "city").agg(F.count("*").alias("n"))


def _segment(length: Column | int, number: int, of: int) -> tuple[Column, Column]:
    """Start (from 0) and end of one of ``of`` even segments of a text."""
    return F.floor(length * number / of).cast("int"), F.floor(length * (number + 1) / of).cast("int")


def similar_pairs(names: DataFrame, most_edits: int) -> DataFrame:
    """(state, city, similar_city, distance): different names of a state with at most ``most_edits`` edits between them.

    Cut the shorter name into one segment more than there may be edits: one of
    them must have stayed whole, and stands in the longer name at most so many
    characters away.  Names meet on such a segment, its number and the shorter
    name's length; what does is compared in full.
    """
    parts = most_edits + 1
    length = F.length("city")
    kept = F.array(*[F.struct(F.lit(i).alias("number"), length.alias("length"), F.substring("city", start + 1, end - start).alias("text"))
                     for i in range(parts) for start, end in [_segment(length, i, parts)]])
    tried = []
    for shorter in range(parts):
        for i in range(parts):
            start, end = _segment(length - shorter, i, parts)
            tried += [F.when((length > shorter) & (start + shift >= 0), F.struct(
                F.lit(i).alias("number"), (length - shorter).alias("length"),
                F.substring("city", start + shift + 1, end - start).alias("text"))) for shift in range(-most_edits, most_edits + 1)]
    short = names.select("state", F.col("city").alias("a"), F.explode(kept).alias("segment"))
    long = names.select("state", F.col("city").alias("b"), F.explode(F.array_distinct(F.array_compact(F.array(*tried)))).alias("segment"))
    distance = F.levenshtein("a", "b", most_edits)
    pairs = short.join(long, ["state", "segment"]).where(F.col("a") != F.col("b")).withColumn("distance", distance).where("distance >= 0")
    return pairs.select("state", F.least("a", "b").alias("city"), F.greatest("a", "b").alias("similar_city"), "distance").distinct()


def city_spellings(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """City names of a state that differ by at most ``most_edits`` characters, and how many rows have each.

    Case and outer spaces don't matter; a missing accent is a difference.  Rows
    without a city or state are left out.
    """
    tables = ((customers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))
    names = reduce(DataFrame.unionByName, [_names(t, f"{p}_city", f"{p}_state") for t, p in tables]).groupBy("state", "city").agg(
        F.sum("n").alias("n"))
    rows = {c: names.select("state", F.col("city").alias(c), F.col("n").alias(f"{c}_rows")) for c in ("city", "similar_city")}
    return similar_pairs(names, most_edits).join(rows["city"], ["state", "city"]).join(
        rows["similar_city"], ["state", "similar_city"]).select(
        "state", "city", "similar_city", "distance", "city_rows", "similar_city_rows")


CUSTOMERS_WITHIN_REACH_SQL = f"""
WITH g AS (
  SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
    WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
  ) GROUP BY zip
), near AS (
  SELECT a.zip AS zip, b.zip AS near FROM g a, g b
  WHERE 2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))) <= {RADIUS_KM}
), n AS (
  SELECT near.zip, count(DISTINCT c.customer_unique_id) AS customers
  FROM near JOIN customers c ON c.customer_zip_code_prefix = near.near GROUP BY near.zip
)
SELECT s.seller_id, CASE WHEN g.zip IS NOT NULL THEN coalesce(n.customers, 0) END AS customers
FROM sellers s LEFT JOIN g ON g.zip = s.seller_zip_code_prefix LEFT JOIN n ON n.zip = s.seller_zip_code_prefix
"""
