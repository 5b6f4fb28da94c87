"""Order facts without personal data, for analysts outside the company."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids that lead to a person, directly or through other tables.
PERSONAL_IDS = ("customer_id", "customer_unique_id", "order_id", "review_id")


def pseudonym(column: str, key: str) -> Column:
    """A keyed hash (HMAC-SHA256, in hex) of a text column; null stays null.

    Equal ids have equal pseudonyms, so grouping and joining work as before.
    The key stays inside the function: as an argument of a SQL expression, it
    would show in query plans and event logs.
    """
    secret = key.encode()

    @F.pandas_udf("string")
    def keyed_hash(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(secret, i.encode(), hashlib.sha256).hex(), na_action="ignore")

    return keyed_hash(column)


def anonymised(facts: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Order facts with pseudonyms for ``PERSONAL_IDS`` and with places shared by at least ``k`` persons.

    The postal code shrinks to ``zip_region``, its thousands.  Where fewer than
    ``k`` persons share a state and region, both become null.  A missing state
    or region counts as a value of its own; rows of unknown persons don't add
    to the count.  All rows and all other columns stay.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    region = F.floor(F.col("customer_zip_code_prefix") / 1000).cast("int")
    rows = facts.withColumn("zip_region", region)
    # Distinct persons first: a large place is then counted in parts.
    persons = rows.select("customer_state", "zip_region", "customer_unique_id").where("customer_unique_id is not null").distinct()
    shared = persons.groupBy(F.col("customer_state").alias("state"), F.col("zip_region").alias("region")).agg(
        F.count(F.lit(1)).alias("persons")).where(F.col("persons") >= k)
    same_place = F.col("customer_state").eqNullSafe(F.col("state")) & F.col("zip_region").eqNullSafe(F.col("region"))
    columns = ["zip_region" if c == "customer_zip_code_prefix" else c for c in facts.columns]
    changed = {c: pseudonym(c, key) for c in PERSONAL_IDS} | {"customer_state": F.col("state"), "zip_region": F.col("region")}
    return rows.join(shared, same_place, "left").select(*[changed[c].alias(c) if c in changed else c for c in columns])
