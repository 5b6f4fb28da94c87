"""Hot keys: finding them and spreading them over many tasks.

A join shuffles rows by key, so one key holding a large share of the rows
lands in one task.  ``hot_key_shares`` finds such keys for several inputs in
one pass over their key columns; a key counts as hot when it holds at least
twice the share of an average shuffle partition.

``owners`` and ``salt`` then salt a join: each hot key is owned by the one
input where it is largest, whose rows of the key get a salt from 0 upwards
from a spreading value, while every other input's rows of that key are
repeated once per salt.  A key gets as many salts as it fills partitions, so
the repeats stay in proportion to the key's share.  Joining on (key, salt)
pairs each left row with each matching right row exactly once - the result is
the unsalted join's.  Keys that are not hot keep salt 0 and are not repeated.

Null keys match nothing, so a left join can spread them freely, and the other
side repeats nothing for them.

The spreading value must be the same whenever a task is re-run, or a retried
task could send a row to another salt than the first attempt did:
``scan_position`` - a row's position in its input partition - is stable for
rows read straight from storage, and it spreads identical copies too; take it
right after the scan and carry it through later joins.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# The most keys that one task's sketch may track.
_MOST_TRACKED = 1_000_000


def partitions_of(df: DataFrame) -> int:
    """Tasks that a shuffle of this session has."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_shares(keys: dict[str, DataFrame], share: float | None = None) -> dict[str, dict]:
    """For each named input the keys holding at least ``share`` of its rows, with their share.

    ``keys`` maps names to one-column DataFrames; pass columns straight from
    storage, so that the scan reads nothing else.  Each task keeps a
    frequent-items sketch of a few thousand counters, whatever the data size.
    Counts are estimates, which is enough to choose salts: the salted join is
    right for any choice.  Nulls are never hot.
    """
    any_input = next(iter(keys.values()))
    share = min(1.0, share or 2.0 / partitions_of(any_input))
    tracked = min(_MOST_TRACKED, max(64, math.ceil(16 / share)))
    named = reduce(DataFrame.unionAll, [
        df.select(F.lit(name).alias("input"), F.col(df.columns[0]).alias("key")) for name, df in keys.items()])
    rows = named.groupBy("input").agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(key, {min(tracked, math.ceil(1 / share) + 1)}, {tracked})").alias("top")
    ).collect()
    found: dict[str, dict] = {name: {} for name in keys}
    for row in rows:
        found[row["input"]] = {
            item["item"]: item["count"] / row["total"] for item in row["top"]
            if item["item"] is not None and item["count"] >= share * row["total"]}
    return found


def owners(shares_by_input: dict[str, dict]) -> dict[str, dict]:
    """Give each hot key to the one input where it holds the largest share.

    That input is salted for the key; every other input repeats its rows of
    the key once per salt.  Salting a single input per key keeps every pair
    of matching rows meeting in exactly one salt.
    """
    best: dict = {}
    for name, shares in shares_by_input.items():
        for k, share in shares.items():
            if k not in best or share > best[k][1]:
                best[k] = (name, share)
    owned: dict[str, dict] = {name: {} for name in shares_by_input}
    for k, (name, share) in best.items():
        owned[name][k] = share
    return owned


def salt_counts(shares: dict, partitions: int) -> dict[int, list]:
    """Hot keys by their number of salts: the partitions a key would fill, rounded up to a power of two."""
    counts: dict[int, list] = {}
    for k, share in shares.items():
        counts.setdefault(1 << max(1, math.ceil(math.log2(max(2.0, share * partitions)))), []).append(k)
    return counts


def salt(df: DataFrame, key: str, own: dict, others: dict, partitions: int, spread_by: Column,
         spread_nulls: bool = False) -> DataFrame:
    """Add ``_salt`` for one input of a salted join.

    ``own`` and ``others`` map hot keys to their shares.  Rows of keys this
    input owns get ``spread_by`` modulo the key's salts; rows of hot keys owned
    elsewhere are repeated once per salt; all other rows get 0.  With
    ``spread_nulls``, null keys are spread over all ``partitions``.
    """
    value = F.when(F.lit(False), F.lit(0))
    if spread_nulls:
        value = value.when(F.col(key).isNull(), F.pmod(spread_by, F.lit(partitions)).cast("int"))
    for count, keys in salt_counts(own, partitions).items():
        value = value.when(F.col(key).isin(keys), F.pmod(spread_by, F.lit(count)).cast("int"))
    value = value.otherwise(0)
    if not others:
        return df.withColumn(SALT, value)
    repeated = F.when(F.lit(False), F.array(F.lit(0)))
    for count, keys in salt_counts(others, partitions).items():
        repeated = repeated.when(F.col(key).isin(keys), F.sequence(F.lit(0), F.lit(count - 1)))
    return df.withColumn(SALT, F.explode(repeated.otherwise(F.array(value))))


def scan_position() -> Column:
    """A row's position in its partition; stable for rows read straight from storage."""
    return F.monotonically_increasing_id()


def left_join(left: DataFrame, right: DataFrame, key: str, hot: dict, spread_by: Column) -> DataFrame:
    """Left join on ``key`` with the left side's ``hot`` keys and its nulls spread over tasks."""
    n = partitions_of(left)
    return salt(left, key, hot, {}, n, spread_by, spread_nulls=True).join(
        salt(right, key, {}, hot, n, F.lit(0)), [key, SALT], "left").drop(SALT)
