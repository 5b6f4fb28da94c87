"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words.  While the target covers the whole source,
every document is taken: complete epochs come first.  What remains of the
target is a fraction of one more epoch, filled by Efraimidis-Spirakis sampling:
a document's key is an exponential random number divided by its quality
weight, and documents are taken in the order of their keys until their summed
sizes reach the budget.

No source is ever sorted as a whole.  Keys fall in buckets of equal width on a
logarithmic scale, of which none can hold more than 0.04% of a source whatever
its weights are.  Summing sizes by bucket shows in which one the budget ends,
and only that bucket's documents are sorted.

The random numbers are hashes of id and text, so a second run, or a task that
runs again, takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.indexing import dense_index
from .frames import free_name, numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS_PER_DOUBLING = 1024
# Tables of one row per source are broadcast up to this many sources.
BROADCAST_SOURCES = 100_000

_SYMBOLS = "!#$%&*+<=>@\\^_`{|}~"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """A cheap quality weight from 0.1 to 1 that falls with the share of symbols in a text."""
    symbols = F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``size``.

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``budget`` times the total size by them.  No target exceeds ``most``
    times its source's size; the excess is shared again by weight until no
    target is above.
    """
    index = dense_index(sizes, "source", "place")
    place = F.coalesce("place", F.lit(index.count()))
    weighted = stored(sizes.join(index, "source", "left").select(
        "source", "size", (F.col("size") * most).alias("cap"),
        F.array(*[F.lit(float(w)) for w in weights])[place % len(weights)].alias("weight")))
    total = weighted.agg(F.sum("size")).first()[0] or 0
    share, before = 0.0, -1.0
    while share > before:
        above = F.col("cap") < F.col("weight") * share
        capped, free = weighted.agg(F.sum(F.when(above, F.col("cap")).otherwise(0.0)),
                                    F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if not free:
            share = float("inf")
            break
        before, share = share, (budget * total - capped) / free
    return weighted.select("source", "size", F.least("cap", F.col("weight") * share).alias("target"))


def sampling_columns(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """(doc_id, source, size, key, bucket) for every row: what sampling needs to know."""
    number = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 1) / F.lit(float(1 << 53))
    key = F.greatest(-F.ln(number) / (prose_weight(F.col("text")) if weight is None else weight), F.lit(1e-300))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")).withColumn(
        "bucket", F.floor(F.log2("key") * BUCKETS_PER_DOUBLING))


def mix(docs: DataFrame, weights: tuple[float, ...], budget: float, most: float, weight: Column | None = None) -> DataFrame:
    """(doc_id, size, source_size, target, taken): one row per row of ``docs``.

    ``taken`` counts the words that the mix takes from a document, repeats
    included; divided by ``size`` it says how often the document appears.
    ``source_size`` and ``target`` are its source's.  ``weight`` is a positive
    quality weight, by default ``prose_weight``.  Null texts have size 0 and
    are never taken; null sources form one source, the last.  Rows equal in id
    and text have the same key and are taken together.
    """
    rows = stored(sampling_columns(docs, weight))
    sizes = stored(rows.groupBy("source").agg(F.sum("size").alias("size")))
    targets = source_targets(sizes, weights, budget, most)
    epochs = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    targets = targets.select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target", epochs.alias("epochs"),
        (F.col("target") - epochs * F.col("size")).alias("budget"))

    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    last = (sums.withColumn("upto", upto).join(targets, F.col("source").eqNullSafe(F.col("of")))
            .where("upto >= budget and upto - size < budget")
            .select("of", F.col("bucket").alias("last"), "budget", (F.col("upto") - F.col("size")).alias("before")))
    order = F.struct("key", "doc_id")
    inside = rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("last")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id"))
    # The document on the edge is taken if that comes nearer to the budget.
    taken = inside.withColumn("upto", upto).where("upto - size / 2 <= budget")
    ends = taken.groupBy("of").agg(F.max(order).alias("end"))
    last = last.join(ends.withColumnRenamed("of", "ended"), F.col("of").eqNullSafe(F.col("ended")), "left")
    plan = stored(targets.join(last.select(F.col("of").alias("cut"), "last", "end"),
                               F.col("of").eqNullSafe(F.col("cut")), "left"))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    again = F.coalesce((F.col("bucket") < F.col("last")) | ((F.col("bucket") == F.col("last")) & (order <= F.col("end"))),
                       F.lit(False))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("epochs") + again.cast("long"))).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Rows are told apart by their place in storage.  Documents without words are
    never taken.
    """
    place, times = free_name(docs, "place"), free_name(docs, "times")
    placed = numbered(docs, place)
    taken = mix(placed.select(F.col(place).alias("doc_id"), "text", "source"), weights, budget, most).where("taken > 0")
    often = taken.select(F.col("doc_id").alias(place), F.expr("int(taken / size)").alias(times))
    return placed.join(often.hint("shuffle_hash"), place).withColumn(
        times, F.explode(F.array_repeat(F.lit(0), F.col(times)))).select(*docs.columns)
