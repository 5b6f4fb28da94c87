"""A Merkle tree over a dataset's rows, with a proof for every row.

Rows are the leaves of their group's tree, and the groups' roots those of the
whole.  A node is the SHA-256 of up to ``FANOUT`` consecutive nodes below it, so
the root changes with any row, and a row together with its proof - the digests
beside its path - is enough to compute the root anew.

Each tree is cut into aligned parts of FANOUT**``LEVELS`` leaves, one row each,
whose lower levels are hashed on their own.  The upper levels come from a
butterfly exchange: in each round, aligned groups of FANOUT partners swap the
roots of what they have seen so far, and every one of them hashes the common
ancestor itself.  After as many rounds as there are upper levels all parts know
the root and their own way to it, and nothing has to travel down again.

Everything here is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .frames import stored

FANOUT = 3
LEVELS = 6
PART = FANOUT ** LEVELS

_ROW_BITS = 33  # of monotonically_increasing_id, which count the rows of a partition


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(text, 256)


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in a row, from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), "")


def verified(rows: DataFrame, arrived: str) -> DataFrame:
    """Add ``folded_root``, computed from the digests in column ``arrived`` and the proofs, and whether it is the ``root``."""
    return rows.withColumn("folded_root", fold(F.col(arrived), F.col("proof"))).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def _beside(nodes: Column, at: Column) -> Column:
    """The other digests of the run that node ``at`` of a level belongs to."""
    inside = at % FANOUT
    start = at - inside
    return F.struct(F.array_join(F.slice(nodes, start + 1, inside), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - inside), "").alias("after"))


def _levels(leaves: Column, alone: Column) -> Column:
    """A part's nodes level by level.  A tree of one part (``alone``) ends with its root."""
    def above(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                           lambda i: digest(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), "")))

    def climb(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(alone & (F.size(top) == 1), levels).otherwise(F.concat(levels, F.array(above(top))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(leaves), climb)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a node's position in its ``tree`` from 0, and ``nodes``, how many the tree has.

    Ranges of the sorted nodes are numbered on their own, so a tree may span any
    number of tasks.
    """
    order = ["tree", *order]
    ranges = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order)).select(
        "*", F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("row"))
    # One row per range and tree in it.
    runs = ranges.groupBy("range", "tree").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    runs = runs.select("range", "tree", (F.sum("size").over(tree.orderBy("range")) - F.col("size") - F.col("first")).alias("shift"),
                       F.sum("size").over(tree).alias("nodes"))
    return ranges.join(runs, ["range", "tree"]).withColumn("place", F.col("row") + F.col("shift")).drop("range", "row", "shift")


def _exchange(parts: DataFrame) -> DataFrame:
    """(tree, part, root, above): every part's proof above its own levels, by butterfly exchange.

    ``parts`` has tree, part (numbered from 0), parts (their number in the tree)
    and root, the part's own.
    """
    rounds = parts.select("tree", "part", "parts", "root", F.array().cast("array<struct<before:string,after:string>>").alias("above"))
    most = parts.agg(F.max("parts")).first()[0] or 0
    seen = 1  # parts whose common ancestor each part knows
    while seen < most:
        group, inside = F.floor(F.col("part") / seen), F.col("part") % seen
        # The last group may be incomplete: its members then speak for the missing ones, too.
        members = F.least(F.lit(seen), F.col("parts") - group * seen)
        going = F.col("parts") > seen
        sent = rounds.where(going).select(
            "tree", F.floor(group / FANOUT).alias("run"), (group % FANOUT).cast("int").alias("member"), inside.alias("own"),
            F.explode(F.sequence(inside, F.lit(seen - 1).cast("long"), members)).alias("to"), "part", "parts", "root", "above")
        me = F.when(F.col("own") == F.col("to"), F.struct("member", "part", "parts", "above"))
        met = sent.groupBy("tree", "run", "to").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("member", "root"))), lambda x: x["root"]).alias("roots"),
            F.collect_list(me).alias("partners"))
        met = met.select("tree", digest(F.array_join("roots", "")).alias("root"), "roots", F.explode("partners").alias("me"))
        rounds = stored(rounds.where(~going).unionByName(met.select(
            "tree", "me.part", "me.parts", "root",
            F.concat("me.above", F.array(_beside(F.col("roots"), F.col("me.member")))).alias("above"))))
        seen *= FANOUT
    return rounds.select("tree", "part", "root", "above")


def _grown(nodes: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The trees over ``nodes`` as (parts with their leaves and lower levels, ``_exchange`` of the parts).

    ``nodes`` has ``tree`` (not null), ``leaf`` and the columns of ``order``, by
    which a tree's leaves ascend.
    """
    part = F.floor(F.col("place") / PART)
    rows = _numbered(nodes, order).groupBy("tree", part.alias("part")).agg(
        F.ceil(F.max("nodes") / PART).alias("parts"), F.array_sort(F.collect_list(F.struct("place", *nodes.columns))).alias("rows"))
    levels = _levels(F.transform("rows", lambda r: r["leaf"]), F.col("parts") == 1)
    # Stored, as the levels are read once for every leaf.
    parts = stored(rows.withColumn("levels", levels))
    return parts, _exchange(parts.select("tree", "part", "parts", F.element_at("levels", -1)[0].alias("root")))


def _with_proofs(parts: DataFrame, above: DataFrame) -> DataFrame:
    """One row per leaf: ``node`` with its columns, ``proof``, and the other columns of ``above``."""
    spans = F.array(*[F.lit(FANOUT ** i) for i in range(LEVELS)])

    def proven(row: Column, place: Column) -> Column:
        steps = F.transform(F.slice("levels", 1, F.size("levels") - 1),
                            lambda nodes, i: _beside(nodes, F.floor(place / spans[i]).cast("int")))
        return F.struct(row.alias("node"), F.concat(steps, F.col("above")).alias("proof"))

    others = [c for c in above.columns if c not in ("tree", "part", "above")]
    return parts.join(above, ["tree", "part"]).select(*others, F.explode(F.transform("rows", proven)).alias("leaf")).select(
        *others, "leaf.node", "leaf.proof")


def manifest(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with their digest in ``leaf``.

    The rows of a ``group`` are the leaves of one tree, in ascending order of
    ``key``; the groups' roots, in ascending order of their names, are the leaves
    of the whole.  Nulls come first in both, and names compare by their UTF-8
    bytes.  Rows with equal keys are ordered by their digests; equal rows have a
    leaf each.  ``proof`` has one entry per level with the digests ``before``
    and ``after`` the row's own path, joined; ``fold`` computes the root from it.
    Without rows the result is empty.
    """
    rows = stored(rows)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), "leaf", F.monotonically_increasing_id().alias("tie"),
                         F.struct(*rows.columns).alias("values"))
    parts, above = _grown(leaves, ["key", "leaf", "tie"])
    # Every part knows its group's root; the first one of each group passes it on.
    names = above.where("part = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf"))
    roots = _with_proofs(*_grown(names, ["name"])).select(F.col("node.name").alias("tree"), "root", F.col("proof").alias("beyond"))
    above = above.withColumnRenamed("root", "subroot").join(roots, "tree").withColumn("above", F.concat("above", "beyond")).drop("beyond")
    return _with_proofs(parts, above).select("node.values.*", "subroot", "root", "proof")
