"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A document's fingerprint has one bit for each bit of a 64-bit hash: the
majority vote of its word shingles' hashes.  Documents are linked when their
fingerprints differ in at most ``max_bits`` bits.

Comparing all pairs is out of the question, so candidates are found on the
pigeonring principle (Qin and Xiao, "Pigeonring: A Principle for Faster
Thresholded Similarity Search").  Lay m = max_bits + 1 segments of the
fingerprint on a ring.  If two fingerprints differ in at most max_bits bits in
all, then from some segment onwards every chain of 1, 2, ..., m consecutive
segments stays within its share of the budget, floor(length * max_bits / m).
The chain's first segment must therefore be equal, and the second may differ
in one bit, so one of its halves is equal too.  Both parts form the key by which
candidates meet; where too many meet, the third segment and more join the key.
The chain's growing sums are checked on each candidate before the whole
distance is.

Work is on distinct fingerprints, so thousands of copies cost as much as one,
and a dense group passes on what connects it, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import skew
from .components import connected_components
from .frames import free_name, id_and_text, map_batches, numbered, stored, texts

BITS = 64
SEED = 42
LARGEST_GROUP = 1_000  # fingerprints with equal keys that are compared with each other
LONGEST_CHAIN = 5  # segments that may form a key
_BYTE_OFFSETS = np.arange(8) * 256
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Each run of ``shingle`` words, repeats included, casts its
    XXH64 hash; a bit is set if more than half of the hashes have it.  A text
    with fewer words casts one hash of all of them, and one without words has
    fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    # Count each byte value at each of the eight places, then add up its bits.
    values = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel()
    votes = np.bincount(values, minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits((2 * votes > len(hashes)).ravel(), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint): one row per document, the fingerprint as a signed long."""

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            prints = np.array([fingerprint(t, shingle) for t in texts(batch)], dtype=np.uint64)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])
        return apply

    return map_batches(id_and_text(docs), make, "doc_id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segments(count: int, width: int = BITS) -> list[tuple[int, int]]:
    """(first bit, width) of ``count`` segments that cover ``width`` bits about evenly."""
    edges = [width * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def _keys(ring: list[tuple[int, int]], length: int) -> list[int]:
    """Masks of which two fingerprints share at least one if their chain holds for ``length`` segments.

    A chain of l segments has at most l - 1 differing bits.  A segment with d
    of them, cut into d + 1 parts, has a part without any.
    """
    spreads = [d for d in product(range(length), repeat=length)
               if sum(d) == length - 1 and all(sum(d[:n]) < n for n in range(1, length))]
    keys = []
    for spread in spreads:
        cut = [[_mask(first + a, w) for a, w in _segments(d + 1, width)] for (first, width), d in zip(ring, spread)]
        keys += [sum(parts) for parts in product(*cut)]
    return keys


def _linked(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, chains: np.ndarray,
            forest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints, each compared with those after it up to the end of its group.

    With ``forest``, pairs that are known to be connected already are skipped.
    """
    label, at, step, found = np.arange(len(prints)), np.arange(len(prints)), 0, []
    while len(at := at[at + step + 1 < ends[at]]):
        step += 1
        near = at[label[at] != label[at + step]] if forest else at
        differing = prints[near] ^ prints[near + step]
        for length in range(2, chains.shape[1] + 1):  # the last chain is the whole ring
            within = np.bitwise_count(differing & chains[starts[near], length - 1]) < length
            near, differing = near[within], differing[within]
        found.append((near, near + step))
        if forest and len(near):
            for a, b in zip(near.tolist(), (near + step).tolist()):
                while label[a] != a:
                    a = label[a]
                while label[b] != b:
                    b = label[b]
                label[max(a, b)] = min(a, b)
            while (label[label] != label).any():
                label = label[label]
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (at, at)


def _compare_groups(keys_per_start: int, chains: np.ndarray, largest: int | None, forest: bool):
    """For rows sorted by key: links (a, b) within each group, or (a, null) for all of a group above ``largest``."""

    def compare(rows: pa.Table, complete: bool) -> tuple[pa.RecordBatch, pa.Table]:
        place, part, prints = (rows[c].to_numpy() for c in ("place", "part", "fingerprint"))
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (part[1:] != part[:-1])])
        sizes = np.diff(np.r_[first, len(prints)])
        ends, group_sizes = np.repeat(first + sizes, sizes), np.repeat(sizes, sizes)
        starts = place // keys_per_start
        large = group_sizes > largest if largest else np.zeros(len(prints), bool)
        # The last group may go on in the next batch.  Of a large one, enough rows stay to know it again.
        rest = len(prints) if complete else first[-1]
        ready = ~large & (np.arange(len(prints)) < rest)
        a, b = _linked(prints.view(np.uint64), starts, np.where(ready, ends, 0), chains, forest)
        a, b = np.minimum(prints[a], prints[b]), np.maximum(prints[a], prints[b])
        marked = np.flatnonzero(large)
        out = pa.RecordBatch.from_arrays(
            [pa.array(np.r_[a, prints[marked]]), pa.concat_arrays([pa.array(b), pa.nulls(len(marked), pa.int64())]),
             pa.concat_arrays([pa.nulls(len(a), pa.int32()), pa.array(starts[marked].astype(np.int32))])],
            names=["a", "b", "start"])
        return out, rows.slice(max(rest, len(prints) - largest - 1) if largest else rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            if len(rows):
                out, held = compare(rows, False)
                yield out
        if held:
            yield compare(held, True)[0]

    return run


def links(prints: DataFrame, max_bits: int, forest: bool = False, largest: int = LARGEST_GROUP) -> DataFrame:
    """(a, b): pairs of distinct fingerprints with 1 to ``max_bits`` differing bits, a below b.

    ``prints`` has one row per distinct ``fingerprint``.  A pair may appear
    several times.  With ``forest``, only as many links are returned as it
    takes to connect what is linked.

    Fingerprints are compared within groups of equal keys.  A group of more
    than ``largest`` is not compared: its members get longer keys, from chains
    of one more segment.  So comparisons grow with the fingerprints, not with
    their square.  Only groups that agree in the longest keys (38 of 64 bits
    for ``max_bits`` 4) are compared whatever their size.
    """
    count = max_bits + 1
    segments = _segments(count)
    rings = [[segments[(start + i) % count] for i in range(count)] for start in range(count)]
    chains = np.array([[sum(_mask(*s) for s in ring[: length]) for length in range(1, count + 1)] for ring in rings], np.uint64)
    left = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("start"))
    longest, found = min(count, LONGEST_CHAIN), []
    for length in range(2, longest + 1):
        keys = [_keys(ring, length) for ring in rings]
        masks = F.array(*[F.array(*[F.lit(_signed(k)) for k in of_ring]) for of_ring in keys])
        keyed = left.select("fingerprint", "start", F.posexplode(masks[F.col("start")]).alias("number", "mask")).select(
            (F.col("start") * len(keys[0]) + F.col("number")).alias("place"),
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"), "fingerprint")
        last = length == longest
        compared = stored(keyed.repartition("place", "part").sortWithinPartitions("place", "part", "fingerprint").mapInArrow(
            _compare_groups(len(keys[0]), chains, None if last else largest, forest), "a long, b long, start int"))
        found.append(compared.where("b is not null").select("a", "b"))
        left = compared.where("b is null").select(F.col("a").alias("fingerprint"), "start").distinct()
        if last or left.isEmpty():
            break
    return reduce(DataFrame.union, found)


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, the document's own included.  A null text counts as empty; texts
    without words share fingerprint 0 and are linked like any other.  A row
    without a ``doc_id`` gets a component like any other, but can't name one:
    a component of such rows only has a null id.  Repeated rows stay repeated.
    Other columns of ``docs`` play no part.
    """
    if not 0 <= max_bits < BITS // 4:
        raise ValueError("max_bits must lie between 0 and 15")
    prints = stored(fingerprints(docs, shingle))
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("own")))
    if max_bits == 0:
        components = groups.select("fingerprint", F.col("own").alias("component_id"))
    else:
        roots = connected_components(links(groups, max_bits, forest=True)).withColumnRenamed("node", "fingerprint")
        linked = stored(roots.join(groups, "fingerprint"))
        smallest = linked.groupBy("root").agg(F.min("own").alias("smallest"))
        found = linked.join(smallest, "root").select("fingerprint", "smallest")
        components = groups.join(found, "fingerprint", "left").select(
            "fingerprint", F.coalesce("smallest", "own").alias("component_id"))
    # Thousands of copies share a fingerprint: spread them over tasks.
    hot = skew.hot_key_shares({"prints": prints.select("fingerprint")})["prints"]
    return skew.left_join(prints, components, "fingerprint", hot, F.xxhash64("doc_id")).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the first in storage.

    Rows are told apart by their place in storage, not by ``doc_id``, so that
    null and repeated ids do no harm.
    """
    place = free_name(docs, "place")
    placed = numbered(docs, place)
    groups = near_duplicates(placed.select(F.col(place).alias("doc_id"), "text"), shingle, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(place))
    # Only ids are hashed; the texts are shuffled once and never sorted.
    return placed.join(first.hint("shuffle_hash"), place, "left_semi").select(*docs.columns)
