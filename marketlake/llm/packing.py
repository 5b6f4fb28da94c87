"""Packing token sequences into as few training sequences as possible.

The packer never looks at single documents on the driver: there are at most
``capacity`` different lengths, so a histogram of lengths says all it needs.

1. Linear grouping: lengths above a fraction of the capacity are sorted and cut
   into groups of equal cardinality, each rounded up to its longest member.
   That leaves few sizes.
2. Configurations - which sizes share a sequence - are optimised for these few
   sizes by column generation on the linear relaxation and rounded down.
3. Real lengths take the places of the rounded sizes: the longest that fits
   each, so little of the difference is lost.
4. Everything left, above all the small lengths, goes in by best fit, longest
   first: into the open sequence with the least sufficient room.

The result is a short list of placements, "pieces of length L with ranks a to b
go to sequences from s on, at this offset", which Spark joins with the pieces'
ranks.
"""

from __future__ import annotations

import bisect
import re
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from .chunks import PRE_TOKEN, Vocabulary
from .frames import id_and_text, map_batches, stored, texts

# Sizes after grouping, and the share of the capacity above which a length is grouped.
GROUPS = 64
SMALL = 1 / 4


@dataclass
class Placement:
    """Pieces of ``length`` ranked ``first`` to ``end`` - 1, ``each`` to a sequence."""

    length: int
    first: int
    end: int
    sequence: int
    each: int
    offset: int


class Packer:
    """Packs a histogram of lengths; see the module's docstring."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in sorted(counts.items()) if n}
        self.ranks = dict.fromkeys(self.left, 0)
        self.placements: list[Placement] = []
        self.sequences = 0
        self._room: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), sorted

    def pack(self) -> Packer:
        self._pack_large()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)
        return self

    def _place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        first = self.ranks[length]
        self.placements.append(Placement(length, first, first + count, sequence, each, offset))
        self.ranks[length] = first + count
        self.left[length] -= count

    def _pack_large(self) -> None:
        large = [length for length, n in self.left.items() if length > self.capacity * SMALL]
        if not large:
            return
        groups = equal_groups([(length, self.left[length]) for length in large], GROUPS)
        sizes = np.array([longest for longest, _ in groups])
        found = configurations(sizes, np.array([n for _, n in groups]), self.capacity)
        # Those with the longest members first, as they leave the least choice.
        found = sorted(((sizes[np.repeat(np.arange(len(sizes)), mix)][::-1].tolist(), times) for mix, times in found),
                       key=lambda f: f[0], reverse=True)
        for places, times in found:
            if times := int(times + 1e-6):
                self._fill(places, times, large)

    def _fill(self, places: list[int], times: int, lengths: list[int]) -> None:
        """Open ``times`` sequences and put real lengths in the configuration's places.

        A place takes the longest length left that its rounded size allows; the
        last place may also use what the others' rounding has left free.
        """
        parts = [(self.sequences, times, 0)]  # first sequence, sequences, tokens used
        self.sequences += times
        for i, size in enumerate(places):
            filled = []
            for first, count, used in parts:
                while count:
                    at = bisect.bisect_right(lengths, self.capacity - used if i == len(places) - 1 else size) - 1
                    if at < 0:
                        filled.append((first, count, used))
                        break
                    taken = min(self.left[lengths[at]], count)
                    self._place(lengths[at], taken, first, 1, used)
                    filled.append((first, taken, used + lengths[at]))
                    first, count = first + taken, count - taken
                    if not self.left[lengths[at]]:
                        del lengths[at]
            parts = filled
        for first, count, used in parts:
            self._open(self.capacity - used, first, count)

    def _open(self, free: int, first: int, count: int) -> None:
        if free and count:
            bisect.insort(self._room, (free, first, count))

    def _best_fit(self, length: int) -> None:
        while self.left[length]:
            at = bisect.bisect_left(self._room, (length, -1, 0))
            if at == len(self._room):
                each = self.capacity // length
                count = -(-self.left[length] // each)
                self._open(self.capacity, self.sequences, count)
                self.sequences += count
                continue
            free, first, count = self._room.pop(at)
            each = min(free // length, self.left[length])
            used = min(count, self.left[length] // each)
            self._place(length, used * each, first, each, self.capacity - free)
            self._open(free - each * length, first, used)
            self._open(free, first + used, count - used)


def equal_groups(histogram: list[tuple[int, int]], groups: int) -> list[tuple[int, int]]:
    """Cut sorted (length, count) pairs into about ``groups`` runs of equal cardinality.

    Returns each run's longest length and cardinality; runs that end within the
    same length become one.
    """
    lengths, counts = np.array(histogram).T
    ends = np.cumsum(counts)
    cuts = np.arange(1, groups + 1) * ends[-1] / groups
    longest = np.unique(np.searchsorted(ends, cuts - 1e-6))
    return [(int(lengths[i]), int(n)) for i, n in zip(longest, np.diff(ends[longest], prepend=0))]


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which mix of ``sizes``, for the fewest sequences.

    Solves the linear relaxation: at least ``wanted`` places of each size, with
    fractional counts.  Column generation starts with sequences of one size and
    adds, while it helps, the mix that is worth most at the current prices.
    """
    basis = np.diag(capacity // sizes).astype(float)
    counts = wanted / np.diag(basis)
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        mix, worth = best_mix(sizes, prices, capacity)
        if worth <= 1 + 1e-7:
            break
        direction = np.linalg.solve(basis, mix)
        steps = np.where(direction > 1e-9, counts / np.maximum(direction, 1e-9), np.inf)
        out = int(np.argmin(steps))
        counts = np.maximum(counts - steps[out] * direction, 0)
        basis[:, out], counts[out] = mix, steps[out]
    return [(np.rint(basis[:, i]).astype(int), counts[i]) for i in range(len(sizes))]


def best_mix(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable multiset of sizes that fits, by number of members."""
    best = np.zeros(capacity + 1)  # with so many members or fewer, by tokens allowed
    choices = []
    room = np.arange(capacity + 1) - sizes[:, None]
    for _ in range(capacity // int(sizes.min())):
        worth = np.where(room >= 0, best[np.maximum(room, 0)] + prices[:, None], 0)
        choice = worth.argmax(axis=0)
        better = worth[choice, np.arange(capacity + 1)]
        choices.append(np.where(better > best + 1e-12, choice, -1))
        if (choices[-1] < 0).all():
            break
        best = np.maximum(best, better)
    mix, at = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[at] >= 0:
            mix[choice[at]] += 1
            at -= sizes[choice[at]]
    return mix, float(best[capacity])


# White space that the faster library's pattern can't get through.
_LONG_SPACE = re.compile(r"\s{10000}")


class Encoder:
    """Token ids of texts, as 32-bit little-endian bytes."""

    def __init__(self, source: str):
        self._source = source
        vocabulary = Vocabulary(source)
        # Byte-level merges rank in the order of their tokens' ids, which is all this library needs.
        self._library = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKEN, mergeable_ranks=vocabulary.tokens,
                                          special_tokens=vocabulary.special)

    @cached_property
    def _other_library(self) -> Tokenizer:
        return Tokenizer.from_str(self._source)

    def encode(self, text: str) -> bytes:
        if len(text) >= 10_000 and _LONG_SPACE.search(text):
            ids = np.array(self._other_library.encode(text, add_special_tokens=False).ids)
        else:
            ids = self._library.encode_to_numpy(text, allowed_special="all")
        return ids.astype("<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Encode every document, end it with ``end_id`` and cut it if it exceeds ``capacity``.

    Returns one row per piece: doc_id, piece, start (ids of the document before
    it), length, ids_crc32 (of its little-endian 32-bit ids) and, with
    ``keep_ids``, the ids themselves.  Of a long document the first piece is the
    shorter one.  Null texts count as empty and give the end id alone; repeated
    and null ids stay as they are.  ``tokenizer`` is the path of a byte-level
    BPE vocabulary in the JSON format of the ``tokenizers`` library; it is read
    here and sent along.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(doc_id: int | None, ids: bytes):
        size = len(ids) // 4
        start, stop = 0, size % capacity or capacity
        for piece in range(-(-size // capacity)):
            part = ids[4 * start : 4 * min(stop, size)]
            yield (doc_id, piece, start, len(part) // 4, zlib.crc32(part)) + (
                (np.frombuffer(part, "<u4").astype(np.int32),) if keep_ids else ())
            start, stop = stop, stop + capacity

    def make():
        encoder = Encoder(source.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [piece for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch))
                    for piece in cut(doc_id, encoder.encode(text) + end)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        return apply

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return map_batches(id_and_text(docs), make, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence: adds ``sequence_id`` and ``offset`` to ``pieces``.

    ``pieces`` has an integer ``length`` from 1 to ``capacity``, and should be
    read from storage, since it is read twice.  Each sequence is filled from
    offset 0 without gaps.  Equal lengths are interchangeable, so pieces are
    told apart by their rank among those of their length: counted by input
    partition, so that no length, however common, gathers in one task.
    """
    spark = pieces.sparkSession
    placed = pieces.withColumn("_part", F.spark_partition_id())
    counts = stored(placed.groupBy("length", "_part").agg(F.count("*").alias("_count")))
    # At most ``capacity`` lengths, whatever the data's size.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    packer = Packer(histogram, capacity).pack()
    before = counts.select("length", "_part", (F.sum("_count").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("_count")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("length")) - 1
    ranked = placed.withColumn("_rank", rank).join(before, ["length", "_part"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before"))
    # Placements grow with the number of lengths and groups, not with the pieces.
    plan = spark.createDataFrame(
        [(p.length, p.first, p.end, p.sequence, p.each, p.offset) for p in packer.placements],
        "length long, _first long, _end long, _sequence long, _each long, _offset long")
    inside = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(plan), "length").where("_rank >= _first and _rank < _end").select(
        *[F.col(c) for c in pieces.columns],
        (F.col("_sequence") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + inside % F.col("_each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """The pieces of ``token_pieces`` with the sequence and offset that ``pack`` gives them."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id, keep_ids)), capacity)
