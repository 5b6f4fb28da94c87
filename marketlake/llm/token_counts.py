"""Exact token counts of whole texts by rank-synchronous array merging.

Byte-level BPE merges, within each pre-token, the adjacent pair of lowest rank
until no pair has one.  Here a batch of pre-tokens lies in one ragged array.
Each round finds every sequence's lowest rank and merges that pair in all of
them at once; sequences without a mergeable pair leave the array, and the
symbols that survive are the tokens.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .chunks import PRE_TOKEN, ChunkCache, Vocabulary
from .frames import id_and_text, map_batches, texts

_NO_RANK = np.iinfo(np.int64).max


class ArrayMerger:
    """Counts the tokens of many byte strings together."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, merged = np.array(vocabulary.merges, dtype=np.int64).T
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks, self._merged = pairs[order], order, merged
        self._byte_ids = np.array(vocabulary.byte_ids, dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._ranks[at], _NO_RANK)

    def _ranks_at(self, symbol: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of each symbol at ``at`` with its right neighbour in the same sequence."""
        following = np.minimum(at + 1, len(symbol) - 1)
        found = self._rank(symbol[at], symbol[following])
        found[(following == at) | (owner[at] != owner[following])] = _NO_RANK
        return found

    def count(self, strings: list[bytes]) -> np.ndarray:
        """Number of tokens of each string."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        counts = np.zeros(len(strings), np.int64)
        symbol = self._byte_ids[np.frombuffer(b"".join(strings), np.uint8)]
        owner = np.repeat(np.arange(len(strings)), sizes)
        if not len(symbol):
            return counts
        rank = self._ranks_at(symbol, owner, np.arange(len(symbol)))
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbol)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NO_RANK
            if done.any():
                counts[owner[starts[done]]] = sizes[done]
                going = np.repeat(~done, sizes)
                symbol, owner, rank = symbol[going], owner[going], rank[going]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run of equal symbols pairs overlap: take every other one from the left.
            run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
            symbol[hit] = self._merged[rank[hit]]
            stays = np.ones(len(symbol), bool)
            stays[hit + 1] = False
            symbol, owner, rank = symbol[stays], owner[stays], rank[stays]
            hit = hit - np.arange(len(hit))
            changed = np.union1d(hit, np.maximum(hit - 1, 0))
            rank[changed] = self._ranks_at(symbol, owner, changed)
        return counts


class TokenCounter:
    """Token counts of texts as the vocabulary's own library gives them."""

    def __init__(self, source: str):
        vocabulary = Vocabulary(source)
        self._merger = ArrayMerger(vocabulary)
        self._pattern = regex.compile(PRE_TOKEN)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._chunks = ChunkCache(special, self._count_chunks)

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        if not chunks:
            return []
        number: dict[str, int] = {}  # distinct pre-tokens
        found, ends, extra = [], [], []
        for chunk in chunks:
            parts = self._special.split(chunk)
            extra.append(len(parts) - 1)
            for part in parts:
                found += [number.setdefault(p, len(number)) for p in self._pattern.findall(part)]
            ends.append(len(found))
        sums = np.r_[0, np.cumsum(self._merger.count([p.encode() for p in number])[np.array(found, dtype=np.int64)])]
        return (np.diff(sums[np.r_[0, ends]]) + extra).tolist()

    def count(self, batch: list[str]) -> list[int]:
        """Number of tokens of each text."""
        return [sum(v) for v in self._chunks.values(batch)]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in the JSON format
    of the ``tokenizers`` library; it is read here and sent along, so executors
    need no copy.  Counts are those of that library without tokens added around
    the text; a special token's string inside a text is that one token.
    ``n_bytes`` is the text's length in UTF-8.  Null texts count as empty, and
    repeated or null ids stay as they are.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        counter = TokenCounter(source.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = texts(batch)
            tokens = np.array([n for i in range(0, len(found), 500) for n in counter.count(found[i : i + 500])], np.int64)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in found], pa.int64()), pa.array(tokens),
                 pa.array(tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
        return apply

    return map_batches(id_and_text(docs), make, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
