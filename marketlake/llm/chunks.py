"""Cutting texts where byte-level BPE tokens can't cross, and the vocabulary file.

A byte-level BPE tokenizer first splits a text into pre-tokens and then merges
byte pairs within each.  A single space between two visible characters always
begins a pre-token, so a text can be cut there and each chunk be encoded alone.
Chunks repeat a great deal; encoding each distinct one once is what makes
counting and encoding whole corpora cheap.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

# The pre-token pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A space that may belong to a longer run of white space.
_RUN = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?<=\S) (?=\S)")

# Chunks kept per task: about 200 MB at most with ordinary words.
CACHE = 500_000


class Vocabulary:
    """Merges, byte ids and special tokens of a ``tokenizers`` JSON file."""

    def __init__(self, source: str):
        parsed = json.loads(source)
        letters = byte_letters()
        back = {c: b for b, c in enumerate(letters)}
        vocab: dict[str, int] = parsed["model"]["vocab"]
        self.byte_ids = [vocab[c] for c in letters]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {bytes(back[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in
                       (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary.

    Visible Latin-1 characters stand for themselves; the others take the
    characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class ChunkCache:
    """Values of a text's chunks, computed once for each distinct chunk.

    ``compute`` takes a list of distinct chunks and returns their values.
    """

    def __init__(self, special: list[str], compute: Callable[[list[str]], list]):
        self._special = special
        self._compute = compute
        self._first: dict[str, object] = {}  # chunks at the start of a text
        self._later: dict[str, object] = {}  # chunks after a space, which is left out of the key

    def values(self, texts: list[str]) -> list[list]:
        """For each text, the values of its chunks in order."""
        if len(self._first) + len(self._later) > CACHE:
            self._first, self._later = {}, {}
        cut = [self._cut(t) for t in texts]
        heads = list({c[0] for c in cut}.difference(self._first))
        tails = list(set().union(*(c[1:] for c in cut)).difference(self._later))
        found = self._compute(heads + [f" {t}" for t in tails])
        self._first.update(zip(heads, found))
        self._later.update(zip(tails, found[len(heads):]))
        return [[self._first[c[0]], *map(self._later.__getitem__, c[1:])] for c in cut]

    def _cut(self, text: str) -> list[str]:
        if any(s in text for s in self._special):
            return [text]
        return _CUT.split(text) if _RUN.search(text) else text.split(" ")
