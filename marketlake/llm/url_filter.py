"""Allowing and blocking web addresses by host and path rules.

A rule such as ``example.com/en/`` fits its host and all subdomains where the
path begins like the rule's.  The rules form a trie: from the root over the
host's labels, last one first, then over the path's segments.  Judging an
address walks down its own labels and segments once, however many rules there
are, and the deepest rule found on the way decides between allow and block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches

# The trie is broadcast; a list beyond this many rules is refused.
MOST_RULES = 5_000_000

_HOST = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of an address; both empty without ``://``."""
    found = _HOST.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleTrie:
    """Host and path rules with the longest match taking precedence.

    Rules that fit the same address are compared by host first, then by path:
    the longer one wins.
    """

    def __init__(self, root: dict | None = None):
        self.root = {} if root is None else root

    def add(self, rules: Iterable[tuple[str, str]]) -> RuleTrie:
        """Add pairs of a verdict and a rule, host and path joined."""
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("/", {})  # no host label has a slash, so paths begin here
            *segments, rest = f"{slash}{path}".split("/")
            for segment in segments:
                node = node.setdefault((segment,), {})
            # What follows the last slash needn't be a whole segment: such endings are kept by length.
            node.setdefault("", {}).setdefault(len(rest), {}).setdefault(rest, (verdict, rule))
        return self

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and rule of the longest match, or None."""
        found, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._in_path(node.get("/"), path) or found
        return found

    @staticmethod
    def _in_path(node: dict | None, path: str) -> tuple[str, str] | None:
        found = None
        for segment in path.split("/"):
            if node is None:
                break
            endings = node.get("", {})
            found = next((endings[n][segment[:n]] for n in sorted(endings, reverse=True) if segment[:n] in endings[n]), found)
            node = node.get((segment,))
        return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` are pairs of a verdict (allow or block) and a rule.  An address
    that no rule fits has a null rule and the ``default`` verdict; so has a
    null address and one without ``://``, whose host and path are empty.  Of
    equal rules the first counts.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie().add(rules).root)

    def make():
        find = RuleTrie(trie.value).find

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            parts = [host_and_path(u) for u in batch.column("url").to_pylist()]
            found = [find(*p) or (default, None) for p in parts]
            columns = [[p[0] for p in parts], [p[1] for p in parts], [f[1] for f in found], [f[0] for f in found]]
            return pa.RecordBatch.from_arrays([batch.column("page_id"), *[pa.array(c, pa.string()) for c in columns]],
                                              names=["page_id", "host", "path", "rule", "verdict"])
        return apply

    return map_batches(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")), make,
                       "page_id long, host string, path string, rule string, verdict string")
