"""Finding secrets in texts: known forms, and strings too random to be words.

Three forms are matched as patterns: assignments to names such as ``password``,
access keys and long hexadecimal numbers.  Beyond them, a window slides over
every long unbroken string and measures the Shannon entropy of its characters.
A step only moves two counts, so the cost per character is the same for any
window.  Windows above the threshold of the string's character class are
joined to a span, unless an allow-list explains the string.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import id_and_text, map_batches, texts

# Names of credentials that an assignment may give, and the whole assignment.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
ASSIGNED, ACCESS, HEX = 6, 20, 24  # fewest characters of a value, an access key, a number

_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes with the bits per character above which a window looks random.
CLASSES = ((re.compile(r"[0-9a-fA-F]+"), 3.0), (re.compile(r"[A-Z2-7]+=*"), 3.5), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7))
# Strings that are no secrets however random they look.
ALLOWED = re.compile(
    r"[A-Za-z+/_=-]+"  # words without a digit, also joined ones
    r"|[0-9+/_=-]+"  # numbers, dates and rulers
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))+[/_=-]*")  # paths and titles with numbers between words

_BITS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(text: str, threshold: float) -> list[tuple[int, int]]:
    """Joined windows of ``text`` whose entropy is at least ``threshold`` bits per character."""
    counts: dict[str, int] = {}
    spent = 0.0  # sum of n * log2(n) over the window's character counts
    spans: list[tuple[int, int]] = []
    for end, new in enumerate(text, 1):
        n = counts.get(new, 0)
        counts[new] = n + 1
        spent += _BITS[n + 1] - _BITS[n] if n < WINDOW else 0.0
        if end >= WINDOW:
            if math.log2(WINDOW) - spent / WINDOW >= threshold:
                if spans and spans[-1][1] >= end - WINDOW:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((end - WINDOW, end))
            old = text[end - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            spent += _BITS[n - 1] - _BITS[n]
    return spans


def _untold(text: str, gaps: list[tuple[int, int]], string: tuple[int, int], span: tuple[int, int]) -> list[tuple[int, int]]:
    """The parts of a random ``span`` of ``string`` that lie in ``gaps``.

    Windows across the border of a known form can owe their entropy to it, as
    in ``access_token=...``.  So what the string has in such a gap only counts
    if the allow-list doesn't explain it.
    """
    parts = []
    for i in range(bisect_right(gaps, span[0], key=lambda gap: gap[1]), len(gaps)):
        if gaps[i][0] >= span[1]:
            break
        start, end = max(gaps[i][0], string[0]), min(gaps[i][1], string[1])
        whole = start <= span[0] and span[1] <= end
        if whole or (rest := text[start:end].strip("+/_=-")) and not ALLOWED.fullmatch(rest):
            parts.append((max(start, span[0]), min(end, span[1])))
    return parts


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, sorted; kind is a place in ``KINDS``.

    Matches of one kind don't overlap; those of different kinds may, except
    that of a random string only the parts outside known forms are told.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    # Every access key and long number lies in a long string.
    long = [(m.start(), m[0]) for m in _LONG.finditer(text)]
    for kind, pattern, least in ((1, _ACCESS, ACCESS), (2, _HEX, HEX)):
        found += [(at + m.start(), kind, at + m.end()) for at, s in long for m in pattern.finditer(s)
                  if m.end() - m.start() >= least]
    gaps, told = [], 0  # the text between known forms
    for start, _, end in sorted(found):
        if start > told:
            gaps.append((told, start))
        told = max(told, end)
    gaps.append((told, len(text)))
    for at, s in long:
        if ALLOWED.fullmatch(s):
            continue
        threshold = next(bits for form, bits in CLASSES if form.fullmatch(s))
        for a, b in random_spans(s, threshold):
            found += [(start, 3, end) for start, end in _untold(text, gaps, (at, at + len(s)), (at + a, at + b))]
    return sorted(found)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): for every row the secrets as structs of kind, start and end.

    Positions count code points, ends are exclusive.  Null texts count as
    empty and have no spans; repeated and null ids stay as they are.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t)] for t in texts(batch)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kind))],
                                              names=["doc_id", "spans"])
        return apply

    return map_batches(id_and_text(docs), make, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, and where they are.

    ``spans`` lists all as kind:start:end, joined by commas; ``base_sha256``
    is the digest of the same list with the known forms alone.
    """
    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s.kind != KINDS[3])
    return scan(docs).select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(listed(known), 256).alias("base_sha256"),
                             listed(F.col("spans")).alias("spans"))


def mask(text: str, sign: str) -> str:
    """``text`` with each secret, overlapping ones joined, replaced by ``sign``."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], sign]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked(docs: DataFrame, sign: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``sign`` and ``n_chars`` counted anew.

    Null texts stay null; all other columns and rows stay as they are.
    """
    names = docs.columns
    at = names.index("text")

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            clean = pa.array([t and mask(t, sign) for t in batch.column(at).to_pylist()], pa.string())
            return pa.RecordBatch.from_arrays([clean if i == at else c for i, c in enumerate(batch.columns)], names=names)
        return apply

    out = map_batches(docs, make, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else out
