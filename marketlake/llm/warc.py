"""Derived WARC records: metadata and plain text for every archived response.

For each response the builder makes two records of the WARC 1.1 format:

* ``metadata`` (application/warc-fields): title, language, number of links, the
  response's own HTTP headers and payload digest;
* ``conversion`` (text/plain): the page's visible text.

Both name the response in ``WARC-Refers-To``, with its address and date, and
the metadata record names the conversion.  Record ids are derived from the
response's id, so a second run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from .frames import map_batches

_BLOCKS = frozenset(
    "address article aside blockquote body br button canvas caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
# Comments, closed svg tags without content, elements whose content isn't shown,
# declarations, and single tags.  Names end at white space, / or >, as <svg-icon> is
# no svg.  A tag ends before the next < outside quotes; that and the possessive
# quantifiers keep broken markup from being read again and again.
_INSIDE = r"""(?:[^<>"']|"[^"]*+"|'[^']*+')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_INSIDE}(?<=/)>"
    r"|<(script|style|noscript|template|title|svg)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)|<[!?][^>]*+>?"
    rf"|</?([a-z][a-z0-9]*+){_INSIDE}>", re.IGNORECASE | re.DOTALL)
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n\s*")
_TITLE = re.compile(r"<title(?=[\s/>])[^<>]*+>([^<]*+)", re.IGNORECASE)
_LANGUAGE = re.compile(r"""<html(?=[\s/>])[^<>]*?\slang\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_LINK = re.compile(r"<a\s[^<>]*?href\s*=", re.IGNORECASE)
_CONTROL = re.compile(r"[\r\n]+")

COLUMNS = ("response_id", "warc_type", "record_id", "refers_to", "target_uri", "date", "content_type",
           "block_digest", "source_digest", "source_headers", "content_length", "block")


def visible_text(page: str) -> str:
    """The text that a page shows, one line per block element."""
    text = _MARKUP.sub(lambda m: "\n" if (m[2] or "").lower() in _BLOCKS else "", page)
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def digest(content: str) -> str:
    """SHA-1 of the UTF-8 bytes in the notation of WARC digests."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode()).digest()).decode()


def _one_line(value: str) -> str:
    return _CONTROL.sub(" ", value).strip()


def derive(response_id: str, uri: str, date: str, headers: str, body: str) -> list[tuple]:
    """The metadata and the conversion record of one response, as values of ``COLUMNS``."""
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response_id} {kind}')}>" for kind in ("metadata", "conversion")}
    source = digest(body)
    title, language = _TITLE.search(body), _LANGUAGE.search(body)
    fields = [("source-payload-digest", source), ("conversion-record", ids["conversion"])]
    fields += [("title", _one_line(html.unescape(title[1])))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("outlinks", str(len(_LINK.findall(body))))]
    fields += [("source-header", line.strip()) for line in headers.splitlines() if line.strip()]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
              "conversion": ("text/plain; charset=utf-8", visible_text(body))}
    return [(response_id, kind, ids[kind], response_id, uri, date, content_type, digest(block), source, headers,
             len(block.encode()), block) for kind, (content_type, block) in blocks.items()]


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """Two rows per response, of the metadata and the conversion record, led by its column ``key``.

    ``responses`` has strings record_id, target_uri, date (ISO 8601, UTC),
    http_headers (one per line) and body (HTML).  Nulls count as empty, and a
    record with an empty body has empty text.  Repeated responses give
    repeated records.  Other columns play no part.
    """
    names = ["record_id", "target_uri", "date", "http_headers", "body"]

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = zip(*([v or "" for v in batch.column(c).to_pylist()] for c in names))
            columns = list(zip(*(record for v in values for record in derive(*v)))) or [()] * len(COLUMNS)
            types = [pa.int64() if c == "content_length" else pa.string() for c in COLUMNS]
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), 2)))
            return pa.RecordBatch.from_arrays([keys, *[pa.array(c, t) for c, t in zip(columns, types)]], names=[key, *COLUMNS])
        return apply

    schema = responses.select(key).schema
    for column in COLUMNS:
        schema = schema.add(column, LongType() if column == "content_length" else StringType())
    return map_batches(responses.select(key, *[F.col(c).cast("string") for c in names]), make, schema)


def page_responses(pages: DataFrame, captured: str) -> DataFrame:
    """Response columns for a table of page_id, url and html.

    Such a table keeps no capture time or HTTP headers: every page gets the
    time ``captured``, and the header that its content implies.
    """
    name = F.sha2(F.concat_ws(" ", F.lit("page"), F.col("page_id").cast("string"), F.col("url")), 256)
    parts = [F.substring(name, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return pages.select(
        "page_id", F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(captured).alias("date"),
        F.lit("Content-Type: text/html; charset=utf-8").alias("http_headers"), F.col("html").alias("body"))


def record_text(records: DataFrame) -> DataFrame:
    """One column ``record``: every row of ``derivatives`` as a WARC record without its closing line breaks."""
    def header(name: str, column: str):
        return F.when(F.col(column) != "", F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n"))).otherwise("")

    named = (("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
             ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("Content-Type", "content_type"),
             ("WARC-Block-Digest", "block_digest"), ("Content-Length", "content_length"))
    return records.withColumn("content_length", F.col("content_length").cast("string")).select(
        F.concat(F.lit("WARC/1.1\r\n"), *[header(*n) for n in named], F.lit("\r\n"), F.col("block")).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``derivatives`` as gzipped WARC files, one per partition, into the new folder ``path``."""
    record_text(records).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
