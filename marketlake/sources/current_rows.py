"""A stored table with one current row per key, merged from versioned deliveries.

Rows lie in buckets by a hash of their key, and a merge writes only the buckets
that its delivery touches.  It ends with a list that names the newest folder of
every bucket.  Spark marks a finished list with a ``_SUCCESS`` file, and readers
take the newest marked one, so a merge that stops half-way leaves the table as
it was.  Folders that the newest list no longer names stay until the storage's
clean-up removes them; ``unused`` tells which they are.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import path_exists

BUCKET, KIND = "_bucket", "_kind"


class CurrentRows:
    """The table under ``root``: for each ``key`` the row with the highest ``version``.

    ``buckets`` counts when the table is first written: choose it so that a
    bucket makes one task's work.  ``kind``, an expression over a row, divides
    each bucket further, so that ``current`` can read rows of some kinds only.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, version: str = "version", buckets: int = 16,
                 kind: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.version = version
        self.buckets = buckets
        self.kind = F.lit("all") if kind is None else kind

    def _merges(self) -> list[int]:
        """Numbers of all merges begun so far, in order."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        if not path_exists(self.spark, self.root):
            return []
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        return sorted(int(f.getPath().getName()) for f in files if f.getPath().getName().isdigit())

    def _path(self, merge: int, *parts: str) -> str:
        return posixpath.join(self.root, f"{merge:09d}", *parts)

    def _list(self) -> dict[int, int]:
        """For each bucket the merge that wrote it last; empty before the first merge."""
        for merge in reversed(self._merges()):
            if path_exists(self.spark, self._path(merge, "list", "_SUCCESS")):
                rows = self.spark.read.schema("bucket int, merge int").json(self._path(merge, "list")).collect()
                return {r["bucket"]: r["merge"] for r in rows}
        return {}

    def _read(self, merges: dict[int, int], kinds: tuple[str, ...] = ()) -> DataFrame | None:
        """The rows of some buckets.  A bucket without rows has no folder."""
        parts = []
        for merge in sorted(set(merges.values())):
            written = self.spark.read.parquet(self._path(merge, "rows"))
            parts.append(written.where(F.col(BUCKET).isin([b for b, m in merges.items() if m == merge])))
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return (rows.where(F.col(KIND).isin(*kinds)) if kinds else rows).drop(BUCKET, KIND)

    def current(self, *kinds: str) -> DataFrame | None:
        """The table after the newest complete merge, or None before the first; only rows of ``kinds`` if given."""
        return self._read(self._list(), kinds)

    def unused(self) -> list[str]:
        """Folders of earlier merges that the current table doesn't need."""
        merges = self._list()
        newest = max(merges.values(), default=0)
        return [self._path(m) for m in self._merges() if m < newest and m not in merges.values()]

    def merge(self, delivery: DataFrame) -> DataFrame:
        """Merge a delivery of rows with their versions; returns the table after it.

        Of rows equal in key and version the greatest counts, so neither the
        order of deliveries nor a repeated one changes the table.
        """
        before = self._list()
        number = F.pmod(F.xxhash64(self.key), F.lit(len(before) or self.buckets)).cast("int")
        touched = sorted(r[0] for r in delivery.select(number).distinct().collect())  # at most ``buckets``
        if not touched:
            return self.current() or delivery
        merge = max(self._merges(), default=0) + 1
        rows = delivery
        if stored := self._read({b: before[b] for b in touched if b in before}):
            rows = stored.unionByName(delivery)
        others = [c for c in delivery.columns if c not in (self.key, self.version)]
        newest = rows.groupBy(self.key).agg(F.max(F.struct(self.version, *others)).alias("row"))
        (newest.select(self.key, "row.*").select(*delivery.columns).withColumns({BUCKET: number, KIND: self.kind})
         .repartition(BUCKET).write.partitionBy(BUCKET, KIND).parquet(self._path(merge, "rows")))
        after = {b: merge for b in range(self.buckets)} if not before else before | dict.fromkeys(touched, merge)
        self.spark.createDataFrame(list(after.items()), "bucket int, merge int").coalesce(1).write.json(self._path(merge, "list"))
        return self.current()
