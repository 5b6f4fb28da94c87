"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.indexing import dense_index
from ..plans.session import ensure_checkpoint_dir

# Letters and digits stay, A-Z in lower case; other ASCII characters separate terms.
_TERM_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else ord(" ") for b in bytes(range(256)).lower())


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores put in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with a long in ``column`` that tells its rows apart and stays the same whenever they are read.

    Rows of Parquet files are numbered by file and place in it.  Their place in
    a partition wouldn't do: how Spark splits files changes with the cores at
    hand.  Rows from elsewhere are stored first.
    """
    file = free_name(docs, "file")
    try:
        rows = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(column))
    except AnalysisException:
        return stored(docs.withColumn(column, F.monotonically_increasing_id()))
    # One row per file, which the driver has to list anyway.
    files = F.broadcast(dense_index(rows, file, out=(number := free_name(rows, "number"))))
    return rows.join(files, file).withColumn(column, F.shiftleft(F.col(number).cast("long"), 36) + F.col(column)).drop(file, number)


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of ``df``.

    ``make`` runs once per task and returns the function, so that tables and
    caches it builds serve all batches of the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            yield apply(batch)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as Python strings, null read as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that the text operators read: ``doc_id`` and ``text``."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def terms(text: str) -> list[bytes]:
    """A text's terms in order: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode().translate(_TERM_BYTES).split()
