"""File streams over landing folders."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.entities import Entity
from ..sources.files import CSV_TIMESTAMP_FORMAT


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files of ``folder`` as a stream, read with a declared schema.

    ``folder`` may be a path pattern; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = (
            reader.option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        )
        return reader.csv(folder)
    return reader.format(fmt).load(folder)


def deliveries(landing: str, entity: Entity) -> str:
    """Pattern of an entity's deliveries: every file or folder whose name begins with the export's.

    A stream reads each file once, so a new delivery needs a new name, such as
    ``shop_orders-2024-05-01.parquet``.
    """
    return posixpath.join(landing.rstrip("/"), f"{entity.landing}*")


def finish(query: StreamingQuery) -> None:
    """Wait until a stream started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
