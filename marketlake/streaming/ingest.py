"""Append new landing files to a table, exactly once, optionally cleaning them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import cleaning
from ..sources import entities as E
from .sources import deliveries, file_stream


def ingest(
    spark: SparkSession,
    landing: str,
    entity: E.Entity,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream from all deliveries of ``entity`` in ``landing`` to Parquet ``target``.

    The file sink records every committed batch in its own log, and the
    checkpoint records which files were read, so a restart resumes where the
    last committed batch ended.  ``transform`` runs on every batch (the batch
    cleaners are plain DataFrame functions and work on streams unchanged).
    """
    stream = file_stream(spark, deliveries(landing, entity), entity.schema, fmt, max_files_per_trigger)
    if transform is not None:
        stream = transform(stream)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def clean_reviews_stream(
    spark: SparkSession, landing: str, target: str, checkpoint: str, **kwargs
) -> StreamingQuery:
    """Clean reviews as they arrive, by the batch cleaner's rules."""
    return ingest(spark, landing, E.REVIEWS, target, checkpoint, transform=cleaning.clean_reviews, **kwargs)
