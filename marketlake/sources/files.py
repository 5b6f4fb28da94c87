"""Reading and writing tables as files.

Tables are directories (or single files) addressed by any Hadoop file-system
URI.  Writes always replace the target whole, so a rerun - or a restart after
a failed run - leaves exactly one copy of the rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in CSV text: ISO 8601 with microseconds and the zone offset, so
# a round trip keeps every digit whatever the session time zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options that keep values exactly as they are: no trimming on write,
# quotes doubled inside quoted fields (the common spreadsheet convention).
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a zone root."""
    return posixpath.join(root.rstrip("/"), name)


def landing_file(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a landing export ``name`` (``<root>/<name>.<fmt>``)."""
    return posixpath.join(root.rstrip("/"), f"{name}.{fmt}")


def zone_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under a zone root (any file-system URI)."""
    return read_parquet(spark, table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Scan a Parquet table; with a schema, read exactly those columns and types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Scan comma- (or ``sep``-) separated text with a header row.

    With a ``schema``, values go to its columns by the names in each file's own
    header, so files of one delivery may order their columns differently; a
    column that a header lacks is null.  Without one the column types are
    inferred, which costs an extra pass over the files; give ``schema``
    wherever it is known.  ``multi_line`` reads quoted fields that hold line
    breaks, and quotes inside fields are expected doubled.  A multi-line file
    cannot be split, so parallelism then comes from the number of files.
    """
    def reader():
        out = (
            spark.read.option("header", "true").option("sep", sep).option("escape", '"')
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("multiLine", str(multi_line).lower())
        )
        for k, v in options.items():
            out = out.option(k, v)
        return out

    if schema is None:
        return reader().option("inferSchema", "true").csv(path)
    declared = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    parts = []
    for header, files in _files_by_header(reader, path).items():
        if header and not set(header) & set(declared.names):
            raise ValueError(f"no declared column in the header of {files[0]}: {header}")
        types = {f.name: f.dataType for f in declared.fields}
        found = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header or declared.names])
        parts.append(reader().schema(found).csv(files).select(
            *[F.col(f.name) if f.name in found.names else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], declared)


def _files_by_header(reader: Callable[[], DataFrameReader], path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names in their header; only first lines are read."""
    files = [unquote(f) for f in reader().text(path).inputFiles()]
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda f: tuple(reader().csv(f).columns), files))
    found: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files):
        found.setdefault(header, []).append(file)
    return found


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", **options: str) -> None:
    """Replace the CSV export at ``path``: header row, nulls as empty fields."""
    writer = df.write.mode("overwrite").option("sep", sep)
    for k, v in {**_CSV_WRITE_OPTIONS, **options}.items():
        writer = writer.option(k, v)
    writer.csv(path)


def convert_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Copy a landing export into a Parquet table, all rows and columns as they are.

    ``fmt`` is the landing format: ``parquet`` or ``csv``; ``multi_line``
    reads CSV fields holding line breaks (such files are read whole, one task
    per file).  Returns the written table, read back, so that later steps
    start from storage, not from the conversion's lineage.
    """
    if fmt == "csv":
        df = read_csv(spark, source, schema=schema, sep=sep, multi_line=multi_line)
    elif fmt == "parquet":
        df = read_parquet(spark, source, schema=schema)
    else:
        raise ValueError(f"unsupported landing format: {fmt}")
    write_parquet(df, target)
    return read_parquet(spark, target)


def publish(spark: SparkSession, df: DataFrame, paths: list[str]) -> DataFrame:
    """Write ``df`` once to the first path, then copy that table to the others.

    The result is computed a single time; the later copies read the stored
    table.  Returns the first copy, read back.
    """
    first, *rest = paths
    write_parquet(df, first)
    stored = read_parquet(spark, first)
    for p in rest:
        write_parquet(stored, p)
    return stored


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
