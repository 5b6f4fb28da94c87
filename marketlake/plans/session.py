"""Session-level settings the jobs rely on: checkpoint folder and lake root.

On a cluster the checkpoint folder must be shared storage named by
``spark.checkpoint.dir``; it is read from the session.  Only a local session
without one (a notebook, a test) gets a fresh folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import SparkSession

# Session setting naming the root folder of the storage zones.
LAKE_ROOT_CONF = "spark.marketlake.lakeRoot"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs checkpoint intermediate "
            "results there so that a lost executor cannot change them"
        )
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder of the landing, processing and delivery zones of this session.

    Taken from ``spark.marketlake.lakeRoot``; otherwise a folder per application
    under ``marketlake`` in the shared checkpoint folder, so that concurrent
    applications never share half-written tables.
    """
    return spark.conf.get(LAKE_ROOT_CONF, None) or _shared(spark, spark.sparkContext.applicationId)


def stream_root(spark: SparkSession) -> str:
    """Root folder of the zones that streams keep their tables and progress in.

    The same for every application, so that a new one resumes where the last
    one stopped.
    """
    return spark.conf.get(LAKE_ROOT_CONF, None) or _shared(spark, "streams")


def _shared(spark: SparkSession, name: str) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = posixpath.dirname(ensure_checkpoint_dir(spark).rstrip("/"))
    return posixpath.join(base.rstrip("/"), "marketlake", name)


def recommended_settings(input_bytes: int, total_cores: int,
                         split_bytes: int = 512 * 1024 * 1024,
                         shuffle_bytes: int = 1024 * 1024 * 1024) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of exports on ``total_cores`` cores.

    * Scan splits of ``split_bytes`` keep each task's input well inside
      executor memory.
    * Shuffle partitions: enough for the widest shuffle (the order facts fan
      out, so about twice the input) at ``shuffle_bytes`` each, at least three
      and at most twenty waves of tasks - more reducers would multiply the
      number of shuffle blocks (map tasks x reducers) without shortening the
      run.  Adaptive execution merges small partitions towards 256 MB and
      splits skewed ones; sort-based shuffles spill what does not fit.
    * Streams keep their state in RocksDB, on local disk rather than the JVM
      heap, since the distinct-id state grows with the data.
    """
    wanted = -(-2 * input_bytes // shuffle_bytes)
    partitions = min(max(3 * total_cores, wanted), 20 * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        # Checkpoints that nothing refers to any more are deleted by Spark.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
