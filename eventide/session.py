"""Session settings and the shared working folder.

The working folder holds intermediate tables, stream checkpoints and job
outputs.  On a cluster it is the shared folder named by ``spark.checkpoint.dir``
(read from the session, never overridden).  Only a ``local[...]`` session without
that setting (a laptop or a test) gets a private folder of its own, registered
as the checkpoint directory; a cluster session without it is an error, since a
machine-local folder would be lost with the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast
# conversion from measured sizes) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Target bytes per shuffle partition; adaptive execution merges smaller ones.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = ADVISORY_PARTITION_BYTES,
                           lowest: int = 200, highest: int = 100_000) -> int:
    """Initial shuffle partition count for an expected largest shuffle of ``shuffle_bytes``.

    Enough partitions that each holds about ``target_bytes`` (so a task's share
    fits in executor memory without spilling), within ``[lowest, highest]``;
    adaptive execution coalesces the partitions a smaller stage does not need.
    """
    wanted = -(-max(shuffle_bytes, 0) // target_bytes)
    return max(lowest, min(highest, wanted))


def build_session(master: str | None = None, app_name: str = "eventide",
                  conf: dict[str, str] | None = None, shuffle_bytes: int | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs assume.

    ``shuffle_bytes``, the expected size of the largest shuffle, sizes the
    initial shuffle partition count (see :func:`shuffle_partitions_for`).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = {}
    if shuffle_bytes is not None:
        sized = {"spark.sql.shuffle.partitions": str(shuffle_partitions_for(shuffle_bytes)),
                 "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES)}
    for key, value in {**DEFAULT_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_session_settings(spark)
    return spark


def ensure_session_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local one only for a local session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            # DataFrame.checkpoint() writes under the context's folder: point it at the shared one
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors "
                           "(for example on HDFS or an object store) before running these jobs")
    local = tempfile.mkdtemp(prefix="eventide-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder.

    For a derived table that a plan reads several times (self-joins, running
    scans): the expensive steps before it run once, and its lineage is cut, so
    a lost executor re-reads the stored files instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
