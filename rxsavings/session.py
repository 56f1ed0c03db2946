"""Spark session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for this workload at any scale: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions; dates are
# computed in UTC so that service months do not depend on the cluster's time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def sizing_conf(largest_shuffle_bytes: int, executors_cores: int,
                target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a run whose largest shuffle moves `largest_shuffle_bytes`.

    Shuffles start with enough partitions that the largest holds about
    `target_partition_bytes` each (and at least two waves of tasks); adaptive execution
    merges the partitions of smaller shuffles.  Scans split files into pieces of at most
    `target_partition_bytes` so a task's input fits in memory.
    """
    partitions = max(2 * executors_cores, -(-largest_shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def build_session(app_name: str = "rxsavings", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from `spark.checkpoint.dir` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a private temporary folder; on a cluster the
    setting is required, because every executor must reach the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine: a private folder is reachable by every task, so set one.
        root = tempfile.mkdtemp(prefix="rxsavings-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/rxsavings-work/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write below the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
