"""Where jobs write their output.

Jobs that store tables (snapshots, quarantines, stream state) write below the
shared folder the cluster names in ``spark.checkpoint.dir``. Each run gets a
fresh sub-folder, so nothing written earlier is ever replaced or removed.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="shoplake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/shoplake/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint()`` usable and returns the shared folder."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def recommended_conf(
    largest_table_bytes: int = 50 * 2**30,
    partition_bytes: int = 2**30,
    shuffle_partitions: int | None = None,
) -> dict[str, str]:
    """Session settings the jobs are designed for.

    Shuffles start with one partition per ``partition_bytes`` of the largest table, and at least
    200 (pass the real size: 100 TiB of order lines need about 100,000) and adaptive execution coalesces the stages that shrink
    after aggregation to the same target size; skewed join partitions are split.
    """
    partitions = shuffle_partitions or max(200, -(-largest_table_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Keeps the running totals of streams on local disk instead of in executor memory.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Checkpointed data is released by Spark once nothing refers to it.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
