"""Spark session helpers and the shared work folder used by jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC business clocks, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion from measured sizes), and
# streaming state on the executors' disks instead of in their heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlake") -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Small local data: keep shuffles spread over the cores instead of coalescing to one task.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        # Local folders list quickly on the driver; a listing job only pays off on remote stores.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
        # Local disks only: skip the checksum side files of Hadoop's local file system.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.hadoop.fs.file.impl.disable.cache", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and the
    driver can reach. Only in local mode, where no folder was configured, a
    fresh temporary folder is created and registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        return root[len("file:"):] if root.startswith("file:") else root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder under the work root for one job run; nothing else writes there."""
    path = os.path.join(work_root(spark), "ledgerlake-runs", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path and not path.startswith(("hdfs:", "s3", "gs:", "abfs", "dbfs:")):
        os.makedirs(path, exist_ok=True)
    return path
