"""Spark session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for all timestamp arithmetic, adaptive
# execution for join strategy, partition coalescing and skewed partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def cluster_conf(shuffle_bytes: int, target_partition_bytes: int = 200 * 1024 * 1024) -> dict:
    """Settings for a cluster run whose largest shuffle moves ``shuffle_bytes``.

    The initial shuffle partition count gives partitions of about
    ``target_partition_bytes`` (they fit executor memory without spilling);
    adaptive execution then coalesces small partitions to the advisory size
    and splits partitions of hot keys in joins. Scans read 256 MB splits.
    Streaming state lives in RocksDB.
    """
    partitions = max(200, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        # Streaming state holds one entry per resource: keep it in RocksDB,
        # with changelog checkpoints, rather than on the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fleetscope", extra: dict | None = None,
                  shuffle_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, pass the cluster's master and ``shuffle_bytes``, the size of
    the largest shuffle (roughly the size of the biggest log's columns a job
    reads); :func:`cluster_conf` derives the partitioning from it.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    sized = cluster_conf(shuffle_bytes) if shuffle_bytes else {}
    for key, value in {**REQUIRED_CONF, **sized, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime settings the operators depend on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    (as in tests) without that setting gets a fresh local folder; on a
    cluster the setting is required, since executors must share the folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="fleetscope-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local
