"""Session helpers and run folders.

Jobs never pick machine-local scratch space.  Anything a job must write that
is not a named output (staging folders, stream checkpoints of ad-hoc runs)
goes under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent, as on a laptop or in tests, is a local
folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster (hundreds of executors, tens of terabytes per
# job).  Batch shuffles start wide and adaptive execution merges small
# partitions to the advisory size, so partitions fit executor memory whatever
# the input; skewed join partitions (a hot product) are split; files are read
# in large splits.  Streaming queries do not coalesce: their state partitions
# are fixed by ``spark.sql.shuffle.partitions`` at a query's first start, so
# that stays moderate, and state lives in RocksDB rather than on the JVM heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "400",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "tradelake", master: str | None = None, conf: dict | None = None, cluster: bool = False
) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for (``cluster=True`` adds :data:`CLUSTER_CONF`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="tradelake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tradelake-runs/{name}-{uuid.uuid4().hex[:12]}"
