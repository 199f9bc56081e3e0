"""Session settings and the shared work folder.

``recommended_conf`` lists the settings the jobs are designed for: adaptive
execution (runtime coalescing of shuffle partitions, skew-join splitting and
broadcast conversion of small sides measured at run time), RocksDB state for
streams (the per-accident de-duplication state lives on local disk, not in
the executor heap), UTC timestamps and Arrow transfers. ``work_dir`` returns the folder in which jobs write
intermediate tables and streaming checkpoints: the cluster's
``spark.checkpoint.dir`` when it is set. Only a local-mode session without
that setting gets a fresh private temporary folder, set as its checkpoint
folder; a cluster session without it is an error, since executors cannot
share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for large runs: adaptive execution, ~128 MB shuffle partitions, on-disk stream state."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }


def build_session(
    master: str | None = "local[*]", app_name: str = "crashlens", shuffle_partitions: int = 16, **extra: str
) -> SparkSession:
    """A session with the recommended settings; ``master=None`` keeps the one given by spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**recommended_conf(shuffle_partitions), **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="crashlens-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Is there a file or folder at ``path``, in whichever store it names?"""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``work_dir`` named for this run and that this run wrote."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
