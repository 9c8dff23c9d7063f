"""Shared-folder helpers.

Work that must outlive a task (landed files, checkpoints, stored layers) goes
under the folder the cluster names in ``spark.checkpoint.dir``; every
executor can reach it, so lost executors only cost recomputation.  A folder
of our own is created only when the setting is absent on a local master,
as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_DIR: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Base folder for shared work, from ``spark.checkpoint.dir``.

    When unset on a local master, a fresh folder is made (once per process)
    and registered as the checkpoint folder.  On a cluster the setting is
    required, since a machine-local folder would not survive executor loss."""
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    if "dir" not in _OWN_DIR:
        _OWN_DIR["dir"] = tempfile.mkdtemp(prefix="refinery-")
    sc.setCheckpointDir(_OWN_DIR["dir"])
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and written to a new folder of the shared one, for what
    is read repeatedly."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return path if os.path.isabs(path) else None


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def scale_settings(total_input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a run over ``total_input_bytes`` of input.

    Shuffles start with one partition per ``partition_bytes`` of input (at
    least 200), and adaptive execution coalesces small partitions, splits
    skewed join partitions and switches joins to broadcast from measured
    sizes.  Scans split files at the same size, and streaming state goes to
    RocksDB instead of executor memory."""
    partitions = max(200, -(-int(total_input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    }


def apply_scale_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Measure the input folder and apply :func:`scale_settings` to the session."""
    settings = scale_settings(input_bytes(spark, data_dir))
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
