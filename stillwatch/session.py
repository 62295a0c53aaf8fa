"""Session settings and shared storage locations.

Jobs that write intermediate tables or keep streaming checkpoints place them
under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. Each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` from the session. Only when it is unset (a
    local run) does it create a folder and register it as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="stillwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    path = f"{shared_root(spark)}/stillwatch/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def tune_for_frames(spark: SparkSession) -> None:
    """Settings for wide binary rows.

    Frames are wide rows: keep Arrow batches and Parquet reader batches small
    so that a batch of working frames fits in task memory, and let adaptive
    execution coalesce or split shuffle partitions at run time.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Pixel stages cost CPU per frame, not per byte: stop adaptive execution from
    # merging small shuffle partitions of frames into a few long tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "256")
    # Scaled and smoothed frames take half the disk of Spark's default codec.
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")


_SHIPPED: set = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package (by default this one) importable in Python workers, once per application.

    Python stages run library functions on executors; the package is zipped
    on the driver and shipped with ``addPyFile``, as for any Spark job.
    """
    import zipfile

    sc = spark.sparkContext
    if package_dir:
        ship_package(spark)
    pkg_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    key = (sc.applicationId, pkg_dir)
    if key in _SHIPPED:
        return
    root = shared_root(spark)
    if "://" not in root or root.startswith("file:"):
        out_dir = run_folder(spark, "package").removeprefix("file:")
    else:
        # A remote shared folder cannot be written with zipfile; addPyFile ships the driver's copy.
        out_dir = tempfile.mkdtemp(prefix="stillwatch-pkg-")
    zpath = os.path.join(out_dir, os.path.basename(pkg_dir) + ".zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(root, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def tune_for_streams(spark: SparkSession) -> None:
    """Keep large per-camera state in RocksDB rather than on the JVM heap.

    Each camera's state holds its last history samples (about 6.5 MB at the
    working size). Only a session still on the default provider is switched,
    before its first stateful query, so a checkpoint never changes provider;
    changelog checkpointing uploads only what changed per micro-batch.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, DEFAULT_STATE_PROVIDER)
    if current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
