"""Session settings and the shared work folder.

Jobs that write tables, stream checkpoints or cut lineage put their files under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared by all executors (HDFS, S3, a cluster file system); it is read from the
session and only set here when it is missing, as in local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every fleetlens session relies on: instants in UTC, adaptive query
# execution (runtime broadcast choice by measured size, skew-join splitting,
# partition coalescing) and Arrow for the few pandas-backed operators.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "fleetlens") -> SparkSession:
    """A local session for development and tests, with the fleetlens defaults."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``; in local mode only, create a private one when unset.

    On a cluster the folder must be shared by all executors, so it is never
    invented here: an unset value is an error.
    """
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder on storage shared by the cluster")
        current = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
        spark.conf.set(CHECKPOINT_DIR_KEY, current)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
    except Exception:  # Spark Connect sessions have no SparkContext
        pass
    return current


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store, which stateful streaming processors need, for queries started from now on."""
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, SESSION_DEFAULTS[key])


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one job run.

    The folder is not created; writers create it.  Each call gives a new name, so
    reruns never collide with or delete earlier output.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/fleetlens/{name}-{uuid.uuid4().hex[:12]}"


def local_dir(path: str) -> str:
    """Plain file-system form of a ``file:`` URI (used only by embedded helpers)."""
    return path[len("file:"):] if path.startswith("file:") else path




_SHIPPED: set[tuple[int, str]] = set()


def ship_directory(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable in the session's Python workers (as ``--py-files`` does).

    Needed by code that runs in the workers by reference: Python data sources
    and stateful streaming processors.  The package is zipped once per session
    under the shared checkpoint folder.
    """
    import shutil

    sc = spark.sparkContext
    package_dir = os.path.abspath(package_dir)
    key = (id(sc), package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    # The archive is built on the driver and distributed by Spark, as --py-files does.
    target = tempfile.mkdtemp(prefix="fleetlens-pyfiles-")
    archive = shutil.make_archive(os.path.join(target, name), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=name)
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetlens`` itself importable in the session's Python workers."""
    ship_directory(spark, os.path.dirname(os.path.abspath(__file__)))
