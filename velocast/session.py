"""Session helpers: building a session, the UTC rule and shared work folders."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_lock = threading.Lock()
_work_roots: dict[str, str] = {}


def build_session(app_name: str = "velocast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    AQE is on so shuffle partitions coalesce and skewed joins split at run time;
    the session time zone is UTC because every timestamp in the feeds is UTC.
    Streaming state lives in RocksDB, so per-key state (such as every
    station-hour seen by the de-duplicating stream) can outgrow memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only effective when this call starts the JVM (local mode runs all tasks there).
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; the feeds carry UTC wall-clock times."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        # Only a single-machine session may fall back to a folder of its own.
        root = tempfile.mkdtemp(prefix="velocast-ckpt-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def work_root(spark: SparkSession) -> str:
    """Per-application folder under the cluster's shared checkpoint folder."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _work_roots:
            root = _checkpoint_root(spark).rstrip("/")
            _work_roots[app_id] = f"{root}/velocast-{app_id}"
        return _work_roots[app_id]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path for one run's output, checkpoint or database."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A path that stays the same for the life of the application (shared models)."""
    return f"{work_root(spark)}/{name}"


def local_path(path: str) -> str:
    """Strip a file: scheme so Python-side file APIs can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
