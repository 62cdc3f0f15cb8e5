"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "visaledger",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at runtime, and its skew
    handling splits the partitions of very large employers. Dates are handled as
    UTC so that no session zone can move a decision day. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode, or client mode before launch).
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables: the session's checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``. When it is unset and Spark
    runs in local mode, a fresh temporary folder is created and registered; on a
    cluster an unset folder is an error, since machine-local folders are not
    shared between executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="visaledger-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run's outputs."""
    root = work_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}") if "://" not in root \
        else f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
