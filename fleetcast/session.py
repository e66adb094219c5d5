"""Spark session settings and the shared work folder.

The engine runs on any session; ``configure`` applies the settings the
operators rely on (UTC session time, adaptive execution with skew handling).
Work files (stream checkpoints, written tables, lineage cuts) live under the
folder named by ``spark.checkpoint.dir``; a session without one gets a fresh
local folder, which is only suitable for single-machine runs and tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Readings pack closely: a megabyte holds some 60,000, which take a hundred times the memory in a
    # hash table. Small parts of files and shuffles keep every task small, however large the tables grow.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Newest-n rankings cut each machine's rows before the shuffle up to this n.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # A repeated key in a JSON message is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetcast`` importable by Python workers (pandas UDFs, grouped jobs).

    Zips the installed package once per Spark application and registers it
    with ``addPyFile``; clusters that already deploy the package are
    unaffected.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="fleetcast-pkg-")
    archive = shutil.make_archive(os.path.join(target, "fleetcast"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="fleetcast")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings fleetcast expects to an existing session."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def build_session(master: str | None = None, app_name: str = "fleetcast",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with fleetcast's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return configure(builder.getOrCreate())


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Uses the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). When neither is set, a local session gets a new local folder; on a
    cluster that is an error, as executors would not see each other's files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="fleetcast-")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
        return path
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the work folder for one run."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stable_work_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A path under the work folder that is the same for the same inputs.

    Jobs that must be idempotent across re-runs (appending the same batch
    twice must not duplicate it) keep their table at a stable location.
    """
    import hashlib

    digest = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
    return f"{work_dir(spark).rstrip('/')}/{name}-{digest}"
