"""Session settings and shared working folders.

Every time in the project's data is UTC wall clock, so jobs pin the session
time zone to UTC before they parse or bucket times.  Intermediate results that
must outlive an executor (checkpoints, job outputs, streaming state) go to the
shared folder named by ``spark.checkpoint.dir``; a folder is only invented when
that setting is missing, which happens in local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app: str = "fleetwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results (UTC wall clock, AQE) and make sure
    Python workers can import this package."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    ship_package(spark)
    return spark


def _local_path(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    return None if "://" in path else path


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per context.

    On a cluster the package normally arrives with ``--py-files``; when the
    shared folder is a local path (local mode, tests) the package is zipped
    there and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_fleetwatch_shipped", False):
        return
    local = _local_path(shared_dir(spark))
    if local is None:
        sc._fleetwatch_shipped = True
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local, f"fleetwatch-{uuid.uuid4().hex}.zip")
    os.makedirs(local, exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    sc._fleetwatch_shipped = True


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="fleetwatch-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A path, not yet existing, for one run of a job under the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/fleetwatch/{name}/{uuid.uuid4().hex}"
