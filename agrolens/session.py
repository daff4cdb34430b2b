"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "agrolens",
                  extra: dict | None = None, driver_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Day boundaries are UTC calendar days, so the session time zone is pinned to UTC.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset (a local
    session in tests) a fresh folder under the system temp directory becomes the
    checkpoint directory, so later calls in the same session agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="agrolens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    An installed package is already on every worker; a source checkout is zipped once
    per application into the shared folder and added with ``addPyFile``.
    """
    import zipfile

    import agrolens

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(agrolens.__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
        _SHIPPED.add(app)
        return
    shared = shared_dir(spark)
    if shared.startswith("file:") or "://" not in shared:
        folder = shared[len("file:"):] if shared.startswith("file:") else shared
        os.makedirs(folder, exist_ok=True)
    else:
        # Python cannot write to the cluster file system directly; Spark distributes the
        # archive from the driver to every executor.
        import tempfile

        folder = tempfile.mkdtemp(prefix="agrolens-code-")
    target = os.path.join(folder, f"agrolens-{app}-{uuid.uuid4().hex[:8]}.zip")
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)
