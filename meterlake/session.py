"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "meterlake") -> SparkSession:
    """A local session tuned for development and tests.

    All tables use zone-free timestamps, but the session zone is pinned to UTC
    so that any conversion Spark performs internally cannot shift a value.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``.  Only a local
    session without one gets a fresh folder of its own; a cluster session
    without a shared folder is refused, because a machine-local folder is not
    visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="meterlake-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
