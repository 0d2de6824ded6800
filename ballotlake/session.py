"""Session helpers: building a session and finding a shared folder to write to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ballotlake") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so that one partition holds roughly 128-256 MB of shuffle data.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Cluster sessions must name it. A local session without one gets a fresh
    folder, because on a single machine the local disk is the shared disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ballotlake-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint root.

    Jobs that write intermediate or output tables without being given a
    location use one of these, so that two runs never share files.
    """
    root = checkpoint_root(spark)
    path = root.rstrip("/") + f"/ballotlake/{purpose}-{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Jobs with Python stages pickle functions by reference to their module.
    Once per Spark context the package is zipped on the driver and handed to
    ``addPyFile``, which sends it to the executors, as
    ``spark-submit --py-files`` does.
    """
    sc = spark.sparkContext
    if getattr(sc, "_ballotlake_shipped", False):
        return
    package = Path(__file__).resolve().parent
    archive = os.path.join(tempfile.mkdtemp(prefix="ballotlake-package-"), "ballotlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("ballotlake") / path.relative_to(package))
    sc.addPyFile(archive)
    sc._ballotlake_shipped = True
