"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_local_dirs: dict[str, str] = {}


def get_session(master: str | None = None, app: str = "ebbtide",
                shuffle_partitions: int | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs assume.

    Timestamps are interpreted in UTC, AQE re-plans joins and partition
    counts at run time, and Arrow carries pandas batches.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, models and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, so single-machine
    runs work out of the box; on a cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors")
        # Core settings cannot change in a running session, so the local
        # folder is kept here, one per application.
        if sc.applicationId not in _local_dirs:
            _local_dirs[sc.applicationId] = tempfile.mkdtemp(prefix="ebbtide-")
        path = _local_dirs[sc.applicationId]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/rdd-checkpoints")
    return path.rstrip("/")


# The zip that each application serves to its executors; removed at exit.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Pandas and Arrow functions defined in the package are pickled by
    reference, so executors must import it.  A zip of the package is built on
    the driver and handed to ``addPyFile``, which serves it to every executor,
    so it works whatever kind of store the shared folders are on.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="ebbtide-")
    sc.addPyFile(shutil.make_archive(
        os.path.join(folder.name, "ebbtide"), "zip",
        root_dir=os.path.dirname(package), base_dir=os.path.basename(package)))
    _shipped[sc.applicationId] = folder
