"""Session helpers: a local session for tests and tools, and shared storage locations.

Jobs that write tables (ingestion, streaming state, model folders) put them under a
folder that every executor can reach.  That folder is read from the session's
``spark.checkpoint.dir`` (the cluster's shared checkpoint location), or from
``tickfeatures.output.dir`` when set; nothing is written to a machine-local default.
"""

from __future__ import annotations

import os
import uuid
from threading import Lock

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tickfeatures.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tickfeatures") -> SparkSession:
    """A local session with AQE on and the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the output setting, else the checkpoint
    dir, else the session's table warehouse."""
    path = (spark.conf.get(OUTPUT_DIR_CONF, None) or _checkpoint_dir(spark)
            or spark.conf.get("spark.sql.warehouse.dir", None))
    if not path:
        raise RuntimeError(
            f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a folder every executor can reach"
        )
    return path


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint dir; set ``fallback`` only when none is configured."""
    sc = spark.sparkContext
    current = _checkpoint_dir(spark)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    sc.setCheckpointDir(fallback)
    return fallback


def checkpoint_ready(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` usable: keeps the session's checkpoint dir, or
    sets one under the shared folder when none is configured."""
    if not spark.sparkContext.getCheckpointDir():
        ensure_checkpoint_dir(spark, os.path.join(shared_dir(spark), "tickfeatures", "checkpoints"))


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's written output under the shared folder."""
    return os.path.join(shared_dir(spark), "tickfeatures", name, run_id or uuid.uuid4().hex[:12])


_SHIPPED: set[str] = set()
_SHIPPING = Lock()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers by adding it as a zip archive
    to the session (``addPyFile``), once per application.  Needed by the steps that
    run Python inside tasks (Arrow batches); skipped when the package is already
    installed on the workers."""
    import importlib.util
    import shutil
    import tempfile

    sc = spark.sparkContext
    app = sc.applicationId
    # Models train side by side, and Spark takes a file of one name only once.
    with _SHIPPING:
        if app in _SHIPPED or sc.getConf().get("spark.tickfeatures.installed", "false") == "true":
            return
        package_dir = os.path.dirname(importlib.util.find_spec("tickfeatures").origin)
        staging = tempfile.mkdtemp(prefix="tickfeatures-pyfiles-")
        archive = shutil.make_archive(os.path.join(staging, "tickfeatures"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="tickfeatures")
        sc.addPyFile(archive)
        _SHIPPED.add(app)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stable_job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A job folder that is the same on every run over the same input folder, so a
    rerun finds the state and progress of the previous run."""
    import hashlib

    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, name, digest)
