"""Session helpers: shared work folder and a session for local runs.

Jobs that write tables, checkpoints or model files put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
reachable by every executor, so no machine-local temporary folder is ever
used behind the caller's back.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session that names no checkpoint folder falls back to a folder inside
    its table warehouse (``spark.sql.warehouse.dir``), where the cluster
    keeps managed tables, so output still lands on storage every executor
    reaches.  Raises when neither is known.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        path = warehouse.rstrip("/") + "/_surveil_work"
        log.warning("spark.checkpoint.dir is not set; writing job output under %s", path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for a job's own output."""
    return os.path.join(shared_dir(spark), "surveil", *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path under the shared folder for one run."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the shared folder, so
    ``DataFrame.checkpoint()`` writes there."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def checkpointed(df, spark: SparkSession | None = None):
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage,
    so a lost executor does not recompute the whole upstream plan."""
    ensure_checkpoint_dir(spark or df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app: str = "surveil", cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A single-machine session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the session does not name one:
    a session that already exists keeps the folder it was started with.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if (checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None)
            and not spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Grouped-map fits and stateful stream operators run library functions in
    Python workers.  Local workers start in the driver's working directory,
    so when that is not the folder holding the package, the package is
    zipped into a new folder made for this session and added with
    ``addPyFile``.  On a cluster, ship the package with ``--py-files``.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_surveil_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    if sc.master.startswith("local") and os.path.abspath(os.getcwd()) != root:
        target = os.path.join(tempfile.mkdtemp(prefix="surveil-code-"), "surveil.zip")
        with zipfile.ZipFile(target, "w") as zf:
            for folder, _, files in os.walk(package):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(target)
    sc._surveil_shipped = True
