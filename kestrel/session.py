"""Session set-up and the shared folder that jobs write to.

Every job in this library reads and writes datetimes as UTC wall-clock values, so
``prepare`` pins the session time zone. Jobs that materialise a table write it under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach; a folder of our own is chosen only when the session names none,
as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_own_dirs: set[str] = set()


def build_session(master: str | None = None, app: str = "kestrel",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings this library is tuned for.

    ``master`` is left to the launcher (``spark-submit``, cluster defaults) when not given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    spark = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime options every job relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a fresh local one only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used, for one table written by one job run."""
    path = f"{shared_dir(spark)}/kestrel-tables/{name}/{uuid.uuid4().hex}"
    _own_dirs.add(path)
    return path


def remove_output_dir(spark: SparkSession, path: str) -> None:
    """Delete a table that this process wrote to a folder of ``new_output_dir`` and no longer needs."""
    if path not in _own_dirs:
        raise ValueError(f"not a folder made by this run: {path}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _own_dirs.remove(path)
