"""Spark session defaults and the shared work folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the audit is tuned for: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions such as the central payer's links.
AUDIT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "masteraudit", **conf: str) -> SparkSession:
    """A session with the audit's settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**AUDIT_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh temporary folder, and it is set for the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the audit on a cluster")
    folder = tempfile.mkdtemp(prefix="masteraudit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run's written state."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    _WORK_DIRS.add(path)
    return path


# Work folders that this process made and has not removed.
_WORK_DIRS: set[str] = set()


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a work folder that this process made; any other path is left alone."""
    if path not in _WORK_DIRS:
        raise ValueError(f"{path} is not a work folder of this run")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _WORK_DIRS.discard(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever file system the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write a table under the checkpoint root and read it back.

    Whatever reads it later neither repeats the work above it nor sees other
    rows, and the planner knows its size, so joins broadcast it if it is small.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


__all__ = ["AUDIT_CONF", "build_session", "checkpoint_root", "new_work_dir", "path_exists", "remove_work_dir", "write_once"]
