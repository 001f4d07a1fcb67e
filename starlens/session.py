"""Where jobs keep intermediate tables and how they publish outputs.

Intermediate tables go under the shared folder that the cluster names in
``spark.checkpoint.dir``; the library never invents a machine-local folder.
Outputs are written as versions: each run writes a fresh folder and then a
small commit marker, so a rerun replaces the visible result without deleting
anything and a run that stops half way is never read.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/starlens/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage.

    An eager checkpoint runs one job that computes the rows and a second one
    that writes them. Persisting ``df`` for that moment lets the write read
    the computed blocks instead of running the plan a second time. The blocks
    are read once, so they go to disk and leave the memory to the plan itself.
    """
    work_dir(df.sparkSession)
    cached = df.persist(StorageLevel.DISK_ONLY)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def _write_marker(spark: SparkSession, folder: str) -> None:
    fs, jpath, jvm = _jvm_fs(spark, folder)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(jpath, COMMIT_MARKER), False)
    out.writeLong(time.time_ns())
    out.close()


def new_version_folder(out_dir: str) -> str:
    """A fresh, not yet committed version folder name under ``out_dir``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{out_dir.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:12]}"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` carries the commit marker."""
    fs, jpath, jvm = _jvm_fs(spark, folder)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(jpath, COMMIT_MARKER)))


def commit_version(spark: SparkSession, folder: str) -> None:
    """Mark a fully written version folder as visible to readers."""
    _write_marker(spark, folder)


def write_version(df: DataFrame, out_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new committed version under ``out_dir``; return its folder."""
    spark = df.sparkSession
    folder = new_version_folder(out_dir)
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(folder)
    _write_marker(spark, folder)
    return folder


def latest_version(spark: SparkSession, out_dir: str) -> str | None:
    """The version folder under ``out_dir`` that was committed last, or None."""
    fs, jpath, _ = _jvm_fs(spark, out_dir)
    if not fs.exists(jpath):
        return None
    best = None
    for status in fs.listStatus(jpath):
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
        if status.isDirectory() and status.getPath().getName().startswith("v-") and fs.exists(marker):
            opened = fs.open(marker)
            committed = opened.readLong()
            opened.close()
            best = max(best or (0, ""), (committed, status.getPath().toString()))
    return best[1] if best else None
