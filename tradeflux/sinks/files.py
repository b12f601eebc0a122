"""Folder operations on the cluster filesystem (HDFS, object stores, local).

Reports are published atomically: Spark writes them into a hidden staging
folder beside the target, and the staging folder is renamed to the target only
after the write job succeeded. A failed run therefore leaves no partial
report, and an existing target is refused rather than overwritten. The only
folders these helpers ever delete are staging folders created in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its filesystem, as Spark lists files: ``file:/x``, ``hdfs://host/x``."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def staging_path(target: str) -> str:
    """A fresh hidden folder beside ``target``, on the same filesystem.

    The name starts with ``_`` and has no ``=``, so table readers skip it even
    inside a partitioned table.
    """
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_{name.replace('=', '-')}.staging-{uuid.uuid4().hex[:12]}"


def refuse_existing(spark: SparkSession, target: str) -> None:
    if exists(spark, target):
        raise FileExistsError(f"output folder already exists: {target}")


def publish(spark: SparkSession, staging: str, target: str) -> None:
    """Move a completed staging folder to ``target``; the target must not exist."""
    refuse_existing(spark, target)
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {target}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` within one filesystem; the target must not exist."""
    refuse_existing(spark, target)
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def discard_staging(spark: SparkSession, staging: str) -> None:
    """Delete a staging folder this run created (never any other path)."""
    fs, p = _fs_path(spark, staging)
    if p.getName().startswith("_") and ".staging-" in p.getName():
        fs.delete(p, True)
