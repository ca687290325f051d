"""Small file-system helpers over Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, because they go
through the session's Hadoop configuration rather than Python's ``os`` module.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(size, modification time) of a single file, or None for folders and missing paths."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if not status.isFile():
        return None
    return int(status.getLen()), int(status.getModificationTime())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of ``paths``, to key work derived from them."""
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            parts.append(f"{path}|{summary.getLength()}|{status.getModificationTime()}")
        else:
            parts.append(f"{path}|missing")
    return "\n".join(parts)
