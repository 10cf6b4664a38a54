"""Path tests through Hadoop's FileSystem, so they work for local, HDFS and object-store paths."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str, int, int]]:
    """(path, address, bytes, time of change in milliseconds) of the data files at or under ``path``.

    The address is the path with special characters encoded, as Spark's file metadata has it.
    """
    fs, p = _fs_path(spark, path)
    found, left = [], [fs.getFileStatus(p)]
    while left:
        status = left.pop()
        if status.isDirectory():
            left += [s for s in fs.listStatus(status.getPath()) if s.getPath().getName()[0] not in "._"]
        else:
            found.append((status.getPath().toString(), status.getPath().toUri().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)
