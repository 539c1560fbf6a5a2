"""File-system checks through the Hadoop client Spark already uses, so the same code works
for local folders and cluster stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file of a table, be it one file or a folder.
    Two equal lists mean that the table has not been written in between."""
    fs, jpath = _fs_path(spark, path)
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by Spark is complete once its ``_SUCCESS`` marker exists."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    fs, jpath = _fs_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath)
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory())


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Deletes a folder this run created itself (a staging copy); never call it on inputs."""
    fs, jpath = _fs_path(spark, folder)
    if fs.exists(jpath):
        fs.delete(jpath, True)
