"""Path and marker file helpers for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def _as_folder_uri(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString().rstrip("/") + "/"


def is_within(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether ``location`` is ``folder`` itself or a path under it."""
    return _as_folder_uri(spark, location).startswith(_as_folder_uri(spark, folder))


def reads_from_folder(rows: DataFrame, folder: str) -> bool:
    """Return whether any of the DataFrame's input files are under ``folder``."""
    prefix = _as_folder_uri(rows.sparkSession, folder)
    return any(uri.startswith(prefix) for uri in rows.inputFiles())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names of a folder's entries; none if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def write_marker(spark: SparkSession, location: str, content: str = "") -> None:
    """Write a small text file, creating parent directories as needed."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str | None:
    """The content of a short text file; None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
