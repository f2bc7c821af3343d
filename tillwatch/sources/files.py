"""Path utilities for any file system available through the cluster's Hadoop configuration."""

import re

from pyspark.sql import SparkSession


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = file_system.globStatus(path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
    jvm_paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    matched_paths = (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(jvm_paths)
        .mkString("\0")
        .split("\0")
    )
    return sorted("/".join(name.split("/")[-depth:]) for name in matched_paths)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename or move a file or folder within its file system."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.rename(path, _get_filesystem_and_path(spark, new_location)[1]):
        raise OSError(f"could not rename {location} to {new_location}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
