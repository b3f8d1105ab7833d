"""Small file operations on whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, where = file_system(spark, path)
    return bool(fs.exists(where))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, where = file_system(spark, path)
    return bool(fs.exists(where)) and bool(fs.getFileStatus(where).isDirectory())


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``."""
    fs, where = file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(where) or []]


def create_file(spark: SparkSession, path: str) -> None:
    """An empty file, with the folders above it."""
    fs, where = file_system(spark, path)
    fs.create(where, True).close()
