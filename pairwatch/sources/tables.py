"""Readers and writers for the table folder.

A table root holds one Parquet dataset per table, either ``<name>.parquet`` (a
file or folder) or a folder ``<name>``.  Jobs never change a table in place:
they write a new snapshot folder, so a failed or replayed run leaves the old
state readable.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pairwatch.sources.days import is_kept_by_day, read_days
from pairwatch.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """The Parquet path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table under ``root`` with its declared schema."""
    schema = SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException:
        folder = f"{root.rstrip('/')}/{name}"
        return read_days(spark, folder, schema) if is_kept_by_day(spark, folder) else spark.read.schema(schema).parquet(folder)


def read_snapshot(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a snapshot folder written by :func:`write_snapshot`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path) if name in SCHEMAS else spark.read.parquet(path)


def new_run_id() -> str:
    """A name for one run's output folders: sortable by start time, never reused."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot folder; refuses to replace an existing one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_partitioned(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None) -> str:
    """Append rows to a partitioned dataset (new files only; nothing is rewritten).

    Rows are sorted within each task by the partition columns and then
    ``cluster_by``, so each task writes one file per partition and Parquet
    min/max statistics on ``cluster_by`` let later reads skip row groups.
    """
    df.sortWithinPartitions(*partition_by, *(cluster_by or [])).write.mode("append").partitionBy(
        *partition_by
    ).parquet(path)
    return path
