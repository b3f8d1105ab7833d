"""Shared plumbing for the jobs: table access and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwatch.session import shared_dir
from pairwatch.sources.schemas import SCHEMAS
from pairwatch.sources.tables import new_run_id, read_table


class Tables:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(f"no table {name!r}; known tables: {', '.join(sorted(SCHEMAS))}")
        return read_table(self.spark, self.root, name)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pairwatch/{job}/{new_run_id()}"
