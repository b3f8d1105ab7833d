"""Exactly-once bookkeeping for ``foreachBatch`` jobs.

Each micro-batch writes its output into a fresh attempt folder
``<base>/batch_id=<id>/attempt=<run id>/`` and, when everything is written,
a ``_COMMITTED`` marker.  A batch replayed after a failure finds its committed
attempt and does nothing; an attempt that died half-way is never read, because
readers only take committed attempts (the earliest per batch).  Nothing is
deleted or overwritten, so no reader ever sees a half-written table.  The
per-batch checks look at one batch folder only (micro-batch ids are
consecutive), so their cost does not grow with the number of batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pairwatch.sources.files import create_file, find
from pairwatch.sources.tables import new_run_id

MARKER = "_COMMITTED"


def _committed_in(spark: SparkSession, base: str, batch_id: int) -> str | None:
    """The earliest committed attempt of one batch, listing only that batch's folder."""
    markers = find(spark, f"{base}/batch_id={batch_id:012d}/attempt=*/{MARKER}")
    return min(markers).rsplit("/", 1)[0] if markers else None


def is_committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    """Whether ``batch_id`` already has a committed attempt (a replayed batch then does nothing)."""
    return _committed_in(spark, base, batch_id) is not None


def committed_attempts(spark: SparkSession, base: str) -> dict[int, str]:
    """Batch id → its committed attempt folder (the earliest, when a replay also committed)."""
    found: dict[int, str] = {}
    for marker in sorted(find(spark, f"{base}/batch_id=*/attempt=*/{MARKER}")):
        attempt = marker.rsplit("/", 1)[0]
        found.setdefault(int(attempt.split("/")[-2].split("=", 1)[1]), attempt)
    return found


def new_attempt(base: str, batch_id: int) -> str:
    """A fresh attempt folder for ``batch_id`` under ``base``."""
    return f"{base}/batch_id={batch_id:012d}/attempt={new_run_id()}"


def mark_committed(spark: SparkSession, attempt: str) -> None:
    """Writes the commit marker of an attempt folder, after all its output is written."""
    create_file(spark, f"{attempt}/{MARKER}")


def read_committed(spark: SparkSession, base: str, table: str, schema=None) -> DataFrame | None:
    """The union of ``table`` over all committed attempts under ``base`` (None when there are none)."""
    paths = [f"{p}/{table}" for _, p in sorted(committed_attempts(spark, base).items())]
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(*paths)
    except AnalysisException:
        return None
