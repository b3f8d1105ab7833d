"""Periodic incremental risk runs over a stream of captured probes.

Each run processes the probes that arrived since the last one and stops
(``availableNow``).  A micro-batch folds its own probes into two mergeable
per-token summaries (first verdict and greatest verdict key; first successful
probe's taxes and gas) and writes them.  The flag, tax and gas tables are those
summaries merged.  Merging is by min/max keys, so a replayed probe never counts
twice and any split into runs gives the batch result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.operators import risk as K
from pairwatch.plans.common import Tables, run_dir
from pairwatch.streaming.batches import (
    is_committed,
    mark_committed,
    new_attempt,
    read_committed,
)
from pairwatch.streaming.sources import start, stream_table


def risk_handler(spark: SparkSession, out: str):
    """The ``foreachBatch`` function of the periodic risk run."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, out, batch_id):
            return
        d = K.decode_probes(batch).persist(StorageLevel.MEMORY_AND_DISK)
        attempt = new_attempt(out, batch_id)
        K.verdict_summary(K.risk_verdicts(d)).write.mode("errorifexists").parquet(f"{attempt}/summary")
        K.first_successful(K.probe_taxes(d)).write.mode("errorifexists").parquet(f"{attempt}/firsts")
        mark_committed(spark, attempt)
        d.unpersist()

    return handle


def run_risk_stream(
    spark: SparkSession,
    root: str,
    source_root: str,
    out: str,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """One periodic run: consumes the probes available now, then stops (returns ``out``).

    With ``every`` the query keeps running on that trigger and is returned.
    """
    stream = stream_table(spark, source_root, "probe_responses", files_per_batch)
    query = start(stream, f"{out}/checkpoint", risk_handler(spark, f"{out}/batches"), every)
    return query if every else out


def current_table(spark: SparkSession, root: str, out: str, table: str) -> DataFrame | None:
    """``risk_flags``, ``token_taxes`` or ``token_gas`` after all probes so far; before any, the starting flags or None."""
    flags = Tables(spark, root).risk_flags
    if table == "risk_flags":
        summaries = read_committed(spark, f"{out}/batches", "summary")
        return flags if summaries is None else K.apply_first_policy(flags, K.merge_verdict_summaries(summaries))
    firsts = read_committed(spark, f"{out}/batches", "firsts")
    if firsts is None:
        return None
    firsts = firsts.groupBy("token").agg(F.min("f").alias("f"))
    return K.record_taxes(None, firsts) if table == "token_taxes" else K.record_gas(None, firsts)


def stream_risk_updates(spark: SparkSession, root: str) -> DataFrame:
    """One incremental run over the captured probes; returns the resulting risk flag table."""
    out = run_risk_stream(spark, root, root, run_dir(spark, "risk-stream"))
    return current_table(spark, root, out, "risk_flags").select(*K.FLAG_COLUMNS)
