"""Streaming discovery: creation events and registries kept current from arriving receipts.

Both jobs run as ``foreachBatch`` over a file stream of receipts, checkpointed,
and write each micro-batch's output into a committed attempt folder (see
:mod:`pairwatch.streaming.batches`), so a restart neither loses nor repeats a
batch.  No watermark is used: an old block seen late must still register.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.operators import registry as R
from pairwatch.plans.common import Tables, run_dir
from pairwatch.plans.discovery import conform
from pairwatch.sources.schemas import SCHEMAS
from pairwatch.streaming.batches import (
    is_committed,
    mark_committed,
    new_attempt,
    read_committed,
)
from pairwatch.streaming.sources import start, stream_table


def _collapse_events(events: DataFrame) -> DataFrame:
    return events.groupBy("tx_hash", "log_index").agg(
        *[F.min(c).alias(c) for c in R.EVENT_COLUMNS if c not in ("tx_hash", "log_index")]
    ).select(*R.EVENT_COLUMNS)


def event_handler(spark: SparkSession, out: str):
    """Writes the creation events of each batch, and nothing else; readers take each event's earliest sighting."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, out, batch_id):
            return
        attempt = new_attempt(out, batch_id)
        R.decode_pair_events(batch).write.mode("errorifexists").parquet(f"{attempt}/events")
        mark_committed(spark, attempt)

    return handle


def run_pair_stream(
    spark: SparkSession, source_root: str, out: str, files_per_batch: int | None = None, every: str | None = None
):
    """Consumes the receipts under ``source_root``, resuming from ``out``'s checkpoint.

    Without ``every`` it processes what is available and returns ``out``; with
    ``every`` (e.g. '2 seconds') it returns the running query, which keeps
    picking up new receipt files.
    """
    stream = stream_table(spark, source_root, "receipts", files_per_batch)
    query = start(stream, f"{out}/checkpoint", event_handler(spark, f"{out}/batches"), every)
    return query if every else out


def emitted_events(spark: SparkSession, out: str) -> DataFrame:
    """The events a pair stream under ``out`` has emitted, one per (tx_hash, log_index), earliest sighting."""
    emitted = read_committed(spark, f"{out}/batches", "events")
    if emitted is None:
        return R.decode_pair_events(spark.createDataFrame([], SCHEMAS["receipts"]))
    return _collapse_events(emitted)


def read_pair_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams the captured receipts under ``root`` once through and returns every event emitted."""
    out = run_pair_stream(spark, root, run_dir(spark, "pair-stream"))
    return emitted_events(spark, out)


PAIR_KEY = ["block_number", "tx_index", "log_index", "observed_at"]
TOKEN_KEY = ["block_number", "tx_index", "log_index", "leg", "observed_at"]


def _best(log: DataFrame, key_col: str, order: list[str]) -> DataFrame:
    """Each key's best version: smallest chain position, then earliest sighting."""
    rest = [c for c in log.columns if c not in [key_col, *order]]
    best = log.groupBy(key_col).agg(F.min(F.struct(*order, *rest)).alias("b"))
    return best.select(key_col, "b.*")


def registry_handler(spark: SparkSession, root: str, out: str):
    """Per micro-batch: log the tokens, then the pairs, of the creation events that it brings.

    Pairs already in the starting registry are never offered.  A batch may hold
    an earlier event of a pair that an earlier batch logged (an old block seen
    late), or an earlier sighting of the same event.  So the logs keep versions,
    and the best version of each key is the registered one: it equals what the
    batch discovery job gives, for any split or order.  A batch writes its own
    versions only, so its cost does not grow with the history.
    """
    static = Tables(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, out, batch_id):
            return
        attempt = new_attempt(out, batch_id)
        events = R.decode_pair_events(batch)
        pair_rows = R.first_event_per_pair(events).join(
            static.pairs.select(F.lower("pair").alias("pair")), "pair", "left_anti"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        legs = pair_rows.select(
            F.posexplode(F.array("token0", "token1")).alias("leg", "token"),
            "block_number", "tx_index", "log_index", "observed_at", "block_hash", "tx_hash",
        ).join(static.tokens.select(F.lower("token").alias("token")), "token", "left_anti")
        _best(legs, "token", TOKEN_KEY).write.mode("errorifexists").parquet(f"{attempt}/token_log")
        pair_rows.write.mode("errorifexists").parquet(f"{attempt}/pair_log")
        pair_rows.unpersist()
        mark_committed(spark, attempt)

    return handle


def run_registry_stream(
    spark: SparkSession,
    root: str,
    source_root: str,
    out: str,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Consumes the receipts under ``source_root`` into the registry logs, resuming from ``out``.

    Returns ``out`` once caught up, or the running query when ``every`` is given.
    """
    stream = stream_table(spark, source_root, "receipts", files_per_batch)
    query = start(stream, f"{out}/checkpoint", registry_handler(spark, root, f"{out}/batches"), every)
    return query if every else out


def appended(spark: SparkSession, root: str, out: str, table: str) -> DataFrame:
    """Rows a registry stream appended to ``table`` ('pairs' or 'tokens') over all its batches."""
    if table == "pairs":
        log = read_committed(spark, f"{out}/batches", "pair_log")
        if log is None:
            return spark.createDataFrame([], SCHEMAS["pairs"]).select(*R.PAIR_COLUMNS)
        best = _best(log, "pair", PAIR_KEY)
        return best.select(
            "pair", "token0", "token1", F.col("observed_at").alias("start_time"),
            F.lit(None).cast("timestamp").alias("end_time"), "block_number", "block_hash", "tx_index", "tx_hash",
        )
    log = read_committed(spark, f"{out}/batches", "token_log")
    if log is None:
        return spark.createDataFrame([], SCHEMAS["tokens"]).select(*NEW_TOKEN_COLUMNS)
    best = _best(log, "token", TOKEN_KEY)
    reads = R.token_reads(Tables(spark, root).token_metadata)
    return best.join(reads, "token", "left").select(
        "token",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.coalesce("decimals", F.lit(0)).alias("decimals"),
        F.coalesce("total_supply", F.lit("0")).alias("total_supply"),
        F.col("observed_at").alias("start_time"),
        F.lit(None).cast("timestamp").alias("end_time"),
        "block_number", "block_hash", "tx_index", "tx_hash",
    )


NEW_TOKEN_COLUMNS = [
    "token", "name", "symbol", "decimals", "total_supply", "start_time", "end_time",
    "block_number", "block_hash", "tx_index", "tx_hash",
]


def current_registry(spark: SparkSession, root: str, out: str, table: str) -> DataFrame:
    """The registry as the stream has made it so far: starting rows plus appended rows."""
    start = Tables(spark, root).pairs if table == "pairs" else Tables(spark, root).tokens
    return conform(start, table).unionByName(conform(appended(spark, root, out, table), table))


def stream_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Streams the captured receipts through discovery and returns all pair rows appended."""
    out = run_registry_stream(spark, root, root, run_dir(spark, "discovery-stream"))
    return appended(spark, root, out, "pairs")
