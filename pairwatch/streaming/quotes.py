"""Streaming quote triage: every quote's outcome, and the failures per error text, as quotes arrive.

The outcomes that stand are kept by day in ``<out>/quote_status``.  A copy of a
quote can arrive in a later batch and be the better one, such as an ok copy after
a failed one.  Its outcome then replaces the earlier one, so the number of
failures can go down.  Each batch counts the failures of the days it changed;
the newest count of every day is the one that holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwatch.functions.times import utc_date
from pairwatch.operators import pricing as Q
from pairwatch.plans.common import run_dir
from pairwatch.sources.days import read_days, settle, versions
from pairwatch.sources.tables import new_run_id
from pairwatch.streaming.batches import is_committed, mark_committed, new_attempt, read_committed
from pairwatch.streaming.sources import start, stream_table

#: ``copy`` stands for the columns that tell copies of a quote apart; some of them can be null.
OUTCOMES = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("pair", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("amount_raw", T.StringType()),
        T.StructField("copy", T.LongType()),
        T.StructField("tick_date", T.DateType()),
    ]
)
FAILURES = "tick_date date, error string, quotes long, batch long"


def status_handler(spark: SparkSession, out: str):
    """The ``foreachBatch`` function of the triage stream."""
    table, counts = f"{out}/quote_status", f"{out}/failures"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, counts, batch_id):
            return
        arrived = Q.collapse_quotes(batch).withColumn("tick_date", utc_date(F.col("ts"))).persist()
        days = [row.tick_date for row in arrived.select("tick_date").distinct().collect()]
        keys = ["tick_date", "ts", "pair"]
        best = arrived.select(*keys, "ok", "error", "amount_raw")
        # Only days that the table has can hold copies of these quotes; the others need no further shuffle.
        if not versions(spark, table).keys().isdisjoint(map(str, days)):
            earlier = read_days(spark, table, OUTCOMES).where(F.col("tick_date").isin(days)).join(best, keys, "left_semi")
            best = Q.best_copies(best.union(earlier.select(*best.columns)))
        best = best.withColumn("copy", F.xxhash64("ok", "error", "amount_raw")).persist()
        settle(spark, table, OUTCOMES, new_run_id(), best, best, [*keys, "copy"])

        standing = read_days(spark, table, OUTCOMES).where(F.col("tick_date").isin(days))
        failed = standing.select("tick_date", F.when(failure(standing), F.col("error")).alias("error"))
        attempt = new_attempt(counts, batch_id)
        failed.groupBy("tick_date", "error").agg(F.count("error").alias("quotes")).withColumn(
            "batch", F.lit(batch_id).cast("long")
        ).write.parquet(f"{attempt}/failures")
        mark_committed(spark, attempt)
        arrived.unpersist()
        best.unpersist()

    return handle


def failure(outcomes: DataFrame):
    """Whether an outcome is a failure other than lack of liquidity."""
    return ~outcomes["ok"] & outcomes["error"].isNotNull() & ~outcomes["error"].contains(Q.NO_LIQUIDITY)


def run_status_stream(
    spark: SparkSession, source_root: str, out: str, files_per_batch: int | None = None, every: str | None = None
):
    """Consumes the quotes under ``source_root``, resuming from ``out``'s checkpoint.

    Returns ``out`` once caught up, or the running query when ``every`` is given.
    """
    stream = stream_table(spark, source_root, "quotes", files_per_batch)
    query = start(stream, f"{out}/checkpoint", status_handler(spark, out), every)
    return query if every else out


def current_status(spark: SparkSession, out: str) -> DataFrame:
    """The outcome of every quote that a stream under ``out`` has seen."""
    return Q.quote_status(read_days(spark, f"{out}/quote_status", OUTCOMES))


def current_failures(spark: SparkSession, out: str) -> DataFrame:
    """The number of failed quotes per error text, as the stream keeps it."""
    counts = read_committed(spark, f"{out}/failures", "failures", FAILURES)
    if counts is None:
        return spark.createDataFrame([], "error string, quotes long")
    newest = F.max("batch").over(Window.partitionBy("tick_date"))
    standing = counts.withColumn("newest", newest).where("batch = newest and error is not null")
    return standing.groupBy("error").agg(F.sum("quotes").alias("quotes"))


def stream_quote_status(spark: SparkSession, root: str) -> DataFrame:
    """Streams the captured quotes through triage and returns each one's outcome."""
    return current_status(spark, run_status_stream(spark, root, run_dir(spark, "status-stream")))
