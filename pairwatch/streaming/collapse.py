"""Streaming alarm: pairs whose target token falls under a tenth of its peak, as quotes arrive.

A batch adds its ok quotes to ``<out>/quotes`` and works out anew the minutes and
days they belong to.  The results are added to ``<out>/levels`` and ``<out>/ranges``
under the batch's number, and of each minute or day the newest row holds.  So a batch
writes in proportion to what it brings, and a late quote corrects its own minute.

Alerts go to ``<out>/alerts``: a row when a pair collapses, when a late quote changes
that alert, and, without ``collapsed_at``, when one refutes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.functions.times import utc_date, utc_minute_start
from pairwatch.operators import collapse as C
from pairwatch.operators import pricing as Q
from pairwatch.plans.common import Tables, run_dir
from pairwatch.plans.universe import quotable_legs
from pairwatch.sources.tables import append_partitioned
from pairwatch.streaming.batches import is_committed, mark_committed, new_attempt, read_committed
from pairwatch.streaming.sources import start, stream_table

QUOTES = "ts timestamp, pair string, amount_raw string, tick_date date"
LEVELS = "pair string, ts timestamp, level double, batch long, tick_date date"
RANGES = "pair string, top struct<level: double, before: long>, low double, batch long, tick_date date"
ALERT = ["collapsed_at", "level", "peak", "peak_at"]
ALERTS = "pair string, collapsed_at timestamp, level double, peak double, peak_at timestamp, batch long"


def newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The row of the latest batch for each key."""
    rest = [name for name in rows.columns if name not in (*keys, "batch")]
    last = rows.groupBy(*keys).agg(F.max(F.struct("batch", *rest)).alias("last"))
    return last.select(*keys, *(f"last.{name}" for name in rest))


def collapse_handler(spark: SparkSession, root: str, out: str, min_pct: float):
    """The ``foreachBatch`` function of the alarm; a repeated batch gives the same rows again."""

    def add(rows: DataFrame, name: str, schema: str, batch_id: int) -> DataFrame:
        numbered = rows.withColumn("batch", F.lit(batch_id).cast("long"))
        append_partitioned(numbered, f"{out}/{name}", ["tick_date"], ["pair"])
        return spark.read.schema(schema).parquet(f"{out}/{name}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, f"{out}/alerts", batch_id):
            return
        arrived = batch.withColumn("tick_date", utc_date(F.col("ts"))).persist()
        days = [row.tick_date for row in arrived.select("tick_date").distinct().collect()]
        if days:
            append_partitioned(arrived, f"{out}/quotes", ["tick_date"], ["pair", "ts"])
            raise_alerts(arrived, days, batch_id)
        arrived.unpersist()

    def raise_alerts(arrived: DataFrame, days: list, batch_id: int) -> None:
        t = Tables(spark, root)
        minute = utc_minute_start(F.col("ts"))
        minutes = arrived.select("tick_date", "pair", minute.alias("minute")).distinct()
        seen = spark.read.schema(QUOTES).parquet(f"{out}/quotes").where(F.col("tick_date").isin(days)).withColumn("minute", minute)
        touched = seen.join(minutes, ["tick_date", "pair", "minute"], "left_semi").select("ts", "pair", "amount_raw")
        prices = Q.raw_prices_target(Q.price_ok_quotes(touched, quotable_legs(t)), t.tokens)
        levels = add(C.minute_levels(prices), "levels", LEVELS, batch_id)

        changed = levels.where(F.col("tick_date").isin(days) & (F.col("batch") == batch_id)).select("pair", "tick_date").distinct()
        their = levels.where(F.col("tick_date").isin(days)).join(changed, ["pair", "tick_date"], "left_semi")
        ranges = add(C.day_ranges(newest(their, "pair", "tick_date", "ts")), "ranges", RANGES, batch_id)

        pairs = changed.select("pair").distinct()
        suspects = C.suspect_days(newest(ranges.join(pairs, "pair", "left_semi"), "pair", "tick_date"), min_pct).persist()
        suspected = [row.tick_date for row in suspects.select("tick_date").distinct().collect()]
        read = levels.where(F.col("tick_date").isin(suspected)).join(suspects, ["pair", "tick_date"], "left_semi")
        found = C.first_collapses(newest(read, "pair", "tick_date", "ts"), suspects, min_pct)

        was = current_alerts(spark, out).select("pair", F.struct(*ALERT).alias("was"))
        now = pairs.join(found.select("pair", F.struct(*ALERT).alias("now")), "pair", "left").join(was, "pair", "left")
        news = now.where(~F.col("now").eqNullSafe(F.col("was"))).select("pair", "now.*", F.lit(batch_id).cast("long").alias("batch"))
        attempt = new_attempt(f"{out}/alerts", batch_id)
        news.write.parquet(f"{attempt}/alerts")
        mark_committed(spark, attempt)
        suspects.unpersist()

    return handle


def run_collapse_stream(
    spark: SparkSession,
    root: str,
    source_root: str,
    out: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    min_pct: float = C.MIN_PCT_OF_ATH,
):
    """Consumes the quotes under ``source_root``, resuming from ``out``'s checkpoint.

    Returns ``out`` once caught up, or the running query when ``every`` is given.
    """
    quotes = Q.ok_quotes(stream_table(spark, source_root, "quotes", files_per_batch))
    query = start(quotes, f"{out}/checkpoint", collapse_handler(spark, root, out, min_pct), every)
    return query if every else out


def alert_log(spark: SparkSession, out: str) -> DataFrame:
    """Every alert, correction and withdrawal that a stream under ``out`` has issued, with its batch."""
    log = read_committed(spark, f"{out}/alerts", "alerts", ALERTS)
    return spark.createDataFrame([], ALERTS) if log is None else log


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand: one row per collapsed pair."""
    return newest(alert_log(spark, out), "pair").where("collapsed_at is not null")


def stream_collapse_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streams the captured quotes through the alarm and returns the pairs that collapsed."""
    return current_alerts(spark, run_collapse_stream(spark, root, root, run_dir(spark, "collapse-stream")))
