"""Per-pair price series: positions, all-time highs, spans and tail statistics.

A pair's series is its ticks (pair lower-cased) in time order, ties broken by
price.  The screen slices series by *count* (the last 90%, half, quarter and
tenth), so every tick needs its zero-based position ``i`` and the series length
``n``.

Positions are computed without gathering a pair into one task: ticks are
counted per (pair, UTC day), a running sum over that small table gives each
day's starting offset, and ``row_number`` runs inside (pair, day) only.  All
features are then ordinary aggregates (``avg``/``var_pop``/``min``/``max`` of
``when(i >= cut, p)``) with partial aggregation, so a pair holding a large
share of all ticks costs no more than its share of work.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr
from pairwatch.functions.times import seconds_between, utc_date


def series_rows(ticks: DataFrame) -> DataFrame:
    """Tick rows in series form: lower-cased pair and target, price as ``p``."""
    return ticks.select(
        "ts",
        addr("pair").alias("pair"),
        F.col("price_quote").alias("p"),
        "price_usdt",
        addr("target_token").alias("target_token"),
    )


def index_series(ticks: DataFrame) -> DataFrame:
    """Every tick with its position ``i`` (0 to n-1), its series length ``n`` and the series high ``ath``."""
    rows = series_rows(ticks).withColumn("day", utc_date(F.col("ts")))
    rows = rows.withColumn("series_day", F.struct("pair", "day"))
    days = rows.groupBy("pair", "day").agg(F.count(F.lit(1)).alias("cnt"), F.max("p").alias("day_max"))
    whole = Window.partitionBy("pair")
    before = Window.partitionBy("pair").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.struct("pair", "day").alias("series_day"),
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("offset"),
        F.sum("cnt").over(whole).alias("n"),
        F.max("day_max").over(whole).alias("ath"),
    )
    # One (pair, day) key for the join and the window, so their partitioning is
    # by both and never inherited from a by-pair partitioning of the day table.
    in_day = Window.partitionBy("series_day").orderBy("ts", "p")
    return (
        rows.join(days, "series_day")
        .withColumn("i", F.col("offset") + F.row_number().over(in_day) - 1)
        .drop("offset", "series_day")
    )


def _cut(n, num: int, den: int):
    return F.floor(n * F.lit(num) / F.lit(den))


def series_features(indexed: DataFrame) -> DataFrame:
    """One row per pair with ticks: every feature the screen and its reports use."""
    n = F.col("n")
    p = F.col("p")
    i = F.col("i")
    base, half, quarter, tenth = _cut(n, 1, 10), _cut(n, 1, 2), _cut(n, 3, 4), _cut(n, 9, 10)
    head = F.greatest(F.lit(1), _cut(n, 1, 10))
    agg = indexed.groupBy("pair").agg(
        F.max("n").alias("n"),
        F.max("ath").alias("ath"),
        F.min(F.when(p == F.col("ath"), F.col("ts"))).alias("ath_ts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg(F.when(i >= base, p)).alias("base_mean"),
        F.min(F.when(i >= base, p)).alias("base_min"),
        F.max(F.when(i >= base, p)).alias("base_max"),
        F.avg(F.when(i >= half, p)).alias("half_mean"),
        F.var_pop(F.when(i >= half, p)).alias("half_var"),
        F.min(F.when(i >= half, p)).alias("half_min"),
        F.max(F.when(i >= half, p)).alias("half_max"),
        F.avg(F.when(i >= quarter, p)).alias("quarter_mean"),
        F.avg(F.when(i >= tenth, p)).alias("tenth_mean"),
        F.avg(F.when(i < head, p)).alias("head_mean"),
    )
    return with_ratios(agg).withColumn("seconds_to_ath", seconds_between(F.col("first_ts"), F.col("ath_ts")))


def with_ratios(agg: DataFrame) -> DataFrame:
    """Adds what the screen works out from a series' span, high and slice statistics."""
    return (
        _with_span(agg)
        .withColumn("dispersion", F.try_divide(F.lit(100.0) * F.col("half_var"), F.col("half_mean")))
        .withColumn(
            "dispersion_cv", F.try_divide(F.lit(100.0) * F.sqrt(F.col("half_var")), F.col("half_mean"))
        )
        .withColumn("pct_of_ath", F.try_divide(F.lit(100.0) * F.col("quarter_mean"), F.col("ath")))
        .withColumn("ath_change", F.try_divide(F.col("quarter_mean") - F.col("ath"), F.col("ath")))
    )


def value_growth(target_first: Column, first: Column, last: Column) -> Column:
    """The target token's last value over its first; route prices are per token0, so they fall as token1 gains."""
    return F.when(target_first, F.try_divide(last, first)).otherwise(F.try_divide(first, last))


def tick_counts(ticks: DataFrame) -> DataFrame:
    """Number of ticks per lower-cased pair."""
    return ticks.groupBy(addr("pair").alias("pair")).agg(F.count(F.lit(1)).alias("tick_count"))


def busiest_pairs(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs with most ticks, ties by pair; a distributed top-k, then a rank over k rows."""
    top = counts.orderBy(F.desc("tick_count"), F.asc("pair")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("tick_count"), F.asc("pair"))).cast("int").alias("rank"),
        "pair",
        "tick_count",
    )


def _with_span(agg: DataFrame) -> DataFrame:
    """Adds lifespan, whole hours and tick rate to rows with ``n``, ``first_ts`` and ``last_ts``."""
    return (
        agg.withColumn("lifespan_seconds", seconds_between(F.col("first_ts"), F.col("last_ts")))
        .withColumn("whole_hours", F.floor(F.col("lifespan_seconds") / F.lit(3600.0)).cast("bigint"))
        .withColumn("tick_rate", F.try_divide(F.col("n").cast("double"), F.col("whole_hours").cast("double")))
    )


def spans(ticks: DataFrame) -> DataFrame:
    """Number of ticks, first and last tick and tick rate of every pair."""
    return _with_span(
        series_rows(ticks)
        .groupBy("pair")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def highs(ticks: DataFrame) -> DataFrame:
    """Every pair's highest price, its first time, and the seconds from the first tick to it."""
    earliest = F.max(F.struct("p", (-F.unix_micros("ts")).alias("before")))
    rows = series_rows(ticks).groupBy("pair").agg(earliest.alias("top"), F.min("ts").alias("first_ts"))
    ath_ts = F.timestamp_micros(-F.col("top.before"))
    return rows.select("pair", F.col("top.p").alias("ath"), ath_ts.alias("ath_ts"), "first_ts").withColumn(
        "seconds_to_ath", seconds_between(F.col("first_ts"), F.col("ath_ts"))
    )


def price_history(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """All ticks of the given pairs (column ``pair``), addresses lower-cased."""
    t = ticks.select(
        "ts",
        addr("pair").alias("pair"),
        "price_quote",
        "price_usdt",
        addr("target_token").alias("target_token"),
        addr("quote_token").alias("quote_token"),
    )
    return t.join(pairs.select("pair"), "pair", "left_semi")


def price_window(ticks: DataFrame, start, until, day_partitioned: bool = False) -> DataFrame:
    """Ticks with ``start <= ts < until``; the time filter reaches the Parquet scan.

    With ``day_partitioned`` (a store that keeps each tick under the UTC day of
    its ``ts``) a ``tick_date`` range is added, so only those day partitions
    are listed and read.
    """
    cond = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(until))
    if day_partitioned:
        last = until - timedelta(microseconds=1)
        cond = cond & F.col("tick_date").between(F.lit(start.date()), F.lit(last.date()))
    return ticks.filter(cond)


def first_targets(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """The target token of the earliest tick of each of the given pairs."""
    r = pairs.select("pair").join(series_rows(ticks), "pair", "left")
    return r.groupBy("pair").agg(F.min_by("target_token", F.struct("ts", "p")).alias("target_token"))
