"""When a pair's target token first falls under a share of its peak.

A pair's level in a minute is the median of its prices, so one bad quote seldom
moves it.  Days are summarised by their highest and lowest level, and those
summaries leave few days on which a collapse can have begun.  Only the levels of
such days are read one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.functions.times import utc_date, utc_minute_start

MIN_PCT_OF_ATH = 10.0


def minute_levels(prices: DataFrame) -> DataFrame:
    """(pair, ts, level, tick_date): the median price of every pair in every UTC minute with a price."""
    levels = prices.groupBy("pair", utc_minute_start(F.col("ts")).alias("ts")).agg(F.median("price_quote").alias("level"))
    return levels.withColumn("tick_date", utc_date(F.col("ts")))


def _height() -> Column:
    """A level that sorts by its value, and of equal ones the earliest last."""
    return F.struct("level", (-F.unix_micros("ts")).alias("before"))


def day_ranges(levels: DataFrame) -> DataFrame:
    """The highest level (``top``, with its first minute) and the lowest of every pair and day."""
    return levels.groupBy("pair", "tick_date").agg(F.max(_height()).alias("top"), F.min("level").alias("low"))


def _collapsed(level: Column, peak: Column, min_pct: float) -> Column:
    return F.coalesce(100.0 * level < min_pct * peak, F.lit(False))


def suspect_days(ranges: DataFrame, min_pct: float = MIN_PCT_OF_ATH) -> DataFrame:
    """(pair, tick_date, peak): the days on which a pair can have collapsed first, with its peak before them.

    From the first day with a level far below an earlier day's peak on, no day
    matters any more.
    """
    earlier = Window.partitionBy("pair").orderBy("tick_date").rowsBetween(Window.unboundedPreceding, -1)
    known = ranges.withColumn("peak", F.max("top").over(earlier))
    known = known.withColumn("surely", _collapsed(F.col("low"), F.col("peak.level"), min_pct))
    over = F.coalesce(F.bool_or("surely").over(earlier), F.lit(False))
    possible = F.col("surely") | _collapsed(F.col("low"), F.col("top.level"), min_pct)
    return known.withColumn("over", over).where(possible & ~F.col("over")).select("pair", "tick_date", "peak")


def first_collapses(levels: DataFrame, suspects: DataFrame, min_pct: float = MIN_PCT_OF_ATH) -> DataFrame:
    """The first minute of each pair whose level is below ``min_pct`` percent of its highest earlier one.

    ``levels`` needs the days in ``suspects`` only.
    """
    earlier = Window.partitionBy("pair", "tick_date").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    rows = levels.join(suspects, ["pair", "tick_date"])
    rows = rows.withColumn("peak", F.greatest(F.max(_height()).over(earlier), F.col("peak")))
    first = rows.where(_collapsed(F.col("level"), F.col("peak.level"), min_pct)).groupBy("pair").agg(
        F.min(F.struct("ts", "level", "peak")).alias("first")
    )
    return first.select(
        "pair",
        F.col("first.ts").alias("collapsed_at"),
        "first.level",
        F.col("first.peak.level").alias("peak"),
        F.timestamp_micros(-F.col("first.peak.before")).alias("peak_at"),
    )
