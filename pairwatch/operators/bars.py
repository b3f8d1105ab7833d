"""Open-high-low-close bars built from ticks, and the bar feed a strategy reads.

Bars are one aggregate per (pair, window): map-side partial aggregation keeps
a busy pair's bars as cheap as anyone else's.  Ticks carry no traded volume, so
a bar reports its tick count instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.functions.times import utc_date, utc_hour_start, utc_midnight
from pairwatch.operators.series import series_rows


def price_bars(ticks: DataFrame, every: str = "day") -> DataFrame:
    """Bars per pair and UTC day (``day`` column) or clock hour (``bar_start`` column)."""
    rows = series_rows(ticks)
    if every == "day":
        key = utc_date(F.col("ts")).alias("day")
    elif every == "hour":
        key = utc_hour_start(F.col("ts")).alias("bar_start")
    else:
        raise ValueError(f"unknown bar width {every!r}")
    order = F.struct("ts", "p")
    return rows.groupBy("pair", key).agg(
        F.min_by("p", order).alias("open"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.max_by("p", order).alias("close"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def bar_feed(daily: DataFrame) -> DataFrame:
    """Typed instrument bars: midnight timestamps, adjusted close, no volume, extras map."""
    return daily.select(
        F.col("pair").alias("instrument"),
        utc_midnight(F.col("day")).alias("ts"),
        "open",
        "high",
        "low",
        "close",
        F.col("close").alias("adj_close"),
        F.lit(None).cast("double").alias("volume"),
        F.create_map(F.lit("tick_count"), F.col("tick_count").cast("double")).alias("extras"),
    )


def close_series(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """The close series of the given instruments (column ``instrument``), as a strategy sees them bar by bar."""
    return feed.join(instruments.select("instrument").distinct(), "instrument", "left_semi").select("instrument", "ts", "close")
