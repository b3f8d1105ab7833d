"""The screen as a trading strategy: hold a pair for as long as it passes.

The verdict of a pair at a full hour depends on its ticks before that hour, so it
can change only at the first full hour after a tick.  Each of those moments needs
statistics of the last 90%, half, quarter and tenth of the series so far.

Reading those slices for every moment would cost the square of a pair's history.
So ticks are summarised once in aligned blocks of 1, 2, 4, 8 ... positions, and a
slice is put together from at most two blocks of each size.  Work grows with
the number of ticks times its logarithm, and a busy pair's blocks spread over all
tasks.  Blocks keep their mean and variance, not sums of squares, so tiny prices
after a collapse are not lost beside the earlier large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.functions.times import utc_hour_start
from pairwatch.operators.screening import PASS
from pairwatch.operators.series import value_growth, with_ratios

#: Where each slice of a series begins, as a share of its length.
SLICES = {"base": (1, 10), "half": (1, 2), "quarter": (3, 4), "tenth": (9, 10)}


def _levels(length: Column) -> Column:
    """One row for each block size, as a power of two, up to ``length``."""
    return F.explode(F.sequence(F.lit(0), F.ceil(F.log2(length)).cast("int")))


def blocks(indexed: DataFrame) -> DataFrame:
    """Statistics of the prices at positions ``block * 2**level`` to ``(block + 1) * 2**level - 1`` of every pair."""
    rows = indexed.select("pair", "i", "p", _levels(F.col("n")).alias("level"))
    return rows.groupBy("pair", "level", F.expr("shiftright(i, level)").alias("block")).agg(
        F.count("p").alias("size"),
        F.avg("p").alias("mean"),
        F.var_pop("p").alias("var"),
        F.min("p").alias("low"),
        F.max("p").alias("high"),
    )


def moments(indexed: DataFrame) -> DataFrame:
    """Every full hour ``at`` that follows a tick of a pair, with the length, high, span and last price of the series before it."""
    hours = indexed.groupBy("pair", utc_hour_start(F.col("ts")).alias("hour")).agg(
        (F.max("i") + 1).alias("n"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last_ts"),
        F.max("p").alias("high"),
        F.max_by("p", "i").alias("price"),
    )
    so_far = Window.partitionBy("pair").orderBy("hour")
    return hours.select(
        "pair",
        (F.col("hour") + F.expr("interval 1 hour")).alias("at"),
        "n",
        "price",
        "last_ts",
        F.min("first").over(so_far).alias("first_ts"),
        F.max("high").over(so_far).alias("ath"),
    )


def slice_blocks(known: DataFrame) -> DataFrame:
    """(pair, at, slice, level, block): the blocks that each slice of the first ``n`` ticks consists of."""
    starts = [F.struct(F.lit(name).alias("slice"), F.floor(F.col("n") * a / b).alias("start")) for name, (a, b) in SLICES.items()]
    slices = known.select("pair", "at", "n", F.explode(F.array(*starts)).alias("of")).select("pair", "at", "n", "of.*")
    sized = slices.select("*", _levels(F.col("n")).alias("level"))
    # Whole blocks of this size inside the slice; the one at an odd end fits into no larger block.
    ends = sized.withColumns(
        {"low": F.expr("shiftright(start + shiftleft(1L, level) - 1, level)"), "high": F.expr("shiftright(n, level)")}
    )
    left = F.when((F.col("low") % 2 == 1) & (F.col("low") < F.col("high")), F.col("low"))
    right = F.when((F.col("high") % 2 == 1) & (F.col("low") + F.col("low") % 2 < F.col("high")), F.col("high") - 1)
    return ends.select("pair", "at", "slice", "level", F.explode(F.array_compact(F.array(left, right))).alias("block"))


def features_over_time(indexed: DataFrame) -> DataFrame:
    """The features that the screen needs of every pair, at each full hour that follows a tick, and the last ``price``."""
    known = moments(indexed)
    parts = slice_blocks(known).join(blocks(indexed), ["pair", "level", "block"])
    # A slice has at most two parts of each size, so this list stays short however long the series.
    gathered = parts.groupBy("pair", "at", "slice").agg(
        F.sum("size").alias("size"),
        F.try_divide(F.sum(F.col("size") * F.col("mean")), F.sum("size")).alias("mean"),
        F.min("low").alias("min"),
        F.max("high").alias("max"),
        F.collect_list(F.struct("size", "mean", "var")).alias("parts"),
    )

    def spread(total: Column, part: Column) -> Column:
        return total + part["size"] * (part["var"] + F.pow(part["mean"] - F.col("mean"), F.lit(2.0)))

    full = F.filter("parts", lambda part: part["size"] > 0)
    slices = gathered.withColumn("var", F.try_divide(F.aggregate(full, F.lit(0.0), spread), F.col("size")))
    names = ["mean", "min", "max", "var"]
    wide = slices.groupBy("pair", "at").pivot("slice", list(SLICES)).agg(*(F.first(name).alias(name) for name in names))
    return with_ratios(known.join(wide, ["pair", "at"]))


def trades(judged: DataFrame, legs: DataFrame) -> DataFrame:
    """Each time a pair was held, from (pair, at, price, verdict) rows.

    A pair is bought when it starts to pass and sold when it stops.  A trade that
    is still open has no ``sold_at`` and is valued at the last price.  ``growth`` is
    that of the target token; it is null for pairs without ``legs`` and where
    its divisor is 0.
    """
    in_time = Window.partitionBy("pair").orderBy("at")
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = judged.select("pair", "at", "price", (F.col("verdict") == PASS).alias("passes"))
    rows = rows.withColumns(
        {"held": F.coalesce(F.lag("passes").over(in_time), F.lit(False)), "last_price": F.last("price").over(whole)}
    )
    turns = rows.where("passes <> held").select(
        "pair",
        "passes",
        F.col("at").alias("bought_at"),
        F.lead("at").over(in_time).alias("sold_at"),
        F.col("price").alias("buy_price"),
        F.when(F.lead("at").over(in_time).isNull(), F.col("last_price")).otherwise(F.lead("price").over(in_time)).alias("sell_price"),
    )
    sides = legs.select("pair", (F.col("token0") == F.col("target_token")).alias("target_first"))
    growth = value_growth(F.col("target_first"), F.col("buy_price"), F.col("sell_price"))
    return turns.where("passes").join(sides, "pair", "left").select(
        "pair", "bought_at", "sold_at", "buy_price", "sell_price", F.when(F.col("target_first").isNotNull(), growth).alias("growth")
    )


def beside_trades(closes: DataFrame, traded: DataFrame) -> DataFrame:
    """Daily closes (instrument, ts, close) with the trade that was open when the day ended, if any."""
    end = F.col("ts") + F.expr("interval 1 day")
    held = traded.select(F.col("pair").alias("instrument"), "bought_at", "sold_at")
    open_then = (F.col("bought_at") <= end) & (F.col("sold_at").isNull() | (F.col("sold_at") > end))
    return closes.alias("c").join(held.alias("h"), (F.col("c.instrument") == F.col("h.instrument")) & open_then, "left").select(
        "c.instrument", "ts", "close", "bought_at"
    )


def trade_summary(traded: DataFrame) -> DataFrame:
    """One row: the trades, those still open, and the mean, median and share of growth."""
    return traded.agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("sold_at").isNull()).alias("still_open"),
        F.count("growth").alias("with_growth"),
        F.avg("growth").alias("mean_growth"),
        F.median("growth").alias("median_growth"),
        F.avg((F.col("growth") > 1).cast("double") * 100).alias("pct_grown"),
    )
