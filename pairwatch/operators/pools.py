"""Pools as their contracts report them: swaps, reserves, and what tokens are worth through them.

A log counts once, however often its receipt was captured: it is taken from the
capture seen first.  Amounts have up to 256 bits.  They are summed as eight
32-bit parts, so sums stay exact until they are turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr
from pairwatch.functions.amounts import fits_decimal, hex_word_to_decimal, scaled_double
from pairwatch.functions.times import utc_date

SWAP_TOPIC = "0xe2d1d124e2c30e869138637bc6a50e1ce370f072ec5d3b5e9d46ced6254238d6"
SYNC_TOPIC = "0xa95dbb3c61e9bd91efdd031e30e7d45f3f4dc68096fa4f3fba9838d5695b7084"
WORD = 64
PART = 8
CHAIN_ORDER = ["block_number", "tx_index", "log_index"]


def pool_logs(receipts: DataFrame, topic: str, words: int) -> DataFrame:
    """Logs with this first topic and exactly ``words`` numbers as data, one per (tx_hash, log_index)."""

    def wanted(log: Column) -> Column:
        return (F.lower(F.get(log["topics"], 0)) == topic) & log["data"].rlike(f"^0x[0-9a-fA-F]{{{words * WORD}}}$")

    logs = receipts.select(
        F.lower("tx_hash").alias("tx_hash"), "block_number", "tx_index", "observed_at", F.explode(F.filter("logs", wanted)).alias("log")
    )
    return (
        logs.select("tx_hash", "block_number", "tx_index", "observed_at", "log.log_index", addr("log.address").alias("pair"), F.lower("log.data").alias("data"))
        .groupBy("tx_hash", "log_index")
        .agg(F.min(F.struct("observed_at", "block_number", "tx_index", "pair", "data")).alias("first"))
        .select("tx_hash", "log_index", "first.*")
    )


def data_word(k) -> Column:
    """The k-th number of ``data``, from 0, as hex digits."""
    return F.substring(F.col("data"), F.lit(3) + F.lit(k) * WORD, F.lit(WORD))


def word_parts(word: Column) -> list[Column]:
    """A hex word as eight 32-bit numbers, the smallest place first."""
    return [F.conv(F.substring(word, WORD - PART * (i + 1) + 1, PART), 16, 10).cast("long") for i in range(WORD // PART)]


def from_parts(parts: list[Column], decimals: int) -> Column:
    """The number with these parts over 10**decimals."""
    return sum(part.cast("double") * F.lit(float(1 << (32 * i))) for i, part in enumerate(parts)) / F.lit(float(10**decimals))


def whole_units(word: Column, decimals: Column) -> Column:
    """A hex word over 10**decimals, to the nearest double unless it has more than 120 bits."""
    exact = scaled_double(hex_word_to_decimal(word), -decimals)
    return F.when(fits_decimal(word), exact).otherwise(from_parts(word_parts(word), 0) / F.pow(F.lit(10.0), decimals))


def traded_bars(prices: DataFrame, swaps: DataFrame, legs: DataFrame) -> DataFrame:
    """Daily bars of the pairs in ``legs``: prices (ts, pair, price_quote), and the swaps' volume in the quote asset.

    A day needs a price or a swap.  Without prices open, high, low and close are null.
    """
    bars = prices.groupBy("pair", utc_date(F.col("ts")).alias("day")).agg(
        F.min_by("price_quote", "ts").alias("open"),
        F.max("price_quote").alias("high"),
        F.min("price_quote").alias("low"),
        F.max_by("price_quote", "ts").alias("close"),
    )
    own = swaps.join(legs.select("pair", (F.col("quote_token") == F.col("token0")).alias("quote_first")), "pair")
    side = F.when(F.col("quote_first"), 0).otherwise(1)
    own = own.select("pair", utc_date(F.col("observed_at")).alias("day"), data_word(side).alias("bought"), data_word(side + 2).alias("sold"))
    parts = [a + b for a, b in zip(word_parts(F.col("bought")), word_parts(F.col("sold")))]
    names = [f"part{i}" for i in range(len(parts))]
    volumes = (
        own.select("pair", "day", *(part.alias(name) for part, name in zip(parts, names)))
        .groupBy("pair", "day")
        .agg(F.count("*").alias("swap_count"), *(F.sum(name).alias(name) for name in names))
        .select("pair", "day", "swap_count", from_parts([F.col(name) for name in names], 18).alias("volume"))
    )
    return bars.join(volumes, ["pair", "day"], "full").select(
        "pair", "day", "open", "high", "low", "close",
        F.coalesce("volume", F.lit(0.0)).alias("volume"), F.coalesce("swap_count", F.lit(0)).cast("long").alias("swap_count"),
    )


def last_syncs(syncs: DataFrame, *keys: str) -> DataFrame:
    """The last reserves in chain order for each of ``keys``."""
    rest = [name for name in ("observed_at", "data", "pair", "day") if name in syncs.columns and name not in keys]
    last = syncs.groupBy(*keys).agg(F.max(F.struct(*CHAIN_ORDER, *rest)).alias("last"))
    return last.select(*keys, *(f"last.{name}" for name in rest))


def quote_reserves(syncs: DataFrame, legs: DataFrame) -> DataFrame:
    """Per pair and UTC day, the quote asset its pool ended the day with (``ts``, ``reserve_quote``), and that in percent of its peak so far."""
    daily = last_syncs(syncs.withColumn("day", utc_date(F.col("observed_at"))), "pair", "day")
    own = daily.join(legs.select("pair", "quote_token", "token0"), "pair")
    word = data_word(F.when(F.col("quote_token") == F.col("token0"), 0).otherwise(1))
    held = own.select("pair", "day", "quote_token", F.col("observed_at").alias("ts"), whole_units(word, F.lit(18)).alias("reserve_quote"))
    peak = F.max("reserve_quote").over(Window.partitionBy("pair").orderBy("day"))
    return held.withColumn("pct_of_peak", F.try_divide(F.lit(100.0) * F.col("reserve_quote"), peak))


def pool_sides(syncs: DataFrame, pools: DataFrame, decimals: DataFrame) -> DataFrame:
    """(token, reserve, other, other_reserve, pair) from each side of every pool with two reserves above 0."""
    last = last_syncs(syncs, "pair").join(pools.select("pair", "token0", "token1"), "pair")
    for i in (0, 1):
        known = decimals.select(F.col("token").alias(f"token{i}"), F.col("decimals").alias(f"decimals{i}"))
        last = last.join(known, f"token{i}").withColumn(f"reserve{i}", whole_units(data_word(i), F.col(f"decimals{i}")))
    last = last.where("reserve0 > 0 and reserve1 > 0")
    names = ["token", "reserve", "other", "other_reserve"]
    one, other = (last.select(f"token{i}", f"reserve{i}", f"token{1 - i}", f"reserve{1 - i}", "pair").toDF(*names, "pair") for i in (0, 1))
    return one.union(other)


def value_next(sides: DataFrame, valued: DataFrame, newest: int) -> DataFrame:
    """The tokens that share a pool with one valued in round ``newest``, valued by the pool that is worth most."""
    known = valued.where(F.col("hops") == newest).select(F.col("token").alias("other"), "usdt_value")
    worth = sides.join(known, "other").join(valued.select("token"), "token", "left_anti")
    worth = worth.select("token", "pair", "reserve", (F.col("other_reserve") * F.col("usdt_value")).alias("worth"))
    most = worth.groupBy("token").agg(F.max("worth").alias("worth"))
    best = worth.join(most, ["token", "worth"]).groupBy("token").agg(F.min(F.struct("pair", "reserve", "worth")).alias("via"))
    return best.select("token", F.lit(newest + 1).alias("hops"), (F.col("via.worth") / F.col("via.reserve")).alias("usdt_value"), F.col("via.pair").alias("via_pair"))
