"""Jobs over captured swap and reserve logs: bars with volume, liquidity, and token values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr
from pairwatch.functions.amounts import scaled_double
from pairwatch.operators import pools as O
from pairwatch.operators import pricing as Q
from pairwatch.operators import registry as R
from pairwatch.operators import universe as U
from pairwatch.plans.common import Tables, run_dir
from pairwatch.plans.discovery import events
from pairwatch.plans.pricing import raw_rows
from pairwatch.plans.universe import quotable_legs
from pairwatch.sources.tables import write_snapshot

VALUED = "token string, hops int, usdt_value double, via_pair string"


def all_pairs(t: Tables) -> DataFrame:
    """Registered pairs and those that discovery would add now: pair, token0, token1 and start_time (null if registered)."""
    found = R.new_pairs(R.pair_rows_from_events(events(t)), t.pairs).select("pair", "token0", "token1", "start_time")
    return U.normalize_pairs(t.pairs).select("pair", "token0", "token1", F.lit(None).cast("timestamp").alias("start_time")).union(found)


def traded_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars per quotable active pair with prices per target token and volume in the quote asset."""
    t = Tables(spark, root)
    prices = Q.raw_prices_target(raw_rows(t), t.tokens)
    return O.traded_bars(prices, O.pool_logs(t.receipts, O.SWAP_TOPIC, 4), quotable_legs(t))


def pair_liquidity(spark: SparkSession, root: str) -> DataFrame:
    """Each pool's liquidity in USDT at the end of every day with news of it, and how much of its peak is left.

    Blocked pairs are included: a drained pool is a reason to block them.
    """
    t = Tables(spark, root)
    held = O.quote_reserves(O.pool_logs(t.receipts, O.SYNC_TOPIC, 2), U.pricing_legs(all_pairs(t), t.quote_assets))
    return Q.with_rates(held, t.rate_quotes, t.quote_assets).select(
        "pair", "day", "reserve_quote", (2 * F.col("reserve_quote") * F.col("rate")).alias("liquidity_usdt"), "pct_of_peak"
    )


def token_market_caps(spark: SparkSession, root: str) -> DataFrame:
    """Every token that pools connect to a quote asset, valued in USDT through the richest pool nearest to one.

    Values spread from the quote assets, one pool further each round.  A round
    is a few joins over the pools' last reserves, and ends the job when it adds
    no token.
    """
    t = Tables(spark, root)
    out = run_dir(spark, "market-caps")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_snapshot(df, f"{out}/{name}"))

    assets = U.quote_asset_table(t.quote_assets)
    found = R.new_pairs(R.pair_rows_from_events(events(t)), t.pairs)
    columns = ["token", "decimals", "total_supply"]
    tokens = U.normalize_tokens(t.tokens).select(*columns).union(
        R.new_tokens(found, events(t), t.tokens, t.token_metadata).select(*columns)
    )
    tokens = tokens.join(assets.withColumnRenamed("qa_token", "token"), "token", "left")
    tokens = stored(
        tokens.withColumn("decimals", F.when(F.col("quote_symbol").isNotNull(), 18).otherwise(F.col("decimals"))), "tokens"
    )
    sides = stored(
        O.pool_sides(O.pool_logs(t.receipts, O.SYNC_TOPIC, 2), all_pairs(t), tokens.where("decimals is not null")), "sides"
    )
    latest = (
        t.rate_quotes.where("amount_raw is not null")
        .groupBy(addr("quote_token").alias("token"))
        .agg(scaled_double(F.max(F.struct("ts", "amount_raw"))["amount_raw"], -18).alias("rate"))
    )
    rate = F.when(F.col("quote_symbol") == Q.USDT, 1.0).otherwise(F.col("rate"))
    first = tokens.where("quote_symbol is not null").join(latest, "token", "left").where(rate.isNotNull())
    valued = stored(first.select("token", F.lit(0).alias("hops"), rate.alias("usdt_value"), F.lit(None).cast("string").alias("via_pair")), "hops-0")
    hops = 0
    while True:
        added = stored(O.value_next(sides, valued, hops), f"hops-{hops + 1}")
        if added.isEmpty():
            break
        valued, hops = valued.union(added), hops + 1
    supply = scaled_double(F.col("total_supply"), -F.col("decimals"))
    return valued.join(tokens.select(*columns), "token").select(
        "token", "hops", "usdt_value", "via_pair", (supply * F.col("usdt_value")).alias("market_cap")
    )
