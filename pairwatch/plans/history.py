"""Jobs that look back: prices under the rules of their time, corrected histories, and whether the screen was right."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr
from pairwatch.functions.amounts import is_zero_amount, scaled_double
from pairwatch.operators import pricing as Q
from pairwatch.operators import risk as K
from pairwatch.operators import universe as U
from pairwatch.operators.series import value_growth
from pairwatch.plans.common import Tables, run_dir
from pairwatch.plans.pools import all_pairs
from pairwatch.plans.pricing import TICK_COLUMNS, raw_rows, to_usdt
from pairwatch.plans.screening import screen_rows
from pairwatch.sources.schemas import SCHEMAS
from pairwatch.sources.tables import append_partitioned, read_table, write_snapshot

ALWAYS = datetime(1, 1, 2, tzinfo=timezone.utc)


def blocked_since(t: Tables) -> DataFrame:
    """(token, since) for every token that is or became blocked.

    Stored flags have always held.  A token without a stored risk flag is
    blocked from its first verdict on, if that one blocks.
    """
    stored = U.blocked_tokens(t.risk_flags, t.activity_flags).select("token", F.lit(ALWAYS).alias("since"))
    firsts = K.verdict_summary(K.risk_verdicts(K.decode_probes(t.probe_responses)))
    firsts = firsts.join(t.risk_flags.select(addr("token").alias("token")), "token", "left_anti")
    judged = firsts.where("first.to_filter").select("token", F.col("first.observed_at").alias("since"))
    return stored.union(judged).groupBy("token").agg(F.min("since").alias("since"))


def legs_over_time(t: Tables) -> DataFrame:
    """Pricing legs of every known pair, with the time it is quoted from and the time it is blocked from (null: never)."""
    legs = U.pricing_legs(all_pairs(t), t.quote_assets).withColumnRenamed("start_time", "known_from")
    blocked = blocked_since(t)
    for leg in ("token0", "token1"):
        legs = legs.join(blocked.toDF(leg, f"{leg}_since"), leg, "left")
    return legs.withColumn("blocked_from", F.least("token0_since", "token1_since"))


def quotes_that_count(quotes: DataFrame, legs: DataFrame) -> DataFrame:
    """The quotes made from the moment their pair was known until it was blocked."""
    known = F.col("known_from").isNull() | (F.col("known_from") <= F.col("ts"))
    free = F.col("blocked_from").isNull() | (F.col("ts") < F.col("blocked_from"))
    times = legs.select("pair", "known_from", "blocked_from")
    return quotes.join(Q.per_pair(times), "pair").where(known & free).select(*quotes.columns)


def replay_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The ticks a live system would have stored: each quote meets the pairs and blocks of its own moment.

    A quote counts from the moment its pair was discovered until one of its
    tokens was blocked.  Quotes that don't count neither set the remembered price
    nor are compared with it.
    """
    t = Tables(spark, root)
    legs = legs_over_time(t)
    quotes = quotes_that_count(Q.ok_quotes(t.quotes), legs)
    changed = Q.suppress_unchanged_first(Q.price_ok_quotes(quotes, legs))
    return Q.new_ticks(to_usdt(t, changed), Q.ticks_during(t.ticks, t.quotes)).select(*TICK_COLUMNS)


def restated(t: Tables) -> DataFrame:
    """Every stored tick with its prices as quote asset per target token, or the ``problem`` that prevents it."""
    pairs = U.with_quote_legs(t.pairs.select("pair", "token0", "token1"), t.quote_assets).withColumn("known", F.lit(True))
    decimals = t.tokens.groupBy(addr("token").alias("token1")).agg(F.min("decimals").alias("decimals"))
    ticks = t.ticks.withColumn("pair", addr("pair")).join(pairs, "pair", "left")
    # Only where token0 is the quote asset does a price need turning, and then token1 is the target.
    ticks = ticks.join(decimals, "token1", "left")
    turned = F.col("q0").isNotNull()
    dt = F.when(F.col("q1").isNotNull(), 18).otherwise(F.col("decimals"))
    no_amount = F.col("amount_raw").isNull()
    zero = F.when(no_amount, F.col("price_quote") == 0).otherwise(is_zero_amount(F.col("amount_raw")))
    problem = (
        F.when(F.col("known").isNull(), "unknown_pair")
        .when(F.col("q0").isNull() & F.col("q1").isNull(), "no_quote_leg")
        .when(turned & dt.isNull(), "no_decimals")
        .when(turned & zero, "no_price")
    )
    scaled = scaled_double(F.col("amount_raw"), F.lit(18) - 2 * dt)
    raw = F.when(no_amount, F.col("price_quote") * F.pow(F.lit(10.0), F.lit(36) - 2 * dt)).otherwise(scaled)
    price = F.when(turned, F.try_divide(F.lit(1.0), raw)).otherwise(F.col("price_quote"))
    in_usdt = F.when(turned, price * F.try_divide(F.col("price_usdt"), F.col("price_quote"))).otherwise(F.col("price_usdt"))
    return ticks.withColumns({"problem": problem, "new_quote": price, "new_usdt": in_usdt}).withColumns(
        {old: F.when(F.col("problem").isNull(), F.col(new)) for old, new in (("price_quote", "new_quote"), ("price_usdt", "new_usdt"))}
    )


def restate_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Writes the stored history anew with every price per target token, and returns all ticks with their problems.

    The restated ticks go to a new ticks table by day; those with a problem go
    to a quarantine table beside it, as they were stored.
    """
    t = Tables(spark, root)
    out = run_dir(spark, "restated-ticks")
    columns = ["ts", "pair", "price_quote", "price_usdt", "tick_date", "problem"]
    rows = restated(t)
    good = rows.where("problem is null").select(*SCHEMAS["ticks"].names)
    append_partitioned(good.repartition("tick_date"), f"{out}/ticks", ["tick_date"], ["pair", "ts"])
    write_snapshot(rows.where("problem is not null").select(*columns), f"{out}/quarantine")
    problems = spark.read.schema(rows.select(*columns).schema).parquet(f"{out}/quarantine")
    stored = read_table(spark, out, "ticks").select(*columns[:-1], F.lit(None).cast("string").alias("problem"))
    return stored.union(problems)


def after_history(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """The quotes made after the last stored tick of their pair."""
    ended = ticks.groupBy(addr("pair").alias("pair")).agg(F.max("ts").alias("ended"))
    return quotes.join(Q.per_pair(ended), "pair", "left").where("ended is null or ts > ended")


def screen_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each active pair's verdict, and how its target token changed in value after its stored history ended."""
    t = Tables(spark, root)
    screened = screen_rows(t).select("pair", "verdict")
    later = after_history(raw_rows(t), t.ticks)
    changes = later.groupBy("pair", (F.col("token0") == F.col("target_token")).alias("target_first")).agg(
        F.count("*").alias("later_quotes"), F.min_by("price_quote", "ts").alias("first"), F.max_by("price_quote", "ts").alias("last")
    )
    growth = value_growth(F.col("target_first"), F.col("first"), F.col("last"))
    return screened.join(changes, "pair", "left").select(
        "pair", "verdict", F.coalesce("later_quotes", F.lit(0)).alias("later_quotes"), growth.alias("growth")
    )


def screen_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per verdict of the screen: its pairs, those quoted later, and the mean, median and share of growth among them."""
    outcomes = screen_outcomes(spark, root)
    return outcomes.groupBy("verdict").agg(
        F.count("*").alias("pairs"),
        F.count("growth").alias("with_growth"),
        F.avg("growth").alias("mean_growth"),
        F.median("growth").alias("median_growth"),
        F.avg((F.col("growth") > 1).cast("double") * 100).alias("pct_grown"),
    )
