"""Pricing: captured router quotes become USDT-priced ticks.

The path from the largest table is: collapse capture copies on (ts, pair),
keep ok quotes of quotable active pairs, scale the output amount, suppress
prices equal to the remembered one, convert with the quote asset's rate as of
the sweep, and append what is new.

Skew: one pair (the busiest quote-asset couple) may hold a large share of all
quotes.  No step here sorts or ranks the quote rows by pair alone: tables with
one row per pair are joined by hash (:func:`per_pair`), so a busy pair's quotes
stream past one row, copies are ranked after a shuffle on (ts, pair), the
previous-quote comparison works on (pair, UTC day) buckets stitched by a small
per-day table, and rates come from a join with bucketed refresh intervals.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr
from pairwatch.functions.amounts import is_zero_amount, scaled_double
from pairwatch.functions.times import utc_date
from pairwatch.operators.universe import quote_asset_table

QUOTE_DECIMALS = 18
USDT = "USDT"
NO_LIQUIDITY = "INSUFFICIENT_LIQUIDITY"


def _ok(amounts, error):
    return amounts.isNotNull() & (F.size(amounts) >= 2) & error.isNull()


def per_pair(table: DataFrame) -> DataFrame:
    """Marks a table with at most a few rows per pair as the hashed side of its join with quotes.

    A sort-merge join would sort all quotes of the busiest pair in one task.
    """
    return table.hint("shuffle_hash")


def collapse_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (ts, lower-cased pair): an ok copy wins, then the greatest output text.

    Copies are rare, so an aggregate or a ranking before the (ts, pair) shuffle
    would sort every row for almost no reduction; ranking after it sorts once.
    """
    q = quotes.select(
        "ts",
        addr("pair").alias("pair"),
        _ok(F.col("amounts"), F.col("error")).alias("ok"),
        F.get("amounts", 1).alias("amount_raw"),
        "error",
    )
    return best_copies(q).select("ts", "pair", "ok", "error", "amount_raw")


def best_copies(quotes: DataFrame) -> DataFrame:
    """Of the copies of each quote an ok one, then the one with the greatest output text, then error text."""
    rank = Window.partitionBy("ts", "pair").orderBy(
        F.desc("ok"), F.desc_nulls_last("amount_raw"), F.desc_nulls_last("error")
    )
    dealt = quotes.repartition("ts", "pair")
    return dealt.withColumn("copy", F.row_number().over(rank)).filter(F.col("copy") == 1).drop("copy")


def quote_status(collapsed: DataFrame) -> DataFrame:
    """Each collapsed quote's status: ok, no_liquidity, failed or malformed; error passed through."""
    status = (
        F.when(F.col("ok"), F.lit("ok"))
        .when(F.col("error").contains(NO_LIQUIDITY), F.lit("no_liquidity"))
        .when(F.col("error").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("malformed"))
    )
    return collapsed.select("ts", "pair", status.alias("status"), "error")


def failed_quote_report(status: DataFrame) -> DataFrame:
    """Quote failures other than the expected lack of liquidity, counted per error text."""
    return status.filter(F.col("status") == "failed").groupBy("error").agg(F.count(F.lit(1)).alias("quotes"))


def failed_quotes(quotes: DataFrame) -> DataFrame:
    """The failed quotes alone, as :func:`quote_status` gives them.

    Only quotes that are not ok are collapsed; those with an ok copy go.
    """
    ok = _ok(F.col("amounts"), F.col("error"))
    failed = quote_status(collapse_quotes(quotes.filter(~ok))).filter(F.col("status") == "failed")
    answered = quotes.filter(ok).select("ts", addr("pair").alias("pair")).join(failed, ["ts", "pair"], "left_semi")
    return failed.join(answered, ["ts", "pair"], "left_anti")


def quote_outcomes(status: DataFrame) -> DataFrame:
    """Per pair: quotes by status and the ok share (a partial aggregate, so a busy pair costs its share)."""
    def n(value):
        return F.count_if(F.col("status") == value)

    agg = status.groupBy("pair").agg(
        F.count(F.lit(1)).alias("quotes"),
        n("ok").alias("ok"),
        n("no_liquidity").alias("no_liquidity"),
        n("failed").alias("failed"),
        n("malformed").alias("malformed"),
    )
    return agg.withColumn("ok_share", F.col("ok") / F.col("quotes").cast("double"))


def ok_quotes(quotes: DataFrame) -> DataFrame:
    """The output amount of every quote that came back whole; copies stay."""
    return quotes.filter(_ok(F.col("amounts"), F.col("error"))).select(
        "ts", addr("pair").alias("pair"), F.get("amounts", 1).alias("amount_raw")
    )


def raw_prices(quotes: DataFrame, legs: DataFrame) -> DataFrame:
    """Ok quotes of the pairs in ``legs`` (pricing legs of quotable active pairs), in route orientation.

    An ok copy always beats a failed one, so only ok rows are kept and joined
    to the legs before copies are ranked.
    """
    return price_ok_quotes(ok_quotes(quotes), legs)


def price_ok_quotes(ok: DataFrame, legs: DataFrame) -> DataFrame:
    """One priced row per (ts, pair), from the copy with the greatest output.

    ``price_quote`` is the output amount over 1e18 whatever the tokens' decimals.
    """
    priced = ok.join(per_pair(legs.select("pair", "target_token", "quote_token", "token0")), "pair")
    # Without this the ranking would run on the join's partitions, with a busy pair in one task.
    priced = priced.repartition("ts", "pair")
    rank = Window.partitionBy("ts", "pair").orderBy(F.desc_nulls_last("amount_raw"))
    best = priced.withColumn("copy", F.row_number().over(rank)).filter(F.col("copy") == 1)
    return best.select(
        "ts",
        "pair",
        "target_token",
        "quote_token",
        "amount_raw",
        scaled_double(F.col("amount_raw"), -QUOTE_DECIMALS).alias("price_quote"),
        "token0",
    )


def raw_prices_target(raw: DataFrame, tokens: DataFrame) -> DataFrame:
    """Quote-asset units per whole target token, correcting orientation and decimals.

    With target decimals ``dt`` and quote decimals ``dq`` (18): ``raw / 10^dq``
    when token0 is the target, else ``10^(2*dt - dq) / raw``.
    """
    decimals = (
        tokens.filter(F.col("decimals").isNotNull())
        .groupBy(addr("token").alias("target_token"))
        .agg(F.min("decimals").alias("dt"))
    )
    d = raw.join(decimals, "target_token")
    token0_is_target = F.col("token0") == F.col("target_token")
    forward = scaled_double(F.col("amount_raw"), -QUOTE_DECIMALS)
    inverse = F.try_divide(
        F.lit(1.0), scaled_double(F.col("amount_raw"), F.lit(QUOTE_DECIMALS) - F.col("dt") * 2)
    )
    zero = is_zero_amount(F.col("amount_raw"))
    return d.filter(token0_is_target | ~zero).select(
        "ts",
        "pair",
        "target_token",
        "quote_token",
        "amount_raw",
        F.when(token0_is_target, forward).otherwise(inverse).alias("price_quote"),
    )


RATE_BUCKET_SECONDS = 60
ALWAYS = datetime(1, 1, 2, tzinfo=timezone.utc)


def _good_rates(rate_quotes: DataFrame, assets: DataFrame) -> DataFrame:
    known = assets.select(F.col("qa_token").alias("quote_token"))
    return (
        rate_quotes.filter(F.col("amount_raw").isNotNull())
        .select("ts", addr("quote_token").alias("quote_token"), "amount_raw")
        .join(known, "quote_token", "left_semi")
        .select("ts", "quote_token", scaled_double(F.col("amount_raw"), -QUOTE_DECIMALS).alias("rate"))
        .groupBy("ts", "quote_token")
        .agg(F.max("rate").alias("rate"))
    )


def _bucket(ts):
    return F.floor(F.unix_micros(ts) / F.lit(RATE_BUCKET_SECONDS * 1_000_000))


def with_rates(rows: DataFrame, rate_quotes: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """Adds ``rate``: the USDT rate of the row's ``quote_token`` as of its ``ts`` (USDT is 1).

    Each good refresh holds from its time until the next one; those intervals
    are cut into one-minute buckets (their number grows with the time span and
    the number of quote assets, not with the number of quotes) and the rows
    join them on (quote asset, bucket) with ``start <= ts < end``.  After the
    last refresh its rate holds; before the first there is none.  USDT joins as
    an asset whose one rate has always held.  These last rates, one row per quote
    asset, are broadcast: most rows have the same few quote assets.
    """
    assets = quote_asset_table(quote_assets)
    obs = _good_rates(rate_quotes, assets.filter(F.col("quote_symbol") != USDT))
    following = Window.partitionBy("quote_token").orderBy("ts")
    intervals = (
        obs.select("quote_token", F.col("ts").alias("start"), F.lead("ts").over(following).alias("end"), "rate")
        .filter(F.col("end").isNotNull())
        .select(
            F.col("quote_token").alias("iv_token"),
            "start",
            "end",
            F.col("rate").alias("iv_rate"),
            F.explode(F.sequence(_bucket(F.col("start")), _bucket(F.col("end")))).alias("iv_bucket"),
        )
    )
    last = obs.groupBy("quote_token").agg(F.max("ts").alias("last_ts"), F.max_by("rate", "ts").alias("last_rate"))
    usdt = assets.filter(F.col("quote_symbol") == USDT).select("qa_token", F.lit(ALWAYS), F.lit(1.0))
    last = last.union(usdt).toDF("lt_token", "last_ts", "last_rate")

    keyed = rows.withColumn("_bucket", _bucket(F.col("ts")))
    cond = (
        (keyed["quote_token"] == intervals["iv_token"])
        & (keyed["_bucket"] == intervals["iv_bucket"])
        & (intervals["start"] <= keyed["ts"])
        & (keyed["ts"] < intervals["end"])
    )
    j = keyed.join(intervals, cond, "left").join(
        F.broadcast(last), keyed["quote_token"] == last["lt_token"], "left"
    )
    rate = F.coalesce(F.col("iv_rate"), F.when(F.col("ts") >= F.col("last_ts"), F.col("last_rate")))
    return j.withColumn("rate", rate).drop(
        "_bucket", "iv_token", "start", "end", "iv_rate", "iv_bucket", "lt_token", "last_ts", "last_rate"
    )


def rate_timeline(sweeps: DataFrame, rate_quotes: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """USDT rate of every quote asset at every sweep time (column ``ts`` of ``sweeps``).

    A failed refresh (null amount) is skipped, so the previous rate holds; the
    rate is null before an asset's first good refresh; USDT is always 1.
    """
    assets = quote_asset_table(quote_assets).withColumnRenamed("qa_token", "quote_token")
    keys = sweeps.select("ts").distinct().crossJoin(assets)
    return with_rates(keys, rate_quotes, quote_assets).select("ts", "quote_symbol", "quote_token", "rate")


def usdt_prices(rated: DataFrame) -> DataFrame:
    """Price times the quote asset's rate (column ``rate``); ticks with no rate yet are dropped."""
    return (
        rated.filter(F.col("rate").isNotNull())
        .withColumn("price_usdt", F.col("price_quote") * F.col("rate"))
        .drop("rate")
    )


def first_nonzero_baseline(raw: DataFrame) -> DataFrame:
    """Each pair's remembered price: the amount of its earliest non-zero quote."""
    return (
        raw.filter(~is_zero_amount(F.col("amount_raw")))
        .groupBy("pair")
        .agg(F.min("ts").alias("base_ts"), F.min_by("amount_raw", "ts").alias("base_amount"))
    )


def unlike_remembered(raw: DataFrame, base: DataFrame) -> DataFrame:
    """Drops a quote equal (as digits) to its pair's remembered amount in ``base``, except the remembered one itself."""
    dropped = (
        F.col("base_ts").isNotNull()
        & (F.col("ts") > F.col("base_ts"))
        & F.col("amount_raw").eqNullSafe(F.col("base_amount"))
    )
    return raw.join(per_pair(base), "pair", "left").filter(~dropped).drop("base_ts", "base_amount")


def suppress_unchanged_first(raw: DataFrame) -> DataFrame:
    """Drops a quote equal to the pair's first non-zero amount, except that first one.

    The baseline is an aggregate (partial on every partition) joined back on
    pair, so a hot pair is never gathered into one task.
    """
    return unlike_remembered(raw, first_nonzero_baseline(raw))


def suppress_unchanged_previous(raw: DataFrame) -> DataFrame:
    """Drops a quote whose amount equals the pair's immediately preceding quote.

    The preceding row is found inside (pair, UTC day) buckets; the first row of
    a bucket compares with the last amount of the pair's latest earlier day.
    """
    r = raw.withColumn("day", utc_date(F.col("ts")))
    in_day = Window.partitionBy(F.struct("pair", "day")).orderBy("ts")
    r = r.withColumn("prev_in_day", F.lag("amount_raw").over(in_day)).withColumn(
        "first_in_day", F.lag("ts").over(in_day).isNull()
    )
    day_close = r.groupBy("pair", "day").agg(F.max_by("amount_raw", "ts").alias("close"))
    by_day = Window.partitionBy("pair").orderBy("day")
    day_close = day_close.select(
        "pair",
        "day",
        F.lag("close").over(by_day).alias("prev_day_close"),
        F.lag("day").over(by_day).isNotNull().alias("has_prev_day"),
    )
    j = r.join(day_close, ["pair", "day"], "left")
    prev = F.when(F.col("first_in_day"), F.col("prev_day_close")).otherwise(F.col("prev_in_day"))
    has_prev = F.when(F.col("first_in_day"), F.col("has_prev_day")).otherwise(F.lit(True))
    kept = j.filter(~has_prev | ~F.col("amount_raw").eqNullSafe(prev))
    return kept.drop("day", "prev_in_day", "first_in_day", "prev_day_close", "has_prev_day")


def ticks_during(ticks: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored ticks between the first and last ``ts`` of ``rows``; the range reaches the scan of ``ticks``."""
    first, last = rows.agg(F.min("ts"), F.max("ts")).first()
    return ticks.filter(F.col("ts").between(F.lit(first), F.lit(last)))


def new_ticks(priced: DataFrame, ticks: DataFrame, day_partitioned: bool = False) -> DataFrame:
    """Tick rows not yet stored (anti-join on ts and lower-cased pair), with their UTC ``tick_date``.

    With ``day_partitioned`` the stored table is trusted to keep each tick
    under the UTC day of its ``ts``; ``tick_date`` then joins too, so a store
    partitioned by day is pruned to the days the new ticks touch.
    """
    # The rows may come dealt by pair; storing them sorts each task's share.
    rows = priced.withColumn("tick_date", utc_date(F.col("ts"))).repartition("ts", "pair")
    keys = ["tick_date", "ts", "pair"] if day_partitioned else ["ts", "pair"]
    stored = ticks.select(*(["tick_date"] if day_partitioned else []), "ts", addr("pair").alias("pair"))
    fresh = rows.join(stored, keys, "left_anti")
    return fresh.select(
        "ts",
        "pair",
        "price_quote",
        "price_usdt",
        "target_token",
        "quote_token",
        "amount_raw",
        "tick_date",
    )
