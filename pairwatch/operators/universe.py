"""The trading universe: which pairs and tokens are active, and how each pair is priced.

A token is blocked when either flag table has a row for it with ``to_filter``
true; a pair is active when neither leg is blocked.  Each leg is one equi
anti-join against the blocking rows (no nested-loop join), which the planner
broadcasts when its runtime size allows and shuffles otherwise.

Quote assets are a small table supplied by the caller; joins with it are plain
equi-joins, which Spark broadcasts while the table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.functions.addresses import addr


def normalize_pairs(pairs: DataFrame) -> DataFrame:
    """Pair rows with lower-cased pair and token addresses."""
    return pairs.select(
        addr("pair").alias("pair"),
        addr("token0").alias("token0"),
        addr("token1").alias("token1"),
        *[c for c in pairs.columns if c not in ("pair", "token0", "token1")],
    )


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Token rows with lower-cased token addresses."""
    return tokens.select(addr("token").alias("token"), *[c for c in tokens.columns if c != "token"])


def quote_asset_table(quote_assets: DataFrame) -> DataFrame:
    """Quote assets, one row per lower-cased token (of two symbols the first by name)."""
    assets = quote_assets.groupBy(addr("token").alias("qa_token")).agg(F.min("symbol").alias("quote_symbol"))
    return assets.select("quote_symbol", "qa_token")


def blocking_rows(risk_flags: DataFrame, activity_flags: DataFrame) -> DataFrame:
    """Lower-cased tokens of every blocking flag row (a token may repeat; anti-joins do not care)."""
    risk = risk_flags.filter(F.col("to_filter")).select(addr("token").alias("token"))
    activity = activity_flags.filter(F.col("to_filter")).select(addr("token").alias("token"))
    return risk.unionByName(activity)


def blocked_tokens(risk_flags: DataFrame, activity_flags: DataFrame) -> DataFrame:
    """Every lower-cased token with ``to_filter`` true in either flag table, once."""
    return blocking_rows(risk_flags, activity_flags).distinct()


def active_pairs(pairs: DataFrame, risk_flags: DataFrame, activity_flags: DataFrame) -> DataFrame:
    """Registry pairs neither of whose legs is blocked; one equi anti-join per leg."""
    blocked = blocking_rows(risk_flags, activity_flags)
    p = normalize_pairs(pairs)
    kept = p.join(blocked.withColumnRenamed("token", "token0"), "token0", "left_anti")
    kept = kept.join(blocked.withColumnRenamed("token", "token1"), "token1", "left_anti")
    return kept.select(*p.columns)


def active_tokens(tokens: DataFrame, risk_flags: DataFrame, activity_flags: DataFrame) -> DataFrame:
    """Registered tokens with no blocking flag row in either table."""
    blocked = blocking_rows(risk_flags, activity_flags)
    t = normalize_tokens(tokens)
    return t.join(blocked, "token", "left_anti").select(*t.columns)


def find_pairs(pairs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Registry rows for a batch of addresses (column ``address``); misses give no row."""
    wanted = addresses.select(addr("address").alias("pair")).distinct()
    return normalize_pairs(pairs).join(wanted, "pair", "left_semi")


def find_tokens(tokens: DataFrame, addresses: DataFrame) -> DataFrame:
    """Registry rows for a batch of token addresses (column ``address``); misses give no row."""
    wanted = addresses.select(addr("address").alias("token")).distinct()
    return normalize_tokens(tokens).join(wanted, "token", "left_semi")


def with_quote_legs(pairs: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """Adds the quote-asset symbol of each leg (``q0``, ``q1``; null when not a quote asset)."""
    qa = quote_asset_table(quote_assets)
    p = normalize_pairs(pairs)
    q0 = qa.select(F.col("qa_token").alias("token0"), F.col("quote_symbol").alias("q0"))
    q1 = qa.select(F.col("qa_token").alias("token1"), F.col("quote_symbol").alias("q1"))
    return p.join(q0, "token0", "left").join(q1, "token1", "left")


def pricing_legs(pairs: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """Pricing rule: token0 is the quote leg when it is a quote asset, else token1."""
    p = with_quote_legs(pairs, quote_assets).filter(F.col("q0").isNotNull() | F.col("q1").isNotNull())
    q0_is_quote = F.col("q0").isNotNull()
    return p.select(
        "pair",
        F.when(q0_is_quote, F.col("token1")).otherwise(F.col("token0")).alias("target_token"),
        F.when(q0_is_quote, F.col("token0")).otherwise(F.col("token1")).alias("quote_token"),
        F.coalesce("q0", "q1").alias("quote_symbol"),
        *[c for c in p.columns if c not in ("pair", "q0", "q1")],
    )


def risk_targets(pairs: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """Risk rule: a target exists only when exactly one leg is a quote asset."""
    p = with_quote_legs(pairs, quote_assets)
    one = F.col("q0").isNotNull() != F.col("q1").isNotNull()
    return p.filter(one).select(
        "pair",
        F.when(F.col("q0").isNotNull(), F.col("token1")).otherwise(F.col("token0")).alias("target_token"),
        F.coalesce("q0", "q1").alias("quote_symbol"),
        *[c for c in p.columns if c not in ("pair", "q0", "q1")],
    )


def quote_asset_names(pairs: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """The quote asset symbol of every pair, token0 first, else null."""
    p = with_quote_legs(pairs, quote_assets)
    return p.select("pair", F.coalesce("q0", "q1").alias("quote_symbol"))


UNQUOTABLE_REASON = 2


def unquotable_pairs(active: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """Active pairs with no quote-asset leg, tagged with activity reason 2 (a report only)."""
    p = with_quote_legs(active, quote_assets)
    return p.filter(F.col("q0").isNull() & F.col("q1").isNull()).select(
        "pair", "token0", "token1", F.lit(UNQUOTABLE_REASON).alias("reason"), "start_time"
    )


def quotable_pairs(active: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """Active pairs with at least one quote-asset leg."""
    p = with_quote_legs(active, quote_assets)
    return p.filter(F.col("q0").isNotNull() | F.col("q1").isNotNull()).drop("q0", "q1")


def flag_stats(risk_flags: DataFrame) -> DataFrame:
    """Risk-flag counts per (to_filter, reason) with their share of all flag rows, largest first.

    The table is grouped first (partial aggregation on every partition), so the
    total is a window over the grouped rows only: one per flag and reason code.
    """
    groups = risk_flags.groupBy("to_filter", "reason").agg(F.count(F.lit(1)).alias("token_count"))
    total = F.sum("token_count").over(Window.partitionBy())
    return groups.select(
        "to_filter",
        "reason",
        "token_count",
        (F.col("token_count") * F.lit(100.0) / total).alias("pct_of_total"),
    ).orderBy(F.desc("pct_of_total"), F.asc("reason"), F.asc("to_filter"))
