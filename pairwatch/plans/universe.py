"""Views of the trading universe over a table root: active pairs and tokens, blocks, legs, flag stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.operators import universe as U
from pairwatch.plans.common import Tables

ACTIVE_PAIR_COLUMNS = ["pair", "token0", "token1", "start_time", "block_number", "tx_index", "tx_hash"]


def active_pair_rows(t: Tables) -> DataFrame:
    """Registry pairs (all columns, addresses lower-cased) whose legs are blocked in neither flag table."""
    return U.active_pairs(t.pairs, t.risk_flags, t.activity_flags)


def active_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Registry pairs whose legs are blocked in neither flag table."""
    return active_pair_rows(Tables(spark, root)).select(*ACTIVE_PAIR_COLUMNS)


def active_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Registered tokens blocked in neither flag table."""
    t = Tables(spark, root)
    return U.active_tokens(t.tokens, t.risk_flags, t.activity_flags).select(
        "token", "name", "symbol", "decimals", "total_supply", "block_number"
    )


def blocked_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token blocked by either flag table, once."""
    t = Tables(spark, root)
    return U.blocked_tokens(t.risk_flags, t.activity_flags)


def lookup_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows for every pair address seen in the captured quotes."""
    t = Tables(spark, root)
    wanted = t.quotes.select(F.col("pair").alias("address"))
    return U.find_pairs(t.pairs, wanted).select("pair", "token0", "token1", "start_time", "block_number")


def lookup_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows for every token address seen in the captured probes."""
    t = Tables(spark, root)
    wanted = t.probe_responses.select(F.col("token").alias("address"))
    return U.find_tokens(t.tokens, wanted).select("token", "name", "symbol", "decimals", "total_supply")


def risk_flag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Risk flags counted by (to_filter, reason) with each group's share, largest first."""
    return U.flag_stats(Tables(spark, root).risk_flags)


def pricing_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's quote and target leg by the pricing rule (token0 is the quote when it is a quote asset)."""
    t = Tables(spark, root)
    return U.pricing_legs(t.pairs, t.quote_assets).select("pair", "target_token", "quote_token", "quote_symbol")


def risk_targets(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's target by the risk rule: only pairs with exactly one quote-asset leg."""
    t = Tables(spark, root)
    return U.risk_targets(t.pairs, t.quote_assets).select("pair", "target_token", "quote_symbol")


def quote_asset_names(spark: SparkSession, root: str) -> DataFrame:
    """The quote asset of every registered pair, token0 first, or null."""
    t = Tables(spark, root)
    return U.quote_asset_names(t.pairs, t.quote_assets)


def unquotable_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Active pairs with no quote-asset leg, tagged with activity reason 2."""
    t = Tables(spark, root)
    return U.unquotable_pairs(active_pair_rows(t), t.quote_assets).select("pair", "token0", "token1", "reason")


def quotable_pair_rows(t: Tables) -> DataFrame:
    """Active pairs with at least one quote-asset leg (all columns)."""
    return U.quotable_pairs(active_pair_rows(t), t.quote_assets)


def quotable_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Active pairs the pricing job can quote: those with at least one quote-asset leg."""
    return quotable_pair_rows(Tables(spark, root)).select("pair", "token0", "token1")


def quotable_legs(t: Tables, risk_flags: DataFrame | None = None) -> DataFrame:
    """Pricing legs of the quotable active pairs: pair, token0, token1, target, quote and its symbol."""
    active = U.active_pairs(t.pairs, t.risk_flags if risk_flags is None else risk_flags, t.activity_flags)
    return U.pricing_legs(active, t.quote_assets)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Makes the universe views available to SQL as temporary views."""
    views = {
        "active_pair": active_pairs(spark, root),
        "active_token": active_tokens(spark, root),
        "risk_flag_stats": risk_flag_stats(spark, root),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


# The same results stated in SQL for DuckDB (tables registered as views under
# their names); the tests compare the DataFrame plans above with them.

BLOCKED_CTE = """
blocked AS (
    SELECT lower(token) AS token FROM risk_flags WHERE to_filter
    UNION
    SELECT lower(token) AS token FROM activity_flags WHERE to_filter
)"""

ACTIVE_CTE = (
    BLOCKED_CTE
    + """,
active AS (
    SELECT lower(pair) AS pair, lower(token0) AS token0, lower(token1) AS token1,
           start_time, end_time, block_number, block_hash, tx_index, tx_hash
    FROM pairs
    WHERE lower(token0) NOT IN (SELECT token FROM blocked)
      AND lower(token1) NOT IN (SELECT token FROM blocked)
),
qa AS (SELECT symbol, lower(token) AS token FROM quote_assets)"""
)

ACTIVE_PAIRS_SQL = f"""
WITH {ACTIVE_CTE}
SELECT pair, token0, token1, start_time, block_number, tx_index, tx_hash FROM active
"""

ACTIVE_TOKENS_SQL = f"""
WITH {BLOCKED_CTE}
SELECT lower(token) AS token, name, symbol, decimals, total_supply, block_number
FROM tokens WHERE lower(token) NOT IN (SELECT token FROM blocked)
"""

BLOCKED_TOKENS_SQL = f"""
WITH {BLOCKED_CTE}
SELECT token FROM blocked
"""

LOOKUP_PAIRS_SQL = """
SELECT lower(pair) AS pair, lower(token0) AS token0, lower(token1) AS token1, start_time, block_number
FROM pairs WHERE lower(pair) IN (SELECT lower(pair) FROM quotes)
"""

LOOKUP_TOKENS_SQL = """
SELECT lower(token) AS token, name, symbol, decimals, total_supply
FROM tokens WHERE lower(token) IN (SELECT lower(token) FROM probe_responses)
"""

RISK_FLAG_STATS_SQL = """
SELECT to_filter, reason, count(*)::BIGINT AS token_count,
       100.0 * count(*) / (SELECT count(*) FROM risk_flags) AS pct_of_total
FROM risk_flags GROUP BY to_filter, reason
ORDER BY pct_of_total DESC, reason ASC, to_filter ASC
"""

LEGS_CTE = (
    ACTIVE_CTE
    + """,
legs AS (
    SELECT p.pair, lower(p.token0) AS token0, lower(p.token1) AS token1, q0.symbol AS q0, q1.symbol AS q1
    FROM pairs p
    LEFT JOIN qa q0 ON lower(p.token0) = q0.token
    LEFT JOIN qa q1 ON lower(p.token1) = q1.token
)"""
)

PRICING_LEGS_SQL = f"""
WITH {LEGS_CTE}
SELECT lower(pair) AS pair,
       CASE WHEN q0 IS NOT NULL THEN token1 ELSE token0 END AS target_token,
       CASE WHEN q0 IS NOT NULL THEN token0 ELSE token1 END AS quote_token,
       coalesce(q0, q1) AS quote_symbol
FROM legs WHERE q0 IS NOT NULL OR q1 IS NOT NULL
"""

RISK_TARGETS_SQL = f"""
WITH {LEGS_CTE}
SELECT lower(pair) AS pair,
       CASE WHEN q0 IS NOT NULL THEN token1 ELSE token0 END AS target_token,
       coalesce(q0, q1) AS quote_symbol
FROM legs WHERE (q0 IS NOT NULL) <> (q1 IS NOT NULL)
"""

QUOTE_ASSET_NAMES_SQL = f"""
WITH {LEGS_CTE}
SELECT lower(pair) AS pair, coalesce(q0, q1) AS quote_symbol FROM legs
"""

UNQUOTABLE_PAIRS_SQL = f"""
WITH {ACTIVE_CTE}
SELECT pair, token0, token1, 2 AS reason FROM active
WHERE token0 NOT IN (SELECT token FROM qa) AND token1 NOT IN (SELECT token FROM qa)
"""

QUOTABLE_PAIRS_SQL = f"""
WITH {ACTIVE_CTE}
SELECT pair, token0, token1 FROM active
WHERE token0 IN (SELECT token FROM qa) OR token1 IN (SELECT token FROM qa)
"""
