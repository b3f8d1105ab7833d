"""Pricing job and its stages over a table root.

``record_ticks`` prices every ok quote of a quotable active pair, suppresses
prices equal to the pair's remembered first non-zero price, converts to USDT
with the quote asset's rate at the sweep and appends the ticks not yet stored,
partitioned by UTC day.  Quote failures never stop it: they are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwatch.operators import pricing as Q
from pairwatch.plans.common import Tables, run_dir
from pairwatch.plans.universe import ACTIVE_CTE, quotable_legs
from pairwatch.sources.tables import append_partitioned, read_snapshot, write_snapshot

RAW_COLUMNS = ["ts", "pair", "target_token", "quote_token", "amount_raw", "price_quote"]
TICK_COLUMNS = ["ts", "pair", "price_quote", "price_usdt", "target_token", "quote_token", "amount_raw", "tick_date"]


def quote_status(spark: SparkSession, root: str) -> DataFrame:
    """Every captured quote, copies collapsed, triaged as ok, no_liquidity, failed or malformed."""
    return Q.quote_status(Q.collapse_quotes(Tables(spark, root).quotes))


def failed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Count of failed quotes (other than lack of liquidity) per error text."""
    return Q.failed_quote_report(Q.failed_quotes(Tables(spark, root).quotes))


def quote_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: captured quotes by outcome (ok, no_liquidity, failed, malformed) and the share that priced."""
    return Q.quote_outcomes(quote_status(spark, root))


def raw_rows(t: Tables, quotes: DataFrame | None = None) -> DataFrame:
    """Ok quotes of quotable active pairs with their legs and route-orientation price (``quotes`` overrides the root's)."""
    return Q.raw_prices(t.quotes if quotes is None else quotes, quotable_legs(t))


def raw_prices(spark: SparkSession, root: str) -> DataFrame:
    """Quote-asset prices in route orientation: the second amount over 1e18, for quotable active pairs."""
    return raw_rows(Tables(spark, root)).select(*RAW_COLUMNS)


def raw_prices_target(spark: SparkSession, root: str) -> DataFrame:
    """Quote-asset units per whole target token, orientation and target decimals corrected."""
    t = Tables(spark, root)
    return Q.raw_prices_target(raw_rows(t), t.tokens).select(*RAW_COLUMNS)


def timeline(t: Tables, quotes: DataFrame | None = None) -> DataFrame:
    """USDT rate of every quote asset at every sweep of the quotes (``quotes`` overrides the root's)."""
    sweeps = (t.quotes if quotes is None else quotes).select("ts")
    return Q.rate_timeline(sweeps, t.rate_quotes, t.quote_assets)


def rate_timeline(spark: SparkSession, root: str) -> DataFrame:
    """USDT rate of each quote asset at every sweep; a failed refresh keeps the previous rate."""
    return timeline(Tables(spark, root))


def to_usdt(t: Tables, rows: DataFrame) -> DataFrame:
    """Rows priced in USDT with the rate as of each row's sweep; rows with no rate yet are dropped."""
    return Q.usdt_prices(Q.with_rates(rows, t.rate_quotes, t.quote_assets))


def usdt_prices(spark: SparkSession, root: str) -> DataFrame:
    """Route-orientation prices converted to USDT at each sweep's rate; ticks with no rate yet are dropped."""
    return to_usdt(Tables(spark, root), raw_rows(Tables(spark, root))).select(*RAW_COLUMNS, "price_usdt")


def changed_quotes_first(spark: SparkSession, root: str) -> DataFrame:
    """Quotes left after dropping those equal to the pair's first non-zero amount."""
    return Q.suppress_unchanged_first(raw_rows(Tables(spark, root))).select("ts", "pair", "amount_raw", "price_quote")


def changed_quotes_previous(spark: SparkSession, root: str) -> DataFrame:
    """Quotes left after dropping those equal to the pair's immediately preceding amount."""
    return Q.suppress_unchanged_previous(raw_rows(Tables(spark, root))).select(
        "ts", "pair", "amount_raw", "price_quote"
    )


def priced_ticks(t: Tables, stored_ticks: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    """The tick rows a pricing run would append, given the ticks already stored."""
    changed = Q.suppress_unchanged_first(raw_rows(t, quotes))
    priced = to_usdt(t, changed)
    stored = Q.ticks_during(stored_ticks, t.quotes if quotes is None else quotes)
    return Q.new_ticks(priced, stored).select(*TICK_COLUMNS)


def record(spark: SparkSession, t: Tables, stored_ticks: DataFrame, ticks_path: str, out: str) -> dict[str, str]:
    """Appends new ticks to ``ticks_path`` (partitioned by tick_date) and reports failed quotes.

    The ticks come from ok quotes only, the report from the others.
    """
    fresh = priced_ticks(t, stored_ticks)
    append_partitioned(fresh, ticks_path, ["tick_date"], ["pair", "ts"])
    report = Q.failed_quote_report(Q.failed_quotes(t.quotes))
    return {"ticks": ticks_path, "failed_quotes": write_snapshot(report, f"{out}/failed_quotes")}


def record_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Runs the pricing job into a new tick folder and returns the rows it appended."""
    t = Tables(spark, root)
    out = run_dir(spark, "pricing")
    paths = record(spark, t, t.ticks, f"{out}/appended_ticks", out)
    return read_snapshot(spark, paths["ticks"], "ticks").select(*TICK_COLUMNS)


# The same results stated in SQL for DuckDB (tables registered as views under
# their names); the tests compare the DataFrame plans above with them.

QUOTES_CTE = """
qc AS (
    SELECT ts, lower(pair) AS pair,
           max_by(struct_pack(ok := amounts IS NOT NULL AND len(amounts) >= 2 AND error IS NULL,
                              out := amounts[2], error := error),
                  (amounts IS NOT NULL AND len(amounts) >= 2 AND error IS NULL, amounts[2], error)) AS q
    FROM quotes GROUP BY ts, lower(pair)
),
cq AS (SELECT ts, pair, q.ok AS ok, q.out AS amount_raw, q.error AS error FROM qc)"""

QUOTE_STATUS_SQL = f"""
WITH {QUOTES_CTE}
SELECT ts, pair,
       CASE WHEN ok THEN 'ok'
            WHEN contains(error, 'INSUFFICIENT_LIQUIDITY') THEN 'no_liquidity'
            WHEN error IS NOT NULL THEN 'failed'
            ELSE 'malformed' END AS status,
       error
FROM cq
"""

QUOTE_OUTCOMES_SQL = f"""
WITH {QUOTES_CTE},
st AS (
    SELECT pair,
           CASE WHEN ok THEN 'ok'
                WHEN contains(error, 'INSUFFICIENT_LIQUIDITY') THEN 'no_liquidity'
                WHEN error IS NOT NULL THEN 'failed'
                ELSE 'malformed' END AS status
    FROM cq
)
SELECT pair, count(*)::BIGINT AS quotes, count_if(status = 'ok')::BIGINT AS ok,
       count_if(status = 'no_liquidity')::BIGINT AS no_liquidity, count_if(status = 'failed')::BIGINT AS failed,
       count_if(status = 'malformed')::BIGINT AS malformed, count_if(status = 'ok') / count(*) AS ok_share
FROM st GROUP BY pair
"""

RAW_CTE = (
    QUOTES_CTE
    + """,
raw AS (
    SELECT cq.ts, cq.pair, l.target_token, l.quote_token, cq.amount_raw,
           CAST(cq.amount_raw || 'E-18' AS DOUBLE) AS price_quote, l.token0
    FROM cq JOIN (
        SELECT pair,
               CASE WHEN q0 IS NOT NULL THEN token1 ELSE token0 END AS target_token,
               CASE WHEN q0 IS NOT NULL THEN token0 ELSE token1 END AS quote_token,
               token0
        FROM (
            SELECT a.pair, a.token0, a.token1, q0.symbol AS q0, q1.symbol AS q1
            FROM active a LEFT JOIN qa q0 ON a.token0 = q0.token LEFT JOIN qa q1 ON a.token1 = q1.token
        ) WHERE q0 IS NOT NULL OR q1 IS NOT NULL
    ) l ON cq.pair = l.pair
    WHERE cq.ok
)"""
)

RAW_PRICES_SQL = f"""
WITH {ACTIVE_CTE}, {RAW_CTE}
SELECT ts, pair, target_token, quote_token, amount_raw, price_quote FROM raw
"""

RATES_CTE = """
sweeps AS (SELECT DISTINCT ts FROM quotes),
good AS (
    SELECT r.ts, lower(r.quote_token) AS token, max(CAST(r.amount_raw || 'E-18' AS DOUBLE)) AS rate
    FROM rate_quotes r WHERE r.amount_raw IS NOT NULL GROUP BY r.ts, lower(r.quote_token)
),
timeline AS (
    SELECT s.ts, qa.symbol AS quote_symbol, qa.token AS quote_token,
           CASE WHEN qa.symbol = 'USDT' THEN 1.0
                ELSE (SELECT arg_max(g.rate, g.ts) FROM good g WHERE g.token = qa.token AND g.ts <= s.ts) END AS rate
    FROM sweeps s CROSS JOIN qa
)"""

RATE_TIMELINE_SQL = f"""
WITH qa AS (SELECT symbol, lower(token) AS token FROM quote_assets), {RATES_CTE}
SELECT ts, quote_symbol, quote_token, rate FROM timeline
"""

USDT_PRICES_SQL = f"""
WITH {ACTIVE_CTE}, {RAW_CTE}, {RATES_CTE}
SELECT raw.ts, raw.pair, target_token, raw.quote_token, amount_raw, price_quote, price_quote * t.rate AS price_usdt
FROM raw JOIN timeline t ON raw.ts = t.ts AND raw.quote_token = t.quote_token
WHERE t.rate IS NOT NULL
"""

CHANGED_QUOTES_FIRST_SQL = f"""
WITH {ACTIVE_CTE}, {RAW_CTE},
base AS (
    SELECT pair, min(ts) AS base_ts, arg_min(amount_raw, ts) AS base_amount
    FROM raw WHERE NOT regexp_matches(amount_raw, '^0+$') GROUP BY pair
)
SELECT r.ts, r.pair, r.amount_raw, r.price_quote
FROM raw r LEFT JOIN base b ON r.pair = b.pair
WHERE NOT (b.base_ts IS NOT NULL AND r.ts > b.base_ts AND r.amount_raw IS NOT DISTINCT FROM b.base_amount)
"""

CHANGED_QUOTES_PREVIOUS_SQL = f"""
WITH {ACTIVE_CTE}, {RAW_CTE},
w AS (
    SELECT *, lag(amount_raw) OVER (PARTITION BY pair ORDER BY ts) AS prev,
           row_number() OVER (PARTITION BY pair ORDER BY ts) AS k
    FROM raw
)
SELECT ts, pair, amount_raw, price_quote FROM w WHERE k = 1 OR amount_raw IS DISTINCT FROM prev
"""

RECORD_TICKS_SQL = f"""
WITH {ACTIVE_CTE}, {RAW_CTE}, {RATES_CTE},
base AS (
    SELECT pair, min(ts) AS base_ts, arg_min(amount_raw, ts) AS base_amount
    FROM raw WHERE NOT regexp_matches(amount_raw, '^0+$') GROUP BY pair
),
kept AS (
    SELECT r.* FROM raw r LEFT JOIN base b ON r.pair = b.pair
    WHERE NOT (b.base_ts IS NOT NULL AND r.ts > b.base_ts AND r.amount_raw IS NOT DISTINCT FROM b.base_amount)
)
SELECT k.ts, k.pair, k.price_quote, k.price_quote * t.rate AS price_usdt, k.target_token, k.quote_token,
       k.amount_raw, CAST(k.ts AS DATE) AS tick_date
FROM kept k JOIN timeline t ON k.ts = t.ts AND k.quote_token = t.quote_token
WHERE t.rate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ticks s WHERE s.ts = k.ts AND lower(s.pair) = k.pair)
"""
