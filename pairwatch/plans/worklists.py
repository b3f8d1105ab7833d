"""Worklist jobs for the outside collectors, over a table root."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from pairwatch.operators import universe as U
from pairwatch.operators import worklists as W
from pairwatch.plans.common import Tables, run_dir
from pairwatch.plans.universe import ACTIVE_CTE, active_pair_rows, quotable_legs
from pairwatch.sources.tables import write_snapshot

AS_OF = datetime(2026, 11, 24, 12, 0, tzinfo=timezone.utc)
PROBE_LIMIT = 1000

REQUEST_COLUMNS = ["pair", "target_token", "call_data", "value", "gas"]


def quote_requests(t: Tables, amount: str = "1") -> DataFrame:
    """One quote request per quotable active pair, for ``amount`` whole target tokens."""
    return W.quote_worklist(quotable_legs(t), t.tokens, amount)


def quote_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Writes one quote request per quotable active pair and returns the worklist."""
    out = write_snapshot(quote_requests(Tables(spark, root)), f"{run_dir(spark, 'quote-worklist')}/requests")
    return spark.read.parquet(out)


def aged(t: Tables, as_of: datetime, min_age: timedelta) -> DataFrame:
    """Active pairs created strictly more than ``min_age`` before ``as_of``."""
    return W.aged_pairs(active_pair_rows(t), as_of, min_age)


def aged_pairs(spark: SparkSession, root: str, as_of: datetime = AS_OF, min_age: timedelta = W.MIN_AGE) -> DataFrame:
    """Active pairs old enough to be probed: created strictly more than ``min_age`` before ``as_of``."""
    return aged(Tables(spark, root), as_of, min_age).select("pair", "token0", "token1", "start_time")


def candidates(t: Tables, pairs: DataFrame) -> DataFrame:
    """Probe candidates among ``pairs``: exactly one quote-asset leg, and that leg BNB."""
    return W.probe_candidates(U.risk_targets(pairs, t.quote_assets))


def probe_candidates(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Aged active pairs that can be probed, with their target token."""
    t = Tables(spark, root)
    return candidates(t, aged(t, as_of, W.MIN_AGE)).select("pair", "target_token", "start_time")


def probe_worklist(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Writes one trial-trade request per probe candidate and returns the worklist."""
    t = Tables(spark, root)
    requests = W.probe_requests(candidates(t, aged(t, as_of, W.MIN_AGE)))
    out = write_snapshot(requests, f"{run_dir(spark, 'probe-worklist')}/requests")
    return spark.read.parquet(out).select(*REQUEST_COLUMNS)


def limited_probe_worklist(
    spark: SparkSession, root: str, as_of: datetime = AS_OF, limit: int = PROBE_LIMIT
) -> DataFrame:
    """The oldest ``limit`` aged pairs first, and only then the probe candidates among them."""
    t = Tables(spark, root)
    capped = W.oldest_first(aged(t, as_of, W.MIN_AGE), limit)
    return W.probe_requests(candidates(t, capped)).select(*REQUEST_COLUMNS)


# The same results stated in SQL for DuckDB (tables registered as views under
# their names); the tests compare the DataFrame plans above with them.

AGED_CTE = (
    ACTIVE_CTE
    + """,
aged AS (SELECT * FROM active WHERE start_time < TIMESTAMP '2026-11-24 06:00:00'),
cand AS (
    SELECT a.pair, CASE WHEN q0.token IS NOT NULL THEN a.token1 ELSE a.token0 END AS target_token,
           a.start_time, coalesce(q0.symbol, q1.symbol) AS quote_symbol
    FROM aged a LEFT JOIN qa q0 ON a.token0 = q0.token LEFT JOIN qa q1 ON a.token1 = q1.token
    WHERE (q0.token IS NOT NULL) <> (q1.token IS NOT NULL)
)"""
)

AGED_PAIRS_SQL = f"""
WITH {AGED_CTE}
SELECT pair, token0, token1, start_time FROM aged
"""

PROBE_CANDIDATES_SQL = f"""
WITH {AGED_CTE}
SELECT pair, target_token, start_time FROM cand WHERE quote_symbol = 'BNB'
"""

PROBE_WORKLIST_SQL = f"""
WITH {AGED_CTE}
SELECT pair, target_token, '0xd66383cb' || lpad(substring(target_token, 3, 40), 64, '0') AS call_data,
       '100000000000000000' AS value, 45000000::BIGINT AS gas
FROM cand WHERE quote_symbol = 'BNB'
"""

LIMITED_PROBE_WORKLIST_SQL = f"""
WITH {AGED_CTE},
capped AS (SELECT pair FROM aged ORDER BY start_time, pair LIMIT 1000)
SELECT pair, target_token, '0xd66383cb' || lpad(substring(target_token, 3, 40), 64, '0') AS call_data,
       '100000000000000000' AS value, 45000000::BIGINT AS gas
FROM cand WHERE quote_symbol = 'BNB' AND pair IN (SELECT pair FROM capped)
"""

QUOTE_WORKLIST_SQL = f"""
WITH {ACTIVE_CTE},
legs AS (
    SELECT a.pair, a.token0, a.token1, CASE WHEN q0.token IS NOT NULL THEN a.token1 ELSE a.token0 END AS target_token
    FROM active a LEFT JOIN qa q0 ON a.token0 = q0.token LEFT JOIN qa q1 ON a.token1 = q1.token
    WHERE q0.token IS NOT NULL OR q1.token IS NOT NULL
),
dec AS (SELECT lower(token) AS token, min(decimals) AS dt FROM tokens WHERE decimals IS NOT NULL GROUP BY lower(token))
SELECT l.pair, l.target_token, [l.token0, l.token1] AS route, '1' || repeat('0', d.dt) AS amount_in
FROM legs l JOIN dec d ON l.target_token = d.token
"""
